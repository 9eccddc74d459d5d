"""A training mix that draws on its sources by target weights.

1. The words of a source's documents, in an order drawn by hash, are packed into blocks of fixed length.
2. Each source has a target: its share of the mix by weight, but at most `most_repeats` times its size.
   The excess of small sources goes to the others by weight.
3. A target makes a number of slots in the mix. Each slot draws its output shard evenly, so the number of
   slots that a source has in a shard follows a multinomial distribution while its total stays exact.
4. A source's slots run through a pseudorandom permutation of its blocks, a new one each time round, and
   blocks are joined by their numbers. No block is taken again before all others have been.

Every draw is a hash of its slot and the seed, so a lost task or a second run repeats the same mix.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.llm.scratch import Scratch
from acctflow.operators.scan import Scan, keyed_scan

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: Rounds of the permutation: each may swap a place with a partner drawn for the round.
ROUNDS = 32
#: Slots made from one row.
SLOT_RUN = 10_000


class Mix(NamedTuple):
    """documents: one row per document with its place among its source's words (first_word) and the source's
    size and target. pieces: the mix, one row per stretch of a document in a slot of a shard."""

    documents: DataFrame
    pieces: DataFrame


def target_words(sources: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """sources (source, source_size) with a number, source_no, and target.

    Sources are numbered by code point, null last, and weigh `weights` in turn. All targets sum to `share`
    times all sizes, as far as `most_repeats` allows. The sources that reach their limit are those with the
    least limit for their weight; the level that the others share is the highest that any source would set.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sources.withColumn("source_no", F.row_number().over(ordered) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    rows = numbered.select("*", weight.alias("weight"), (F.col("source_size") * float(most_repeats)).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = rows.withColumn("level", (F.sum("source_size").over(everything) * float(share) - before) / rest)
    return levels.select("source", "source_no", "source_size", F.least(F.max("level").over(everything) * F.col("weight"), "limit").alias("target"))


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to size - 1, drawn by `key`, takes `place` (swap-or-not shuffle)."""
    def swap(x: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(number, *key), size) - x, size)
        return F.when(F.xxhash64(number, F.greatest(x, partner), *key) % 2 == 0, x).otherwise(partner)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place.cast("long"), swap)


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most_repeats: int = 2,
                block_words: int = 128, shard_blocks: int = 8192, seed: int = 1) -> Mix:
    """Mix all documents by source. docs has doc_id, text and source; other columns are not read.

    Documents have doc_id, source_no, size (their words), source_size, target and first_word. Pieces have
    shard, slot (a number to order the shard by), source_no, doc_id, the document's first_word, start (the
    piece's first word in the document) and length; :func:`piece_texts` gives their words. A source's
    pieces sum to its target but for about a block. A null source is a source; null and empty texts have
    no words and no pieces; rows that repeat a doc_id are mixed each.
    """
    scratch = Scratch(spark, "mix")
    sized = scratch.save(_sized(docs).drop("text"), "sizes")
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    sources = scratch.save(target_words(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats), "sources")
    documents = scratch.save(_in_order(sized, sources, rows), "documents")

    block = lambda word: F.floor(word / block_words)
    last = F.col("first_word") + F.col("size") - 1
    cut = documents.where("size > 0").select("source_no", "doc_id", "first_word", "size",
                                             F.explode(F.sequence(block(F.col("first_word")), block(last))).alias("block"))
    start = F.greatest(F.col("block") * block_words - F.col("first_word"), F.lit(0))
    blocks = cut.select("source_no", "block", "doc_id", "first_word", start.alias("start"),
                        (F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("first_word")) - start).alias("length"))

    number = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * number / F.col("source_size")).cast("long")
    shards = max(1, math.ceil(words * share / block_words / shard_blocks))
    runs = sources.where("source_size > 0").select("source_no", number.alias("blocks"), slots.alias("slots")).where("slots > 0")
    runs = runs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOT_RUN).cast("long"))).alias("run"))
    runs = runs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
    drawn = runs.select("source_no", "blocks", F.explode(F.sequence("run", F.least(F.col("run") + SLOT_RUN, "slots") - 1)).alias("draw"))
    key = F.lit(seed), F.col("source_no")
    drawn = drawn.select(
        "source_no", F.pmod(F.xxhash64(F.lit("shard"), *key, "draw"), F.lit(shards)).alias("shard"), F.xxhash64(F.lit("slot"), *key, "draw").alias("slot"),
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), *key, F.floor(F.col("draw") / F.col("blocks"))).alias("block"))
    # The slots are made from a few rows, so Spark takes them for a small table; the hint keeps it from broadcasting them.
    pieces = drawn.hint("merge").join(blocks, ["source_no", "block"]).select("shard", "slot", "source_no", "doc_id", "first_word", "start", "length")
    return Mix(documents, pieces)


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", text.alias("text"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("digest"))


def _in_order(sized: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """Each document's place among its source's words. Sources are summed in runs, so none is ordered by one task."""
    names = sources.withColumnRenamed("source", "_source")
    joined = sized.join(names, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    run = F.pmod(F.xxhash64(F.lit("order"), "doc_id"), F.lit(math.isqrt(rows) + 1))
    ordered = joined.withColumn("order", F.struct(run.alias("run"), "doc_id", "digest"))
    return keyed_scan(ordered, ["source_no"], "order", [Scan("first_word", "sum", F.col("size"), inclusive=False)], bucket=run).drop("order")


def piece_texts(mix: Mix, docs: DataFrame) -> DataFrame:
    """Rows (shard, slot, doc_id, start, text): the mix's words, joined by spaces. docs are those that were mixed.

    A document's pieces are listed first and cut from its text where the two meet, so each text moves once.
    """
    listed = mix.pieces.groupBy("source_no", "first_word").agg(F.collect_list(F.struct("shard", "slot", "start", "length")).alias("pieces"))
    listed = mix.documents.where("size > 0").join(listed, ["source_no", "first_word"]).select(F.col("doc_id").alias("_doc_id"), F.col("digest").alias("_digest"), "pieces")
    texts = _sized(docs).where("size > 0").dropDuplicates(["doc_id", "digest"])
    met = texts.join(listed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("digest") == F.col("_digest")))

    def cut(words: Column) -> Column:
        def piece(p: Column) -> Column:
            text = F.array_join(F.slice(words, (p["start"] + 1).cast("int"), p["length"].cast("int")), " ")
            return F.struct(*[p[c].alias(c) for c in ("shard", "slot", "start")], text.alias("text"))
        return F.transform("pieces", piece)

    split = F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), cut)  # names the words, so that each text is split once
    return met.select("doc_id", F.explode(split[0]).alias("p")).select("p.shard", "p.slot", "doc_id", "p.start", "p.text")
