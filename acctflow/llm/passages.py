"""Find passages that repeat across documents, wherever they stand in a text.

A shared passage begins at any word and need not follow line breaks, so paragraphs are cut by
content: one of PARAGRAPH words starts at every place whose five-word sequence has the least hash
among ANCHORS places in a row. Every passage of PARAGRAPH + ANCHORS - 1 words or more
therefore gives all its holders at least one paragraph in common, word for word. A text too short for
any paragraph is one as a whole.

Paragraphs are compared by content first, then by MinHash bands: those that share a band's minima
are paired with the least of them, their exact Jaccard similarity is verified, and connected
components make the groups of which one copy stays. Paragraphs of one band key that are then still
in different groups are all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import words as W
from acctflow.llm.all_pairs import join_remaining
from acctflow.llm.components import connected_components
from acctflow.llm.scratch import Scratch

PARAGRAPH, ANCHORS, SHINGLE = 26, 25, 5
#: Two paragraphs with similarity s share a band with probability 1 - (1 - s ** ROWS) ** BANDS: 99.4% at 0.8.
BANDS, ROWS = 5, 2
#: Paragraphs compared with as many others at once.
BLOCK = 2048


def _sliding(values: np.ndarray, size: int, choose) -> np.ndarray:
    """The least (np.minimum) or largest (np.maximum) of each `size` values in a row, by doubling."""
    width = 1
    while 2 * width <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[: len(values) - size + width], values[size - width :]) if width < size else values


def paragraphs(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, content hash and band keys of each paragraph, each content once per text."""
    h = words.hashes
    span = PARAGRAPH - SHINGLE + 1
    if len(h) < PARAGRAPH + ANCHORS:
        h = np.concatenate([h, np.zeros(PARAGRAPH + ANCHORS, np.uint64)])
    rolled = np.zeros(len(h) - SHINGLE + 1, np.uint64)
    for j in range(SHINGLE):
        rolled += h[j : len(h) - SHINGLE + 1 + j] * np.uint64(2 * j + 3) ** np.uint64(9)
    rolled = W.mix(rolled)
    least = _sliding(rolled, ANCHORS, np.minimum)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    place = np.arange(len(text)) - words.bounds[:-1][text]
    whole = place[: len(least)] + ANCHORS + SHINGLE - 1 <= words.counts[text[: len(least)]] if len(text) >= len(least) else np.zeros(len(least), bool)
    least = np.where(whole, least, 0)  # windows across texts choose nothing
    most = _sliding(np.concatenate([np.zeros(ANCHORS - 1, np.uint64), least, np.zeros(ANCHORS - 1, np.uint64)]), ANCHORS, np.maximum)
    chosen = np.flatnonzero(most[: len(text)] == rolled[: len(most)][: len(text)]) if len(text) >= PARAGRAPH else np.array([], int)
    chosen = chosen[place[chosen] + PARAGRAPH <= words.counts[text[chosen]]]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(rolled * W.mix(np.uint64(1) + rolled), dtype=np.uint64)))
    content = W.mix(sums[chosen + span] - sums[chosen] + rolled[chosen])
    _, first = np.unique(content + W.mix(text[chosen].astype(np.uint64)), return_index=True)
    chosen, content = chosen[first], content[first]
    minima = [_sliding(W.mix(rolled ^ np.uint64(77 + b)), span, np.minimum)[chosen] for b in range(BANDS * ROWS)]
    return text[chosen], place[chosen], content, W.band_keys(np.column_stack(minima), ROWS)


def whole_texts(words: W.Words, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same for each text with words that isn't in `cut`, as one paragraph of n words; its first word is given as -n."""
    left = np.setdiff1d(np.flatnonzero(words.counts), cut)
    values, counts = W.shingles(words, SHINGLE)
    sets, sizes = W.distinct_sets(values[np.isin(np.repeat(np.arange(len(counts)), counts), left)], counts[left])
    content = W.mix(np.add.reduceat(W.mix(sets), np.cumsum(sizes) - sizes)) if len(left) else np.zeros(0, np.uint64)
    return left, -words.counts[left], content, W.band_keys(W.minima(sets, sizes, BANDS * ROWS), ROWS)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in W.text_chunks(batch.column("text")):
            words = W.words_of(data, offsets)
            found = paragraphs(words)
            text, place, content, bands = (np.concatenate(x) for x in zip(found, whole_texts(words, found[0])))
            text, place, content = (np.repeat(x, BANDS) for x in (text, place, content))
            keys = W.mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64)).reshape(-1)
            columns = [pa.array(place.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (content, keys))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(first + text)), *columns], ["doc_id", "start", "content", "key"])


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the wanted paragraphs of each text."""
    for batch in batches:
        for first, end, data, offsets in W.text_chunks(batch.column("text")):
            values, counts = W.shingles(W.words_of(data, offsets), SHINGLE)
            wanted = batch.column("wanted").slice(first, end - first)
            flat = wanted.flatten()
            text, start = np.repeat(np.arange(end - first), np.diff(wanted.offsets.to_numpy())), flat.field("start").to_numpy()
            at = (np.cumsum(counts) - counts)[text] + np.maximum(start, 0)
            size = np.where(start < 0, counts[text], PARAGRAPH - SHINGLE + 1)
            bounds = np.concatenate(([0], np.cumsum(size)))
            sets = values[np.arange(bounds[-1]) + np.repeat(at - bounds[:-1], size)]
            shingles = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([flat.field("content"), shingles], ["content", "shingles"])


def only_near(docs: DataFrame, ids: DataFrame, slots: int = 1 << 20) -> DataFrame:
    """docs without most of the rows whose doc_id is not in `ids`, so that a following join shuffles less text.

    Ids are reduced to hash slots. There are at most `slots` of them whatever the data, so they are broadcast.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    return docs.join(F.broadcast(ids.select(slot.alias("slot")).distinct()), slot == F.col("slot"), "left_semi")


def near_groups(texts: DataFrame, contents: DataFrame, keys: DataFrame, scratch: Scratch, threshold: float) -> DataFrame:
    """Groups (node, component) of paragraph contents joined by a Jaccard similarity of at least `threshold`.

    keys has the content under each band key, and the least document that holds it.
    """
    def read_sets(ids: DataFrame) -> DataFrame:
        wanted = contents.join(ids, F.col("content") == F.col("id")).groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(F.col("first.start").alias("start"), "content")).alias("wanted"))
        wanted = scratch.save(wanted, "wanted")
        sets = only_near(texts, wanted).join(wanted, "doc_id").select("text", "wanted").mapInArrow(_read_sets, "content long, shingles array<long>")
        return sets.select(F.col("content").alias("id"), F.array_distinct("shingles").alias("members_set"))

    hubs = keys.groupBy("key").agg(F.min("holder").alias("hub_holder"), F.max("holder").alias("other"), F.min_by("content", F.struct("holder", "content")).alias("hub"), F.count("*").alias("members")).where("hub_holder <> other")
    hubs = scratch.save(hubs.select("key", "hub", "hub_holder", "members"), "hubs")
    pairs = keys.join(hubs, "key").where("holder <> hub_holder").select(F.col("content").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = scratch.save(pairs, "paragraph-pairs")
    sets = scratch.save(read_sets(pairs.select("a").union(pairs.select("b")).distinct().toDF("id")), "shingles")
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    links = both.where(F.size(F.array_intersect("sa", "sb")) >= threshold * F.size(F.array_union("sa", "sb"))).select("a", "b")
    crowded = keys.join(hubs.where("members > 2").select("key"), "key").select("key", F.col("content").alias("id"))
    return join_remaining(crowded, connected_components(links, scratch), read_sets, round(100 * threshold), scratch, BLOCK)


def repeated_passages(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Rows (doc_id, repeated_words, passages) of the documents that share a passage with another one.

    passages lists the shared paragraphs in order: first word (from 0), number of words, group, and whether it is a
    later copy to remove; the copy in the least doc_id of a group stays. repeated_words is the number of words
    in those to remove, overlaps counted once. Repeats inside one document don't count. A text too short for a
    paragraph is compared as a whole with others of its kind. Null and
    blank texts and rows without a doc_id share nothing; rows with one doc_id are one document.
    """
    scratch = Scratch(spark, "passages")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Nothing is stored of paragraphs that no other document resembles. One pass and shuffle serve both sides of this join, as
    # long as both use all columns: the counts are never 0.
    found = texts.mapInArrow(_find, "doc_id long, start int, content long, key long").repartition("key")
    several = found.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("start").alias("starts"), F.count("content").alias("contents"))
    several = several.where("least <> most and starts > 0 and contents > 0").select("key")
    found = scratch.save(found.join(several, "key"), "paragraphs")
    contents = scratch.save(found.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last")), "contents")
    keys = found.groupBy("key", "content").agg(F.min("doc_id").alias("holder"))

    groups = near_groups(texts, contents, keys, scratch, threshold)
    grouped = contents.join(groups, F.col("content") == F.col("node"), "left").where("node is not null or first.doc_id <> last")
    grouped = grouped.select("content", F.coalesce("component", "content").alias("passage"), F.col("first.doc_id").alias("first_doc"), "last")
    spread = grouped.groupBy("passage").agg(F.min("first_doc").alias("keeper"), F.max("last").alias("last")).where("keeper <> last")
    shared = scratch.save(grouped.select("content", "passage").join(spread.select("passage", "keeper"), "passage"), "shared")

    copies = found.select("doc_id", "start", "content").distinct().join(shared, "content")
    size = F.when(F.col("start") < 0, -F.col("start")).otherwise(PARAGRAPH)
    passage = F.struct(F.greatest("start", F.lit(0)).alias("start"), size.alias("words"), "passage", (F.col("doc_id") != F.col("keeper")).alias("remove"))
    listed = copies.groupBy("doc_id").agg(F.array_sort(F.collect_set(passage)).alias("passages"))
    removed = F.filter("passages", lambda p: p["remove"])

    def add(s: Column, p: Column) -> Column:
        end = F.greatest(s["end"], p["start"] + p["words"])
        return F.struct(end.alias("end"), (s["words"] + F.least(p["words"], end - s["end"])).alias("words"))

    words = F.aggregate(removed, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), add)["words"]
    return listed.select("doc_id", words.cast("long").alias("repeated_words"), "passages")
