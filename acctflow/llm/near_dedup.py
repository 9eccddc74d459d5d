"""Near-duplicate documents: MinHash banding, signature check, exact check, connected components.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles reaches
a threshold. The steps, none of which gathers a group of copies in one task:

1. Each text gives its number of distinct shingles, a 128-bit digest of the set, and a signature
   of `BANDS * ROWS` minima under universal hash functions. Documents with one digest are exact
   copies; only the least doc_id of each such class goes on.
2. Classes that agree on all minima of a band share a bucket. In each bucket the members are
   paired with two hubs, not with each other: the member that meets most others over all its
   buckets (copies of one original differ least from that one), and one picked by a hash, a
   different one in each band, which covers chains of copies.
3. Pairs whose signatures are far below the threshold go; for the rest the full sets of both
   texts are compared.
4. Alternating large-star and small-star steps join the links into groups.
5. Where a bucket's members are still in several groups, all pairs between these are compared, as
   in a family of texts from one template that is not among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import words as W
from acctflow.llm.all_pairs import join_remaining
from acctflow.llm.components import connected_components
from acctflow.llm.scratch import Scratch

BANDS, ROWS = 20, 5
#: How far the share of equal minima may lie below the threshold: five standard deviations at 100 minima.
SLACK = 0.18
#: Text of the pairs whose full sets are held at once.
PAIR_BYTES = 1 << 22
#: Documents compared with as many others at once.
BLOCK = 256

FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>, bands array<long>"


def shingle_features(batches: Iterator[pa.RecordBatch], size: int = 5) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, signature and band keys of each text; nulls where a text has no word."""
    for batch in batches:
        for first, end, data, offsets in W.text_chunks(batch.column("text")):
            sets, counts = W.distinct_sets(*W.shingles(W.words_of(data, offsets), size))
            filled = np.flatnonzero(counts)
            begin = (np.cumsum(counts) - counts)[filled]
            signatures = W.minima(sets, counts[filled], BANDS * ROWS)
            digests = [np.add.reduceat(W.mix(sets ^ np.uint64(salt)), begin) if len(filled) else begin for salt in (1, 2)]
            row = np.full(len(counts), -1)
            row[filled] = np.arange(len(filled))
            take = pa.array(row, mask=row < 0)
            columns = [pa.array(d.astype(np.uint64).view(np.int64)).take(take) for d in digests]
            columns.append(W.list_column(signatures.view(np.int32), pa.int32()).take(take))
            columns.append(W.list_column(W.band_keys(signatures, ROWS).view(np.int64), pa.int64()).take(take))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.array(counts), *columns], ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])


def exact_links(threshold: int, size: int = 5):
    """A task function that keeps the pairs of texts with 100 * common shingles >= threshold * all shingles."""
    def shingle_sets_of(texts: pa.Array) -> list[np.ndarray]:
        sets: list[np.ndarray] = []
        for _, _, data, offsets in W.text_chunks(texts):
            values, counts = W.shingles(W.words_of(data, offsets), size)
            sets += [np.unique(x) for x in np.split(values, np.cumsum(counts)[:-1])]
        return sets

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.add(pc.binary_length(batch.column("text_a")), pc.binary_length(batch.column("text_b")))
            part = np.cumsum(length.to_numpy(), dtype=np.int64) // PAIR_BYTES
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for first, end in zip(edges[:-1], edges[1:]):  # the sets of a few pairs at a time, however many long texts a batch holds
                some = batch.slice(first, end - first)
                sides = [shingle_sets_of(some.column(name)) for name in ("text_a", "text_b")]
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)], np.int64)
                total = np.array([len(x) + len(y) for x, y in zip(*sides)], np.int64) - common
                yield some.select(["a", "b"]).filter(pa.array(100 * common >= threshold * total))
    return keep


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text."""
    for batch in batches:
        for first, end, data, offsets in W.text_chunks(batch.column("text")):
            sets, counts = W.distinct_sets(*W.shingles(W.words_of(data, offsets)))
            bounds = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.ListArray.from_arrays(bounds, pa.array(sets.view(np.int64)))], ["id", "members_set"])


def shared_buckets(classes: DataFrame) -> DataFrame:
    """Rows (band, key, rep, members) of the class representatives that share a band's minima with another one."""
    keys = classes.select("rep", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    return keys.join(shared, ["band", "key"])


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of class representatives with their bucket's hubs."""
    met = members.groupBy("rep").agg(F.sum("members").alias("met"))
    hubs = members.join(met, "rep").groupBy("band", "key").agg(
        F.max(F.struct("met", -F.col("rep"))).alias("central"),
        F.min(F.struct(F.xxhash64("rep", "band"), F.col("rep").alias("rep"))).alias("drawn"),
    ).select("band", "key", F.explode(F.array(-F.col("central.col2"), F.col("drawn.rep"))).alias("hub"))
    pairs = members.join(hubs, ["band", "key"]).where("rep <> hub")
    return pairs.select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: int = 85) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one for each row of `docs` (doc_id, text, ...).

    threshold is a percentage. component_id is the least doc_id reachable over links, the
    document's own without any; kept marks that document. Empty, blank and null texts have no
    shingles and no links. Rows with a null doc_id have a null component and are kept. Rows that
    share a doc_id are each returned. Other columns of `docs` are not read.
    """
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = scratch.save(texts.mapInArrow(shingle_features, FEATURES), "features")
    same = ["n_shingles", "set_a", "set_b"]
    found = features.where("doc_id is not null and n_shingles > 0")
    firsts = found.groupBy(*same).agg(F.min("doc_id").alias("rep"))
    classes = scratch.save(found.select("doc_id", *same).distinct().join(firsts, same).select("doc_id", "rep"), "classes")
    singles = features.join(classes.where("doc_id = rep").select("rep").distinct(), F.col("doc_id") == F.col("rep"))

    buckets = scratch.save(shared_buckets(singles.select("rep", "bands")), "buckets")
    pairs = candidate_pairs(buckets)
    signatures = singles.select("rep", "signature")
    pairs = pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")
    agree = F.size(F.filter(F.arrays_zip("sa", "sb"), lambda x: x["sa"] == x["sb"]))
    likely = scratch.save(pairs.where(agree >= (threshold / 100 - SLACK) * BANDS * ROWS).select("a", "b"), "candidates")

    # Written, the ids have a known size: while they are few, Spark joins them without moving all texts.
    involved = scratch.save(likely.select("a").union(likely.select("b")).distinct().toDF("doc_id"), "involved")
    near = scratch.save(texts.join(involved, "doc_id"), "texts")
    both = likely.join(near.toDF("a", "text_a"), "a").join(near.toDF("b", "text_b"), "b")
    links = both.mapInArrow(exact_links(threshold), "a long, b long")

    def read_sets(ids: DataFrame) -> DataFrame:
        return texts.join(ids, F.col("doc_id") == F.col("id")).select("doc_id", "text").mapInArrow(shingle_sets, "id long, members_set array<long>")

    groups = connected_components(links, scratch)
    groups = join_remaining(buckets.select("key", F.col("rep").alias("id")), groups, read_sets, threshold, scratch, BLOCK)
    owner = classes.join(groups, F.col("rep") == F.col("node"), "left").select(F.col("doc_id").alias("member"), F.coalesce("component", "rep").alias("component"))
    owner = owner.groupBy("member").agg(F.min("component").alias("component"))
    return features.join(owner, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.expr("doc_id <=> component_id"))
