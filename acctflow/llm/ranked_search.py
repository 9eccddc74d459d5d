"""The best documents of a corpus for each of a set of search items, by exact integer scores.

1. One pass over all texts writes an inverted index of the words that the items ask for, in shards
   of a few thousand documents, and counts what the word weights need over the whole corpus.
2. Every posting list of a shard gets a range-maximum sparse table of its impacts. An interval of
   documents scores at most the sum of its lists' maxima, so the search takes the intervals with
   the highest bounds first, scores the document with the greatest impact in each, splits the
   interval there, and stops when no bound reaches the best documents found so far.
3. The few best of every task are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.llm import words as W
from acctflow.llm.scratch import Scratch

#: Documents in a shard of the index; a place in a shard takes PLACE_BITS bits.
SHARD_DOCS, PLACE_BITS = 4096, 12
#: Items searched in one pass over the texts; more items take more passes.
PASS_ITEMS = 1000
#: Intervals split at once, at first and at most.
FIRST_SPLITS, MOST_SPLITS = 16, 1024

INDEX = "doc_ids array<long>, lengths array<long>, terms array<int>, places array<int>, counts array<int>, n_docs long, n_words long, held array<long>"
FOUND = "item long, doc_id long, score long"


class Best(NamedTuple):
    """The best documents so far: highest scores first, equal ones by ascending id."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, most: int) -> Best:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:most]
        return Best(scores[order], ids[order])


NOTHING = Best(np.zeros(0, np.int64), np.zeros(0, np.int64))


class Postings:
    """One shard: per term the places and impacts of its documents, and range maxima over them.

    An entry is an impact with the document's place behind it, so that a maximum also names the
    first document that reaches it.
    """

    def __init__(self, doc_ids: np.ndarray, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.doc_ids, self.places = doc_ids, places
        self.first = np.searchsorted(terms, np.arange(n_terms + 1))
        entries = impacts << PLACE_BITS | (SHARD_DOCS - 1 - places)
        levels = int(np.diff(self.first).max(initial=1)).bit_length()
        self.maxima = np.zeros((levels, len(entries) + 1), np.int64)
        self.maxima[0, :-1] = entries
        for k in range(1, levels):
            half = 1 << (k - 1)
            width = len(entries) + 1 - half
            np.maximum(self.maxima[k - 1, :width], self.maxima[k - 1, half:], out=self.maxima[k, :width])

    def search(self, terms: np.ndarray, best: Best, most: int) -> Best:
        """`best` with the documents of this shard that belong to it, for the terms of one item."""
        terms = terms[self.first[terms] < self.first[terms + 1]]
        if not len(terms):
            return best
        size, first = len(self.doc_ids), self.first[terms][:, None]
        before = np.zeros((len(terms), size + 1), np.int32)  # a list's entries ahead of each place
        for row, term in zip(before, terms.tolist()):
            row[self.places[self.first[term] : self.first[term + 1]] + 1] = 1
        np.cumsum(before, axis=1, out=before)

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The greatest possible score in each interval, and the document of its greatest impact."""
            start, number = before[:, low], before[:, high] - before[:, low]
            level = np.frexp(np.maximum(number, 1))[1] - 1
            at = start + first
            top = np.maximum(self.maxima[level, at], self.maxima[level, np.maximum(at, at + number - (1 << level))])
            top[number == 0] = 0
            return (top >> PLACE_BITS).sum(axis=0), SHARD_DOCS - 1 - (top.max(axis=0) & (SHARD_DOCS - 1))

        low, high = np.array([0]), np.array([size])
        bound, split = bounds(low, high)
        width = FIRST_SPLITS
        while True:
            open_ = bound > 0
            if len(best.ids) == most:
                open_ &= (bound > best.scores[-1]) | ((bound == best.scores[-1]) & (self.doc_ids[low] < best.ids[-1]))
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if not len(low):
                return best
            order = np.argpartition(-bound, width) if len(low) > width else np.arange(len(low))
            now, later = order[:width], order[width:]
            place = split[now]
            entry = before[:, place] + first
            score = np.where(before[:, place + 1] > before[:, place], self.maxima[0, entry] >> PLACE_BITS, 0).sum(axis=0)
            best = best.with_more(score[score > 0], self.doc_ids[place[score > 0]], most)
            new_low, new_high = np.concatenate([low[now], place + 1]), np.concatenate([place, high[now]])
            filled = new_low < new_high
            new_low, new_high = new_low[filled], new_high[filled]
            new_bound, new_split = bounds(new_low, new_high)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])
            width = min(2 * width, MOST_SPLITS)


def _write_shards(shared):
    """A task function that turns texts into index shards; only words of the vocabulary have postings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        parts: list[tuple[np.ndarray, ...]] = []
        waiting = 0
        for batch in batches:
            for first, end, data, offsets in W.text_chunks(batch.column("text")):
                words = W.words_of(data, offsets, W.PUNCTUATION)
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                asked = np.flatnonzero(vocabulary[term] == words.hashes)
                doc = np.repeat(np.arange(len(words.counts)), words.counts)[asked]
                key, count = np.unique(doc * len(vocabulary) + term[asked], return_counts=True)
                ids = batch.column("doc_id").slice(first, end - first)
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                parts.append((ids.fill_null(0).to_numpy(), named, words.counts, key // len(vocabulary) + waiting, key % len(vocabulary), count))
                waiting += len(words.counts)
            if waiting >= SHARD_DOCS:
                yield from _shards(parts, len(vocabulary))
                parts, waiting = [], 0
        if parts:
            yield from _shards(parts, len(vocabulary))
    return run


def _shards(parts: list[tuple[np.ndarray, ...]], n_terms: int) -> Iterator[pa.RecordBatch]:
    ids, named, length, doc, term, count = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((ids, ~(named & (length > 0))))  # documents that can be found first, by id
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    place, findable = rank[doc], int((named & (length > 0)).sum())
    for start in range(0, len(order), SHARD_DOCS):
        some = order[start : start + SHARD_DOCS]
        here = np.flatnonzero((place >= start) & (place < start + SHARD_DOCS))
        held = np.bincount(term[here], minlength=n_terms)
        here = here[place[here] < findable]
        here = here[np.lexsort((place[here], term[here]))]
        listed = some[: max(0, findable - start)]
        lists = [ids[listed], length[listed], term[here], place[here] - start, count[here]]
        columns = [pa.array([x], pa.list_(kind)) for x, kind in zip(lists, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
        columns += [pa.array([int((length[some] > 0).sum())]), pa.array([int(length[some].sum())]), pa.array([held], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "lengths", "terms", "places", "counts", "n_docs", "n_words", "held"])


def length_norm(lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """10 + 90 * length / mean length, rounded down; exact at any size."""
    values, back = np.unique(lengths, return_inverse=True)
    return np.array([10 + 90 * n * n_docs // n_words for n in values.tolist()], np.int64)[back]


def _search_shards(shared, most: int):
    """A task function that keeps the best documents of all its shards for every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, n_docs, n_words = shared.value
        best = [NOTHING] * len(items)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, terms, places, counts = (batch.column(c)[row].values.to_numpy() for c in ("doc_ids", "lengths", "terms", "places", "counts"))
                if len(terms):
                    count = counts.astype(np.int64)
                    impacts = weights[terms] * (1_000_000_000 * count // (1000 * count + 8 * length_norm(lengths, n_docs, n_words)[places]))
                    shard = Postings(doc_ids, terms, places, impacts, len(weights))
                    best = [shard.search(t, b, most) for t, b in zip(items, best)]
        number = [len(b.ids) for b in best]
        columns = [np.repeat(np.arange(len(items)), number), *(np.concatenate([x, *(b[i] for b in best)]) for i, x in ((1, NOTHING.ids), (0, NOTHING.scores)))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])
    return run


def search_terms(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted word hashes of all texts, and each text's distinct words as places among them."""
    words = [np.unique(W.words_of(d, o, W.PUNCTUATION).hashes) for t in texts for _, _, d, o in W.text_chunks(pa.array([t], pa.string()))]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    return vocabulary, [np.searchsorted(vocabulary, w) for w in words]


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): each item's `most` best documents, rank 1 first.

    docs has doc_id and text, items has item_id and text; other columns are not read. Words are runs
    of letters, digits and non-ASCII characters in any case of A-Z. A score sums, over the item's
    distinct words, the word's weight (rarer words weigh more) times a share that grows with its
    occurrences in the document and falls with the document's length. Equal scores go by ascending
    doc_id. Only documents with a score above 0 are returned, so an item without words, or with
    words found nowhere, gets no row. Null texts have no words. Documents without doc_id count
    towards the weights but are not returned; items without item_id are left out. Rows that repeat
    a doc_id are ranked each; rows that repeat an item_id are one item with the words of all.
    """
    scratch = Scratch(spark, "ranked-search")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    passes = items.select("item_id").distinct().count() // PASS_ITEMS + 1
    result = None
    for n in range(passes):
        texts: dict[int, str] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).distinct().orderBy("item_id").collect():
            texts[item_id] = f"{texts[item_id]} {text}" if item_id in texts else text
        vocabulary, terms = search_terms(list(texts.values()))
        if len(vocabulary):
            found = _search_all(spark, docs, scratch, vocabulary, terms, most, n)
            names = spark.createDataFrame(list(enumerate(texts)), "item long, item_id long")
            named = found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
            result = named if result is None else result.union(named)
    if result is None:
        result = spark.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return result.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= most)


def _search_all(spark: SparkSession, docs: DataFrame, scratch: Scratch, vocabulary: np.ndarray, terms: list[np.ndarray], most: int, n: int) -> DataFrame:
    """The best documents that each search task found: rows of FOUND."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = scratch.save(texts.mapInArrow(_write_shards(spark.sparkContext.broadcast(vocabulary)), INDEX), f"index-{n}")
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, number in index.select(F.posexplode("held").alias("term", "number")).groupBy("term").agg(F.sum("number")).collect():
        frequency[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((terms, weights, n_docs, n_words))
    return index.select("doc_ids", "lengths", "terms", "places", "counts").mapInArrow(_search_shards(shared, most), FOUND)
