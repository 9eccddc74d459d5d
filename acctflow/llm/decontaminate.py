"""Find test items of benchmarks in training texts.

The items form a BM25 inverted index. Every passage of every text is a query; block-max WAND
skips the blocks of items whose best possible score stays below the threshold, and the items
of the other blocks are scored exactly. What scores high enough is verified: most three-word
sequences of the item's question, and of its answer, must stand in the passage.

An item of a few words says too little for a score; it is looked for as a whole sequence of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import words as W

K1, B = 1.2, 0.75
BLOCK_ITEMS, PART_ITEMS = 8, 1024
#: Items held in memory in one pass over the texts; more items take more passes.
PASS_ITEMS = 50_000
#: Items with fewer words than MIN_SCORED are looked for as exact sequences. Those with fewer than
#: MIN_ITEM_WORDS stand in ordinary texts by chance and are left out.
MIN_SCORED, MIN_ITEM_WORDS = 6, 3

MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Index(NamedTuple):
    """BM25 postings of some items. A term's items and blocks are runs of the arrays, from its first to the next term's."""

    terms: np.ndarray
    item_first: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_impacts: np.ndarray
    ids: list[int]
    parts: list[tuple[np.ndarray, np.ndarray]]
    span: int


class ShortItems(NamedTuple):
    """Items of one number of words: the sorted hashes of their sequences, and their ids in that order."""

    size: int
    hashes: np.ndarray
    ids: np.ndarray


def item_words(texts: list[str]) -> list[np.ndarray]:
    return [W.words_of(d, o, W.PUNCTUATION, characters=True).hashes for t in texts for _, _, d, o in W.text_chunks(pa.array([t], pa.string()))]


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each place on."""
    return W.mix(sum((words[j : len(words) - size + 1 + j] * np.uint64(2 * j + 3) for j in range(size)), np.uint64(size)))


def short_items(ids: list[int], words: list[np.ndarray]) -> list[ShortItems]:
    """The items that are too short for a score, by their number of words."""
    found = []
    for size in range(MIN_ITEM_WORDS, MIN_SCORED):
        own = [i for i, w in enumerate(words) if len(w) == size]
        if own:
            hashes = np.concatenate([_joined(words[i], size) for i in own])
            order = np.argsort(hashes, kind="stable")
            found.append(ShortItems(size, hashes[order], np.array(ids, np.int64)[own][order]))
    return found


def search_short(items: ShortItems, words: W.Words) -> Iterator[tuple[int, int]]:
    """(text, item id) of every item that stands in a text word for word."""
    if len(words.hashes) < items.size:
        return
    here = _joined(words.hashes, items.size)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    first, end = (np.searchsorted(items.hashes, here, side) for side in ("left", "right"))
    for at in np.flatnonzero((first < end) & (text[: len(here)] == text[items.size - 1 :])).tolist():
        yield from ((int(text[at]), item) for item in items.ids[first[at] : end[at]].tolist())


def build_index(ids: list[int], words: list[np.ndarray]) -> Index | None:
    """Index of the items with enough words for a score. An impact is a term's share in the item's score against itself."""
    kept = [i for i, w in enumerate(words) if len(w) >= MIN_SCORED]
    if not kept:
        return None
    ids, words = [ids[i] for i in kept], [words[i] for i in kept]
    length = np.array([len(w) for w in words])
    term, item, count = [], [], []
    for i, w in enumerate(words):
        t, n = np.unique(w, return_counts=True)
        term, item, count = [*term, t], [*item, np.full(len(t), i)], [*count, n]
    term, item, count = (np.concatenate(x) for x in (term, item, count))
    terms, number, found = np.unique(term, return_inverse=True, return_counts=True)
    idf = np.log1p((len(ids) - found + 0.5) / (found + 0.5))
    score = idf[number] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / length.mean()))
    score /= np.bincount(item, score)[item]
    order = np.lexsort((item, number))
    number, item, score = number[order], item[order], score[order]
    block = item // BLOCK_ITEMS
    new = np.flatnonzero(np.concatenate(([True], (number[1:] != number[:-1]) | (block[1:] != block[:-1]))))
    each = np.arange(len(terms) + 1)
    parts = []
    for w in words:  # the answer is the item's last third
        cut = len(w) - max(3, len(w) // 3)
        parts.append((_sequences(w[:cut]), _sequences(w[cut:])))
    return Index(terms, np.searchsorted(number, each), item, score, np.searchsorted(number[new], each), block[new], np.maximum.reduceat(score, new), ids, parts, int(length.max()))


def _sequences(words: np.ndarray) -> np.ndarray:
    return np.unique(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(7))


def _runs(first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of the terms, and which term of the argument each belongs to."""
    n = first[terms + 1] - first[terms]
    return np.arange(n.sum()) + np.repeat(first[terms] - (np.cumsum(n) - n), n), np.repeat(np.arange(len(terms)), n)


def search(index: Index, words: W.Words, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of the verified matches in each passage.

    A passage is two neighbouring stretches, each as long as the longest item, so every item that
    occurs in a text lies whole in one passage.
    """
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    begin = words.bounds[:-1]
    stretches = -(-words.counts // index.span)
    base = np.cumsum(stretches) - stretches
    stretch = base[text] + (np.arange(len(text)) - begin[text]) // index.span
    at = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    hit = np.flatnonzero(index.terms[at] == words.hashes)
    key = np.unique(stretch[hit] * len(index.terms) + at[hit])
    where, term = np.divmod(key, len(index.terms))
    owner = np.repeat(np.arange(len(stretches)), stretches)
    follows = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    blocks = int(index.blocks.max()) + 1
    posting, source = _runs(index.block_first, term)
    best = np.bincount(where[source] * blocks + index.blocks[posting], index.block_impacts[posting], len(owner) * blocks).reshape(-1, blocks)
    best[:-1][follows[:-1]] += best[1:][follows[:-1]]
    passages, in_block = np.nonzero(best >= threshold)
    edges = np.searchsorted(where, np.arange(len(owner) + 2))
    for p in np.unique(passages).tolist():
        terms = np.unique(term[edges[p] : edges[p + 1 + bool(follows[p])]])
        posting, _ = _runs(index.item_first, terms)
        possible = np.isin(index.items[posting] // BLOCK_ITEMS, in_block[passages == p])
        scores = np.bincount(index.items[posting][possible], index.impacts[posting][possible])
        found = np.flatnonzero(scores >= threshold)
        if len(found):
            i = int(owner[p])
            start = int(begin[i] + (p - base[i]) * index.span)
            there = _sequences(words.hashes[start : min(start + 2 * index.span, int(words.bounds[i + 1]))])
            for item in found.tolist():
                question, answer = (float(np.isin(x, there).mean()) if len(x) else 1.0 for x in index.parts[item])
                if min(question, answer) >= overlap:
                    yield i, item, float(scores[item]), question, answer


def find_benchmark_items(spark: SparkSession, docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """Rows (doc_id, item_id, score, question_overlap, answer_overlap): each item found in each document.

    docs has doc_id and text, items has item_id and text. score is the passage's BM25 score over the
    item's score against itself; threshold bounds it and overlap bounds both shares of three-word
    sequences. Letter case and punctuation don't matter, and each character of a script without spaces
    is a word. Items of MIN_ITEM_WORDS to MIN_SCORED - 1 words are found where they stand word for word, with
    a score of 1; shorter ones are left out. Null and empty texts match nothing. Rows that share a doc_id are
    reported once.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = items.count() // PASS_ITEMS + 1
    found = spark.createDataFrame([], MATCHES)
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).orderBy("item_id").collect()
        parts = [rows[i : i + PART_ITEMS] for i in range(0, len(rows), PART_ITEMS)]
        items_of_pass = [([r[0] for r in part], item_words([r[1] for r in part])) for part in parts]
        indexes = [x for x in (build_index(*p) for p in items_of_pass) if x]
        short = [x for p in items_of_pass for x in short_items(*p)]
        if indexes or short:
            shared = spark.sparkContext.broadcast((indexes, short))
            found = found.union(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_searcher(shared, threshold, overlap), MATCHES))
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")))


def _searcher(shared, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes, short = shared.value
        for batch in batches:
            rows = []
            for first, _, data, offsets in W.text_chunks(batch.column("text")):
                words = W.words_of(data, offsets, W.PUNCTUATION, characters=True)
                for index in indexes if len(words.hashes) else ():
                    rows += [(first + i, index.ids[item], *rest) for i, item, *rest in search(index, words, threshold, overlap)]
                for items in short:
                    rows += [(first + i, item, 1.0, 1.0, 1.0) for i, item in set(search_short(items, words))]
            columns = list(zip(*rows)) or [[]] * 5
            numbers = [pa.array(x, kind) for x, kind in zip(columns[1:], (pa.int64(), *[pa.float64()] * 3))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(columns[0], pa.int64())), *numbers], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return run
