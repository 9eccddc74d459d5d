"""Score document quality with a factorisation machine.

A text's features are its distinct words, hashed into buckets, and one bin for each statistic of its
structure. Each feature has a weight and a short vector; two features act together by the product of
their vectors. By the sum-of-squares identity all pairs of a text cost one pass over its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm import words as W
from acctflow.llm.labelled import labelled_texts, logistic, sigmoid

WORD_BUCKETS, BINS, FACTORS = 1 << 15, 16, 4
#: Share of a text's squared length that its words have; the structure has the rest.
WORD_WEIGHT = 0.2

STATISTICS = ["words", "letters a word", "upper case", "digits", "symbols", "exclamations", "bars", "line ends", "same word again", "distinct words", "distinct word pairs", "lines again"]


class QualityModel(NamedTuple):
    """Bin edges of each statistic, feature weights and vectors, and the final slope and intercept."""

    edges: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    calibration: np.ndarray


def _distinct_per_text(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=texts)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics (texts x STATISTICS), and the distinct word buckets of all texts with their numbers."""
    words, texts = W.words_of(data, offsets), len(offsets) - 1
    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)

    def count(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])

    text = np.repeat(np.arange(texts), words.counts)
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    bucket = (words.hashes >> np.uint64(64 - 15)).astype(np.int64)
    key = np.unique(text * WORD_BUCKETS + bucket)
    pairs = words.hashes.copy()
    pairs[:-1] += words.hashes[1:] * np.uint64(3)
    ends = np.unique(np.concatenate([np.flatnonzero(data == 10), offsets[1:] - 1]))
    ends = ends[ends >= 0]
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    lines = W.span_hash(*W.running_hash(data), starts, ends)
    line_text = np.searchsorted(offsets, starts, "right") - 1
    line_count = np.maximum(np.bincount(line_text, minlength=texts)[:texts], 1)
    upper = (data >= 65) & (data <= 90)
    statistics = np.column_stack([
        np.log1p(words.counts), np.diff(offsets) / n, count(upper) / size, count((data >= 48) & (data <= 57)) / size, count(np.isin(data, np.frombuffer(b"#*$%&<>", np.uint8))) / n,
        count(data == 33) / n, count(data == 124) / n, count(data == 10) / n, np.bincount(text[again], minlength=texts) / n,
        _distinct_per_text(words.hashes, text, texts) / np.sqrt(n), _distinct_per_text(pairs, text, texts) / n, 1 - _distinct_per_text(lines, line_text, texts)[:texts] / line_count,
    ])
    return statistics, key % WORD_BUCKETS, np.bincount(key // WORD_BUCKETS, minlength=texts)


def design(edges: np.ndarray, statistics: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, values and numbers per text: first each text's bins, then its words."""
    texts, kinds = statistics.shape
    bins = np.column_stack([np.searchsorted(edges[k], statistics[:, k]) + k * BINS for k in range(kinds)]) + WORD_BUCKETS
    begin = np.cumsum(counts) - counts
    features = np.insert(buckets, np.repeat(begin, kinds), bins.reshape(-1))
    is_word = features < WORD_BUCKETS
    word = np.sqrt(WORD_WEIGHT / np.maximum(counts, 1))
    return features, np.where(is_word, np.repeat(word, counts + kinds), np.sqrt((1 - WORD_WEIGHT) / kinds)), counts + kinds


def machine(weights: np.ndarray, vectors: np.ndarray, features: np.ndarray, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sum of weights and pairwise products, and its summed vector."""
    begin = np.cumsum(counts) - counts
    each = vectors[features] * values[:, None]
    total = np.add.reduceat(each, begin)
    return np.add.reduceat(weights[features] * values, begin) + 0.5 * (total**2 - np.add.reduceat(each**2, begin)).sum(1), total


def _collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in W.text_chunks(batch.column("text")):
            statistics, buckets, counts = text_features(data, offsets)
            cuts = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, end - first), W.list_column(statistics, pa.float64()), pa.ListArray.from_arrays(cuts, pa.array(buckets.astype(np.int32)))], ["label", "statistics", "buckets"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, epochs: int = 12, rate: float = 0.1) -> QualityModel:
    """Learn from at most `sample_rows` documents labelled `quality` 0 or 1.

    Tasks turn the sample's texts into features; the driver holds these alone and fits by AdaGrad.
    A fifth of the sample sets the final slope and intercept. Without both labels the score is constant.
    """
    rows = labelled_texts(docs, labels, "quality", sample_rows).mapInArrow(_collect_features, "label int, statistics array<double>, buckets array<int>").toPandas()
    good = float(rows.label.sum())
    prior = np.log((good + 0.5) / (len(rows) - good + 0.5))
    size, rng = WORD_BUCKETS + len(STATISTICS) * BINS, np.random.default_rng(5)
    weights, vectors = np.zeros(size), rng.normal(0, 0.05, (size, FACTORS))
    if not 0 < good < len(rows):
        return QualityModel(np.zeros((len(STATISTICS), BINS - 1)), weights, vectors * 0, np.array([0.0, prior]))
    statistics, label = np.array(rows.statistics.tolist()), rows.label.to_numpy(float)
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    held = rng.random(len(rows)) < 0.2
    edge_counts = np.array([len(b) for b in rows.buckets])
    squares_w, squares_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)

    def batch_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return design(edges, statistics[chosen], np.concatenate([np.asarray(rows.buckets[i], np.int64) for i in chosen]), edge_counts[chosen])

    for _ in range(epochs):
        for chosen in np.array_split(order := rng.permutation(np.flatnonzero(~held)), max(1, len(order) // 128)):
            features, values, counts = batch_of(chosen)
            score, total = machine(weights, vectors, features, values, counts)
            slope = np.repeat(sigmoid(score + prior) - label[chosen], counts) * values / len(chosen) * 8
            used, place = np.unique(features, return_inverse=True)
            step = slope[:, None] * (np.repeat(total, counts, axis=0) - vectors[features] * values[:, None])
            by_weight = np.bincount(place, slope, len(used)) + 1e-4 * weights[used]
            by_vector = np.column_stack([np.bincount(place, step[:, k], len(used)) for k in range(FACTORS)]) + 1e-4 * vectors[used]
            squares_w[used] += by_weight**2
            squares_v[used] += by_vector**2
            weights[used] -= rate * 5 * by_weight / np.sqrt(squares_w[used])
            vectors[used] -= rate * by_vector / np.sqrt(squares_v[used])
    chosen = np.flatnonzero(held) if 0 < label[held].sum() < held.sum() else np.arange(len(rows))
    score, _ = machine(weights, vectors, *batch_of(chosen))
    return QualityModel(edges, weights, vectors, logistic(score[:, None], label[chosen]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rows (doc_id, score), one for each row of docs (doc_id, text, ...): the probability of good quality.

    Null texts are scored as empty ones. Only doc_id and text are read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in W.text_chunks(batch.column("text")):
                raw, _ = machine(model.weights, model.vectors, *design(model.edges, *text_features(data, offsets)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.array(sigmoid(raw * model.calibration[0] + model.calibration[1]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
