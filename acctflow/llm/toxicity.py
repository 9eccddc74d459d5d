"""Toxic passages: maximum-scoring segments over token log-odds, calibrated as extreme values.

Each token has the log-odds of standing in a toxic rather than a clean document, with a
Dirichlet prior centred on what tokens with the same beginning do, so rare and inflected forms
lean on their stem and chance occurrences stay near zero. Neutral tokens cost a little. A linear
scan then finds every maximal scoring segment of a text: its toxic passages. The best segment
of a long text is larger by chance (extreme values grow with the logarithm of the length), so the
document's probability comes from a logistic fit on the best segment's score and that logarithm.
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

#: Bytes at a token's beginning that name its stem; weight of a prior in documents.
STEM, PRIOR = 4, 8.0
#: What a neutral token takes off a running segment.
GAP = 0.25
#: Log-odds from which a token or a stem is worth storing, and the score of a reported passage.
NOTABLE, SIGNIFICANT = 1.7, 2.0

SCORES = "doc_id long, score double, passages array<struct<start:int,end:int,score:double>>"


class ToxicityModel(NamedTuple):
    """Sorted token and stem hashes, each with its numbers of toxic and clean documents."""

    tokens: np.ndarray
    token_counts: np.ndarray
    stems: np.ndarray
    stem_counts: np.ndarray
    share: float
    weights: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[W.Words, np.ndarray]:
    words = W.words_of(data, offsets, W.PUNCTUATION)
    stems = W.span_hash(*W.running_hash(words.data), words.starts, np.minimum(words.starts + STEM, words.ends))
    return words, stems


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk of texts: in how many toxic and clean ones each token occurs."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        for first, end, data, offsets in W.text_chunks(batch.column("text")):
            words, stems = _tokens(data, offsets)
            text = np.repeat(np.arange(end - first), words.counts)
            order = np.lexsort((text, words.hashes))
            token, text, stem = words.hashes[order], text[order], stems[order]
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (text[1:] != text[:-1])
            token, stem, toxic = token[new], stem[new], label[first:end][text[new]]
            if len(token):
                head = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
                yield pa.RecordBatch.from_arrays([pa.array(token[head].view(np.int64)), pa.array(stem[head].view(np.int64)), pa.array(np.add.reduceat(toxic, head).astype(np.int64)), pa.array(np.add.reduceat(1 - toxic, head).astype(np.int64))], ["token", "stem", "toxic", "clean"])


def token_odds(model: ToxicityModel, tokens: np.ndarray, stems: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """Log-odds of each token. own: per token its document's label, whose count is then taken off."""
    def counts(table: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        found = np.where((table[at] == wanted)[:, None], values[at], 0.0)
        return found if own is None else np.maximum(found - np.column_stack([own, 1 - own]), 0)

    if not len(model.stems) or not len(tokens):
        return np.zeros(len(tokens))
    odds = np.zeros(len(tokens))
    at = np.minimum(np.searchsorted(model.stems, stems), len(model.stems) - 1)
    near = np.flatnonzero(model.stems[at] == stems)
    own = None if own is None else own[near]
    stem, token = counts(model.stems, model.stem_counts, stems[near]), counts(model.tokens, model.token_counts, tokens[near])
    prior = (stem[:, 0] + PRIOR * model.share) / (stem.sum(1) + PRIOR)
    share = (token[:, 0] + PRIOR * prior) / (token.sum(1) + PRIOR)
    odds[near] = np.log(share / (1 - share)) - np.log(model.share / (1 - model.share))
    return odds


def segments(places: np.ndarray, odds: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score) of one text in linear time.

    places and odds: the tokens that score above zero; each token between them costs GAP.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for place, gain in zip(places.tolist(), odds.tolist()):
        total -= GAP * (place - last - 1)
        last = place
        item = (place, place, total, total + gain)
        total += gain
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= item[2]:
                j -= 1
            if j < 0 or found[j][3] >= item[3]:
                found.append(item)
                break
            item = (found[j][0], item[1], found[j][2], item[3])
            del found[j:]
    return [(a, b, after - before) for a, b, before, after in found]


def scan_texts(model: ToxicityModel, column: pa.Array, labels: np.ndarray | None = None) -> Iterator[tuple[float, int, list[dict]]]:
    """Per text: best segment score, number of tokens, and its significant passages in code points."""
    for first, end, data, offsets in W.text_chunks(column):
        words, stems = _tokens(data, offsets)
        own = None if labels is None else np.repeat(labels[first:end], words.counts)
        odds = token_odds(model, words.hashes, stems, own)
        bounds, hits = words.bounds, np.flatnonzero(odds > NOTABLE)
        cuts = np.searchsorted(hits, bounds)
        for i in range(end - first):
            own_hits, passages, best = hits[cuts[i] : cuts[i + 1]], [], 0.0
            for a, b, score in segments(own_hits - bounds[i], odds[own_hits]) if len(own_hits) else ():
                best = max(best, score)
                if score >= SIGNIFICANT:
                    at, to = words.starts[bounds[i] + a], words.ends[bounds[i] + b]
                    before = int(np.count_nonzero((data[offsets[i] : at] & 0xC0) != 0x80))
                    passages.append({"start": before, "end": before + int(np.count_nonzero((data[at:to] & 0xC0) != 0x80)), "score": score})
            yield best, int(words.counts[i]), passages


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> ToxicityModel:
    """Learn from the texts of at most `sample_rows` documents labelled `toxic` 0 or 1.

    Token counts are summed by Spark; only tokens and stems that lean towards toxic documents
    reach the model. Without both labels every score is the share of toxic labels.
    """
    sample = labelled_texts(docs, labels, "toxic", sample_rows)
    toxic, total = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, share = toxic or 0, ((toxic or 0) + 0.5) / (total + 1)
    tokens = sample.mapInArrow(count_tokens, "token long, stem long, toxic long, clean long")
    tokens = tokens.groupBy("token", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    leaning = (F.col("toxic") + PRIOR * share) / (F.col("toxic") + F.col("clean") + PRIOR)
    least = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + NOTABLE)))
    stems = tokens.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.max(leaning).alias("most"))
    stems = stems.where((F.greatest("most", leaning) >= least) & (F.col("toxic") > 1))
    kept = tokens.join(stems.select("stem"), "stem", "left_semi").where("toxic + clean > 1")
    arrays = []
    for table, key in ((kept, "token"), (stems, "stem")):
        rows = table.select(key, "toxic", "clean").toPandas()
        hashes = rows[key].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        arrays += [hashes[order], rows[["toxic", "clean"]].to_numpy(np.float64)[order]]
    model = ToxicityModel(*arrays, share, np.array([0.0, 0.0, np.log(share / (1 - share))]))
    if not 0 < toxic < total:
        return model

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            found = [(best, n) for best, n, _ in scan_texts(model, batch.column("text"), label)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.int64()), batch.column("label")], ["best", "length", "label"])

    rows = sample.mapInArrow(evidence, "best double, length long, label int").toPandas()
    return model._replace(weights=logistic(np.column_stack([rows.best, np.log1p(rows.length)]), rows.label.to_numpy(float)))


def probability(model: ToxicityModel, found: list[tuple]) -> np.ndarray:
    """The probability that each scanned text is toxic."""
    best, length = (np.array([x[i] for x in found], float) for i in (0, 1))
    return sigmoid(best * model.weights[0] + np.log1p(length) * model.weights[1] + model.weights[2])


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """`docs` without the rows whose text has at least this probability of being toxic; all columns stay."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(probability(model, list(scan_texts(model, batch.column("text")))) < limit))

    return docs.mapInArrow(keep, docs.schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score, passages), one for each row of docs (doc_id, text, ...).

    score is the probability that the text is toxic; passages are its toxic spans as code-point
    offsets, end exclusive. Null and empty texts have no passages and the score of a text without
    evidence. Only doc_id and text are read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(scan_texts(model, batch.column("text")))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(model, found)), pa.array([x[2] for x in found], kind)], ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)
