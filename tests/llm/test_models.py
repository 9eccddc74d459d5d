"""Held-out accuracy of the trained models on small made-up tables, and the pipeline over a data folder."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from acctflow.llm.quality_model import fit_quality, machine, score_quality
from acctflow.llm.toxicity import GAP, drop_toxic, fit_toxicity, score_toxicity, segments
from tests.llm.rows import documents, empty, odd_texts, prose


def labels(spark, name, values, first=1):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values, first)] + [(None, 1), (1, None)], f"doc_id long, {name} int")


def toxic_text(rng, toxic):
    w = prose(rng, rng.randint(5, 80)).split()
    if toxic:  # "vilex..." stands for an insult with many endings; it is made up for the test
        w.insert(rng.randint(0, len(w)), "vilex" + prose(rng, 1))
    return " ".join(w)


def test_toxic_documents_and_passages(spark):
    rng = random.Random(2)
    truth = [i % 4 == 0 for i in range(400)]
    docs = documents(spark, [toxic_text(rng, t) for t in truth])
    model = fit_toxicity(docs.where("doc_id <= 300"), labels(spark, "toxic", map(int, truth)))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert np.mean([(got[i].score >= 0.3) == truth[i - 1] for i in range(301, 401)]) >= 0.95
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(any("vilex" in texts[i][p.start:p.end] for p in got[i].passages) for i in got if got[i].score >= 0.5)
    odd = documents(spark, odd_texts())
    assert drop_toxic(odd, model).count() == odd.count() and drop_toxic(odd, model).schema == odd.schema
    unlabelled = fit_toxicity(docs, labels(spark, "toxic", []).limit(0))
    assert score_toxicity(odd, unlabelled).select("score").distinct().count() == 1
    assert score_toxicity(empty(spark), model).count() == 0


def test_segments_hold_the_best_one():
    rng = random.Random(3)
    for _ in range(50):
        places = np.array(sorted(rng.sample(range(60), 12)))
        odds = np.array([rng.uniform(0.1, 3) for _ in places])
        gain = np.full(60, -GAP)
        gain[places] = odds
        best = max(gain[a:b].sum() for a in range(60) for b in range(a + 1, 61))
        found = segments(places, odds)
        assert np.isclose(max(s for *_, s in found), best)
        assert all(np.isclose(gain[a:b + 1].sum(), s) for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_quality_of_new_texts(spark):
    rng = random.Random(4)
    truth = [i % 3 > 0 for i in range(600)]
    texts = [prose(rng, 80) if good else rng.choice([prose(rng, 80).upper(), " ### ".join(prose(rng, 80).split()), prose(rng, 8) * 10]) for good in truth]
    docs = documents(spark, texts)
    model = fit_quality(docs.where("doc_id <= 450"), labels(spark, "quality", map(int, truth)))
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.7) == truth[i - 1] for i in range(451, 601)]) >= 0.93
    odd = [r.score for r in score_quality(documents(spark, odd_texts()), model).collect()]
    assert len(odd) == len(odd_texts()) and all(0 <= s <= 1 for s in odd)
    assert score_quality(empty(spark), fit_quality(empty(spark), labels(spark, "quality", []))).count() == 0


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(1)
    weights, vectors, values = rng.normal(size=9), rng.normal(size=(9, 4)), rng.random(5)
    features = np.array([0, 3, 4, 7, 8])
    pairs = sum(vectors[features[i]] @ vectors[features[j]] * values[i] * values[j] for i in range(5) for j in range(i))
    assert np.isclose(machine(weights, vectors, features, values, np.array([5]))[0][0], weights[features] @ values + pairs)


def test_pipeline_drops_near_copies_from_four_fifths(spark):
    original = prose(random.Random(5), 104).split()
    copy = original[:20] + ["changed"] + original[21:60] + ["changed"] + original[61:]  # 90 of 110 shingles in common
    left = corpus_pipeline.remove_near_duplicates(spark, documents(spark, [" ".join(original), " ".join(copy)]), "")
    assert [r.doc_id for r in left.collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pipeline_stages_filter_and_pack(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    seen = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, path).collect(), docs.schema)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= seen and len(left) > 0.5 * len(seen), name
        seen = left
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == seen
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
