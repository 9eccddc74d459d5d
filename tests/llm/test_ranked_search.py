"""Ranked search equals scoring every document against every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from acctflow.llm import ranked_search as S
from tests.llm.rows import documents, empty, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(texts: dict[int, str], items: dict[int, str], most: int):
    docs = {i: Counter(WORD.findall((t or "").translate(LOWER))) for i, t in texts.items()}
    docs = {i: c for i, c in docs.items() if c}
    total = sum(sum(c.values()) for c in docs.values())
    held = Counter(word for c in docs.values() for word in c)
    rows = set()
    for item, text in items.items():
        scores = []
        for i, c in docs.items():
            m = 10 + 90 * sum(c.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(WORD.findall((text or "").translate(LOWER))) if w in c)
            scores += [(-score, i)] * (score > 0)
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)}
    return rows


@pytest.mark.parametrize("partitions", [1, 40])
def test_equals_a_plain_search(spark, monkeypatch, partitions):
    monkeypatch.setattr(S, "FIRST_SPLITS", 2)
    rng = random.Random(5)
    common = prose(rng, 8)
    texts = odd_texts() + [prose(rng, rng.randint(1, 60)) for _ in range(150)] + [common] * 40 + [common + " " + prose(rng, 2) for _ in range(20)]
    items = {1: common, 2: prose(rng, 30), 3: "Word, word; é 12!", 4: "", 5: None, 6: "nowhereatall", 7: texts[0]}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = documents(spark, texts).repartition(partitions)
    got = {tuple(r) for r in S.rank_documents(spark, docs, table).collect()}
    assert got == plain_search(dict(enumerate(texts, 1)), items, 10)


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, "one two"), (1, "three"), (None, "one")], "item_id long, text string")
    assert S.rank_documents(spark, empty(spark), table).count() == 0
    assert S.rank_documents(spark, documents(spark, ["one"]), table.limit(0)).count() == 0
    rows = [(None, "one"), (5, "one"), (5, "one"), (6, "three four"), (7, None), (8, "x y z")]
    got = S.rank_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in got) == [(1, 1, 6), (1, 2, 5), (1, 3, 5)]


def test_stops_before_it_has_scored_all_documents():
    """A rare word found in three documents: only intervals with these can reach the top."""
    rng = np.random.default_rng(1)
    places = np.concatenate([np.arange(4000), [5, 700, 3000]])
    terms = np.repeat([0, 1], [4000, 3])
    impacts = np.concatenate([rng.integers(1, 50, 4000), [9000, 9000, 9100]])
    shard = S.Postings(np.arange(4000) * 10, terms, places, impacts, 2)
    scored = []

    class Counting(S.Best):
        def with_more(self, scores, ids, most):
            scored.append(len(ids))
            return Counting(*super().with_more(scores, ids, most))

    best = shard.search(np.array([0, 1]), Counting(*S.NOTHING), 3)
    assert set(best.ids.tolist()) == {50, 7000, 30000}
    assert sum(scored) < 100
