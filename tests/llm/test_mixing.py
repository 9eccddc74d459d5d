"""A mix meets its sources' targets, takes no word too often, and holds the documents' own words."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from acctflow.llm import mixing as M
from tests.llm.rows import SCHEMA, empty, odd_texts, prose


def plain_targets(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """Hand out the total by weight, fix those above their limit at it, and repeat with the rest."""
    full: set[int] = set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        share = {i: rest * weights[i] / sum(weights[j] for j in open_) for i in open_}
        above = {i for i in open_ if share[i] > most * sizes[i]}
        if not above:
            return [share.get(i, most * sizes[i]) for i in range(len(sizes))]
        full |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 1000, 20, 0, 500], [1, 1, 1_000_000], [7], [300, 5, 5, 5, 5, 5, 900]])
def test_targets(spark, sizes):
    names = [*"ABCDEFG"[: len(sizes) - 1], None]
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r for r in M.target_words(table, (5, 2, 1), 1.5, 2).collect()}
    want = plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes), 2)
    assert [got[n].source_no for n in names] == list(range(len(names)))
    assert [got[n].target for n in names] == pytest.approx(want)


def test_permutation(spark):
    rows = spark.range(1000).select(M.permuted(F.col("id"), F.lit(1000), F.lit(7)).alias("a"), M.permuted(F.col("id"), F.lit(1000), F.lit(8)).alias("b")).collect()
    for column in zip(*rows):
        assert sorted(column) == list(range(1000))
        assert sum(abs(x - y) == 1 for x, y in zip(column, column[1:])) < 20
    assert sum(r.a == r.b for r in rows) < 20


def test_mix(spark):
    rng = random.Random(6)
    sources = ["a", "b", None, "é", "a", "a"]
    texts = odd_texts() + [prose(rng, rng.randint(0, 400)) for _ in range(300)]
    rows = [(i, t, "xx", sources[i % 6], len(t or ""), "k", 1, 2, 3) for i, t in enumerate(texts, 1)]
    rows += rows[20:22] + [(None, "no id here", "xx", "b", 0, "k", 1, 2, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = M.mix_sources(spark, docs, block_words=16, shard_blocks=500)
    documents, pieces = mix.documents.collect(), mix.pieces.collect()
    words = lambda t: re.findall(M.WORD, t or "")
    assert Counter((d.doc_id, d.size) for d in documents) == Counter((r[0], len(words(r[1]))) for r in rows)
    taken = Counter()
    for p in pieces:
        taken[p.source_no, p.first_word] += p.length
    by_source = defaultdict(int)
    for d in documents:
        if d.size:
            assert taken[d.source_no, d.first_word] <= 2 * d.size
            by_source[d.source_no, d.target] += taken[d.source_no, d.first_word]
    assert len(by_source) == 4
    for (_, target), words_taken in by_source.items():
        assert abs(words_taken - target) <= 32
    shards = Counter((p.shard, p.slot) for p in pieces)
    per_shard = Counter(shard for shard, _ in shards)
    assert len(per_shard) > 3 and max(per_shard.values()) < 1.3 * min(per_shard.values())

    written = {(r[0], n): words(r[1]) for n, r in enumerate(rows)}
    texts_of = defaultdict(list)
    for (doc_id, _), w in written.items():
        texts_of[doc_id].append(w)
    got = M.piece_texts(mix, docs).collect()
    assert Counter((p.shard, p.slot, p.doc_id, p.start) for p in got) == Counter((p.shard, p.slot, p.doc_id, p.start) for p in pieces)
    for p in got:
        part = p.text.split(" ")
        assert any(w[p.start : p.start + len(part)] == part for w in texts_of[p.doc_id])
    again = M.mix_sources(spark, docs.repartition(7), block_words=16, shard_blocks=500)
    assert Counter(again.pieces.collect()) == Counter(pieces)


def test_no_words(spark):
    assert M.mix_sources(spark, empty(spark)).pieces.count() == 0
    blank = spark.createDataFrame([(1, " ", None), (2, None, "a")], "doc_id long, text string, source string")
    mix = M.mix_sources(spark, blank)
    assert mix.pieces.count() == 0 and sorted(r.target for r in mix.documents.collect()) == [0, 0]
