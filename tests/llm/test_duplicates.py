"""Near duplicates, repeated lines and shared passages against plain sequential versions."""

import random
import time
import re
from itertools import combinations

import pyarrow as pa

from acctflow.llm import words as W
from acctflow.llm.components import connected_components
from acctflow.llm.line_dedup import dedup_lines
from acctflow.llm.near_dedup import near_duplicates
from acctflow.llm.passages import PARAGRAPH, paragraphs, repeated_passages
from acctflow.llm.scratch import Scratch
from tests.llm.rows import documents, empty, odd_texts, prose


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def least_reachable(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def copies_with_edits(rng, count):
    """Copies of one text, each with up to four words changed."""
    original = words(prose(rng, 150))
    for _ in range(count):
        copy = list(original)
        for place in rng.sample(range(len(copy)), rng.randint(0, 4)):
            copy[place] = prose(rng, 1) + "x"
        yield " ".join(copy)


def test_components_are_least_reachable_nodes(spark):
    rng = random.Random(3)
    links = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == least_reachable(linked, links)


def groups_by_all_pairs(texts, threshold=85):
    sets = {i: shingle_set(t) for i, t in enumerate(texts, 1)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    return sets, least_reachable(sets, links)


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts() + list(copies_with_edits(random.Random(5), 40))
    sets, want = groups_by_all_pairs(texts)
    got = {r.doc_id: r for r in near_duplicates(spark, documents(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_near_duplicates_of_a_family_without_its_original(spark):
    """Most pairs are just below the threshold, so few members are linked with any hub."""
    rng = random.Random(6)
    original, texts = prose(rng, 300).split(), []
    for i in range(600):
        copy = list(original)
        for place in rng.sample(range(len(copy)), rng.randint(3, 6)):
            copy[place] = f"changed{i}x{place}"
        texts.append(" ".join(copy))
    _, want = groups_by_all_pairs(texts)
    assert {r.doc_id: r.component_id for r in near_duplicates(spark, documents(spark, texts)).collect()} == want


def test_near_duplicates_keep_rows_without_id_and_repeated_rows(spark):
    docs = documents(spark, ["a b c d e f"] * 2)
    got = near_duplicates(spark, docs.union(docs).union(docs.selectExpr("cast(null as long)", *docs.columns[1:]))).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 2 + [(1, 1, True)] * 2 + [(2, 1, False)] * 2


def one_word_apart(a, b):
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[p + (len(a) == len(b)):] == b[p + 1:]


def lines_in_order(texts):
    """Take all lines in order and keep those that no kept line equals or, from eight words, nearly equals."""
    seen, stayed, want = set(), [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip(" "):
                kept.append(line)
            elif line not in seen:
                seen.add(line)
                if len(line.split(" ")) < 8 or not any(len(x.split(" ")) >= 8 and one_word_apart(x, line) for x in stayed):
                    stayed.append(line)
                    kept.append(line)
        want.append(None if text is None else "\n".join(kept))
    return want


def test_a_chain_of_near_lines_loses_only_copies_of_lines_that_stay(spark):
    words = prose(random.Random(3), 9).split()
    chain = [" ".join([f"new{j}" for j in range(i)] + words[i:]) for i in range(10)]
    for texts in ([chain[i] for i in range(10)], ["\n".join(chain)], [chain[i] for i in (4, 5, 3, 0, 9, 8, 1, 2, 7, 6)]):
        got = dedup_lines(spark, documents(spark, texts)).orderBy("doc_id").collect()
        assert [r.text for r in got] == lines_in_order(texts)


def test_rows_with_one_id_lose_no_line_of_their_own(spark):
    line = prose(random.Random(3), 12)
    rows = [(1, line), (2, "only here in the first of two rows with one id"), (2, line + " more")]
    got = dedup_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.text for r in got.collect()} >= {line, rows[1][1]}


def test_many_lines_in_one_text_take_no_longer_than_in_many(spark):
    rng = random.Random(5)
    lines = [prose(rng, 9) for _ in range(8000)]
    lines += [f"{line} more" for line in lines[:4000]]
    seconds = []
    for texts in (["\n".join(lines[i : i + 30]) for i in range(0, len(lines), 30)], ["\n".join(lines)]):
        began = time.perf_counter()
        assert dedup_lines(spark, documents(spark, texts)).agg({"near_copies": "sum"}).first()[0] == 4000
        seconds.append(time.perf_counter() - began)
    assert seconds[1] < 3 * seconds[0]


def test_line_dedup_matches_a_sequential_pass(spark):
    rng = random.Random(8)
    base = [prose(rng, n) for n in (3, 7, 8, 9, 15, 16, 17, 40)]
    texts = odd_texts()
    for _ in range(12):
        lines = []
        for line in rng.sample(base, 4):
            w = line.split()
            place = rng.randrange(len(w))
            lines.append(" ".join(rng.choice([w, w[:place] + w[place + 1:], w[:place] + ["new"] + w[place:], w[:place] + ["other"] + w[place + 1:]])))
        texts.append("\n".join([*lines, "", rng.choice(base)]))
    docs = documents(spark, texts)
    got = dedup_lines(spark, docs)
    assert [r.text for r in got.orderBy("doc_id").collect()] == lines_in_order(texts)
    assert set(docs.columns) <= set(got.columns)


def test_passages_of_fifty_words_are_found(spark):
    rng = random.Random(2)
    shared = [prose(rng, 50), prose(rng, 90)]
    texts = [f"{prose(rng, rng.randint(0, 80))} {shared[i % 2] if i < 8 else ''} {prose(rng, 40)}" for i in range(16)]
    texts += [None, "", "again " * 400, prose(rng, 2000)]
    got = {r.doc_id: r for r in repeated_passages(spark, documents(spark, texts)).collect()}
    assert set(got) == set(range(1, 9))
    assert all(any(p.remove for p in got[i].passages) == (i > 2) for i in got)


def test_short_texts_are_compared_as_a_whole(spark):
    rng = random.Random(12)
    long = prose(rng, 45).split()
    texts = ["one two three", "One TWO three", "one two four", prose(rng, 30), " ".join(long), " ".join([*long[:-1], "changed"]), "word", None, " "]
    texts += [texts[3] + " " + prose(rng, 60)]
    got = {r.doc_id: r for r in repeated_passages(spark, documents(spark, texts)).collect()}
    assert {1, 2, 5, 6} <= set(got) <= {1, 2, 4, 5, 6, 10}
    assert [(p.start, p.words, p.remove) for p in got[2].passages] == [(0, 3, True)] and got[2].repeated_words == 3 and got[1].repeated_words == 0


def test_passages_with_a_changed_word_are_found(spark):
    """Every two texts are copies but for one word; found are those with a pair of similar paragraphs."""
    rng, phrase, texts = random.Random(4), prose(random.Random(9), 8), []
    for i in range(500):
        text = f"{prose(rng, 26)} {phrase} {prose(rng, 26)}".split()
        place = rng.randrange(len(text))
        texts += [" ".join(text), " ".join(text[:place] + ["changed"] + text[place + 1:])]
    cut = [set() for _ in texts]
    for first, _, data, offsets in W.text_chunks(pa.array(texts)):
        text, start, *_ = paragraphs(W.words_of(data, offsets))
        for i, begin in zip((first + text).tolist(), start.tolist()):
            cut[i].add(frozenset(shingle_set(" ".join(texts[i].split()[begin:begin + PARAGRAPH]))))
    want = {i + j for i in range(0, len(texts), 2) for j in (1, 2) if any(len(a & b) >= 0.8 * len(a | b) for a in cut[i] for b in cut[i + 1])}
    assert {r.doc_id for r in repeated_passages(spark, documents(spark, texts)).collect()} == want


def test_empty_tables(spark):
    assert near_duplicates(spark, empty(spark)).count() == 0
    assert dedup_lines(spark, empty(spark)).count() == 0
    assert repeated_passages(spark, empty(spark)).count() == 0
