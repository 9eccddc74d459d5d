"""Benchmark items, secrets, quality rules and packing against plain versions over odd texts."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from acctflow.llm.decontaminate import find_benchmark_items
from acctflow.llm.packing import first_fit_decreasing, pack_documents
from acctflow.llm.quality_rules import default_rules, first_failure, quality_verdicts
from acctflow.llm.secrets import BASE_RULES, find_secrets, spans_text, trigram_query
from tests.llm.rows import documents, empty, odd_texts, prose


def test_planted_items_are_found_and_others_are_not(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (8, 20, 45, 60)] + [None, "", "too short"]  # prose is made up for the test
    texts = [f"{prose(rng, rng.randint(0, 200))} {items[i].title() if i < 4 else ''}, {prose(rng, 90)}" for i in range(9)]
    texts += [" ".join(items[2].split()[:12]), *odd_texts()]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = find_benchmark_items(spark, documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i + 1, i) for i in range(4)}
    assert find_benchmark_items(spark, empty(spark), table).count() == 0
    assert find_benchmark_items(spark, documents(spark, texts), table.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # made-up questions
    items = ["Who wrote Ulysses?", "名前は何ですか", "水の沸点は百度である", "the"]
    texts = ["They asked: who WROTE ulysses; nobody knew.", "who wrote the Ulysses", "彼は「名前は何ですか」と聞いた。", "海で水の沸点は百度である、と習った", "水の色 the", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(spark, documents(spark, texts), table).collect()}
    assert got == {(1, 0), (3, 1), (4, 2)}


def test_secret_spans_match_a_plain_search(spark):
    # made-up credentials, none of them real
    texts = odd_texts() + ["é password = 'hunter2hunter2' x", "token=token: abcdefgh api_key:abc API-KEY=zzzzzzz apiKey : \"Q+/=9.-_\"", "AKIA" + "Z9" * 8 + " AKIASHORT",
                           "x" + "0a" * 12 + "g" + "f" * 23, "passwd:aaaaaa" * 3, "secret=" + "ab" * 30, "-----BEGIN RSA PRIVATE KEY-----"]
    got = {r.doc_id: r.spans for r in find_secrets(spark, documents(spark, texts), BASE_RULES).select("doc_id", spans_text(F.col("found")).alias("spans")).collect()}
    for i, text in enumerate(texts, 1):
        found = [(m.start(), place, m.end(), rule.kind) for place, rule in enumerate(BASE_RULES) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        assert got[i] == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))
    assert find_secrets(spark, empty(spark)).count() == 0


def test_trigram_queries():
    assert trigram_query("abcd") == {frozenset({"abc", "bcd"})}
    assert trigram_query("(?i:ABC|xyz)[0-9]+") == {frozenset({"abc"}), frozenset({"xyz"})}
    assert trigram_query("ab?c[de]fgh") == {frozenset({"fgh"})} | set()
    assert trigram_query("[a-f]{9}|abc") == {frozenset()}


def test_quality_counts_match_a_plain_count(spark):
    texts = odd_texts() + ["a b c a b c x y z", "a a a a", "#tag *** a|b\n#tag *** a|b\n \n ", "x\x0by\x0cz\x1c\xa0w"]
    got = {r.doc_id: r for r in quality_verdicts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(w, w[1:], w[2:]))
        often = Counter(windows)
        covered = {j + k for j, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    assert quality_verdicts(empty(spark)).count() == 0


def test_rule_order_does_not_change_the_verdict(spark):
    docs = documents(spark, odd_texts() + ["LOUD WORDS!!! " * 40, "$$$ ### " * 60, "12345 " * 80])
    rules = default_rules(F.col("text"))
    rejected = [[r[0] for r in docs.orderBy("doc_id").select(first_failure(order).isNotNull()).collect()] for order in (rules, rules[::-1])]
    assert rejected[0] == rejected[1] and any(rejected[0])


def test_first_fit_decreasing_matches_a_linear_search():
    lengths = np.array(random.Random(6).choices(range(1, 100), k=200))
    bins: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        room = next((b for b in bins if sum(lengths[b]) + lengths[item] <= 100), None)
        bins.append([item]) if room is None else room.append(item)
    assert first_fit_decreasing(lengths, 100) == bins


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + ["it's 'S don't!'s ''a's,b <|endoftext|> É—! é,! ×a a×! 12a3 \x1c a\x1cb ½² ﬁ 'RE", *[prose(random.Random(i), 700 + 40 * i) for i in range(30)]]
    rows = pack_documents(documents(spark, texts), path).withColumn("crc", F.crc32("ids")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.crc == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts, 1):
        ids = b"".join(r.ids for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))] and sum(r.length for r in own) <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)
    assert pack_documents(empty(spark), path).count() == 0
