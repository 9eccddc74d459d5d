"""Every ready query returns one row per document, or per finding, of a whole data folder."""

import pytest

from acctflow.llm import queries as Q


@pytest.mark.parametrize("query, columns", [
    (Q.near_duplicate_groups, ["doc_id", "n_shingles", "component_id", "kept"]),
    (Q.rule_verdicts, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]),
    (Q.quality_scores, ["doc_id", "held_out", "score", "predicted"]),
    (Q.secret_spans, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    (Q.toxicity_scores, ["doc_id", "held_out", "score", "predicted"]),
    (Q.deduplicated_lines, ["doc_id", "text"]),
])
def test_one_row_per_document(spark, sf0001, query, columns):
    got = query(spark, sf0001)
    assert got.columns[:len(columns)] == columns
    ids = [r.doc_id for r in got.select("doc_id").collect()]
    assert sorted(ids) == [r.doc_id for r in Q.table(spark, sf0001, "documents").select("doc_id").orderBy("doc_id").collect()]


def test_findings(spark, sf0001):
    assert Q.packed_sequences(spark, sf0001).columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert Q.leaked_benchmark_items(spark, sf0001).columns[:2] == ["doc_id", "item_id"]
    assert Q.shared_passages(spark, sf0001).columns == ["doc_id", "repeated_words", "passages"]
