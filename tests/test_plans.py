"""Batch plans stay on the JVM, prune columns, push filters and never pair all rows."""

import pytest

from acctflow.plans import batch as B

QUERIES = [
    B.decode_transactions, B.validate_messages, B.upsert_customers, B.latest_transaction,
    B.account_history, B.keyed_stream, B.count_window_sum, B.enrich_transactions,
    B.three_way_join, B.customer_value_snapshot, B.customer_value_changes,
    B.value_on_transaction, B.visit_counting, B.aggregate_report, B.record_report,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_pairing_operators(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in text]


def test_decoding_reads_only_the_columns_it_needs(spark, sf0001):
    text = plan_text(B.decode_transactions(spark, sf0001))
    assert "topic_partition" not in text and "topic_offset" not in text


def test_point_in_time_snapshot_pushes_the_cutoff_into_the_scan(spark, sf0001):
    text = plan_text(B.customer_value_as_of(spark, sf0001))
    assert "PushedFilters: [IsNotNull(arrival_time), LessThan(arrival_time" in text


def test_current_tables_combine_map_side(spark, sf0001):
    text = plan_text(B.upsert_accounts(spark, sf0001))
    assert "partial_max" in text
