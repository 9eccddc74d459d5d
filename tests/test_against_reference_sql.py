"""Each batch query equals its DuckDB reference SQL on the sf0.01 feeds."""

import pytest

from acctflow.plans import batch as B
from acctflow.plans import reference_sql as R
from tests.oracle import assert_same

CASES = [
    (B.decode_customers, R.DECODE_CUSTOMERS_SQL),
    (B.decode_accounts, R.DECODE_ACCOUNTS_SQL),
    (B.decode_transactions, R.DECODE_TRANSACTIONS_SQL),
    (B.decode_visits, R.DECODE_VISITS_SQL),
    (B.validate_messages, R.REJECTED_MESSAGES_SQL),
    (B.upsert_customers, R.CURRENT_CUSTOMERS_SQL),
    (B.upsert_accounts, R.CURRENT_ACCOUNTS_SQL),
    (B.latest_transaction, R.LATEST_TRANSACTION_SQL),
    (B.account_history, R.ACCOUNT_HISTORY_SQL),
    (B.customer_accounts, R.CUSTOMER_ACCOUNTS_SQL),
    (B.lookup_customers, R.LOOKUP_CUSTOMERS_SQL),
    (B.lookup_accounts, R.LOOKUP_ACCOUNTS_SQL),
    (B.running_total, R.RUNNING_TOTAL_SQL),
    (B.moving_average, R.MOVING_AVERAGE_SQL),
    (B.keyed_sum, R.KEYED_SUM_SQL),
    (B.keyed_average, R.KEYED_AVERAGE_SQL),
    (B.global_sum, R.GLOBAL_SUM_SQL),
    (B.global_average, R.GLOBAL_AVERAGE_SQL),
    (B.count_window_sum, R.COUNT_WINDOW_SUM_SQL),
    (B.total_summing, R.TOTAL_SUMMING_SQL),
    (B.visit_counting, R.VISIT_WINDOWS_SQL),
    (B.visit_totals, R.VISIT_TOTALS_SQL),
    (B.visit_averages, R.VISIT_AVERAGES_SQL),
    (B.event_time_windows, R.EVENT_TIME_WINDOWS_SQL),
    (B.enrich_transactions, R.ENRICHED_TRANSACTIONS_SQL),
    (B.unresolved_transactions, R.UNRESOLVED_TRANSACTIONS_SQL),
    (B.value_rule, R.VALUE_RULE_SQL),
    (B.customer_value_snapshot, R.CUSTOMER_VALUE_SNAPSHOT_SQL),
    (B.update_provenance, R.UPDATE_PROVENANCE_SQL),
    (B.customer_value_aggregate, R.CUSTOMER_VALUE_AGGREGATE_SQL),
    (B.three_way_join, R.THREE_WAY_JOIN_SQL),
    (B.customer_value_changes, R.CUSTOMER_VALUE_CHANGES_SQL),
    (B.upsert_customer_value, R.STORED_CUSTOMER_VALUE_SQL),
    (B.owner_moves, R.OWNER_MOVES_SQL),
    (B.transaction_processing, R.TRANSACTION_PROCESSING_SQL),
    (B.split_fields, R.SPLIT_FIELDS_SQL),
    (B.parse_integers, R.PARSED_INTEGERS_SQL),
    (B.parse_local_times, R.PARSED_LOCAL_TIMES_SQL),
    (B.parse_flags, R.PARSED_FLAGS_SQL),
    (B.parse_instants, R.PARSED_INSTANTS_SQL),
    (B.epoch_times, R.EPOCH_TIMES_SQL),
    (B.project_fields, R.VISIT_COUNTS_SQL),
    (B.tag_trigger, R.TAGGED_EVENTS_SQL),
    (B.union_streams, R.MERGED_RAW_SQL),
    (B.append_transactions, R.TRANSACTION_HISTORY_SQL),
    (B.keyed_stream, R.KEYED_STREAM_SQL),
    (B.custom_measure, R.CUSTOM_MEASURE_SQL),
    (B.resolved_triggers, R.RESOLVED_TRIGGERS_SQL),
    (B.reject_counts, R.REJECT_COUNTS_SQL),
    (B.three_way_join_all_versions, R.ALL_VERSIONS_JOIN_SQL),
    (B.customer_value_drift, R.CUSTOMER_VALUE_DRIFT_SQL),
    (B.customer_value_as_of, R.CUSTOMER_VALUE_AS_OF_SQL),
    (B.late_transactions, R.LATE_TRANSACTIONS_SQL),
    (B.account_activity_summary, R.ACCOUNT_ACTIVITY_SQL),
    (B.account_daily_statements, R.DAILY_STATEMENTS_SQL),
    (B.customer_turnover, R.CUSTOMER_TURNOVER_SQL),
    (B.customer_value_history, R.CUSTOMER_VALUE_HISTORY_SQL),
    (B.resent_messages, R.RESENT_MESSAGES_SQL),
    (B.customer_versions, R.CUSTOMER_VERSIONS_SQL),
    (B.customer_groups, R.CUSTOMER_GROUPS_SQL),
    (B.unusual_transactions, R.UNUSUAL_TRANSACTIONS_SQL),
    (B.hourly_activity, R.HOURLY_ACTIVITY_SQL),
    (B.customers_by_state, R.CUSTOMERS_BY_STATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:9], ids=[q.__name__ for q, _ in CASES[:9]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    base = f"{data_root}/odd"
    assert_same(query(spark, base), base, sql)


SCANNED = [(q, s) for q, s in CASES if q.__name__ in {
    "account_history", "running_total", "moving_average", "count_window_sum", "total_summing",
    "enrich_transactions", "unresolved_transactions", "customer_value_changes",
    "upsert_customer_value", "owner_moves", "late_transactions", "transaction_processing",
    "customer_value_history", "account_activity_summary", "customer_versions", "unusual_transactions"}]


@pytest.mark.parametrize("query,sql", SCANNED, ids=[q.__name__ for q, _ in SCANNED])
def test_matches_reference_sql_with_many_buckets(spark, sf001, query, sql):
    """Tiny buckets split every busy key over many buckets, exercising the carry path."""
    spark.conf.set("acctflow.scan.rowsPerBucket", "37")
    try:
        assert_same(query(spark, sf001), sf001, sql)
    finally:
        spark.conf.unset("acctflow.scan.rowsPerBucket")


PROFILES = [(B.value_on_customer, R.VALUE_ON_CUSTOMER_SQL),
            (B.value_on_account, R.VALUE_ON_ACCOUNT_SQL),
            (B.value_on_transaction, R.VALUE_ON_TRANSACTION_SQL)]


@pytest.mark.parametrize("query,sql", PROFILES, ids=[q.__name__ for q, _ in PROFILES])
def test_profiles_match_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", PROFILES, ids=[q.__name__ for q, _ in PROFILES])
def test_profiles_match_reference_sql_with_many_buckets(spark, data_root, query, sql):
    base = f"{data_root}/odd"
    spark.conf.set("acctflow.scan.rowsPerBucket", "53")
    try:
        assert_same(query(spark, base), base, sql)
    finally:
        spark.conf.unset("acctflow.scan.rowsPerBucket")
