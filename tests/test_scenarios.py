"""Hand-derived results for the value rule, late data, moves, orphans and ties."""

import datetime as dt

import pytest

from acctflow.plans import batch as B
from tests.feedrows import at, write_feeds

T0 = dt.datetime(2024, 1, 1)


def t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    """Sixteen events over three topics; the ids and amounts are made up for the test."""
    cust = [(3, f"10,a@example.com,True,NY,{at(3)}"), (8, f"10,a@example.com,True,NY,{at(8)}"),
            (9, f"11,b@example.com,True,CA,{at(9)}"), (11, f"12,c@example.com,False,TX,{at(11)}"),
            (15, f"13,d@example.com,True,WA,{at(15)}"), (16, f"13,d@example.com,False,WA,{at(13)}")]
    acct = [(2, f"400,10,opened online,{at(2)}"), (5, f"401,10,opened online,{at(5)}"),
            (10, f"401,11,moved,{at(10)}"), (12, f"402,12,opened,{at(12)}")]
    txn = [(1, f"400,60,{at(1)}"), (4, f"400,50,{at(4)}"), (6, f"401,51,{at(6)}"),
           (7, f"401,5,{at(0.5)}"), (13, f"402,125,{at(12)}"), (14, f"412,7,{at(14)}")]
    folder = str(tmp_path_factory.mktemp("scenario"))
    return write_feeds(spark, folder, {"cust_feed": cust, "acct_feed": acct, "txn_feed": txn,
                                       "visit_feed": []})


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_per_event_scores(spark, scenario):
    got = collect(B.customer_value_changes(spark, scenario), "seq", "customer_id", "value")
    assert got == [(3, 10, "HIGH"), (4, 10, "LOW"), (5, 10, "LOW"), (6, 10, "HIGH"),
                   (7, 10, "LOW"), (8, 10, "HIGH"), (9, 11, "LOW"), (10, 11, "HIGH"),
                   (11, 12, "LOW"), (12, 12, "LOW"), (13, 12, "LOW"), (15, 13, "LOW"),
                   (16, 13, "LOW")]


def test_stored_value_and_snapshot_differ_by_design(spark, scenario):
    stored = collect(B.upsert_customer_value(spark, scenario),
                     "customer_id", "value", "update_source", "last_updated")
    assert stored == [(10, "HIGH", "CUST", t(8)), (11, "HIGH", "ACCT", t(10)),
                      (12, "LOW", "TRAN", t(12)), (13, "LOW", "CUST", t(13))]
    snapshot = collect(B.customer_value_snapshot(spark, scenario), "customer_id", "value")
    assert snapshot == [(10, "LOW"), (11, "HIGH"), (12, "LOW"), (13, "LOW")]
    drift = collect(B.customer_value_drift(spark, scenario), "customer_id", "stored_value")
    assert drift == [(10, "HIGH")]


def test_current_tables(spark, scenario):
    assert collect(B.upsert_customers(spark, scenario), "customer_id", "notify_preference",
                   "last_updated") == [(10, True, t(8)), (11, True, t(9)), (12, False, t(11)),
                                       (13, False, t(13))]
    assert collect(B.upsert_accounts(spark, scenario), "account_id", "customer_id") == [
        (400, 10), (401, 11), (402, 12)]
    assert collect(B.latest_transaction(spark, scenario), "account_id", "amount") == [
        (400, 50), (401, 51), (402, 125), (412, 7)]


def test_running_totals_and_as_of_owners(spark, scenario):
    assert collect(B.running_total(spark, scenario), "seq", "running_total") == [
        (1, 60), (4, 110), (6, 51), (7, 56), (13, 125), (14, 7)]
    assert collect(B.enrich_transactions(spark, scenario), "seq", "owner_customer_id") == [
        (1, None), (4, 10), (6, 10), (7, 10), (13, 12), (14, None)]


def test_sql_fold_and_joins(spark, scenario):
    assert collect(B.customer_value_aggregate(spark, scenario), "customer_id", "value",
                   "update_source", "last_updated") == [
        (10, "LOW", "CUST", t(8)), (11, "HIGH", "ACCT", t(10)), (12, "LOW", "CUST", t(11))]
    assert B.three_way_join_all_versions(spark, scenario).count() == 11
    assert B.three_way_join(spark, scenario).count() == 5


def test_profiles_of_events(spark, scenario):
    got = collect(B.value_on_transaction(spark, scenario), "seq", "account_id", "latest_amount")
    assert (7, 401, 5) in got and (7, 400, 50) in got
    assert collect(B.value_on_customer(spark, scenario), "seq", "account_id") == [
        (3, 400), (8, 400), (8, 401), (9, None), (11, None), (15, None), (16, None)]
    assert collect(B.value_on_account(spark, scenario), "seq", "account_id") == [
        (5, 400), (5, 401), (10, 401), (12, 402)]


@pytest.fixture(scope="module")
def windows(spark, tmp_path_factory):
    """Amounts 1 to 52 on one account, then two maximal amounts on another; made up."""
    txn = [(i, f"400,{i},{at(i)}") for i in range(1, 53)]
    txn += [(100, f"401,2147483647,{at(100)}"), (101, f"401,2147483647,{at(101)}")]
    visits = [(200, f"10,{at(0)}"), (201, f"20,{at(29.999)}"), (202, f"5,{at(30)}"),
              (203, f"7,{at(95)}")]
    arrivals = {200: 0, 201: 29.999, 202: 30, 203: 95}
    folder = str(tmp_path_factory.mktemp("windows"))
    return write_feeds(spark, folder, {"txn_feed": txn, "visit_feed": visits}, arrivals)


def test_count_windows(spark, windows):
    rows = {r["seq"]: r for r in B.keyed_stream(spark, windows).collect()}
    assert rows[3]["running_total"] == 6 and rows[52]["running_total"] == 1378
    assert [rows[i]["average_last_50"] for i in (1, 50, 51, 52)] == [1.0, 25.5, 26.5, 27.5]
    assert rows[101]["running_total"] == 4294967294


def test_count_window_sum_drops_short_last_group(spark, tmp_path):
    txn = [(i, f"400,{i},{at(i)}") for i in range(1, 26)]
    base = write_feeds(spark, str(tmp_path), {"txn_feed": txn})
    assert collect(B.count_window_sum(spark, base), "group_index", "group_sum") == [
        (0, 55), (1, 155)]


def test_visit_windows_and_report_lines(spark, windows):
    e = dt.datetime(2024, 1, 1)
    got = collect(B.visit_counting(spark, windows), "window_start", "visit_total", "visit_average")
    assert got == [(e, 30, 15.0), (e + dt.timedelta(seconds=30), 5, 5.0),
                   (e + dt.timedelta(seconds=90), 7, 7.0)]
    lines = collect(B.aggregate_report(spark, windows), "line")
    assert ("Visits Total (30secs): Total: 30 [10, 20]",) in lines
    assert ("Visits Average (30secs): Average: 15.000 [10, 20]",) in lines


def test_record_report_lines(spark, scenario):
    lines = dict(collect(B.record_report(spark, scenario), "seq", "line"))
    assert lines[1] == ("TransactionJAccount{tm=TransactionMessage{accountId=400, amount=60, "
                        "eventTime=2024-01-01T00:00:01, eventTimeMillis=1704067201000}, "
                        "am=Optional.empty}")
    assert lines[4].endswith("am=Optional[AccountMessage{accountId=400, customerId='10', "
                             "message='opened online', eventTime=2024-01-01T00:00:02}]}")


def test_export_encoding_round_trips(spark, sf001):
    from acctflow.operators import reports as R
    current = B.upsert_customers(spark, sf001)
    exported = B.export_encoding(spark, sf001)
    texts = [r.last_updated_text for r in exported.limit(200).collect()]
    assert all(t.endswith("Z") and "T" in t for t in texts)
    back = R.import_customers(exported)
    assert back.exceptAll(current).count() == 0 and current.exceptAll(back).count() == 0


def test_customer_profiles(spark, scenario):
    rows = {r.customer_id: r for r in B.customer_profiles(spark, scenario).collect()}
    assert {c: (r.value, [(a.account_id, a.latest_amount) for a in r.accounts]) for c, r in rows.items()} == {
        10: ("LOW", [(400, 50)]), 11: ("HIGH", [(401, 51)]), 12: ("LOW", [(402, 125)]), 13: ("LOW", [])}
    assert rows[10].email == "a@example.com" and rows[10].accounts[0].latest_event_time == t(4)


def test_high_value_intervals(spark, scenario):
    assert collect(B.customer_value_history(spark, scenario), "customer_id", "from_seq") == [
        (10, 3), (10, 6), (10, 8), (11, 10)]
    ends = {r.from_seq: r.to_seq for r in B.customer_value_history(spark, scenario).collect()}
    assert ends == {3: 4, 6: 7, 8: None, 10: None}


def test_turnover_goes_to_the_owner_on_arrival(spark, scenario):
    assert collect(B.customer_turnover(spark, scenario), "customer_id", "transaction_count", "transaction_total",
                   "account_count") == [(10, 3, 106, 2), (12, 1, 125, 1)]
    summary = collect(B.account_activity_summary(spark, scenario), "account_id", "transaction_count", "owner_changes")
    assert summary == [(400, 2, 0), (401, 2, 1), (402, 1, 0), (412, 1, 0)]
