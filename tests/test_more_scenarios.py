"""Hand-derived results for feed quality, repeats, statements, groups of ten and amount lists.

All messages are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctflow.operators import windows as W
from acctflow.plans import batch as B
from acctflow.plans import store
from acctflow.plans import streams as ST
from tests.feedrows import EPOCH, at, write_feeds
from tests.streamcheck import assert_same_rows
from tests.test_scenarios import collect, t

DAY = 86_400


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Two days of three accounts; account 412 is never opened, 402 only after its first transaction."""
    cust = [(1, f"10,a@example.com,True,NY,{at(1)}"), (2, f"11,b@example.com,True,CA,{at(2)}"), (20, None), (21, f"x,b,True,CA,{at(2)}")]
    acct = [(3, f"400,10,opened,{at(3)}"), (4, f"401,10,opened,{at(4)}"), (9, f"402,11,opened,{at(9)}"), (10, f"401,11,moved,{at(10)}"),
            (11, f"401,11,moved,{at(10)}")]
    txn = [(5, f"400,60,{at(5)}"), (6, f"402,7,{at(6)}"), (7, f"401,80,{at(7)}"), (8, f"400,-10,{at(5.5)}"), (12, f"400,20,{at(DAY + 1)}"),
           (13, f"400,1,{at(4)}"), (14, f"412,7,{at(14)}"), (15, "400,1"), (16, "400,1,noon")]
    return write_feeds(spark, str(tmp_path_factory.mktemp("more")), {"cust_feed": cust, "acct_feed": acct, "txn_feed": txn, "visit_feed": []})


def test_rejects(spark, base, tmp_path):
    want = [("cust_feed", 20, "null"), ("cust_feed", 21, "integer"), ("txn_feed", 15, "field_count"), ("txn_feed", 16, "time")]
    assert collect(B.validate_messages(spark, base, rejects_path=f"{tmp_path}/rejects"), "topic", "seq", "reason") == want
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 4
    with pytest.raises(Exception, match="rejected message"):
        B.validate_messages(spark, base, mode="strict").collect()
    shares = {(r.topic, r.reason): (r.rejected_rows, r.rejected_share) for r in B.reject_counts(spark, base).collect()}
    assert shares == {("cust_feed", "null"): (1, 0.25), ("cust_feed", "integer"): (1, 0.25),
                      ("txn_feed", "field_count"): (1, 1 / 9), ("txn_feed", "time"): (1, 1 / 9)}


def test_unknown_accounts_moves_and_repeats(spark, base):
    assert [tuple(r)[0] for r in sorted(B.unresolved_transactions(spark, base).collect())] == [6, 14]
    assert collect(B.owner_moves(spark, base), "seq", "account_id", "previous_customer_id", "customer_id") == [(10, 401, 10, 11)]
    late = {r.seq: (r.latest_event_time, r.lag_seconds) for r in B.late_transactions(spark, base).collect()}
    assert late == {13: (t(DAY + 1), DAY - 3)}
    assert B.resent_messages(spark, base).count() == 1


def test_daily_statements_book_late_rows_on_their_own_day(spark, base):
    rows = B.account_daily_statements(spark, base).where("account_id = 400")
    assert collect(rows, "opening_total", "transaction_count", "day_total", "closing_total") == [(0, 3, 51, 51), (51, 1, 20, 71)]


def test_value_as_of_a_moment(spark, base):
    when = lambda seq: EPOCH + dt.timedelta(seconds=seq + 0.5)
    assert collect(B.customer_value_as_of(spark, base, when(7)), "customer_id", "value") == [(10, "HIGH"), (11, "LOW")]
    assert collect(B.customer_value_as_of(spark, base, when(10)), "customer_id", "value") == [(10, "LOW"), (11, "HIGH")]


def test_sum_of_ten_records(spark, base):
    """Records by arrival: accounts 3, 4; transactions 5 to 8; accounts 9 to 11; transaction 12. Four more are too few."""
    (row,) = B.total_summing(spark, base).collect()
    total = 400 + 401 + 400 + 402 + 401 + 400 + 402 + 401 + 401 + 400
    assert (row.group_index, row.group_sum, row.first_seq, row.last_seq, row.line) == (0, total, 3, 12, f"Total Sum: {total}")


def test_live_clock_windows_hold_all_visits(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"visit_feed": [(i, f"{i},{at(i)}") for i in range(1, 6)]})
    started = dt.datetime.now(dt.timezone.utc)
    rows = ST.visit_totals_live_clock(spark, base).collect()
    assert sum(r.visit_total for r in rows) == 15 and sum(r.message_count for r in rows) == 5
    assert all(r.window_end.timestamp() > started.timestamp() for r in rows)


def test_amounts_behind_an_aggregate(spark, base):
    amounts = {400: [60, -10, 20, 1], 401: [80], 402: [7], 412: [7]}
    assert {r.account_id: (r.total, r.inputs) for r in B.keyed_sum(spark, base, inputs=True).collect()} == {k: (sum(v), v) for k, v in amounts.items()}
    assert {r.account_id: (r.average, r.inputs) for r in B.keyed_average(spark, base, inputs=True).collect()} == {k: (sum(v) / len(v), v) for k, v in amounts.items()}
    for query, value in ((B.global_sum, 165), (B.global_average, 165 / 7)):
        (row,) = query(spark, base, inputs=True).collect()
        assert (row[0], row.message_count, row.chunk, row.inputs) == (value, 7, 0, [60, 7, 80, -10, 20, 1, 7])


def test_long_amount_lists_come_in_chunks(spark):
    """One account has all rows but one."""
    rows = spark.range(1000).selectExpr("id * 3 as seq", "if(id = 500, 2, 1) as account_id", "cast(id as int) as amount")
    listed = W.with_inputs(W.keyed_totals(rows, "account_id", F.col("amount")), rows, ["account_id"], F.col("amount"), chunk_rows=64, bucketing=(0, 200))
    chunks = {r.chunk: r.inputs for r in listed.where("account_id = 1").collect()}
    assert [x for c in sorted(chunks) for x in chunks[c]] == [i for i in range(1000) if i != 500]
    assert {len(v) for c, v in chunks.items() if c < max(chunks)} == {64}


def test_recovered_messages_can_be_stored(spark, tmp_path):
    lines = {
        "cust_feed": [f" 5.0 ,a@x,True,NY,{at(1)}", f"99999999999,a@x,True,NY,{at(1)}", None],
        "acct_feed": [f'7,5,"moved, at last, to",{at(1)}', "7,5"],
        "txn_feed": ["7,30,2024-01-01 10:00:00.5", f"7,30.5,{at(1)}", "7,+30,2024-02-30T10:00Z"],
        "visit_feed": ["4.00,2024-01-01 10:00:00Z", "4,2024-01-01T10:00:00"],
    }
    events = {topic: [(10 * n + i, line) for i, line in enumerate(rows)] for n, (topic, rows) in enumerate(lines.items())}
    base = write_feeds(spark, f"{tmp_path}/base", events)
    got = {r.seq: r.recovered_value for r in store.reject_recovery(spark, base, f"{tmp_path}/again").collect()}
    assert got == {0: f"5,a@x,True,NY,{at(1)}", 1: None, 2: None, 10: f'7,5,"moved; at last; to",{at(1)}', 11: None,
                   20: "7,30,2024-01-01T10:00:00.5Z", 21: None, 22: None, 30: "4,2024-01-01T10:00:00Z", 31: None}
    assert collect(spark.read.parquet(f"{tmp_path}/again/rejects"), "seq", "reason") == [
        (1, "integer"), (2, "null"), (11, "field_count"), (21, "integer"), (22, "time"), (31, "time")]
    table = f"{tmp_path}/accounts"
    assert store.upsert_accounts(spark, base, table).count() == 0
    assert collect(store.upsert_accounts(spark, f"{tmp_path}/again", table), "account_id", "message") == [(7, '"moved; at last; to"')]


def test_stored_tables_take_the_same_messages_twice(spark, base, tmp_path):
    for name, key in (("upsert_customers", "customer_id"), ("upsert_accounts", "account_id"), ("upsert_customer_value", "customer_id"), ("append_transactions", "seq")):
        wanted = getattr(B, name)(spark, base)
        for _ in range(2):
            assert_same_rows(getattr(store, name)(spark, base, f"{tmp_path}/{name}"), wanted)


def test_long_chains_of_customers_are_one_group(spark, tmp_path):
    """Account i passes from one customer to the next; the ids jump up and down along the chain."""
    ids = [(i * 37) % 101 + 1 for i in range(101)]
    lines = [f"{i},{c},x,{at(i)}" for i, pair in enumerate(zip(ids, ids[1:])) for c in pair] + [f"900,500,x,{at(1)}"]
    base = write_feeds(spark, str(tmp_path), {"acct_feed": list(enumerate(lines))})
    assert {tuple(r) for r in B.customer_groups(spark, base).collect()} == {(c, 1, 101) for c in ids} | {(500, 500, 1)}


def test_amounts_at_exactly_three_deviations_are_usual(spark, tmp_path):
    """Fifty amounts with mean 0 and deviation 10, then 30 and 31; and fifty equal ones at the edge of 32 bits."""
    most = 2 ** 31 - 1
    usual = [10, -10] * 25
    lines = [f"1,{v},{at(i)}" for i, v in enumerate([*usual, 30])] + [f"2,{v},{at(i)}" for i, v in enumerate([*usual, 31])]
    lines += [f"3,{v},{at(i)}" for i, v in enumerate([most] * 50 + [most - 1, -most])] + [f"4,{v},{at(i)}" for i, v in enumerate([7] * 49 + [99])]
    base = write_feeds(spark, str(tmp_path), {"txn_feed": list(enumerate(lines))})
    want = [(2, 31), (3, -most), (3, most - 1)]
    assert collect(B.unusual_transactions(spark, base), "account_id", "amount") == want
    assert collect(ST.unusual_transactions(spark, base), "account_id", "amount") == want
