"""Jobs over rows of which one key holds most: spread over many tasks, and no more shuffled for it than once."""

import contextlib
import io

from pyspark.sql import functions as F

from acctflow.operators.scan import ROWS_PER_TASK, Buckets, Scan, keyed_scan
from acctflow.operators.scoring import latest_as_of
from acctflow.operators.windows import running_metrics
from acctflow.plans import batch
from tests.feedrows import at, write_feeds


def _transactions(spark, busy=200, others=40):
    """Account 1 has ``busy`` transactions, each other account one."""
    rows = spark.range(busy + others).withColumnRenamed("id", "seq")
    return rows.select("seq", F.when(F.col("seq") < busy, 1).otherwise(F.col("seq")).cast("int").alias("account_id"),
                       (F.col("seq") % 7).cast("int").alias("amount"), F.lit("2026-03-02 00:00:00").cast("timestamp_ntz").alias("event_time"))


def _plan(df, mode="simple"):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode=mode)
    return text.getvalue()


def _shuffles(df):
    return _plan(df).count("Exchange hashpartitioning")


def test_rows_are_shuffled_once_if_no_key_is_busy(spark):
    rows = _transactions(spark)
    scans = [Scan("total", "sum", F.col("amount"))]
    assert _shuffles(keyed_scan(rows, ["account_id"], "seq", scans, bucketing=Buckets(0, 20, {}))) == 1
    assert _shuffles(running_metrics(rows, bucketing=Buckets(0, 20, {}))) == 1


def test_busy_keys_are_split_and_others_stay_whole(spark):
    rows = _transactions(spark)
    split, whole = Buckets(0, 20, {"account_id": [1]}), Buckets(0, 1000, {})
    scans = [Scan("total", "sum", F.col("amount")), Scan("before", "last", F.col("amount"), inclusive=False),
             Scan("most", "max", F.col("amount"))]
    for run in (lambda b: keyed_scan(rows, ["account_id"], "seq", scans, bucketing=b),
                lambda b: running_metrics(rows, bucketing=b, inputs=True)):
        assert sorted(run(split).collect(), key=lambda r: r.seq) == sorted(run(whole).collect(), key=lambda r: r.seq)


def test_partitions_of_running_metrics_follow_the_rows(spark):
    bounds = Buckets(0, 1000, {}, rows=30 * ROWS_PER_TASK)
    assert ", 30), REPARTITION_BY_NUM" in _plan(running_metrics(_transactions(spark), bucketing=bounds, inputs=True))


def test_partitions_of_a_scan_follow_the_rows(spark):
    scans = [Scan("total", "sum", F.col("amount"))]
    for busy in ([], [1]):
        bounds = Buckets(0, 20, {"account_id": busy}, rows=30 * ROWS_PER_TASK)
        assert ", 30), REPARTITION_BY_NUM" in _plan(keyed_scan(_transactions(spark), ["account_id"], "seq", scans, bucketing=bounds))


def test_latest_transactions_are_looked_up_without_shuffling_structs(spark):
    rows = _transactions(spark)
    probes = rows.select((F.col("seq") + 1).alias("seq"), "account_id", F.lit(5).alias("customer_id"))
    found = latest_as_of(probes, rows, Buckets(0, 1000, {}))
    assert "struct" not in _plan(found).split("Exchange hashpartitioning")[1]
    # A transaction at the probe's own seq counts.
    assert {(r.seq, r.latest_amount) for r in found.where("account_id = 1").collect()} == {
        (s, min(s, 199) % 7) for s in range(1, 201)}


def test_running_metrics_with_accounts_sort_the_rows_once(spark):
    rows = _transactions(spark)
    accounts = rows.where("seq = 100").select("seq", "account_id", F.lit(5).alias("customer_id"),
                                              F.lit("opened").alias("message"), "event_time")
    metrics = running_metrics(rows.where("seq != 100"), accounts=accounts, bucketing=Buckets(0, 1000, {}), inputs=True)
    assert _plan(metrics).count(" Sort [") == 1
    found = {r.seq: r for r in metrics.where("account_id = 1").collect()}
    assert (found[99].owner_customer_id, found[101].owner_customer_id) == (None, 5)
    assert found[120].inputs == [i % 7 for i in range(70, 121) if i != 100]


def test_value_drift_decodes_each_feed_once(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {  # made-up messages
        "cust_feed": [(1, f"7,a@example.com,true,NY,{at(1)}"), (2, f"8,b@example.com,true,NY,{at(2)}")],
        "acct_feed": [(3, f"70,7,opened,{at(3)}"), (5, f"70,8,moved,{at(5)}")],
        "txn_feed": [(4, f"70,90,{at(4)}")]})
    drift = batch.customer_value_drift(spark, base)
    assert [(r.customer_id, r.stored_value, r.snapshot_value) for r in drift.collect()] == [(7, "HIGH", "LOW")]
    assert not [f for f in drift.inputFiles() if "_feed.parquet" in f]
