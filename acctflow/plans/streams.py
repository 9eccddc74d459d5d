"""Streaming queries over a folder of captured feeds.

Each function runs its streaming job over everything the feeds hold now
(``availableNow``) and returns the resulting table. Checkpoints and sinks lie in
``folder``; run again with the same one, a job resumes from its saved progress.
Without it they go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import decode as D
from acctflow.operators import joins as J
from acctflow.operators import scoring as S
from acctflow.plans import batch
from acctflow.session import scratch_path
from acctflow.sources import feeds
from acctflow.streaming import common as C
from acctflow.streaming import held, jobs, views


def _folders(spark: SparkSession, name: str, folder: str | None = None) -> dict[str, str]:
    root = folder or scratch_path(spark, name)
    return {k: os.path.join(root, k) for k in ("checkpoint", "table", "checked", "out", "lines", "state")}


def _stream(spark, base, topic, mode, folders):
    """A topic's accepted rows. The companion query that checks them has folders of its own for each topic."""
    return jobs.decoded_stream(spark, feeds.feed_path(base, topic), topic, mode=mode,
                               checked_path=os.path.join(folders["checked"], topic),
                               checkpoint=os.path.join(folders["checked"], f"{topic}-progress"))


def topic_scan(spark: SparkSession, base: str, topic: str = feeds.TRANSACTIONS,
               typed: bool = False) -> DataFrame:
    """Every row of one topic, read as an unbounded stream with the fixed schema."""
    f = _folders(spark, "topic-scan")
    jobs.raw_scan(spark, feeds.feed_path(base, topic), f["out"], f["checkpoint"])
    rows = spark.read.schema(feeds.FEED_SCHEMA).parquet(f["out"])
    return D.decode(rows, topic) if typed else rows


def customer_storing(spark: SparkSession, base: str, mode: str = "rejects", folder: str | None = None) -> DataFrame:
    """Stream customers from the start, validate, and keep the stored current-customers table."""
    f = _folders(spark, "customer-storing", folder)
    jobs.store_customers(_stream(spark, base, feeds.CUSTOMERS, mode, f), f["table"], f["checkpoint"])
    return jobs.read_customers_table(spark, f["table"])


def account_storing(spark: SparkSession, base: str, mode: str = "rejects", folder: str | None = None) -> DataFrame:
    """Stream accounts, keep the latest per id as keyed state and as a stored table."""
    f = _folders(spark, "account-storing", folder)
    jobs.store_accounts(_stream(spark, base, feeds.ACCOUNTS, mode, f), f["table"], f["checkpoint"])
    return jobs.read_accounts_table(spark, f["table"])


def _account_state(spark, base):
    f = _folders(spark, "account-state")
    jobs.store_accounts(_stream(spark, base, feeds.ACCOUNTS, "rejects", f), f["table"],
                        f["checkpoint"])
    return jobs.read_account_state(spark, f["checkpoint"])


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    """The latest account per id as held in the storing job's keyed state."""
    return _account_state(spark, base)


def account_state_query(spark: SparkSession, base: str, account_ids=None) -> DataFrame:
    """Latest accounts read by key, all keys by default, from the state of the job while it runs."""
    f = _folders(spark, "account-state-query")
    job = jobs.store_accounts(_stream(spark, base, feeds.ACCOUNTS, "rejects", f), f["table"], f["checkpoint"], live=True)
    try:
        job.processAllAvailable()
        state = jobs.read_account_state(spark, f["checkpoint"]).drop("seq")
        if account_ids is not None:
            state = state.where(F.col("account_id").isin([int(k) for k in account_ids]))
        state.write.parquet(f["out"])
    finally:
        job.stop()
    return spark.read.parquet(f["out"])


def query_state(spark: SparkSession, base: str) -> DataFrame:
    """The saved latest-account state restricted to the accounts transactions name."""
    keys = batch.transactions(spark, base).select("account_id").distinct()
    return _account_state(spark, base).join(keys, on="account_id", how="left_semi")


def transaction_storing(spark: SparkSession, base: str, mode: str = "rejects", folder: str | None = None) -> DataFrame:
    """Stream transactions and append every accepted one to the stored history."""
    f = _folders(spark, "transaction-storing", folder)
    jobs.store_transactions(_stream(spark, base, feeds.TRANSACTIONS, mode, f), f["out"], f["checkpoint"])
    return jobs.read_history(spark, f["out"])


def _metrics(spark, base, with_accounts: bool, lines: bool = False, folder: str | None = None):
    f = _folders(spark, "transaction-metrics", folder)
    txns = _stream(spark, base, feeds.TRANSACTIONS, "rejects", f)
    accts = _stream(spark, base, feeds.ACCOUNTS, "rejects", f) if with_accounts else None
    jobs.run_account_metrics_batches(txns, accts, f["out"], f["table"], f["checkpoint"],
                                     lines_path=f["lines"] if lines else None)
    return f


def _metric_rows(spark, folders):
    return spark.read.parquet(folders["out"]).drop("batch_id")


def transaction_processing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The transaction metrics job on streams: totals, averages and as-of accounts.

    The job writes its total, average and record lines as text next to the output.
    """
    return _metric_rows(spark, _metrics(spark, base, True, lines=True, folder=folder)).select(
        "seq", "account_id", "amount", "event_time", "running_total", "average_last_50",
        "owner_customer_id", "account_message")


def transaction_report(spark: SparkSession, base: str) -> DataFrame:
    """The total and average lines that the transaction metrics job prints for every transaction."""
    return jobs.read_transaction_lines(spark, _metrics(spark, base, False, lines=True)["lines"])


def unusual_transactions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Transactions far outside the range of the 50 before them on their account, flagged as they arrive."""
    f = _folders(spark, "unusual-transactions", folder)
    jobs.run_unusual_transactions(_stream(spark, base, feeds.TRANSACTIONS, "rejects", f), f["out"], f["table"], f["checkpoint"])
    return spark.read.parquet(f["out"]).drop(C.BATCH)


def total_summing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The total summing job: accounts and transactions as one stream, a line for each ten records."""
    f = _folders(spark, "total-summing", folder)
    topics = [feeds.ACCOUNTS, feeds.TRANSACTIONS]
    parts = [_stream(spark, base, t, "rejects", f).select("seq", "account_id", F.lit(t).alias("topic")) for t in topics]
    held.run_count_windows(parts[0].unionByName(parts[1]), "account_id", topics, f["out"], f["state"], f["checkpoint"])
    return held.read_count_windows(spark, f["out"], f["state"])


def enrich_transactions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live transactions with their accounts as stored when each arrived."""
    return _metric_rows(spark, _metrics(spark, base, True)).select(
        "seq", "account_id", "amount", "event_time", "owner_customer_id", "account_message",
        "account_event_time")


def _scores(spark, base, folder: str | None = None):
    f = _folders(spark, "customer-value", folder)
    streams = [_stream(spark, base, topic, "rejects", f) for topic in (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS)]
    jobs.run_customer_scores(*streams, f["out"], f["table"], f["state"], f["checkpoint"])
    return f


def customer_value_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every score emitted by the live scoring job over the whole run."""
    f = _scores(spark, base)
    return spark.read.parquet(f["out"]).select("seq", "customer_id", "value", "update_source",
                                               "last_updated")


def customer_value_by_lookups(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The event-triggered scoring job: the stored customer value table after all events."""
    return jobs.read_customer_value_table(spark, _scores(spark, base, folder)["table"])


def _visit_windows(spark, base, time_col, watermark):
    f = _folders(spark, "visit-windows")
    visits = _stream(spark, base, feeds.VISITS, "rejects", f)
    jobs.run_visit_windows(visits, time_col, f["table"], f["checkpoint"], watermark=watermark)
    return jobs.read_visit_windows(spark, f["table"])


def _visit_report(spark, base, folder, console=False):
    f = _folders(spark, "visit-report", folder)
    held.run_visit_report(_stream(spark, base, feeds.VISITS, "rejects", f), f["out"], f["state"], f["checkpoint"], console)
    return f["out"], f["state"]


def visit_counting(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The visit job: sum and mean per 30-second window of arrival time, both also written as report lines."""
    return held.read_visit_report(spark, *_visit_report(spark, base, folder))


def monotonic_watermark(spark: SparkSession, base: str) -> DataFrame:
    """30-second visit windows with a zero-delay watermark on arrival time."""
    return _visit_windows(spark, base, "arrival_time", True).select(
        "window_start", "window_end", "visit_total")


def event_time_no_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Visit windows of the payload event time, no watermark, so late visits still count."""
    return _visit_windows(spark, base, "event_time", False).select(
        "window_start", "window_end", "visit_total", "message_count")


def visit_totals_live_clock(spark: SparkSession, base: str) -> DataFrame:
    """Visit totals per 30-second window of the processing clock, as when running live."""
    f = _folders(spark, "visit-live-clock")
    visits = _stream(spark, base, feeds.VISITS, "rejects", f).withColumn(
        "processing_time", F.current_timestamp())
    jobs.run_visit_windows(visits, "processing_time", f["table"], f["checkpoint"])
    return jobs.read_visit_windows(spark, f["table"]).select(
        "window_start", "window_end", "visit_total", "message_count")


def console_sink(spark: SparkSession, base: str, console: bool = False, folder: str | None = None) -> DataFrame:
    """Report lines of the visit job, written once each to a text folder (and to the console)."""
    return held.read_report_lines(spark, *_visit_report(spark, base, folder, console))


# The join of current rows, as SQL over the decoded views: the last row by seq of
# every customer and account, joined to all transactions.
CURRENT_JOIN_SQL = """
SELECT c.customer_id, c.notify_preference, c.event_time AS customer_event_time,
       a.account_id, a.event_time AS account_event_time,
       t.amount AS transaction_amount, t.event_time AS transaction_event_time
FROM (SELECT customer_id, max_by(notify_preference, seq) AS notify_preference,
             max_by(event_time, seq) AS event_time
      FROM customers GROUP BY customer_id) c
JOIN (SELECT account_id, max_by(customer_id, seq) AS customer_id,
             max_by(event_time, seq) AS event_time
      FROM accounts GROUP BY account_id) a ON a.customer_id = c.customer_id
JOIN transactions t ON t.account_id = a.account_id
"""

# The join as first written, over every version of every row.
ALL_VERSIONS_JOIN_SQL = """
SELECT c.customer_id, c.notify_preference, c.event_time AS customer_event_time,
       a.account_id, a.event_time AS account_event_time,
       t.amount AS transaction_amount, t.event_time AS transaction_event_time
FROM customers c
JOIN accounts a ON a.customer_id = c.customer_id
JOIN transactions t ON t.account_id = a.account_id
"""


def _joined_views(spark, base, folder=None):
    """Run the current-rows join over the three streams; the folders of its changes and of the streams' rows."""
    f = _folders(spark, "sql-view", folder)
    streams = [_stream(spark, base, topic, "rejects", f) for topic in (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS)]
    views.run_sql(*streams, CURRENT_JOIN_SQL, f["state"], f["out"], f["checkpoint"])
    return f["out"], f["state"]


def stream_sql_view(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The current-rows join written in SQL over views named after the decoded streams.

    The job returns the query's result as a stream of changes; this is what they amount to.
    """
    changes, _ = _joined_views(spark, base, folder)
    return views.current_result(spark.read.parquet(changes))


def three_way_join_all_versions_stream(spark: SparkSession, base: str) -> DataFrame:
    """The all-versions SQL join over streaming views, appended exactly once."""
    f = _folders(spark, "join-all-versions")
    for topic, view in ((feeds.CUSTOMERS, "customers"), (feeds.ACCOUNTS, "accounts"),
                        (feeds.TRANSACTIONS, "transactions")):
        _stream(spark, base, topic, "rejects", f).createOrReplaceTempView(view)
    joined = spark.sql(ALL_VERSIONS_JOIN_SQL)
    C.run_available(joined.writeStream.format("parquet").option("path", f["out"])
                    .option("checkpointLocation", f["checkpoint"]))
    return spark.read.parquet(f["out"])


def customer_value_by_join(spark: SparkSession, base: str, print_rows: bool = False) -> DataFrame:
    """The SQL join scoring job: views, the joined rows as a side output, the folded values.

    The joined rows are written as text lines to a fresh folder under the
    checkpoint root (and shown on the console with ``print_rows``).
    """
    changes, store = _joined_views(spark, base)
    joined = views.current_result(spark.read.parquet(changes))
    lines = joined.select(F.concat_ws(",", *[F.col(c).cast("string") for c in joined.columns])
                          .alias("value"))
    lines.write.text(_folders(spark, "joined-rows")["out"])
    if print_rows:
        for row in lines.toLocalIterator():
            print(row.value)
    views.Store(store).register(spark)
    current = J.current_tables(spark.table("customers"), spark.table("accounts"),
                               spark.table("transactions"))
    return S.customer_value_aggregate(S.update_provenance(*current))
