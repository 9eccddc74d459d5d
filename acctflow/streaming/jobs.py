"""The streaming jobs: storing, metrics, scoring and visit windows.

Each job reads feed streams, decodes them, and writes to sinks tied to a
checkpoint, so a stopped job resumes where it left off and a retried
micro-batch is harmless. Every function returns the running query; readers of
the resulting tables live next to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import decode as D
from acctflow.operators import reports as R
from acctflow.operators.history import COMPARED, unusual_amounts
from acctflow.operators.windows import VISIT_WINDOW, metrics_state, running_metrics
from acctflow.streaming import common as C
from acctflow.streaming.metrics import merged_events
from acctflow.streaming.scoring import customer_value_table, score_batches, scored_events
from acctflow.streaming.stored import StoredTable

ACCOUNT_STATE_NAME = "accounts-state"
METRICS_STATE = ("account_id int, total long, count long, tail array<bigint>, "
                 "acct struct<owner:int,message:string,event_time:timestamp_ntz>")


def customers_table(path: str) -> StoredTable:
    return StoredTable(path, "customer_id int, seq long, email string, notify_preference boolean, state string, last_updated timestamp_ntz",
                       ["customer_id"], ["seq"])


def accounts_table(path: str) -> StoredTable:
    return StoredTable(path, "account_id int, seq long, customer_id int, message string, last_updated timestamp_ntz", ["account_id"], ["seq"])


def latest_transactions_table(path: str) -> StoredTable:
    return StoredTable(path, "account_id int, event_time timestamp_ntz, seq long, amount int", ["account_id"], ["event_time", "seq"])


def visit_windows_table(path: str) -> StoredTable:
    return StoredTable(path, "window_start timestamp, seq long, window_end timestamp, visit_total long, message_count long",
                       ["window_start"], ["seq"])


def add_to(table: StoredTable):
    """A ``foreachBatch`` function that adds every micro-batch to a table; doing it twice changes nothing."""
    return lambda batch, batch_id: table.write(batch)


def decoded_stream(spark: SparkSession, path: str, topic: str, mode: str = "strict",
                   checked_path: str | None = None, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None, live: bool = False) -> DataFrame:
    """Accepted rows of a feed stream.

    ``strict`` fails the query at the first rejected message. ``rejects`` lets the
    accepted rows through and keeps the rejected ones: a companion query reads the
    feed once and stores both kinds under ``checked_path``, and the accepted rows are
    streamed from there. It runs to the end of the available input first, or keeps
    running beside the main query when ``live``. :func:`read_rejects` reads the others.
    """
    checked = D.with_decoding(C.feed_stream(spark, path, max_files_per_trigger), topic)
    names = [c for c in checked.columns if c not in ("value", "reason")]
    if mode == "strict":
        return D.strict(checked).where(F.col("reason").isNull()).select(*names)
    if mode != "rejects":
        raise ValueError(f"unknown mode {mode}")
    accepted = F.col("reason").isNull()
    rows = checked.withColumns({"topic": F.lit(topic), "value": F.when(~accepted, F.col("value")), "accepted": accepted})
    progress = os.path.join(checkpoint, "checked")
    C.require_own_progress(spark, checked_path, progress)

    def write(batch: DataFrame, batch_id: int) -> None:
        C.publish(batch, os.path.join(checked_path, f"{C.BATCH}={batch_id}"), ["accepted"])

    C.run(rows.writeStream.foreachBatch(write).option("checkpointLocation", progress), live=live)
    reader = spark.readStream.schema(checked.select(*names).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(checked_path, "*", "accepted=true"))


def read_rejects(spark: SparkSession, checked_path: str) -> DataFrame:
    """The rejected rows that :func:`decoded_stream` kept: topic, seq, value and the first reason."""
    rows = spark.read.schema("topic string, seq long, value string, reason string, accepted boolean").parquet(checked_path)
    return rows.where(~F.col("accepted")).select("topic", "seq", "value", "reason")


def store_customers(customers: DataFrame, table_path: str, checkpoint: str, live: bool = False):
    """Upsert the customer stream into the current customers table."""
    rows = customers.withColumnRenamed("event_time", "last_updated")
    return C.run(rows.writeStream.foreachBatch(add_to(customers_table(table_path)))
                 .option("checkpointLocation", os.path.join(checkpoint, "table")), live=live)


def read_customers_table(spark: SparkSession, table_path: str) -> DataFrame:
    return customers_table(table_path).read(spark).drop("seq")


def store_accounts(accounts: DataFrame, table_path: str, checkpoint: str, live: bool = False):
    """Hold the latest account per id as keyed state and upsert the changed rows into a table.

    The state belongs to a streaming aggregation whose checkpoint is the stable
    location other jobs read it from (:func:`read_account_state`).
    """
    latest = (accounts.groupBy("account_id")
              .agg(F.max(F.struct("seq", "customer_id", "message", "event_time")).alias("latest"))
              .select("account_id", "latest.seq", "latest.customer_id", "latest.message",
                      F.col("latest.event_time").alias("last_updated")))
    return C.run(
        latest.writeStream.outputMode("update")
        .foreachBatch(add_to(accounts_table(table_path)))
        .option("checkpointLocation", os.path.join(checkpoint, ACCOUNT_STATE_NAME)), live=live)


def read_accounts_table(spark: SparkSession, table_path: str) -> DataFrame:
    return accounts_table(table_path).read(spark).drop("seq")


def read_account_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest-account state of the account storing job, read from its checkpoint.

    Reading the state store does not touch the running job.
    """
    state = spark.read.format("statestore").load(os.path.join(checkpoint, ACCOUNT_STATE_NAME))
    return state.select(F.col("key.account_id").alias("account_id"),
                        F.col("value.max.seq").alias("seq"),
                        F.col("value.max.customer_id").alias("customer_id"),
                        F.col("value.max.message").alias("message"),
                        F.col("value.max.event_time").alias("event_time"))


def append_missing(transactions: DataFrame, history_path: str) -> None:
    """Append those transactions to the history whose ``seq`` it doesn't hold yet.

    Stored rows are looked at only where the new ones reach back to their range of ``seq``.
    """
    spark = transactions.sparkSession
    rows = transactions.select("seq", "account_id", "amount", F.col("event_time").alias("last_updated")).persist()
    first, last = rows.agg(F.min("seq"), F.max("seq")).first()
    missing = rows
    if first is not None and C.exists(spark, history_path):
        stored = spark.read.schema(rows.schema).parquet(history_path).select("seq").where(F.col("seq").between(first, last))
        missing = rows.join(stored, "seq", "left_anti")
        first = missing.agg(F.min("seq")).first()[0]
    if first is not None:  # no other folder can begin with a row that was not stored
        C.publish(missing, os.path.join(history_path, f"first_seq={first}"))
    rows.unpersist()


def store_transactions(transactions: DataFrame, history_path: str, checkpoint: str,
                       live: bool = False):
    """Append every accepted transaction to the history, each ``seq`` once.

    A retried micro-batch, or a replay of the whole topic under a new checkpoint, finds
    its rows in the history and adds only those that are missing.
    """
    return C.run(transactions.writeStream.foreachBatch(lambda batch, batch_id: append_missing(batch, history_path))
                 .option("checkpointLocation", os.path.join(checkpoint, "history")), live=live)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """All stored transactions."""
    return spark.read.schema("seq long, account_id int, amount int, last_updated timestamp_ntz, first_seq long").parquet(history_path).drop("first_seq")


def raw_scan(spark: SparkSession, path: str, out_path: str, checkpoint: str,
             max_files_per_trigger: int | None = None, live: bool = False):
    """Copy a feed stream, unchanged, to a Parquet folder tied to source progress."""
    raw = C.feed_stream(spark, path, max_files_per_trigger)
    return C.run(raw.writeStream.format("parquet").option("path", out_path)
                 .option("checkpointLocation", checkpoint), live=live)


def run_customer_scores(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                        scores_path: str, value_table_path: str, state_path: str, checkpoint: str,
                        live: bool = False):
    """The per-event score log, appended per batch, and the stored customer value table."""
    C.require_own_progress(customers.sparkSession, scores_path, checkpoint)
    write = score_batches(scores_path, value_table_path, state_path)
    return C.run(scored_events(customers, accounts, transactions).writeStream.foreachBatch(write)
                 .option("checkpointLocation", checkpoint), live=live)


def read_customer_value_table(spark: SparkSession, table_path: str) -> DataFrame:
    return customer_value_table(table_path).read(spark).drop("seq")


def run_visit_windows(visits: DataFrame, time_col: str, table_path: str, checkpoint: str,
                      watermark: bool = False, duration: str = VISIT_WINDOW, live: bool = False):
    """Visit sum, count and inputs per tumbling window, updated as rows arrive.

    With ``watermark`` the windows carry a zero-delay watermark on ``time_col``,
    so finished windows leave the state; without it every window stays open and
    late rows still count. Each batch upserts its changed windows.
    """
    if watermark:
        visits = visits.withWatermark(time_col, "0 seconds")
    windows = (visits.groupBy(F.window(time_col, duration).alias("w"))
               .agg(F.sum(F.col("visit_count").cast("long")).alias("visit_total"),
                    F.count(F.lit(1)).alias("message_count"),
                    F.max("seq").alias("seq"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "visit_total", "message_count", "seq"))
    return C.run(
        windows.writeStream.outputMode("update")
        .foreachBatch(add_to(visit_windows_table(table_path)))
        .option("checkpointLocation", checkpoint), live=live)


def read_visit_windows(spark: SparkSession, table_path: str) -> DataFrame:
    rows = visit_windows_table(table_path).read(spark).drop("seq")
    return rows.withColumn("visit_average", F.col("visit_total") / F.col("message_count"))


def store_latest_transactions(transactions: DataFrame, table_path: str, checkpoint: str,
                              live: bool = False):
    """Keep each account's latest transaction (by event time, then seq) as it streams in.

    The state is one aggregation buffer per account; each batch upserts the
    accounts it changed, so a late transaction never displaces a newer one.
    """
    latest = (transactions.groupBy("account_id")
              .agg(F.max(F.struct("event_time", "seq", "amount")).alias("l"))
              .select("account_id", "l.event_time", "l.seq", "l.amount"))
    return C.run(latest.writeStream.outputMode("update")
                 .foreachBatch(add_to(latest_transactions_table(table_path)))
                 .option("checkpointLocation", checkpoint), live=live)


def read_latest_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_transactions_table(table_path).read(spark)


def run_account_metrics_batches(transactions: DataFrame, accounts: DataFrame | None,
                                out_path: str, state_path: str, checkpoint: str,
                                live: bool = False, lines_path: str | None = None):
    """Per-transaction metrics on a stream, each micro-batch run as a batch job.

    Every micro-batch is computed with the bucketed keyed pass, so an account
    holding most of a batch is still spread over many tasks; what each account
    carries between batches (total, count, last 49 amounts, last account row) is
    kept in a stored table. A retried batch reads the table as it was before its
    first attempt and rewrites only its own folders. The report lines of each batch
    go to ``lines_path``, if given, as compressed text: seq, kind and line, separated by tabs.
    With accounts, its record lines go to a folder beside it.
    """
    events = merged_events(transactions, accounts)

    C.require_own_progress(transactions.sparkSession, out_path, checkpoint)
    state = StoredTable(state_path, METRICS_STATE, ["account_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        txns = batch.where("is_txn").select("seq", "account_id", "amount", "event_time")
        accts = None
        if accounts is not None:
            accts = batch.where(~F.col("is_txn")).select(
                "seq", "account_id", F.col("owner").alias("customer_id"), "message",
                F.col("account_time").alias("event_time"))
        initial = state.before(batch, batch_id)
        metrics = running_metrics(txns, accounts=accts, initial=initial, inputs=lines_path is not None)
        if lines_path:
            lines = os.path.join(lines_path, f"{C.BATCH}={batch_id}")
            (R.transaction_report(metrics.withColumnRenamed("moving_average", "average_last_50"))
             .write.mode("overwrite").csv(lines, sep="\t", compression="gzip"))
        out = metrics.select("seq", "account_id", "amount", "event_time", "running_total",
                             "window_size", F.col("moving_average").alias("average_last_50"),
                             *(["owner_customer_id", "account_message", "account_event_time"]
                               if accounts is not None else []))
        out.write.mode("overwrite").parquet(os.path.join(out_path, f"{C.BATCH}={batch_id}"))
        if lines_path and accounts is not None:
            stored = batch.sparkSession.read.parquet(os.path.join(out_path, f"{C.BATCH}={batch_id}"))
            R.record_report(stored).select("line").write.mode("overwrite").text(
                os.path.join(f"{lines_path}-records", f"{C.BATCH}={batch_id}"), compression="gzip")
        state.write(metrics_state(txns, accts, initial), batch_id)
        batch.unpersist()

    return C.run(events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                 live=live)


def run_unusual_transactions(transactions: DataFrame, out_path: str, state_path: str, checkpoint: str, live: bool = False):
    """Flag transactions far outside their account's recent range as they arrive.

    The last 50 amounts of each account are kept between micro-batches.
    """
    C.require_own_progress(transactions.sparkSession, out_path, checkpoint)
    state = StoredTable(state_path, METRICS_STATE, ["account_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "account_id", "amount", "event_time").persist()
        initial = state.before(rows, batch_id)
        metrics = running_metrics(rows, window=COMPARED + 1, initial=initial, inputs=True)
        unusual_amounts(metrics).write.mode("overwrite").parquet(os.path.join(out_path, f"{C.BATCH}={batch_id}"))
        state.write(metrics_state(rows, None, initial, window=COMPARED + 1), batch_id)
        rows.unpersist()

    return C.run(transactions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), live=live)


def read_transaction_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    return spark.read.schema("seq long, kind string, line string").csv(os.path.join(lines_path, "*"), sep="\t")
