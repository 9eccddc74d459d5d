"""The stored tables, brought up to date or rebuilt from the recorded topics in one batch run.

The tables are those that the streaming jobs keep. Adding the same messages again changes nothing.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import decode as D
from acctflow.operators import scoring as S
from acctflow.operators import tables as TB
from acctflow.operators.recovery import recover_rejects
from acctflow.operators.scan import seq_bucketing
from acctflow.plans import batch
from acctflow.session import scratch_path
from acctflow.sources import feeds
from acctflow.streaming import jobs
from acctflow.streaming.scoring import customer_value_table
from acctflow.streaming.stored import StoredTable


def _add(spark: SparkSession, table: StoredTable, rows: DataFrame) -> DataFrame:
    table.write(rows)
    return table.read(spark).drop("seq")


def upsert_customers(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The stored customers table (at ``path``, or a new one) with the last arrival of each customer."""
    table = jobs.customers_table(path or scratch_path(spark, "customers"))
    return _add(spark, table, batch.customers(spark, base).withColumnRenamed("event_time", "last_updated"))


def upsert_accounts(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The stored accounts table with the last arrival of each account, owner changes included."""
    table = jobs.accounts_table(path or scratch_path(spark, "accounts"))
    return _add(spark, table, batch.accounts(spark, base).withColumnRenamed("event_time", "last_updated"))


def upsert_customer_value(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The stored customer value table with the last score of each customer."""
    table = customer_value_table(path or scratch_path(spark, "customer-value"))
    return _add(spark, table, batch.customer_value_changes(spark, base))


def append_transactions(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The stored transaction history with every accepted transaction, copies in the topic included."""
    path = path or scratch_path(spark, "transactions")
    jobs.append_missing(batch.transactions(spark, base), path)
    return jobs.read_history(spark, path)


def reject_recovery(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every rejected message with its reason and its repaired line, null where it stays lost.

    Under ``path`` (or in a new folder) the recovered messages are written as feeds, each under its own
    seq, so that the storing jobs can read the folder like any other; the lost ones go to ``rejects``.
    """
    path = path or scratch_path(spark, "recovered")
    found = [S.materialize(recover_rejects(feeds.read_feed(spark, base, topic), topic)) for topic in feeds.TOPICS]
    for topic, rows in zip(feeds.TOPICS, found):
        recovered = rows.where("recovered_value is not null").withColumn("value", F.col("recovered_value"))
        recovered.select(*feeds.FEED_COLUMNS).write.mode("overwrite").parquet(feeds.feed_path(path, topic))
    everything = functools.reduce(DataFrame.unionByName, found)
    lost = everything.where("recovered_value is null").select("topic", "seq", "value", "reason")
    lost.write.mode("overwrite").parquet(os.path.join(path, "rejects"))
    return everything.select("topic", "seq", "reason", "recovered_value")


def rebuild_store(spark: SparkSession, base: str, store_path: str) -> DataFrame:
    """Write every stored table anew under ``store_path``; one row per table says what it holds.

    Rejected messages go to a table of their own with the reason and stop nothing. Each
    table replaces what an earlier or broken run left of it.
    """
    raw = {t: feeds.read_feed(spark, base, t) for t in (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS)}
    c, a, t = (S.materialize(D.decode(rows, topic)) for topic, rows in raw.items())
    scores = S.materialize(S.customer_value_changes(c, a, t, bucketing=S.event_buckets(c, a, t, bounds=seq_bucketing(*raw.values()))))
    bad = [D.rejected(rows, topic) for topic, rows in raw.items()]
    rejects = S.materialize(bad[0].unionByName(bad[1]).unionByName(bad[2]))
    tables = {
        "customers": (TB.upsert_customers(c), c),
        "accounts": (TB.upsert_accounts(a), a),
        "transactions": (TB.append_history(t), t),
        "customerValueQuery": (S.upsert_customer_value(scores), scores),
        "rejects": (rejects, rejects),
    }
    facts = None
    for name, (rows, source) in tables.items():
        path = os.path.join(store_path, name)
        rows.write.mode("overwrite").parquet(path)
        held = spark.read.schema(rows.schema).parquet(path).agg(F.count("*").alias("row_count"))
        last = source.agg(F.max("seq").alias("last_seq"))
        both = held.unionByName(last, allowMissingColumns=True).select(F.lit(name).alias("table_name"), "*")
        facts = both if facts is None else facts.unionByName(both)
    return facts.groupBy("table_name").agg(F.max("row_count").alias("row_count"), F.max("last_seq").alias("last_seq"))


def store_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """All stored tables rebuilt in a new folder, with their row counts and last arrivals."""
    return rebuild_store(spark, base, scratch_path(spark, "store"))
