"""A SQL query over the customer, account and transaction streams, kept up to date by what changes.

A query that joins the latest rows has no append-only form: a new version of an account or a customer
takes back rows that were right before. Here each micro-batch runs the query over the accounts it
touches only, and emits changes: rows to add, and accounts whose earlier rows no longer hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.streaming import common as C
from acctflow.streaming.stored import StoredTable

#: Folders of each micro-batch's transactions, by account, so that a few accounts can be read alone.
BUCKETS = 16
BUCKET = f"pmod(hash(account_id), {BUCKETS})"

CUSTOMERS = "customer_id int, seq long, arrival_time timestamp, email string, notify_preference boolean, state string, event_time timestamp_ntz"
ACCOUNTS = "account_id int, seq long, arrival_time timestamp, customer_id int, message string, event_time timestamp_ntz"
TRANSACTIONS = "account_id int, seq long, arrival_time timestamp, amount int, event_time timestamp_ntz"


class Store:
    """The rows of the streams that later changes need: current customers and accounts, and all transactions."""

    def __init__(self, path: str):
        self.customers = StoredTable(os.path.join(path, "customers"), CUSTOMERS, ["customer_id"], ["seq"])
        self.accounts = StoredTable(os.path.join(path, "accounts"), ACCOUNTS, ["account_id"], ["seq"])
        self.history = os.path.join(path, "transactions")

    def transactions(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """All transactions, or those in some buckets, whose folders alone are read then."""
        rows = spark.read.schema(f"{TRANSACTIONS}, bucket int").parquet(self.history)
        return (rows if buckets is None else rows.where(F.col("bucket").isin(buckets))).drop("bucket", C.BATCH)

    def register(self, spark: SparkSession) -> None:
        """Name all stored rows as the views customers, accounts and transactions."""
        _name(self.customers.read(spark), self.accounts.read(spark), self.transactions(spark))


def _name(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> None:
    for view, rows in (("customers", customers), ("accounts", accounts), ("transactions", transactions)):
        rows.createOrReplaceTempView(view)


def run_sql(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, sql: str,
            store_path: str, changes_path: str, checkpoint: str, live: bool = False):
    """Stream the result of a SQL query over the views customers, accounts and transactions.

    Every row of the result must belong to one account and have its ``account_id``; of an
    account and its customer the query may use the latest row, of transactions all rows, one by one.
    """
    C.require_own_progress(customers.sparkSession, changes_path, checkpoint)
    streams = {"customers": customers, "accounts": accounts, "transactions": transactions}
    tagged = None
    for view, rows in streams.items():
        rows = rows.withColumn("view", F.lit(view))
        tagged = rows if tagged is None else tagged.unionByName(rows, allowMissingColumns=True)
    columns = {view: rows.columns for view, rows in streams.items()}
    store = Store(store_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        new_customers, new_accounts, new_transactions = (batch.where(F.col("view") == view).select(*names) for view, names in columns.items())
        store.customers.write(new_customers)
        store.accounts.write(new_accounts)
        new_transactions.withColumn("bucket", F.expr(BUCKET)).write.mode("overwrite").partitionBy("bucket").parquet(
            os.path.join(store.history, f"{C.BATCH}={batch_id}"))

        known = store.accounts.read(spark)
        renewed = (known.join(new_customers.select("customer_id").distinct(), "customer_id", "left_semi").select("account_id")
                   .union(new_accounts.select("account_id")).distinct().persist())
        buckets = [r.bucket for r in renewed.select(F.expr(BUCKET).alias("bucket")).distinct().collect()]
        earlier = store.transactions(spark, buckets).join(renewed, "account_id", "left_semi")
        rows = earlier.unionByName(new_transactions.join(renewed, "account_id", "left_anti"))
        touched = known.join(renewed.union(new_transactions.select("account_id")).distinct(), "account_id", "left_semi")
        owners = store.customers.read(spark).join(touched.select("customer_id").distinct(), "customer_id", "left_semi")
        _name(owners, touched, rows)
        added = spark.sql(sql).withColumn("change", F.lit("add"))
        cleared = renewed.withColumn("change", F.lit("clear"))
        changes = added.unionByName(cleared, allowMissingColumns=True).withColumn("step", F.lit(batch_id).cast("long"))
        C.publish(changes, os.path.join(changes_path, f"{C.BATCH}={batch_id}"))
        renewed.unpersist()
        batch.unpersist()

    return C.run(tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), live=live)


def stream_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """The query's result as a stream: its columns, ``change`` and ``step``.

    In each step, "clear" takes back all rows of an account from earlier steps; "add" rows are new.
    """
    schema = spark.read.parquet(changes_path).drop(C.BATCH).schema
    return spark.readStream.schema(schema).parquet(os.path.join(changes_path, "*"))


def current_result(changes: DataFrame) -> DataFrame:
    """The result that all changes so far amount to."""
    cleared = changes.where("change = 'clear'").groupBy(F.col("account_id").alias("_id")).agg(F.max("step").alias("_since"))
    rows = changes.where("change = 'add'").join(cleared, F.col("account_id") == F.col("_id"), "left")
    return rows.where("_since is null or step >= _since").drop("_id", "_since", "change", "step", C.BATCH)
