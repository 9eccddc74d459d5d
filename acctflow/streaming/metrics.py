"""The merged input of the per-account metrics job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_events(transactions: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Transactions and (optionally) account rows in one layout, keyed by account."""
    txn = transactions.select(
        "seq", "account_id", F.lit(True).alias("is_txn"), "amount", "event_time",
        F.lit(None).cast("int").alias("owner"), F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("timestamp_ntz").alias("account_time"))
    if accounts is None:
        return txn
    acct = accounts.select(
        "seq", "account_id", F.lit(False).alias("is_txn"), F.lit(None).cast("int").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("event_time"),
        F.col("customer_id").alias("owner"), "message", F.col("event_time").alias("account_time"))
    return txn.unionByName(acct)
