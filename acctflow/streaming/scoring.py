"""Customer value after every event, on live streams.

Each micro-batch is scored by the batch plan, which splits the rows of a hot account
or customer over many tasks. What earlier batches left behind is small: an owner and
a latest transaction per account, a notify preference and a count of qualifying
accounts per customer. It enters the plan as one row ahead of each key's events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.operators import scoring as S
from acctflow.operators.scan import seq_bucketing
from acctflow.streaming import common as C
from acctflow.streaming.stored import StoredTable


def customer_value_table(path: str) -> StoredTable:
    return StoredTable(path, "customer_id int, seq long, value string, update_source string, last_updated timestamp_ntz", ["customer_id"], ["seq"])


def scored_events(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """The three decoded streams as one, each row tagged with its kind."""
    parts = [
        customers.select(F.lit(S.CUST).alias("kind"), "seq", "customer_id", "notify_preference", "event_time"),
        accounts.select(F.lit(S.ACCT).alias("kind"), "seq", "account_id", "customer_id", "event_time"),
        transactions.select(F.lit(S.TRAN).alias("kind"), "seq", "account_id", "amount", "event_time"),
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)


def score_batches(scores_path: str, value_table_path: str, state_path: str,
                  threshold: int = S.THRESHOLD):
    """A ``foreachBatch`` function that scores a micro-batch and upserts the customer value table.

    It reads the state of earlier batches and writes only folders of its own batch, so a
    retried batch changes nothing.
    """
    owners = StoredTable(os.path.join(state_path, "accounts"), f"account_id int, owner int, latest {S.LATEST_TYPE}", ["account_id"])
    counts = StoredTable(os.path.join(state_path, "customers"), "customer_id int, notify boolean, qualifying int", ["customer_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        customers, accounts, transactions = (batch.where(F.col("kind") == k) for k in (S.CUST, S.ACCT, S.TRAN))
        bucketing = S.event_buckets(customers, accounts, transactions, bounds=seq_bucketing(batch))
        saved = owners.before(batch, batch_id)
        events = S.customer_events(customers, accounts, transactions, bucketing, threshold, saved).persist()
        known = counts.before(events, batch_id)
        merged = events if known is None else S.with_saved_customers(events, known, bucketing)
        folder = os.path.join(scores_path, f"{C.BATCH}={batch_id}")
        S.score_events(merged, bucketing).write.mode("overwrite").parquet(folder)
        customer_value_table(value_table_path).write(batch.sparkSession.read.parquet(folder))
        owners.write(S.account_summary(accounts, transactions, saved), batch_id)
        counts.write(S.customer_summary(merged), batch_id)
        events.unpersist()
        batch.unpersist()

    return write
