"""Current-state tables and histories built from the decoded change logs.

A change log becomes a current table by keeping, per key, the row that arrived
last (greatest ``seq``). This is a ``max`` of a struct led by ``seq``: a
declarative aggregate that Spark combines map-side, so a key that appears in a
third of the log costs one partial row per task, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions import parsing as P
from acctflow.operators.scan import Scan, bucket_of, keyed_scan, seq_bucketing


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple, as its ``columns``.

    ``order`` should identify a row within a key (it ends in ``seq`` here), so
    ties cannot arise. Columns that ``df`` doesn't have are left out.
    """
    columns = [c for c in columns if c in df.columns]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in columns if c not in order])
    top = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    picks: list[Column] = []
    for c in columns:
        if c in order:
            picks.append(F.col("_top").getField(f"_o{order.index(c)}").alias(c))
        else:
            picks.append(F.col("_top").getField(c).alias(c))
    return top.select(*keys, *picks)


def upsert_customers(customers: DataFrame) -> DataFrame:
    """Current customers: last arrival per ``customer_id`` wins, even if older by event time."""
    return latest_by(customers, ["customer_id"], ["seq"],
                     ["email", "notify_preference", "state", "event_time"]
                     ).withColumnRenamed("event_time", "last_updated")


def upsert_accounts(accounts: DataFrame) -> DataFrame:
    """Current accounts: last arrival per ``account_id`` wins; owner changes included."""
    return latest_by(accounts, ["account_id"], ["seq"],
                     ["customer_id", "message", "event_time"]
                     ).withColumnRenamed("event_time", "last_updated")


def latest_transaction(transactions: DataFrame) -> DataFrame:
    """Per account, the transaction with the greatest event time, then greatest seq."""
    return latest_by(transactions, ["account_id"], ["event_time", "seq"],
                     ["seq", "amount", "event_time"])


def append_history(transactions: DataFrame) -> DataFrame:
    """The transaction history as stored: every accepted row, copies included."""
    return transactions.select("seq", "account_id", "amount",
                               F.col("event_time").alias("last_updated"))


def account_history(transactions: DataFrame, rows_per_bucket: int | None = None,
                    time_bucketing: tuple[int, int] | None = None) -> DataFrame:
    """Each account's transactions ranked newest first by (event_time, seq).

    The rank counts the account's rows at or before this one in newest-first
    order, using the bucketed scan, so a hot account is ranked by many tasks.
    Buckets are ranges of event time in microseconds, newest first;
    ``time_bucketing`` gives their bounds (arrival-time statistics of the feed
    are a cheap, good proxy), else they are taken from the event times.
    """
    micros = P.local_epoch_micros(F.col("event_time"))
    keyed = transactions.select(
        "account_id", "seq", "amount", "event_time",
        F.struct((-micros).alias("t"), (-F.col("seq")).alias("s")).alias("_newest"))
    if time_bucketing is None:
        time_bucketing = seq_bucketing(transactions.select(micros.alias("seq")),
                                       rows_per_bucket=rows_per_bucket)
    ranked = keyed_scan(keyed, ["account_id"], "_newest",
                        [Scan("newest_rank", "count", F.lit(1))],
                        bucketing=time_bucketing, bucket=-bucket_of(micros, *time_bucketing[:2]))
    return ranked.select("account_id", "seq", "amount", "event_time",
                         F.col("newest_rank").cast("int").alias("newest_rank"))


def customer_accounts(current_accounts: DataFrame) -> DataFrame:
    """Per owner, the current account ids in ascending order and their count."""
    return (current_accounts.groupBy("customer_id")
            .agg(F.sort_array(F.collect_set("account_id")).alias("account_ids"))
            .select("customer_id", "account_ids",
                    F.size("account_ids").cast("int").alias("account_count")))


def lookup(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of a current table for a set of keys; missing keys give no row."""
    return table.join(keys.select(key).distinct(), on=key, how="left_semi")


def owner_moves(accounts: DataFrame, bucketing: tuple[int, int] | None = None) -> DataFrame:
    """One row per account event that changes the account's owner, with both owners."""
    scanned = keyed_scan(accounts.select("seq", "account_id", "customer_id", "event_time"),
                         ["account_id"], "seq",
                         [Scan("previous_customer_id", "last", F.col("customer_id"),
                               inclusive=False)], bucketing=bucketing)
    return (scanned.where(F.col("previous_customer_id").isNotNull()
                          & (F.col("previous_customer_id") != F.col("customer_id")))
            .select("seq", "account_id", "previous_customer_id", "customer_id", "event_time"))


def late_transactions(transactions: DataFrame,
                      bucketing: tuple[int, int] | None = None) -> DataFrame:
    """Transactions older by event time than their account's latest when they arrived.

    Such a row never becomes the account's latest transaction; ``lag_seconds`` is
    how far its event time lies behind that latest one.
    """
    newest = F.struct(F.col("event_time").alias("t"), F.col("seq").alias("s"))
    scanned = keyed_scan(transactions.select("seq", "account_id", "amount", "event_time"),
                         ["account_id"], "seq",
                         [Scan("_before", "max", newest, inclusive=False)], bucketing=bucketing)
    lag = (P.local_epoch_micros(F.col("_before.t")) - P.local_epoch_micros(F.col("event_time")))
    return (scanned.where(F.col("_before").isNotNull() & (F.col("_before") > newest))
            .select("seq", "account_id", "amount", "event_time",
                    F.col("_before.t").alias("latest_event_time"),
                    (lag / 1_000_000).alias("lag_seconds")))
