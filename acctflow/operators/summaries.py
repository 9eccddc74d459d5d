"""Summaries per account and customer, and repeated messages.

Rows are aggregated before anything is ordered or joined, so a busy account or
customer reaches the later steps as a few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.operators.scan import Scan, bucket_of, keyed_scan
from acctflow.operators.scoring import HIGH, THRESHOLD, value_label


def account_activity(accounts: DataFrame, transactions: DataFrame, moves: DataFrame) -> DataFrame:
    """Per account: first and last transaction arrival, count, total and number of owner changes.

    ``moves`` has one row per owner change. Accounts known from either log are listed.
    """
    def part(df, arrival, amount, transaction, move):
        return df.select("account_id", arrival.cast("timestamp").alias("at"), amount.cast("long").alias("v"),
                         F.lit(transaction).alias("t"), F.lit(move).alias("m"))

    none, zero = F.lit(None), F.lit(0)
    rows = (part(transactions, F.col("arrival_time"), F.col("amount"), 1, 0)
            .unionByName(part(accounts, none, zero, 0, 0)).unionByName(part(moves, none, zero, 0, 1)))
    return rows.groupBy("account_id").agg(
        F.min("at").alias("first_arrival"), F.max("at").alias("last_arrival"),
        F.sum("t").alias("transaction_count"), F.sum("v").alias("transaction_total"),
        F.sum("m").alias("owner_changes"))


def daily_statements(transactions: DataFrame) -> DataFrame:
    """Per account and day of event time: opening total, the day's count and sum, closing total.

    A late transaction counts on the day it happened. The ordered step sees one row per account and day.
    """
    days = transactions.groupBy("account_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("amount").cast("long")).alias("day_total"))
    closing = F.sum("day_total").over(Window.partitionBy("account_id").orderBy("day"))
    return days.withColumn("closing_total", closing).select(
        "account_id", "day", (F.col("closing_total") - F.col("day_total")).alias("opening_total"),
        "transaction_count", "day_total", "closing_total")


def customer_turnover(enriched: DataFrame) -> DataFrame:
    """Per owner at arrival: number and sum of transactions, and number of different accounts."""
    by_account = (enriched.where(F.col("owner_customer_id").isNotNull())
                  .groupBy(F.col("owner_customer_id").alias("customer_id"), "account_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("v")))
    return by_account.groupBy("customer_id").agg(
        F.sum("n").alias("transaction_count"), F.sum("v").alias("transaction_total"),
        F.count(F.lit(1)).alias("account_count"))


def customer_profiles(current_customers: DataFrame, current_accounts: DataFrame,
                      latest: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One document per current customer: details, value, and the owned accounts by ascending id."""
    owned = current_accounts.join(
        latest.select("account_id", F.col("amount").alias("latest_amount"),
                      F.col("event_time").alias("latest_event_time")), on="account_id", how="left")
    entry = F.struct("account_id", "message", "last_updated", "latest_amount", "latest_event_time")
    listed = owned.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(entry)).alias("accounts"),
        F.max(F.col("latest_amount") > threshold).alias("_qualifies"))
    rows = current_customers.join(listed, on="customer_id", how="left")
    kind = listed.schema["accounts"].dataType
    return rows.select(
        "customer_id", "email", "notify_preference", "state", "last_updated",
        value_label(F.col("notify_preference") & F.coalesce("_qualifies", F.lit(False))).alias("value"),
        F.coalesce("accounts", F.array().cast(kind)).alias("accounts"))


def high_value_intervals(changes: DataFrame, arrivals: DataFrame,
                         bucketing: tuple[int, int]) -> DataFrame:
    """Per customer, each unbroken run of HIGH scores as ``[from_seq, to_seq)`` with arrival times.

    ``changes`` is the per-event score log, ``arrivals`` has (update_source, seq, arrival_time) of
    the messages. A run that lasts to the end has no ``to_seq``. Only the rows where a run starts or
    ends are paired, each with the next one of its customer.
    """
    scored = keyed_scan(changes.select("customer_id", "seq", "update_source", "value"), ["customer_id"], "seq",
                        [Scan("_previous", "last", F.col("value"), inclusive=False)], bucketing=bucketing)
    high, was_high = F.col("value") == HIGH, F.coalesce(F.col("_previous") == HIGH, F.lit(False))
    edges = (scored.where(high != was_high).join(arrivals, on=["update_source", "seq"])
             .select("customer_id", "seq", "arrival_time", "value", (-F.col("seq")).alias("_back")))
    paired = keyed_scan(edges, ["customer_id"], "_back",
                        [Scan("_end", "last", F.struct("seq", "arrival_time"), inclusive=False)],
                        bucketing=bucketing, bucket=-bucket_of(F.col("seq"), *bucketing[:2]))
    return paired.where(high).select(
        "customer_id", F.col("seq").alias("from_seq"), F.col("_end.seq").alias("to_seq"),
        F.col("arrival_time").alias("from_time"), F.col("_end.arrival_time").alias("to_time"))


def resent_messages(feeds: dict[str, DataFrame]) -> DataFrame:
    """Lines that one topic holds at least twice: first and last seq, number of copies, and the line."""
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(topic).alias("topic"), "seq", "value")
                                          for topic, df in feeds.items()])
    return (rows.where(F.col("value").isNotNull()).groupBy("topic", "value")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("topic", "first_seq", "last_seq", "copies", "value"))
