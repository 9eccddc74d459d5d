"""Versions of customer details, groups of customers that shared accounts, and unusual amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.operators.scan import Scan, keyed_scan
from acctflow.operators.scoring import materialize

#: Transactions that an amount is compared with, and the deviations from their mean that are usual.
COMPARED, USUAL_DEVIATIONS = 50, 3


def customer_versions(customers: DataFrame, bucketing: tuple[int, int]) -> DataFrame:
    """One row per version of a customer's details, with the arrivals where it begins and where the next one does."""
    details = F.struct("email", "notify_preference", "state")
    scanned = keyed_scan(customers, ["customer_id"], "seq", [Scan("_before", "last", details, inclusive=False)], bucketing=bucketing)
    starts = scanned.where(F.col("_before").isNull() | (F.col("_before") != details)).drop("_before")
    numbered = materialize(keyed_scan(starts, ["customer_id"], "seq", [Scan("version", "count", F.lit(1))], bucketing=bucketing))
    following = numbered.select("customer_id", (F.col("version") - 1).alias("version"), F.col("seq").alias("to_seq"), F.col("arrival_time").alias("to_time"))
    return numbered.join(following, ["customer_id", "version"], "left").select(
        "customer_id", F.col("version").cast("int").alias("version"), "email", "notify_preference", "state",
        F.col("seq").alias("from_seq"), "to_seq", F.col("arrival_time").alias("from_time"), "to_time")


def customer_groups(accounts: DataFrame) -> DataFrame:
    """Customers connected over accounts that both owned at some time: ``group_id`` is the least id in the group.

    Every round, customers take the least group known to a neighbour and pass it to the group they were
    in, then skip to that group's own group, so long chains close in few rounds.
    """
    owners = accounts.select("account_id", "customer_id").distinct()
    least = owners.groupBy("account_id").agg(F.min("customer_id").alias("other"))
    links = owners.join(least, "account_id").select("customer_id", "other").distinct()
    links = materialize(links.union(links.select("other", "customer_id")))
    groups = materialize(links.select("customer_id", F.col("customer_id").alias("group_id")).distinct())
    total = F.sum(F.col("group_id").cast("decimal(38,0)"))
    before, now = None, groups.agg(total).first()[0]
    while now != before:
        theirs = groups.select(F.col("customer_id").alias("other"), F.col("group_id").alias("near"))
        seen = materialize(links.join(groups, "customer_id").join(theirs, "other").select("customer_id", "group_id", "near"))
        offers = seen.select("customer_id", "near").union(seen.select("group_id", "near")).union(groups)
        lower = materialize(offers.groupBy("customer_id").agg(F.min("near").alias("group_id")))
        groups = materialize(lower.join(lower.toDF("group_id", "top"), "group_id").select("customer_id", F.col("top").alias("group_id")))
        before, now = now, groups.agg(total).first()[0]
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def unusual_amounts(metrics: DataFrame) -> DataFrame:
    """Transactions more than three standard deviations from the mean of the 50 before them on their account.

    ``metrics`` lists in ``inputs`` the last 51 amounts, the transaction's own included. The comparison
    multiplies both sides by 50 squared, so that it is one of whole numbers and exact.
    """
    known = metrics.where(F.size("inputs") == COMPARED + 1).withColumn("_before", F.slice("inputs", 1, COMPARED))
    exact = "decimal(38,0)"
    sums = known.select(
        "*", F.aggregate("_before", F.lit(0).cast("long"), lambda s, x: s + x).cast("decimal(19,0)").alias("_sum"),
        F.aggregate("_before", F.lit(0).cast(exact), lambda s, x: (s + (x * x).cast("decimal(19,0)")).cast(exact)).alias("_squares"))
    spread = (COMPARED * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast(exact)
    apart = (COMPARED * F.col("amount").cast("long")).cast("decimal(19,0)") - F.col("_sum")
    return sums.where(apart * apart > USUAL_DEVIATIONS ** 2 * spread).select(
        "seq", "account_id", "amount", "event_time", (F.col("_sum").cast("double") / COMPARED).alias("previous_mean"),
        (F.sqrt(spread.cast("double")) / COMPARED).alias("previous_deviation"))


def hourly_activity(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per hour of arrival from the first to the last message of any topic, quiet hours included."""
    names = ["visit_total", "transaction_count", "transaction_total", "active_accounts", "new_customers", "new_accounts"]
    hour = F.date_trunc("hour", "arrival_time").alias("hour_start")

    def arrivals(rows: DataFrame, key: str, name: str) -> DataFrame:
        """New keys in the hour of their first row; later rows count as nothing but keep their hour."""
        first = rows.groupBy(key).agg(F.min("arrival_time").alias("arrival_time"), F.max("arrival_time").alias("last"))
        return first.select(hour, F.lit(1).cast("long").alias(name)).unionByName(first.select(F.date_trunc("hour", "last").alias("hour_start"), F.lit(0).cast("long").alias(name)))

    by_account = transactions.groupBy(hour, "account_id").agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("amount").cast("long")).alias("transaction_total"))
    parts = [visits.groupBy(hour).agg(F.sum(F.col("visit_count").cast("long")).alias("visit_total")),
             by_account.groupBy("hour_start").agg(F.sum("transaction_count").alias("transaction_count"), F.sum("transaction_total").alias("transaction_total"), F.count(F.lit(1)).alias("active_accounts")),
             arrivals(customers, "customer_id", "new_customers"), arrivals(accounts, "account_id", "new_accounts")]
    merged = materialize(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("hour_start").agg(*[F.sum(n).alias(n) for n in names]))
    hours = merged.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first is not null")
    hours = hours.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_start"))
    return hours.join(merged, "hour_start", "left").select("hour_start", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def customers_by_state(current_customers: DataFrame, values: DataFrame, turnover: DataFrame) -> DataFrame:
    """Per state, in upper case and without surrounding spaces: customers, HIGH ones, and their turnover."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    known = current_customers.select("customer_id", F.translate(F.trim("state"), letters, letters.upper()).alias("state"))
    return known.join(values, "customer_id").join(turnover, "customer_id", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("value") == "HIGH", 1)).alias("high_customers"),
        F.coalesce(F.sum("transaction_total"), F.lit(0)).cast("long").alias("transaction_total"))
