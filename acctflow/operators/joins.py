"""Joins between the decoded streams and current tables.

The as-of lookup (each transaction with its account as stored when it arrived)
is a union of both logs followed by a keyed "latest so far" scan in ``seq``
order, so no transaction is ever paired with every account version. Equi-joins
against current tables are left to the planner: adaptive execution splits the
partitions of hot accounts, and a side is broadcast only when Spark's own size
estimate is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.operators.scan import Scan, keyed_scan
from acctflow.operators.tables import latest_transaction, upsert_accounts, upsert_customers


def enrich_transactions(transactions: DataFrame, accounts: DataFrame,
                        rows_per_bucket: int | None = None,
                        bucketing: tuple[int, int] | None = None) -> DataFrame:
    """Each transaction with the account row of greatest ``seq`` below its own, or nulls.

    Later account rows never change an earlier transaction's row; event times
    play no part.
    """
    acct = accounts.select(
        "account_id", "seq",
        F.struct(F.col("customer_id").alias("owner"), F.col("message").alias("message"),
                 F.col("event_time").alias("event_time")).alias("_acct"),
        F.lit(None).cast("int").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("event_time"),
        F.lit(False).alias("_is_txn"))
    txn = transactions.select(
        "account_id", "seq",
        F.lit(None).cast(acct.schema["_acct"].dataType).alias("_acct"),
        "amount", "event_time", F.lit(True).alias("_is_txn"))
    scanned = keyed_scan(acct.unionByName(txn), ["account_id"], "seq",
                         [Scan("_asof", "last", F.col("_acct"))],
                         rows_per_bucket=rows_per_bucket, bucketing=bucketing)
    return (scanned.where("_is_txn")
            .select("seq", "account_id", "amount", "event_time",
                    F.col("_asof.owner").alias("owner_customer_id"),
                    F.col("_asof.message").alias("account_message"),
                    F.col("_asof.event_time").alias("account_event_time")))


def unresolved_transactions(enriched: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions that found no account when they arrived, and whether one came later.

    Having no account row before it, a transaction's account is resolved later
    exactly when the account id appears in the account log at all.
    """
    known = accounts.select("account_id").distinct().withColumn("resolved_later", F.lit(True))
    return (enriched.where(F.col("owner_customer_id").isNull()
                           & F.col("account_event_time").isNull())
            .select("seq", "account_id", "amount", "event_time")
            .join(known, on="account_id", how="left")
            .select("seq", "account_id", "amount", "event_time",
                    F.coalesce("resolved_later", F.lit(False)).alias("resolved_later")))


#: Rows of one account that the join of all versions makes at a time.
JOINED_ROWS_PER_PART = 500_000
JOIN_COLUMNS = ["customer_id", "notify_preference", "customer_event_time", "account_id",
                "account_event_time", "transaction_amount", "transaction_event_time"]


def three_way_join(current_customers: DataFrame, current_accounts: DataFrame,
                   transactions: DataFrame) -> DataFrame:
    """Current customers ⋈ current accounts ⋈ all transactions, repeats kept."""
    owners = current_customers.select("customer_id", "notify_preference",
                                      F.col("last_updated").alias("customer_event_time"))
    accts = current_accounts.select("account_id", "customer_id",
                                    F.col("last_updated").alias("account_event_time"))
    txns = transactions.select("account_id", F.col("amount").alias("transaction_amount"),
                               F.col("event_time").alias("transaction_event_time"))
    return (owners.join(accts, on="customer_id").join(txns, on="account_id")
            .select(*JOIN_COLUMNS))


def three_way_join_all_versions(customers: DataFrame, accounts: DataFrame,
                                transactions: DataFrame) -> DataFrame:
    """Every customer version with every account version naming it and every transaction.

    An account has as many rows as its version pairs times its transactions, so one
    busy account can hold nearly all rows. Its transactions are dealt over as many
    parts as that product needs, and each part is joined by itself.
    """
    c = customers.select("customer_id", "notify_preference",
                         F.col("event_time").alias("customer_event_time"))
    a = accounts.select("account_id", "customer_id",
                        F.col("event_time").alias("account_event_time"))
    t = transactions.select("seq", "account_id", F.col("amount").alias("transaction_amount"),
                            F.col("event_time").alias("transaction_event_time"))
    versions = c.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_versions"))
    pairs = a.join(versions, on="customer_id").groupBy("account_id").agg(F.sum("_versions").alias("_pairs"))
    size = F.col("_pairs").cast("double") * F.col("_rows")
    busy = (t.groupBy("account_id").agg(F.count(F.lit(1)).alias("_rows")).join(pairs, on="account_id")
            .select("account_id", F.least(F.ceil(size / JOINED_ROWS_PER_PART), F.col("_rows")).alias("_parts"))
            .where(F.col("_parts") > 1))
    parts = F.coalesce("_parts", F.lit(1))
    # A fixed number of partitions: their input is small, but not what they are joined to.
    partitions = int(t.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (t.join(busy, on="account_id", how="left").withColumn("_part", F.pmod(F.xxhash64("seq"), parts))
             .drop("_parts", "seq").repartition(partitions, "account_id", "_part"))
    versioned = c.join(a, on="customer_id").join(busy, on="account_id", how="left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return versioned.join(dealt.hint("merge"), on=["account_id", "_part"]).select(*JOIN_COLUMNS)


def current_tables(customers: DataFrame, accounts: DataFrame, transactions: DataFrame):
    """(current customers, current accounts, latest transaction per account)."""
    return (upsert_customers(customers), upsert_accounts(accounts),
            latest_transaction(transactions))
