"""Customer value: HIGH or LOW, as a snapshot and after every event.

The rule: a customer is HIGH when their notify preference is true and the
latest transaction (by event time, then arrival) of at least one account they
own has an amount strictly above the threshold; otherwise LOW. An account
without transactions never qualifies, and a customer without accounts is LOW.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.operators.scan import (Buckets, Scan, bucket_of, busy_keys, keyed_scan, rows_per_bucket_for, sampled_share,
                                    seq_bucketing)
from acctflow.session import scratch_path

THRESHOLD = 50
LATEST_TYPE = "struct<t:timestamp_ntz,s:bigint,amount:int>"
HIGH, LOW = "HIGH", "LOW"
CUST, ACCT, TRAN = "CUST", "ACCT", "TRAN"


def value_label(high: Column) -> Column:
    return F.when(high, F.lit(HIGH)).otherwise(F.lit(LOW))


def value_rule(current_customers: DataFrame, current_accounts: DataFrame,
               latest: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per current customer: notify flag, number of qualifying accounts and the value."""
    qualifying = (current_accounts.select("account_id", "customer_id")
                  .join(latest.select("account_id", "amount"), on="account_id", how="inner")
                  .where(F.col("amount") > threshold)
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).cast("int").alias("qualifying_accounts")))
    return (current_customers.select("customer_id", "notify_preference")
            .join(qualifying, on="customer_id", how="left")
            .select("customer_id", "notify_preference",
                    F.coalesce("qualifying_accounts", F.lit(0)).alias("qualifying_accounts"))
            .withColumn("value", value_label(F.col("notify_preference")
                                             & (F.col("qualifying_accounts") >= 1))))


def customer_value_snapshot(current_customers: DataFrame, current_accounts: DataFrame,
                            latest: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Which current customers are high value now."""
    return value_rule(current_customers, current_accounts, latest, threshold).select(
        "customer_id", "value")


def update_provenance(current_customers: DataFrame, current_accounts: DataFrame,
                      latest: DataFrame) -> DataFrame:
    """Which of customer, account and latest transaction changed last, with strict comparisons.

    ACCT when the account time is strictly the newest, else TRAN when the
    transaction time is, else CUST; ties therefore give CUST.
    """
    rows = (current_accounts.select("account_id", "customer_id",
                                    F.col("last_updated").alias("account_time"))
            .join(current_customers.select("customer_id", "notify_preference",
                                           F.col("last_updated").alias("customer_time")),
                  on="customer_id")
            .join(latest.select("account_id", "amount",
                                F.col("event_time").alias("transaction_time")),
                  on="account_id"))
    a, t, c = F.col("account_time"), F.col("transaction_time"), F.col("customer_time")
    source = (F.when((a > t) & (a > c), F.lit(ACCT))
              .when((t > a) & (t > c), F.lit(TRAN))
              .otherwise(F.lit(CUST)))
    when_chosen = (F.when(source == ACCT, a).when(source == TRAN, t).otherwise(c))
    return rows.select("customer_id", "account_id", "customer_time", "account_time",
                       "transaction_time", source.alias("update_source"),
                       when_chosen.alias("provenance_time"), "notify_preference", "amount")


def customer_value_aggregate(provenance: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Fold each customer's joined rows to one value and the provenance of the last row.

    Rows are ordered by the newest of their three times, then by account id; the
    fold takes HIGH once any row qualifies (with notify on) and the provenance of
    the last row.
    """
    newest = F.greatest("customer_time", "account_time", "transaction_time")
    return (provenance.groupBy("customer_id")
            .agg(F.max(F.col("notify_preference") & (F.col("amount") > threshold)).alias("_high"),
                 F.max(F.struct(newest.alias("t"), F.col("account_id").alias("a"),
                                F.col("update_source").alias("s"),
                                F.col("provenance_time").alias("p"))).alias("_last"))
            .select("customer_id", value_label(F.col("_high")).alias("value"),
                    F.col("_last.s").alias("update_source"),
                    F.col("_last.p").alias("last_updated")))


def tag_triggers(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every decoded event with its kind, its key and its own event time."""
    return (customers.select("seq", F.lit(CUST).alias("update_source"),
                             F.col("customer_id").alias("key_id"),
                             F.col("event_time").alias("last_updated"))
            .unionByName(accounts.select("seq", F.lit(ACCT).alias("update_source"),
                                         F.col("account_id").alias("key_id"),
                                         F.col("event_time").alias("last_updated")))
            .unionByName(transactions.select("seq", F.lit(TRAN).alias("update_source"),
                                             F.col("account_id").alias("key_id"),
                                             F.col("event_time").alias("last_updated"))))


def _latest_struct(event_time: Column, seq: Column, amount: Column) -> Column:
    return F.struct(event_time.alias("t"), seq.alias("s"), amount.alias("amount"))


def event_buckets(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                  rows_per_bucket: int | None = None, bounds: Buckets | None = None) -> Buckets:
    """Buckets of ``seq`` for the scans here, with the accounts and customers that have very many events.

    A customer's events are their own messages and the events of all accounts that ever named them.
    ``bounds`` are known bounds of ``seq``.
    """
    bounds = bounds or seq_bucketing(customers, accounts, transactions, rows_per_bucket=rows_per_bucket)
    if bounds.busy is not None:
        return bounds
    per_bucket = rows_per_bucket_for(transactions, rows_per_bucket)
    few = [rows.select(key).sample(sampled_share(per_bucket), seed=1) for rows, key in (
        (customers, "customer_id"), (accounts, "account_id"), (transactions, "account_id"))]
    by_account = few[1].unionByName(few[2]).groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    of_owner = accounts.select("account_id", "customer_id").join(by_account, "account_id").distinct()
    by_customer = of_owner.select("customer_id", "rows").unionByName(few[0].withColumn("rows", F.lit(1).cast("long")))
    return bounds._replace(busy={"account_id": busy_keys(by_account, "account_id", per_bucket),
                                 "customer_id": busy_keys(by_customer, "customer_id", per_bucket)})


def account_states(accounts: DataFrame, transactions: DataFrame,
                   bucketing: tuple[int, int], saved: DataFrame | None = None) -> DataFrame:
    """Account and transaction events in ``seq`` order with each account's state.

    For every event of an account: its owner and latest transaction just before
    and just after applying the event. The latest transaction is the greatest
    (event_time, seq) so far, so a late transaction never becomes latest.
    ``saved`` (see :func:`account_summary`) is each account's state before these events.
    """
    events = accounts.select("seq", "account_id", F.col("customer_id").alias("_owner"), "event_time").unionByName(
        transactions.select("seq", "account_id", "event_time", "amount"), allowMissingColumns=True)
    latest = F.when(F.col("_owner").isNull(), _latest_struct(F.col("event_time"), F.col("seq"), F.col("amount")))
    if saved is not None:  # one row ahead of the account's first event
        events = events.unionByName(saved.select(
            F.lit(bucketing[0] - 1).alias("seq"), "account_id", F.col("owner").alias("_owner"),
            F.col("latest").alias("_saved"), F.lit(True).alias("_ahead")), allowMissingColumns=True)
        latest = F.when(F.col("_ahead"), F.col("_saved")).otherwise(latest)
    states = keyed_scan(
        events, ["account_id"], "seq",
        [Scan("owner_before", "last", F.col("_owner"), inclusive=False),
         Scan("owner", "last", F.col("_owner")),
         Scan("latest_before", "max", latest, inclusive=False),
         Scan("latest", "max", latest)],
        bucketing=bucketing, bucket=bucket_of(F.col("seq"), *bucketing[:2]))
    if saved is not None:
        states = states.where(F.col("_ahead").isNull())
    return states.withColumn("update_source", F.when(F.col("_owner").isNull(), F.lit(TRAN)).otherwise(F.lit(ACCT)))


def account_summary(accounts: DataFrame, transactions: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Each account's ``owner`` and ``latest`` transaction after these events and the ``saved`` state."""
    owner = F.struct(F.col("seq").alias("s"), F.col("customer_id").alias("owner"))
    latest = _latest_struct(F.col("event_time"), F.col("seq"), F.col("amount"))
    rows = accounts.select("account_id", owner.alias("o")).unionByName(
        transactions.select("account_id", latest.alias("latest")), allowMissingColumns=True)
    if saved is not None:  # a null seq sorts first
        rows = rows.unionByName(saved.select(
            "account_id", F.struct(F.lit(None).cast("long").alias("s"), "owner").alias("o"), "latest"))
    return rows.groupBy("account_id").agg(F.max("o").getField("owner").alias("owner"), F.max("latest").alias("latest"))


def _qualifies(latest: Column, threshold: int) -> Column:
    return F.coalesce(latest.getField("amount") > threshold, F.lit(False)).cast("int")


def contribution_changes(states: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per account event, the change it makes to owners' counts of qualifying accounts.

    A move sends the former owner a silent row removing the account's old
    contribution; the current owner gets one scored row per event. For a
    transaction, ``adjust`` lets the trigger count as its account's latest for
    this one score only.
    """
    q_before = _qualifies(F.col("latest_before"), threshold)
    q_after = _qualifies(F.col("latest"), threshold)
    moved = F.col("owner_before").isNotNull() & (F.col("owner_before") != F.col("owner"))
    same = F.col("owner_before").isNotNull() & (F.col("owner_before") == F.col("owner"))
    trigger_flag = F.coalesce(F.col("amount") > threshold, F.lit(False)).cast("int")
    adjust = F.when(F.col("update_source") == TRAN, trigger_flag - q_after).otherwise(F.lit(0))
    row_type = "struct<customer_id:int,delta:int,adjust:int,silent:boolean>"
    silent_row = F.when(moved, F.struct(F.col("owner_before").alias("customer_id"),
                                        (-q_before).alias("delta"), F.lit(0).alias("adjust"),
                                        F.lit(True).alias("silent"))).cast(row_type)
    scored_row = F.when(F.col("owner").isNotNull(), F.struct(
        F.col("owner").alias("customer_id"),
        (q_after - F.when(same, q_before).otherwise(F.lit(0))).alias("delta"),
        adjust.alias("adjust"), F.lit(False).alias("silent"))).cast(row_type)
    return (states
            .select("seq", "update_source", "event_time",
                    F.explode(F.filter(F.array(silent_row, scored_row), lambda r: r.isNotNull()))
                    .alias("r"))
            .select("seq", "update_source", "event_time", "r.*"))


def customer_value_changes(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                           threshold: int = THRESHOLD,
                           rows_per_bucket: int | None = None,
                           bucketing: tuple[int, int] | None = None) -> DataFrame:
    """One score per event that resolves to a known customer, in the state as of that event.

    Two keyed passes in ``seq`` order: by account, to track each account's
    owner and whether its latest transaction qualifies; then by customer, to keep
    a running count of qualifying accounts and the notify preference. Per-key
    state is constant, and both passes split hot keys over many tasks.
    """
    bucketing = bucketing or event_buckets(customers, accounts, transactions, rows_per_bucket)
    return score_events(customer_events(customers, accounts, transactions, bucketing, threshold), bucketing)


def customer_events(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                    bucketing: tuple[int, int], threshold: int = THRESHOLD,
                    saved: DataFrame | None = None) -> DataFrame:
    """What each event changes for a customer: the count of qualifying accounts or the notify preference.

    ``saved`` is the accounts' state before these events.
    """
    changes = contribution_changes(account_states(accounts, transactions, bucketing, saved), threshold)
    cust = customers.select(
        "seq", F.lit(CUST).alias("update_source"), "event_time", "customer_id",
        F.lit(0).alias("delta"), F.lit(0).alias("adjust"), F.lit(False).alias("silent"),
        F.col("notify_preference").alias("_notify"))
    return changes.withColumn("_notify", F.lit(None).cast("boolean")).unionByName(cust)


def customer_summary(events: DataFrame) -> DataFrame:
    """Each customer's ``notify`` preference and count of ``qualifying`` accounts after these events."""
    told = F.when(F.col("_notify").isNotNull(), F.struct("seq", "_notify"))
    return events.groupBy("customer_id").agg(F.max(told).getField("_notify").alias("notify"),
                                             F.sum("delta").cast("int").alias("qualifying"))


def with_saved_customers(events: DataFrame, saved: DataFrame, bucketing: tuple[int, int]) -> DataFrame:
    """The events of :func:`customer_events` after one silent row per customer with its saved state."""
    return events.unionByName(saved.select(
        F.lit(bucketing[0] - 1).alias("seq"), "customer_id", F.col("qualifying").alias("delta"),
        F.lit(0).alias("adjust"), F.lit(True).alias("silent"), F.col("notify").alias("_notify")), allowMissingColumns=True)


def score_events(events: DataFrame, bucketing: tuple[int, int]) -> DataFrame:
    """HIGH or LOW after each event of a known customer."""
    scored = keyed_scan(events, ["customer_id"], "seq",
                        [Scan("_qualifying", "sum", F.col("delta")),
                         Scan("_notify_now", "last", F.col("_notify"))],
                        bucketing=bucketing, bucket=bucket_of(F.col("seq"), *bucketing[:2]))
    high = F.col("_notify_now") & ((F.col("_qualifying") + F.col("adjust")) > 0)
    return (scored.where(~F.col("silent") & F.col("_notify_now").isNotNull())
            .select("seq", "customer_id", value_label(high).alias("value"),
                    "update_source", F.col("event_time").alias("last_updated")))


def upsert_customer_value(changes: DataFrame) -> DataFrame:
    """Each customer's last score by ``seq``: value, source and the trigger's time."""
    return (changes.groupBy("customer_id")
            .agg(F.max(F.struct("seq", "value", "update_source", "last_updated")).alias("_l"))
            .select("customer_id", "_l.value", "_l.update_source", "_l.last_updated"))


def resolved_triggers(changes: DataFrame) -> DataFrame:
    return changes.select("seq", "update_source", "customer_id")


def customer_value_drift(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Customers whose stored per-event score differs from a fresh snapshot score."""
    return (stored.join(snapshot.withColumnRenamed("value", "snapshot_value"), on="customer_id")
            .where(F.col("value") != F.col("snapshot_value"))
            .select("customer_id", F.col("value").alias("stored_value"), "snapshot_value",
                    "update_source", "last_updated"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Long chains of scans are cut here so that later stages, and the several
    consumers of one intermediate result, neither recompute nor re-plan it, and
    each reads only the columns it needs.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Seq beyond any real arrival, closing intervals that are still open.
OPEN_END = 2 ** 61
EXPLODE_CHUNK = 10_000


def ownership_intervals(accounts: DataFrame, bucketing: tuple[int, int]) -> DataFrame:
    """Per account event: the owner it names and the ``[start, end)`` seq range it holds.

    ``end`` is the seq of the account's next event (found by a reverse scan), or
    open when there is none.
    """
    rows = accounts.select("account_id", "customer_id", "seq", (-F.col("seq")).alias("_rev"))
    nxt = keyed_scan(rows, ["account_id"], "_rev",
                     [Scan("_next", "last", F.col("seq"), inclusive=False)],
                     bucketing=bucketing, bucket=-bucket_of(F.col("seq"), *bucketing[:2]))
    return nxt.select("account_id", "customer_id", F.col("seq").alias("start"),
                      F.coalesce("_next", F.lit(OPEN_END).cast("long")).alias("end"))


def owned_accounts_at(triggers: DataFrame, accounts: DataFrame,
                      bucketing: tuple[int, int]) -> DataFrame:
    """For each trigger ``(seq, customer_id)``, the accounts the customer owns as of it.

    No trigger is paired with every interval of its customer. Triggers are
    numbered per customer in seq order; each ownership interval becomes the range
    of trigger numbers it covers (two probes in the same numbering scan), and the
    range is expanded into exactly the rows it covers, in bounded chunks, then
    joined back on (customer, number).
    """
    intervals = ownership_intervals(accounts, bucketing)
    null_long = F.lit(None).cast("long")
    trig = triggers.select("customer_id", (F.col("seq") * 2 + 1).alias("_o"), F.col("seq").alias("_b"),
                           F.lit(1).alias("_t"), F.lit(None).cast("int").alias("account_id"),
                           null_long.alias("start"), F.lit(None).cast("string").alias("_edge"))
    starts = intervals.select("customer_id", (F.col("start") * 2).alias("_o"),
                              F.col("start").alias("_b"), F.lit(0).alias("_t"),
                              "account_id", "start", F.lit("start").alias("_edge"))
    ends = intervals.select("customer_id", (F.col("end") * 2).alias("_o"),
                            F.col("end").alias("_b"), F.lit(0).alias("_t"),
                            "account_id", "start", F.lit("end").alias("_edge"))
    numbered = keyed_scan(trig.unionByName(starts).unionByName(ends), ["customer_id"], "_o",
                          [Scan("_before", "sum", F.col("_t"), inclusive=False)],
                          bucketing=bucketing, bucket=bucket_of(F.col("_b"), *bucketing[:2]))
    numbered_triggers = numbered.where(F.col("_t") == 1).select(
        "customer_id", (F.col("_before") + 1).alias("_k"), ((F.col("_o") - 1) / 2).cast("long")
        .alias("seq"))
    first = numbered.where(F.col("_edge") == "start").select(
        "customer_id", "account_id", "start", (F.col("_before") + 1).alias("_first"))
    last = numbered.where(F.col("_edge") == "end").select(
        "customer_id", "account_id", "start", F.col("_before").alias("_last"))
    ranges = first.join(last, on=["customer_id", "account_id", "start"]).where(
        F.col("_first") <= F.col("_last"))
    chunks = ranges.select(
        "customer_id", "account_id", "_last",
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(EXPLODE_CHUNK).cast("long")))
        .alias("_c")).repartition("customer_id", "_c")
    covered = chunks.select(
        "customer_id", "account_id",
        F.explode(F.sequence(F.col("_c"), F.least(F.col("_c") + EXPLODE_CHUNK - 1, F.col("_last"))))
        .alias("_k"))
    return covered.join(numbered_triggers, on=["customer_id", "_k"]).select(
        "seq", "customer_id", "account_id")


def latest_as_of(probes: DataFrame, transactions: DataFrame,
                 bucketing: tuple[int, int]) -> DataFrame:
    """For each probe ``(seq, account_id, ...)``, the account's latest transaction as of seq.

    Latest is the greatest (event_time, seq) among transactions with seq up to
    the probe's; a transaction at the probe's own seq counts.
    """
    extra = [c for c in probes.columns if c not in ("seq", "account_id")]
    rows = probes.select("seq", "account_id", F.lit(True).alias("_probe"), *extra).unionByName(
        transactions.select("seq", "account_id", F.lit(False).alias("_probe"), F.col("event_time").alias("_t"),
                            F.col("amount").alias("_amount")), allowMissingColumns=True)
    txn = F.when(~F.col("_probe"), _latest_struct(F.col("_t"), F.col("seq"), F.col("_amount")))
    scanned = keyed_scan(rows, ["account_id"], ["seq", "_probe"], [Scan("_latest", "max", txn)],
                         bucketing=bucketing, bucket=bucket_of(F.col("seq"), *bucketing[:2]))
    return scanned.where("_probe").select("seq", "account_id", *extra,
                                          F.col("_latest.amount").alias("latest_amount"),
                                          F.col("_latest.t").alias("latest_event_time"))


def trigger_profiles(changes: DataFrame, accounts: DataFrame, transactions: DataFrame,
                     source: str, bucketing: tuple[int, int]) -> DataFrame:
    """For the resolved events of one kind: the scored customer's accounts as of each event,
    with each account's latest transaction then.

    A customer owning no account gives one row with a null account. For a
    transaction event, its own account shows the trigger itself as latest.
    """
    triggers = changes.where(F.col("update_source") == source).select("seq", "customer_id")
    owned = materialize(owned_accounts_at(triggers, accounts, bucketing))
    rows = latest_as_of(owned, transactions, bucketing)
    if source == TRAN:
        own = transactions.select("seq", F.col("account_id").alias("_own"),
                                  F.col("amount").alias("_amt"), F.col("event_time").alias("_at"))
        rows = rows.join(own, on="seq").select(
            "seq", "customer_id", "account_id",
            F.when(F.col("account_id") == F.col("_own"), F.col("_amt"))
            .otherwise(F.col("latest_amount")).alias("latest_amount"),
            F.when(F.col("account_id") == F.col("_own"), F.col("_at"))
            .otherwise(F.col("latest_event_time")).alias("latest_event_time"))
    rows = rows.select("seq", "customer_id", "account_id", "latest_amount", "latest_event_time")
    empty = (triggers.join(owned.select("seq").distinct(), on="seq", how="left_anti")
             .select("seq", "customer_id", F.lit(None).cast("int").alias("account_id"),
                     F.lit(None).cast("int").alias("latest_amount"),
                     F.lit(None).cast("timestamp_ntz").alias("latest_event_time")))
    return rows.unionByName(empty)
