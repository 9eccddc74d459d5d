"""Batch queries over a folder of captured feeds.

Every function takes ``(spark, base)``, where ``base`` holds the four feed
tables, and returns a DataFrame; nothing is collected. They compose the
operators of :mod:`acctflow.operators` and read whole tables.
"""

from __future__ import annotations

import functools
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.functions import parsing as P
from acctflow.operators import decode as D
from acctflow.operators import forecast as FC
from acctflow.operators import history as H
from acctflow.operators import joins as J
from acctflow.operators import reports as R
from acctflow.operators import scoring as S
from acctflow.operators import summaries as SM
from acctflow.operators import tables as TB
from acctflow.operators import windows as W
from acctflow.operators.scan import Scan, keyed_scan, seq_bucketing
from acctflow.session import scratch_path
from acctflow.sources import feeds

AS_OF_CUTOFF = datetime(2026, 3, 9, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2026, 3, 12, tzinfo=timezone.utc)
FORECAST_HORIZON = timedelta(days=3)


def _buckets(spark: SparkSession, base: str, *topics: str, column: str = "seq"):
    """Bucket bounds for ordered scans, from the raw feeds' footer statistics."""
    return seq_bucketing(*[feeds.read_feed(spark, base, t) for t in topics], column=column)


def _decoded(spark: SparkSession, base: str, topic: str) -> DataFrame:
    return D.decode(feeds.read_feed(spark, base, topic), topic)


def customers(spark, base):
    return _decoded(spark, base, feeds.CUSTOMERS)


def accounts(spark, base):
    return _decoded(spark, base, feeds.ACCOUNTS)


def transactions(spark, base):
    return _decoded(spark, base, feeds.TRANSACTIONS)


def visits(spark, base):
    return _decoded(spark, base, feeds.VISITS)


# Decoding and validation ---------------------------------------------------

def decode_customers(spark, base):
    """Accepted customer messages as typed rows; rejected lines are left out."""
    return customers(spark, base)


def decode_accounts(spark, base):
    """Accepted account messages as typed rows; quotes do not protect commas."""
    return accounts(spark, base)


def decode_transactions(spark, base):
    """Accepted transaction messages as typed rows, event time kept as written wall-clock time."""
    return transactions(spark, base)


def decode_visits(spark, base):
    """Accepted visit messages as typed rows, event time an instant with its offset applied."""
    return visits(spark, base)


def validate_messages(spark, base, mode="rejects", rejects_path=None):
    """Every rejected message of the four topics with its first failing check.

    In rejects mode the messages go to a rejects table (at ``rejects_path``, which must not exist
    yet, or in a new folder) and are returned from it. In strict mode the first one fails the job.
    """
    if mode == "strict":
        checked = [D.with_decoding(feeds.read_feed(spark, base, t), t).select(F.lit(t).alias("topic"), "seq", "value", "reason")
                   for t in feeds.TOPICS]
        return D.strict(functools.reduce(DataFrame.unionByName, checked)).where(F.col("reason").isNotNull())
    if mode != "rejects":
        raise ValueError(f"unknown mode {mode}")
    rejected = functools.reduce(DataFrame.unionByName, [D.rejected(feeds.read_feed(spark, base, t), t) for t in feeds.TOPICS])
    path = rejects_path or scratch_path(spark, "rejects")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def reject_counts(spark, base):
    """Rejected rows per topic and reason, with their share of the topic's rows."""
    parts = []
    for topic in feeds.TOPICS:
        checked = D.with_decoding(feeds.read_feed(spark, base, topic), topic)
        parts.append(checked.groupBy(F.lit(topic).alias("topic"), "reason")
                     .agg(F.count(F.lit(1)).alias("rows")))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    total = F.sum("rows").over(Window.partitionBy("topic"))
    return (counted.withColumn("_total", total).where(F.col("reason").isNotNull())
            .select("topic", "reason", F.col("rows").alias("rejected_rows"),
                    (F.col("rows") / F.col("_total")).alias("rejected_share")))


def split_fields(spark, base):
    """Each raw transaction line split at commas after trailing commas are removed."""
    raw = feeds.read_feed(spark, base, feeds.TRANSACTIONS)
    fields = P.split_fields(F.col("value"))
    return raw.select("seq", fields.alias("fields"), F.size(fields).alias("_n")).select(
        "seq", "fields", F.when(F.col("fields").isNotNull(), F.col("_n")).cast("int")
        .alias("field_count"))


def _with_fields(spark, base, topic, at_least):
    raw = feeds.read_feed(spark, base, topic)
    return (raw.select("seq", P.split_fields(F.col("value")).alias("fields"))
            .where(F.size("fields") >= at_least))


def parse_integers(spark, base):
    """The two integer fields of transaction lines, strictly parsed as 32-bit integers or null."""
    rows = _with_fields(spark, base, feeds.TRANSACTIONS, 2)
    a, m = P.field(F.col("fields"), 1), P.field(F.col("fields"), 2)
    return rows.select("seq", a.alias("account_text"), m.alias("amount_text"),
                       P.parse_int32(a).alias("account_id"), P.parse_int32(m).alias("amount"))


def parse_flags(spark, base):
    """The customer notify flag: true only for the text true in any letter case."""
    rows = _with_fields(spark, base, feeds.CUSTOMERS, 3)
    flag = P.field(F.col("fields"), 3)
    return rows.select("seq", flag.alias("flag_text"), P.parse_flag(flag).alias("notify_preference"))


def parse_local_times(spark, base):
    """Transaction event times read as wall-clock time: the offset is required but dropped."""
    rows = _with_fields(spark, base, feeds.TRANSACTIONS, 1)
    text = F.element_at("fields", -1)
    return rows.select("seq", text.alias("time_text"), P.parse_local_time(text).alias("event_time"))


def parse_instants(spark, base):
    """Visit event times read as instants: the offset is applied, a region name ignored."""
    rows = _with_fields(spark, base, feeds.VISITS, 1)
    text = F.element_at("fields", -1)
    return rows.select("seq", text.alias("time_text"), P.parse_instant(text).alias("event_time"))


def epoch_times(spark, base):
    """Transaction event times as epoch milliseconds and seconds, the wall-clock time read as UTC."""
    t = transactions(spark, base)
    return t.select("seq", "event_time",
                    P.epoch_millis(F.col("event_time")).alias("event_millis"),
                    P.epoch_seconds(F.col("event_time")).alias("event_seconds"))


def project_fields(spark, base):
    """Only the visit counts of decoded visits."""
    return visits(spark, base).select("seq", "visit_count")


def tag_trigger(spark, base):
    """Every decoded event tagged CUST, ACCT or TRAN with its key and its own event time."""
    return S.tag_triggers(customers(spark, base), accounts(spark, base), transactions(spark, base))


def union_streams(spark, base):
    """Raw account and transaction messages as one log, duplicates and nulls kept."""
    parts = [feeds.read_feed(spark, base, t).select("seq", F.lit(t).alias("topic"),
                                                    "arrival_time", "value")
             for t in (feeds.ACCOUNTS, feeds.TRANSACTIONS)]
    return parts[0].unionByName(parts[1])


# Current tables and histories -----------------------------------------------

def upsert_customers(spark, base):
    """The current customers table: per id the message that arrived last."""
    return TB.upsert_customers(customers(spark, base))


def upsert_accounts(spark, base):
    """The current accounts table: per id the message that arrived last, owner included."""
    return TB.upsert_accounts(accounts(spark, base))


def append_transactions(spark, base):
    """The transaction history: every accepted transaction, re-sent copies included."""
    return TB.append_history(transactions(spark, base))


def latest_transaction(spark, base):
    """Per account, the transaction with the newest event time (then the latest arrival)."""
    return TB.latest_transaction(transactions(spark, base))


def account_history(spark, base):
    """Every transaction ranked within its account, newest event time first."""
    return TB.account_history(transactions(spark, base), time_bucketing=_buckets(
        spark, base, feeds.TRANSACTIONS, column="arrival_time"))


def customer_accounts(spark, base):
    """Per owner, the current account ids in ascending order."""
    return TB.customer_accounts(TB.upsert_accounts(accounts(spark, base)))


def lookup_customers(spark, base):
    """The current rows of the customers that account messages name."""
    return TB.lookup(TB.upsert_customers(customers(spark, base)), accounts(spark, base),
                     "customer_id")


def lookup_accounts(spark, base):
    """The current rows of the accounts that transactions name."""
    return TB.lookup(TB.upsert_accounts(accounts(spark, base)), transactions(spark, base),
                     "account_id")


def export_encoding(spark, base):
    """The current customers in stored text form: flags as 1 or 0, times as ISO UTC text."""
    return R.export_customers(TB.upsert_customers(customers(spark, base)))


# Windows and aggregates -----------------------------------------------------

def _metrics(spark, base):
    return W.running_metrics(transactions(spark, base),
                             bucketing=_buckets(spark, base, feeds.TRANSACTIONS))


def running_total(spark, base):
    """On each transaction, its account's 64-bit total so far in arrival order."""
    rows = transactions(spark, base).select("seq", "account_id", "amount")
    return keyed_scan(rows, ["account_id"], "seq", [Scan("running_total", "sum", F.col("amount").cast("long"))],
                      bucketing=_buckets(spark, base, feeds.TRANSACTIONS))


def moving_average(spark, base):
    """On each transaction, the mean of its account's last 50 amounts, this one included."""
    return _metrics(spark, base).select("seq", "account_id", "amount", "window_size",
                                        "moving_average")


def keyed_stream(spark, base):
    """Running total and last-50 average of each transaction, from one keyed pass."""
    return _metrics(spark, base).select("seq", "account_id", "running_total",
                                        F.col("moving_average").alias("average_last_50"))


def _with_inputs(spark, base, totals, keys, inputs):
    """The aggregate, and with ``inputs`` also the amounts it covers, in numbered chunks."""
    if not inputs:
        return totals
    return W.with_inputs(totals, transactions(spark, base), keys, F.col("amount"),
                         bucketing=_buckets(spark, base, feeds.TRANSACTIONS))


def keyed_sum(spark, base, inputs=False):
    """Per account, the 64-bit sum of all amounts and the number of transactions."""
    totals = W.keyed_totals(transactions(spark, base), "account_id", F.col("amount"))
    return _with_inputs(spark, base, totals, ["account_id"], inputs)


def keyed_average(spark, base, inputs=False):
    """Per account, the exact sum of amounts divided by the number of transactions."""
    averages = W.keyed_average(transactions(spark, base), "account_id", F.col("amount"))
    return _with_inputs(spark, base, averages, ["account_id"], inputs)


def global_sum(spark, base, inputs=False):
    """The 64-bit sum of all transaction amounts and their number."""
    return _with_inputs(spark, base, W.global_totals(transactions(spark, base), F.col("amount")), [], inputs)


def global_average(spark, base, inputs=False):
    """The mean of all transaction amounts, from the exact sum."""
    return _with_inputs(spark, base, W.global_average(transactions(spark, base), F.col("amount")), [], inputs)


def custom_measure(spark, base, measure=None):
    """Per account, the 64-bit sum of a caller's integer measure (default: the amount)
    next to the sum of the constant measure 1, which counts the rows."""
    t = transactions(spark, base)
    measure = F.col("amount") if measure is None else measure
    return t.groupBy("account_id").agg(F.sum(measure.cast("long")).alias("amount_total"),
                                       F.sum(F.lit(1).cast("long")).alias("row_measure_total"))


def count_window_sum(spark, base):
    """The sum of each ten consecutive transaction amounts in arrival order."""
    return W.count_window_sum(transactions(spark, base), F.col("amount"),
                              bucketing=_buckets(spark, base, feeds.TRANSACTIONS))


def total_summing(spark, base):
    """Accounts and transactions merged in seq order; sum of the first field per ten records."""
    merged = (accounts(spark, base).select("seq", "account_id")
              .unionByName(transactions(spark, base).select("seq", "account_id")))
    return R.with_sum_lines(W.count_window_sum(
        merged, F.col("account_id"), bucketing=_buckets(spark, base, feeds.ACCOUNTS, feeds.TRANSACTIONS)))


def visit_counting(spark, base):
    return W.time_window_totals(visits(spark, base), "arrival_time", "visit_count")


def visit_totals(spark, base):
    """Visit counts summed per 30-second window of arrival time."""
    return visit_counting(spark, base).select("window_start", "window_end", "visit_total")


def visit_averages(spark, base):
    """Mean visit count per message in each 30-second window of arrival time."""
    return visit_counting(spark, base).select("window_start", "window_end", "visit_average")


def event_time_windows(spark, base):
    """Visit totals per 30-second window of the payload's event time, late visits included."""
    return W.time_window_totals(visits(spark, base), "event_time", "visit_count").select(
        "window_start", "window_end", "visit_total", "message_count")


def aggregate_report(spark, base):
    """The printed total and average lines of each visit window, with the counts consumed."""
    return R.aggregate_report(
        W.time_window_report_rows(visits(spark, base), "arrival_time", "visit_count"))


# Joins ------------------------------------------------------------------

def _enriched(spark, base, t, a):
    return J.enrich_transactions(t, a, bucketing=_buckets(spark, base, feeds.ACCOUNTS,
                                                          feeds.TRANSACTIONS))


def enrich_transactions(spark, base):
    """Each transaction with its account as stored when it arrived, or empty."""
    return _enriched(spark, base, transactions(spark, base), accounts(spark, base))


def unresolved_transactions(spark, base):
    """Transactions whose account was unknown when they arrived, and whether it came later."""
    a = accounts(spark, base)
    return J.unresolved_transactions(_enriched(spark, base, transactions(spark, base), a), a)


def record_report(spark, base):
    """Each enriched transaction as one printed record line."""
    return R.record_report(enrich_transactions(spark, base))


def transaction_processing(spark, base):
    """Running total, last-50 average and the as-of account of every transaction."""
    metrics = W.running_metrics(transactions(spark, base), accounts=accounts(spark, base),
                                bucketing=_buckets(spark, base, feeds.ACCOUNTS, feeds.TRANSACTIONS))
    return metrics.select(
        "seq", "account_id", "amount", "event_time", "running_total",
        F.col("moving_average").alias("average_last_50"), "owner_customer_id", "account_message")


def three_way_join(spark, base):
    """Current customers joined to their current accounts and all of those accounts' transactions."""
    return J.three_way_join(TB.upsert_customers(customers(spark, base)),
                            TB.upsert_accounts(accounts(spark, base)), transactions(spark, base))


def three_way_join_all_versions(spark, base):
    """Every customer version joined to every account version naming it and every transaction of it."""
    return J.three_way_join_all_versions(customers(spark, base), accounts(spark, base),
                                         transactions(spark, base))


# Scoring ------------------------------------------------------------------

def _current(spark, base):
    return J.current_tables(customers(spark, base), accounts(spark, base),
                            transactions(spark, base))


def value_rule(spark, base):
    """Per current customer: notify flag, number of qualifying accounts and HIGH or LOW."""
    return S.value_rule(*_current(spark, base))


def customer_value_snapshot(spark, base):
    """Which current customers are high value now."""
    return S.customer_value_snapshot(*_current(spark, base))


def update_provenance(spark, base):
    """Per current account with owner and latest transaction, which of the three changed last."""
    return S.update_provenance(*_current(spark, base)).drop("notify_preference", "amount")


def customer_value_aggregate(spark, base):
    """Per customer, the value folded from the joined current rows, with the provenance of the last row."""
    return S.customer_value_aggregate(S.update_provenance(*_current(spark, base)))


_SCORED_TOPICS = (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS)


def _typed_for_scoring(spark, base):
    """The three scored feeds, parsed once: the scans read each of them several times."""
    return (S.materialize(customers(spark, base).select("seq", "customer_id", "notify_preference", "event_time")),
            S.materialize(accounts(spark, base).select("seq", "account_id", "customer_id", "event_time")),
            S.materialize(transactions(spark, base).select("seq", "account_id", "amount", "event_time")))


def _event_buckets(spark, base, typed):
    return S.event_buckets(*typed, bounds=_buckets(spark, base, *_SCORED_TOPICS))


def _scored(spark, base):
    """The score after every event, and the buckets that its scans used."""
    typed = _typed_for_scoring(spark, base)
    bucketing = _event_buckets(spark, base, typed)
    return S.customer_value_changes(*typed, bucketing=bucketing), bucketing


def customer_value_changes(spark, base):
    """A HIGH or LOW score after every event that resolves to a known customer."""
    return _scored(spark, base)[0]


def upsert_customer_value(spark, base):
    """The stored customer value table: each customer's last per-event score."""
    return S.upsert_customer_value(customer_value_changes(spark, base))


def customer_value_by_lookups(spark, base):
    return upsert_customer_value(spark, base)


def resolved_triggers(spark, base):
    """The events that resolve to a known customer at their time, with that customer."""
    return S.resolved_triggers(customer_value_changes(spark, base))


def customer_value_drift(spark, base):
    """Customers whose stored per-event score differs from a fresh snapshot score."""
    typed = _typed_for_scoring(spark, base)
    changes = S.customer_value_changes(*typed, bucketing=_event_buckets(spark, base, typed))
    return S.customer_value_drift(S.upsert_customer_value(changes), S.customer_value_snapshot(*J.current_tables(*typed)))


def customer_value_as_of(spark, base, cutoff: datetime = AS_OF_CUTOFF):
    """The snapshot score over only the messages that had arrived before ``cutoff``."""
    def arrived(topic):
        raw = feeds.read_feed(spark, base, topic).where(F.col("arrival_time") < F.lit(cutoff))
        return D.decode(raw, topic)
    return S.customer_value_snapshot(*J.current_tables(
        arrived(feeds.CUSTOMERS), arrived(feeds.ACCOUNTS), arrived(feeds.TRANSACTIONS)))


def _profiles(spark, base, source):
    c, a, t = _typed_for_scoring(spark, base)
    bucketing = _event_buckets(spark, base, (c, a, t))
    changes = S.customer_value_changes(c, a, t, bucketing=bucketing)
    changes = S.materialize(changes.where(F.col("update_source") == source).select("seq", "customer_id", "update_source"))
    return S.trigger_profiles(changes, a, t, source, bucketing)


def value_on_customer(spark, base):
    """Per customer event: the customer's accounts then, each with its latest transaction."""
    return _profiles(spark, base, S.CUST)


def value_on_account(spark, base):
    """Per resolved account event: the named customer's accounts, the incoming one included."""
    return _profiles(spark, base, S.ACCT)


def value_on_transaction(spark, base):
    """Per resolved transaction: the owner's accounts, the trigger counting as its own latest."""
    return _profiles(spark, base, S.TRAN)


def owner_moves(spark, base):
    """Every change of an account's owner, in arrival order, with the former owner."""
    return TB.owner_moves(accounts(spark, base), bucketing=_buckets(spark, base, feeds.ACCOUNTS))


def late_transactions(spark, base):
    """Transactions that arrived behind their account's latest by event time, and by how much."""
    return TB.late_transactions(transactions(spark, base),
                                bucketing=_buckets(spark, base, feeds.TRANSACTIONS))


# Summaries ------------------------------------------------------------------

def account_activity_summary(spark, base):
    """Per account: first and last transaction arrival, count, total and number of owner changes."""
    a = accounts(spark, base)
    return SM.account_activity(a, transactions(spark, base), owner_moves(spark, base))


def account_daily_statements(spark, base):
    """Per account and day: opening total, that day's transactions and closing total."""
    return SM.daily_statements(transactions(spark, base))


def customer_turnover(spark, base):
    """Per customer, the transactions of accounts owned when each arrived."""
    return SM.customer_turnover(enrich_transactions(spark, base))


def customer_profiles(spark, base):
    """One document per current customer with value and owned accounts."""
    return SM.customer_profiles(*_current(spark, base))


def customer_value_history(spark, base):
    """Per customer, the intervals of arrival order during which the per-event score was HIGH."""
    sources = {S.CUST: feeds.CUSTOMERS, S.ACCT: feeds.ACCOUNTS, S.TRAN: feeds.TRANSACTIONS}
    arrivals = [feeds.read_feed(spark, base, topic).select(F.lit(source).alias("update_source"), "seq", "arrival_time")
                for source, topic in sources.items()]
    changes, bucketing = _scored(spark, base)
    return SM.high_value_intervals(S.materialize(changes.drop("last_updated")),
                                   arrivals[0].unionByName(arrivals[1]).unionByName(arrivals[2]), bucketing)


def resent_messages(spark, base):
    """Message lines that a topic delivered more than once."""
    return SM.resent_messages({t: feeds.read_feed(spark, base, t) for t in feeds.TOPICS})


def customer_versions(spark, base):
    """Every version of each customer's details, with the arrivals between which it held."""
    return H.customer_versions(customers(spark, base), _buckets(spark, base, feeds.CUSTOMERS))


def customer_groups(spark, base):
    """Customers connected through accounts that they shared or handed over."""
    return H.customer_groups(accounts(spark, base))


def unusual_transactions(spark, base):
    """Transactions far outside the range of the 50 before them on their account."""
    metrics = W.running_metrics(transactions(spark, base), window=H.COMPARED + 1, inputs=True,
                                bucketing=_buckets(spark, base, feeds.TRANSACTIONS))
    return H.unusual_amounts(metrics)


def hourly_activity(spark, base):
    """Visits, transactions, active accounts and new customers and accounts in every hour of arrival."""
    return H.hourly_activity(customers(spark, base), accounts(spark, base), transactions(spark, base), visits(spark, base))


def customers_by_state(spark, base):
    """Customers, high-value customers and turnover of each state."""
    return H.customers_by_state(upsert_customers(spark, base), customer_value_snapshot(spark, base), customer_turnover(spark, base))


def customer_value_forecast(spark, base, cutoff: datetime = FORECAST_CUTOFF, horizon: timedelta = FORECAST_HORIZON):
    """Each customer's value at ``cutoff`` and the chance that it is HIGH one ``horizon`` later."""
    return FC.forecast_values(customers(spark, base), accounts(spark, base), transactions(spark, base), cutoff, horizon)
