"""Count windows, time windows and whole-input aggregates.

Per-account count windows (the running total and the last-50 average) are
computed together in one keyed pass: the rows of a hot account are split into
seq buckets so that they are spread over many tasks, and what each bucket
needs from earlier buckets (their sum, count and last amounts) is carried over
from a small summary table. Nothing is rescanned per row and every sum is an
exact 64-bit integer until the final division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.operators.scan import (BUCKET, Buckets, Scan, bucket_of, busy_keys, deal, keyed_scan, rows_per_bucket_for, sampled_share,
                                     seq_bucketing)

MOVING_WINDOW = 50
VISIT_WINDOW = "30 seconds"
COUNT_WINDOW = 10


def running_metrics(transactions: DataFrame, key: str = "account_id", value: str = "amount",
                    window: int = MOVING_WINDOW,
                    rows_per_bucket: int | None = None,
                    bucketing: tuple[int, int] | None = None,
                    accounts: DataFrame | None = None,
                    initial: DataFrame | None = None, inputs: bool = False) -> DataFrame:
    """Each transaction plus ``running_total``, ``window_size`` and ``moving_average``.

    ``running_total`` is the 64-bit sum of ``value`` over the key's rows up to
    and including this one by ``seq``; ``moving_average`` is the mean of the
    last ``window`` values (fewer at the start) ending with this row.

    With ``accounts``, the same keyed pass also carries the account row of
    greatest ``seq`` below each transaction, as ``owner_customer_id``,
    ``account_message`` and ``account_event_time`` (nulls when there is none),
    so the whole transaction metrics job needs one shuffle of its rows.

    ``initial`` (key, ``total``, ``count``, ``tail``, ``acct``) is what came
    before these rows for each key — the state a stream carries between
    micro-batches; the result continues from it. With ``inputs``, the values that
    ``moving_average`` covers are listed in a column of that name.
    """
    tail = window - 1
    acct_type = "struct<owner:int,message:string,event_time:timestamp_ntz>"
    rows = transactions.select("*", F.lit(True).alias("_is_txn"),
                               F.lit(None).cast(acct_type).alias("_acct"))
    if accounts is not None:
        acct_rows = accounts.select(
            "seq", F.col("account_id").alias(key),
            F.lit(False).alias("_is_txn"),
            F.struct(F.col("customer_id").alias("owner"), F.col("message").alias("message"),
                     F.col("event_time").alias("event_time")).alias("_acct"))
        rows = rows.unionByName(acct_rows, allowMissingColumns=True)
    bounds = Buckets(*(bucketing or seq_bucketing(rows, rows_per_bucket=rows_per_bucket)))
    busy = bounds.split([key])
    if busy is None:
        per_bucket = rows_per_bucket_for(rows, rows_per_bucket)
        busy = busy_keys(rows.select(key).sample(sampled_share(per_bucket), seed=1), key, per_bucket)
    # Only the rows of busy keys are split over buckets; the others have none and stay together.
    split = F.when(F.col(key).isin(busy), bucket_of(F.col("seq"), *bounds[:2])) if busy else F.lit(None).cast("long")
    rows = rows.withColumn(BUCKET, split)
    group = [key, BUCKET]
    w = Window.partitionBy(*group).orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value).cast("long")
    is_txn = F.col("_is_txn").cast("long")
    # The last ``window`` amounts are taken once only transactions are left, which are still in order.
    joined = deal(rows, group if busy else [key], bounds.rows).select(
        "*",
        F.sum(v).over(upto).alias("_l_sum"),
        F.sum(is_txn).over(upto).alias("_l_n"),
        F.last("_acct", ignorenulls=True).over(upto).alias("_l_acct"),
    ).where("_is_txn").select(
        "*",
        F.sum(v).over(w.rowsBetween(-tail, 0)).alias("_l_win"),
        *([F.collect_list(v).over(w.rowsBetween(-tail, 0)).alias("_l_values")] if inputs else []),
    )
    none = F.array().cast("array<bigint>")
    if busy:
        joined = joined.join(F.broadcast(_carried(rows.where(F.col(BUCKET).isNotNull()), group, v, tail)), on=group, how="left")
    else:
        joined = joined.withColumns({"_c_sum": F.lit(0).cast("long"), "_c_n": F.lit(0).cast("long"), "_c_tail": none,
                                     "_c_acct": F.lit(None).cast(acct_type)})
    joined = joined.withColumn("_c_tail", F.coalesce("_c_tail", none))
    if initial is not None:
        start = initial.select(F.col(key), F.col("total").alias("_i_sum"),
                               F.col("count").alias("_i_n"), F.col("tail").alias("_i_tail"),
                               F.col("acct").alias("_i_acct"))
        joined = joined.join(start, on=key, how="left").withColumns({
            "_c_sum": F.coalesce("_c_sum", F.lit(0)) + F.coalesce("_i_sum", F.lit(0)),
            "_c_n": F.coalesce("_c_n", F.lit(0)) + F.coalesce("_i_n", F.lit(0)),
            "_c_acct": F.coalesce("_c_acct", "_i_acct"),
            "_c_tail": _last_n(F.concat(F.coalesce("_i_tail", none), "_c_tail"), tail)})
    n = F.coalesce(F.col("_c_n"), F.lit(0)) + F.col("_l_n")
    size = F.least(n, F.lit(window))
    need = size - F.least(F.col("_l_n"), F.lit(window))
    tail_size = F.size("_c_tail")
    extra = F.when(need > 0, F.aggregate(
        F.slice("_c_tail", tail_size - need + 1, need), F.lit(0).cast("long"),
        lambda acc, x: acc + x)).otherwise(F.lit(0).cast("long"))
    out = [*[F.col(c) for c in transactions.columns],
           (F.coalesce(F.col("_c_sum"), F.lit(0)) + F.col("_l_sum")).alias("running_total"),
           size.cast("int").alias("window_size"),
           ((F.col("_l_win") + extra) / size).alias("moving_average")]
    if inputs:
        earlier_values = F.slice("_c_tail", F.greatest(tail_size - need + 1, F.lit(1)), need)
        out.append(F.concat(earlier_values, "_l_values").alias("inputs"))
    if accounts is not None:
        acct = F.coalesce(F.col("_l_acct"), F.col("_c_acct"))
        out += [acct.getField("owner").alias("owner_customer_id"),
                acct.getField("message").alias("account_message"),
                acct.getField("event_time").alias("account_event_time")]
    return joined.select(*out)


def _carried(rows: DataFrame, group: list[str], v: Column, tail: int) -> DataFrame:
    """What came before each (key, bucket): ``_c_sum``, ``_c_n``, ``_c_acct`` and the last ``tail`` values, ``_c_tail``.

    It has one row for each bucket of the keys whose rows are split.
    """
    # Last ``tail`` amounts of each (key, bucket), in seq order. A row_number
    # limit lets Spark cut each group to ``tail`` rows before the shuffle.
    newest = Window.partitionBy(*group).orderBy(F.col("seq").desc())
    tails = (rows.where("_is_txn").select(*group, "seq", v.alias("v"))
             .withColumn("_r", F.row_number().over(newest))
             .where(F.col("_r") <= tail)
             .groupBy(*group)
             .agg(F.sort_array(F.collect_list(F.struct("seq", "v"))).alias("_t")))
    sums = rows.groupBy(*group).agg(
        F.sum(v).alias("_b_sum"), F.sum(F.col("_is_txn").cast("long")).alias("_b_cnt"),
        F.max(F.when(F.col("_acct").isNotNull(), F.struct("seq", "_acct"))).getField("_acct")
        .alias("_b_acct"))
    before = Window.partitionBy(group[0]).orderBy(BUCKET)
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*group,
                        F.sum("_b_sum").over(earlier).alias("_c_sum"),
                        F.sum("_b_cnt").over(earlier).alias("_c_n"),
                        F.last("_b_acct", ignorenulls=True).over(earlier).alias("_c_acct"))
    # Every bucket holding transactions has a tail; the last ``tail`` of them
    # hold at least ``tail`` earlier amounts when that many exist.
    tail_carry = tails.select(*group, _last_n(F.flatten(F.collect_list(F.col("_t.v")).over(
        before.rowsBetween(-tail, -1))), tail).alias("_c_tail"))
    return carry.join(tail_carry, on=group)


def _last_n(values: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them when it is shorter)."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def metrics_state(transactions: DataFrame, accounts: DataFrame | None,
                  initial: DataFrame | None, key: str = "account_id", value: str = "amount",
                  window: int = MOVING_WINDOW) -> DataFrame:
    """What the metrics pass carries per key after these rows: ``total``, ``count``,
    the last ``window - 1`` amounts as ``tail``, and the last account row as ``acct``."""
    tail = window - 1
    v = F.col(value).cast("long")
    newest = Window.partitionBy(key).orderBy(F.col("seq").desc())
    recent = (transactions.select(key, "seq", v.alias("v"))
              .withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= tail)
              .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("seq", "v"))).alias("_t")))
    sums = transactions.groupBy(key).agg(F.sum(v).alias("_s"), F.count(F.lit(1)).alias("_n"))
    acct_type = "struct<owner:int,message:string,event_time:timestamp_ntz>"
    if accounts is not None:
        last_acct = accounts.groupBy(F.col("account_id").alias(key)).agg(F.max(F.struct(
            "seq", F.struct(F.col("customer_id").alias("owner"), F.col("message").alias("message"),
                            F.col("event_time").alias("event_time")).alias("a"))).getField("a")
            .alias("_a"))
    else:
        last_acct = sums.select(key, F.lit(None).cast(acct_type).alias("_a")).limit(0)
    keys = sums.select(key).unionByName(last_acct.select(key))
    if initial is not None:
        keys = keys.unionByName(initial.select(key))
    base = keys.distinct()
    for part in (sums, recent, last_acct):
        base = base.join(part, on=key, how="left")
    if initial is None:
        initial_cols = [F.lit(0).cast("long").alias("_it"), F.lit(0).cast("long").alias("_in"),
                        F.array().cast("array<bigint>").alias("_itail"),
                        F.lit(None).cast(acct_type).alias("_iacct")]
        base = base.select("*", *initial_cols)
    else:
        base = base.join(initial.select(key, F.col("total").alias("_it"), F.col("count").alias("_in"),
                                        F.col("tail").alias("_itail"), F.col("acct").alias("_iacct")),
                         on=key, how="left")
    return base.select(
        key,
        (F.coalesce("_it", F.lit(0)) + F.coalesce("_s", F.lit(0))).cast("long").alias("total"),
        (F.coalesce("_in", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("count"),
        _last_n(F.concat(F.coalesce("_itail", F.array().cast("array<bigint>")),
                         F.coalesce(F.col("_t.v"), F.array().cast("array<bigint>"))), tail)
        .alias("tail"),
        F.coalesce("_a", "_iacct").alias("acct"))


def keyed_totals(df: DataFrame, key: str, measure: Column, name: str = "total") -> DataFrame:
    """64-bit sum of ``measure`` per key with the number of rows summed."""
    return df.groupBy(key).agg(F.sum(measure.cast("long")).alias(name),
                               F.count(F.lit(1)).alias("message_count"))


def keyed_average(df: DataFrame, key: str, measure: Column) -> DataFrame:
    """Exact integer sum per key divided by the row count, as a double."""
    return df.groupBy(key).agg(
        (F.sum(measure.cast("long")) / F.count(F.lit(1))).alias("average"),
        F.count(F.lit(1)).alias("message_count"))


def global_totals(df: DataFrame, measure: Column) -> DataFrame:
    return df.agg(F.sum(measure.cast("long")).alias("total"),
                  F.count(F.lit(1)).alias("message_count"))


def global_average(df: DataFrame, measure: Column) -> DataFrame:
    return df.agg((F.sum(measure.cast("long")) / F.count(F.lit(1))).alias("average"),
                  F.count(F.lit(1)).alias("message_count"))


def with_inputs(totals: DataFrame, df: DataFrame, keys: list[str], measure: Column, chunk_rows: int = 10_000,
                bucketing: tuple[int, int] | None = None) -> DataFrame:
    """Totals of ``df`` per ``keys`` (or over all rows) with the values summed, in ``seq`` order.

    One row per ``chunk``, numbered from 0 within a key, so the list of a key that holds half of
    all rows is never one value: chunk c has the values c * chunk_rows and on, in ``inputs``.
    """
    numbered = keyed_scan(df.select(*keys, "seq", measure.alias("_v")), keys, "seq",
                          [Scan("_n", "count", F.lit(1))], bucketing=bucketing)
    lists = (numbered.groupBy(*keys, F.floor((F.col("_n") - 1) / chunk_rows).alias("chunk"))
             .agg(F.sort_array(F.collect_list(F.struct("_n", "_v"))).getField("_v").alias("inputs")))
    # Without keys, totals is a single row.
    return totals.join(lists, keys) if keys else lists.join(F.broadcast(totals)).select(*totals.columns, *lists.columns)


def count_window_sum(df: DataFrame, measure: Column, size: int = COUNT_WINDOW,
                     rows_per_bucket: int | None = None,
                     bucketing: tuple[int, int] | None = None) -> DataFrame:
    """Sum of each ``size`` consecutive rows in ``seq`` order; a short last group is dropped.

    Rows are numbered 0, 1, 2, ... with the bucketed scan (no single-partition
    window), then grouped by number div ``size``.
    """
    numbered = keyed_scan(df.select("seq", measure.cast("long").alias("_v")), [], "seq",
                          [Scan("_n", "count", F.lit(1))], rows_per_bucket=rows_per_bucket,
                          bucketing=bucketing)
    return (numbered.groupBy(F.floor((F.col("_n") - 1) / size).cast("long").alias("group_index"))
            .agg(F.sum("_v").alias("group_sum"), F.count(F.lit(1)).alias("_cnt"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("_cnt") == size)
            .drop("_cnt"))


def time_window_totals(df: DataFrame, time_col: str, measure: str,
                       duration: str = VISIT_WINDOW) -> DataFrame:
    """Sum, mean and count of ``measure`` per tumbling window of ``time_col``.

    Windows start at whole multiples of the duration since the epoch; empty
    windows give no row.
    """
    v = F.col(measure).cast("long")
    return (df.groupBy(F.window(time_col, duration).alias("w"))
            .agg(F.sum(v).alias("visit_total"), F.count(F.lit(1)).alias("message_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "visit_total",
                    (F.col("visit_total") / F.col("message_count")).alias("visit_average"),
                    "message_count"))


def time_window_report_rows(df: DataFrame, time_col: str, measure: str,
                            duration: str = VISIT_WINDOW) -> DataFrame:
    """The columns of :func:`time_window_totals` and the consumed values in ``seq`` order, for report lines."""
    v = F.col(measure)
    return (df.groupBy(F.window(time_col, duration).alias("w"))
            .agg(F.sum(v.cast("long")).alias("visit_total"), F.count(F.lit(1)).alias("message_count"),
                 F.sort_array(F.collect_list(F.struct("seq", v.alias("v")))).alias("_in"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visit_total",
                    (F.col("visit_total") / F.col("message_count")).alias("visit_average"), "message_count",
                    F.col("_in.v").alias("inputs")))
