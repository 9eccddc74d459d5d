"""Ordered scans per key that stay parallel when one key holds most rows.

Many operators here are "so far" questions asked in arrival order: a running
total per account, the owner of an account as of a transaction, the latest
transaction by event time as of an event. A plain ``Window.partitionBy(key)``
answers them, but sends every row of one key to one task; an account holding a
third of all transactions would then serialize the job.

``keyed_scan`` splits the rows of such busy keys into buckets of the order
column, whose width comes from the data so that a bucket holds about
``rows_per_bucket`` rows in total. It then

1. scans each key, or each (key, bucket) of a busy one, with a window,
2. pre-aggregates each (key, bucket) to one summary row (map-side combined),
3. scans the small summary table per key to get what came before each bucket,
4. joins that carry back onto the rows and combines.

The big rows are shuffled once, on (key, bucket). Only busy keys have summaries:
with one for every key and bucket, there would soon be as many as rows.
Supported scans are associative: ``sum``, ``max``, ``count`` and ``last``
(the latest non-null value).
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# So many rows are sorted in the memory that a task has.
ROWS_PER_TASK = 250_000
BUCKET = "_scan_bucket"
# Session setting that overrides the bucket size, e.g. to force many buckets.
ROWS_PER_BUCKET_CONF = "acctflow.scan.rowsPerBucket"


def rows_per_bucket_for(df: DataFrame, requested: int | None) -> int:
    """The requested bucket size, else the session setting, else the default."""
    if requested:
        return requested
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_BUCKET


class Buckets(NamedTuple):
    """Buckets of the order column, and the values of each key column whose rows are split over them.

    Without ``busy``, the rows of every key are split. ``rows`` is their number in all, 0 if it isn't known.
    """
    origin: int
    width: int
    busy: dict[str, list] | None = None
    rows: int = 0

    def split(self, keys: list[str]) -> list | None:
        """The busy values of a single key; None if all keys are split."""
        return self.busy.get(keys[0], []) if self.busy is not None and len(keys) == 1 else None


def deal(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """``df`` shuffled by ``columns`` for a sort of about ``rows`` rows.

    Spark merges small partitions until there is one for each core. Of many rows, these would be too
    large to sort in memory and spill to disk, so then the number of partitions follows the rows.
    """
    partitions = math.ceil(rows / ROWS_PER_TASK)
    if partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    return df.repartition(partitions, *columns)


def sampled_share(rows_per_bucket: int) -> float:
    """The share of rows that tells busy keys: they have about a thousand rows in it, or all."""
    return min(1.0, 1000 / rows_per_bucket)


def busy_keys(sampled: DataFrame, key: str, rows_per_bucket: int) -> list:
    """Keys that fill a good part of a bucket, from an even sample of ``sampled_share`` of the rows.

    ``sampled`` may have a column ``rows`` with the number of rows that one stands for. There are at
    most a few keys for each bucket. Which ones are found decides how rows are spread, not the result.
    """
    rows = F.sum("rows") if "rows" in sampled.columns else F.count(F.lit(1))
    least = sampled_share(rows_per_bucket) * rows_per_bucket / 2
    found = sampled.groupBy(key).agg(rows.alias("rows")).where((F.col("rows") > least) & F.col(key).isNotNull())
    return [r[0] for r in found.select(key).collect()]


@dataclass(frozen=True)
class Scan:
    """One scanned value: ``kind`` of ``expr``, written to ``name``.

    ``inclusive`` covers rows up to and including the current one; otherwise
    only rows strictly before it.
    """
    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int | None = None,
                 robust: bool = False) -> tuple[int, int]:
    """(origin, width) of order-column buckets holding about ``rows_per_bucket`` rows.

    One small aggregate over the input; only a few numbers reach the driver.
    With ``robust`` the width is taken from the 0.1% and 99.9% quantiles, so a
    few far-off values cannot squeeze every row into one bucket; values outside
    that range still land in buckets of their own.
    """
    rows_per_bucket = rows_per_bucket_for(df, rows_per_bucket)
    aggs = [F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")]
    if robust:
        aggs.append(F.percentile_approx(order, [0.001, 0.999], 1000).alias("q"))
    stats = df.agg(*aggs).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return 0, 1
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    span, share = hi - lo + 1, 1.0
    if robust and stats["q"]:
        q_lo, q_hi = int(stats["q"][0]), int(stats["q"][1])
        span, share = max(1, q_hi - q_lo + 1), 0.998
    width = max(1, math.ceil(span * min(1.0, rows_per_bucket / (n * share))))
    return lo, width


def bucket_of(value: Column, origin: int, width: int) -> Column:
    """The bucket index of ``value`` for buckets of ``width`` starting at ``origin``."""
    offset = value.cast("decimal(38,0)") - F.lit(str(origin)).cast("decimal(38,0)")
    return F.floor(offset / F.lit(str(width)).cast("decimal(38,0)")).cast("long")


def with_bucket(df: DataFrame, order: str, origin: int, width: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(order), origin, width))


def seq_bucketing(*frames: DataFrame, rows_per_bucket: int | None = None,
                  column: str = "seq") -> Buckets:
    """Shared buckets of ``column`` for several inputs of one job.

    Each frame contributes its min, max and row count; on raw Parquet feeds
    Spark answers these from file footers. Jobs that chain scans over data
    derived from the same feeds bucket every scan with these bounds, so the
    statistics are taken once rather than from each derived table. Buckets
    only need to keep arrival order; their sizes are approximate. If one bucket
    holds everything, no key is split.
    """
    lo = hi = None
    n = 0
    for f in frames:
        row = f.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
        if row is None or row["n"] == 0:
            continue
        a, b = _as_int(row["lo"]), _as_int(row["hi"])
        lo = a if lo is None else min(lo, a)
        hi = b if hi is None else max(hi, b)
        n += int(row["n"])
    if lo is None:
        return Buckets(0, 1, {})
    rows_per_bucket = rows_per_bucket_for(frames[0], rows_per_bucket)
    width = max(1, math.ceil((hi - lo + 1) * min(1.0, rows_per_bucket / n)))
    return Buckets(lo, width, {} if n <= rows_per_bucket else None, n)


def _as_int(value) -> int:
    """Integers as they are; timestamps as epoch microseconds."""
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return int(round(value.timestamp() * 1_000_000))
    return int(value)


def _frame(keys: list[str], order: str | list[str], inclusive: bool):
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _in_bucket(scan: Scan, keys: list[str], order: str | list[str]) -> Column:
    w = _frame(keys, order, scan.inclusive)
    if scan.kind in ("sum", "count"):
        return F.sum(scan.expr).over(w)
    if scan.kind == "max":
        return F.max(scan.expr).over(w)
    if scan.kind == "last":
        return F.last(scan.expr, ignorenulls=True).over(w)
    raise ValueError(scan.kind)


def _summary(scan: Scan, order: str | list[str]) -> Column:
    if scan.kind in ("sum", "count"):
        return F.sum(scan.expr)
    if scan.kind == "max":
        return F.max(scan.expr)
    if scan.kind == "last":
        return F.max(F.when(scan.expr.isNotNull(),
                            F.struct(F.struct(order).alias("o"), scan.expr.alias("v")))).getField("v")
    raise ValueError(scan.kind)


def _carry(kind: str, col: str, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(col).over(w)
    if kind == "max":
        return F.max(col).over(w)
    return F.last(col, ignorenulls=True).over(w)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    return F.coalesce(local, carry)


def _alone(kind: str, local: Column) -> Column:
    """The result where nothing came before the bucket."""
    return F.coalesce(local, F.lit(0)) if kind in ("sum", "count") else local


def keyed_scan(df: DataFrame, keys: list[str], order: str | list[str], scans: list[Scan],
               rows_per_bucket: int | None = None,
               bucketing: tuple | None = None,
               robust: bool = False, bucket: Column | None = None) -> DataFrame:
    """``df`` plus one column per scan, computed per key in ``order``.

    ``keys`` may be empty for a scan over the whole input. ``order`` (a
    column, or several if ``bucket`` is given) must be unique within a key for results to be
    deterministic. Buckets come from
    ``bucket`` when given (it must never fall as ``order`` rises), else from
    ``bucketing`` bounds of the order column, else from statistics of ``df``.
    ``bucketing`` (see :class:`Buckets`) also says which keys are split at all.
    """
    scans = [Scan(s.name, s.kind, F.lit(1) if s.kind == "count" else s.expr, s.inclusive)
             for s in scans]
    if bucket is None:
        bucket = bucket_of(F.col(order), *(bucketing or bucket_width(df, order, rows_per_bucket, robust))[:2])
    bounds = Buckets(*bucketing) if bucketing else None
    busy = bounds.split(keys) if bounds else None
    group = [*keys, BUCKET]
    if busy is not None:  # the rows of other keys have no bucket and stay together
        bucket = F.when(F.col(keys[0]).isin(busy), bucket) if busy else F.lit(None).cast("long")
    rows = df.withColumn(BUCKET, bucket)
    # Shuffled before the scanned expressions are computed, so that these don't travel.
    local = (rows if busy is None else deal(rows, group if busy else keys, bounds.rows)).select(
        "*", *[_in_bucket(s, keys, order).alias(f"_local_{s.name}") for s in scans])
    if busy == []:
        return local.select(*df.columns, *[_alone(s.kind, F.col(f"_local_{s.name}")).alias(s.name) for s in scans])
    if busy:
        rows = rows.where(F.col(BUCKET).isNotNull())

    summary_kinds: dict[str, Scan] = {}
    for s in scans:
        summary_kinds.setdefault(f"{s.kind}:{s.expr}", s)
    summary_cols = {key: f"_sum_{i}" for i, key in enumerate(summary_kinds)}
    summaries = rows.groupBy(*group).agg(
        *[_summary(s, order).alias(summary_cols[key]) for key, s in summary_kinds.items()])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(
        *group,
        *[_carry(s.kind, summary_cols[key], before).alias(f"_carry_{summary_cols[key]}")
          for key, s in summary_kinds.items()])

    carry = carry.select(*[F.col(c).alias(f"_k_{c}") for c in group],
                         *[c for c in carry.columns if c not in group])
    if busy:  # one row for each bucket of a few keys
        joined = local.join(F.broadcast(carry), on=[local[c] == carry[f"_k_{c}"] for c in group], how="left")
    else:
        joined = local.join(carry, on=[local[c].eqNullSafe(carry[f"_k_{c}"]) for c in group], how="inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[_combine(s.kind, F.col(f"_carry_{summary_cols[f'{s.kind}:{s.expr}']}"),
                   F.col(f"_local_{s.name}")).alias(s.name) for s in scans])
    return out
