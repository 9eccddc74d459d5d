"""Decoding and validation of raw feed lines into typed rows.

Each topic has a fixed field layout. A line is accepted when it is not null,
has exactly the expected number of fields once trailing commas are removed,
every integer field is a strict 32-bit integer and the event time follows the
ISO rule of its topic. Otherwise the first failing check names the reason:
``null``, ``field_count``, ``integer`` or ``time``.

Decoding is one ``select`` per topic; the same expressions serve batch tables and
streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions import parsing as P
from acctflow.sources import feeds


@dataclass(frozen=True)
class Layout:
    topic: str
    field_count: int
    integer_fields: tuple[str, ...]


LAYOUTS = {
    feeds.CUSTOMERS: Layout(feeds.CUSTOMERS, 5, ("customer_id",)),
    feeds.ACCOUNTS: Layout(feeds.ACCOUNTS, 4, ("account_id", "customer_id")),
    feeds.TRANSACTIONS: Layout(feeds.TRANSACTIONS, 3, ("account_id", "amount")),
    feeds.VISITS: Layout(feeds.VISITS, 2, ("visit_count",)),
}

REJECT_REASONS = ("null", "field_count", "integer", "time")


def _typed_columns(topic: str, fields: Column) -> dict[str, Column]:
    def f(i: int) -> Column:
        return P.field(fields, i)

    if topic == feeds.CUSTOMERS:
        return {
            "customer_id": P.parse_int32(f(1)),
            "email": f(2),
            "notify_preference": P.parse_flag(f(3)),
            "state": f(4),
            "event_time": P.parse_local_time(f(5)),
        }
    if topic == feeds.ACCOUNTS:
        return {
            "account_id": P.parse_int32(f(1)),
            "customer_id": P.parse_int32(f(2)),
            "message": f(3),
            "event_time": P.parse_local_time(f(4)),
        }
    if topic == feeds.TRANSACTIONS:
        return {
            "account_id": P.parse_int32(f(1)),
            "amount": P.parse_int32(f(2)),
            "event_time": P.parse_local_time(f(3)),
        }
    if topic == feeds.VISITS:
        return {
            "visit_count": P.parse_int32(f(1)),
            "event_time": P.parse_instant(f(2)),
        }
    raise ValueError(f"unknown topic {topic}")


def with_decoding(raw: DataFrame, topic: str) -> DataFrame:
    """Raw feed rows plus the typed columns of the topic and a ``reason`` column.

    ``reason`` is null for accepted rows and otherwise the first failing check.
    """
    layout = LAYOUTS[topic]
    # Split once; the typed columns read the array, not the raw line. The split
    # is produced by a one-row generator so that a later filter on ``reason``
    # stays above it instead of being rewritten over the raw line, where the
    # split would be repeated inside every branch of the checks.
    split = raw.select("seq", "arrival_time", "value",
                       F.explode(F.array(P.split_fields(F.col("value")))).alias("_fields"))
    fields = F.col("_fields")
    typed = _typed_columns(topic, fields)
    # Each typed field is parsed once, inside one generated struct; the checks
    # below then read plain columns, and a filter on ``reason`` cannot drag the
    # parsing back into its own condition.
    parsed = (split.select("seq", "arrival_time", "value", "_fields",
                           F.explode(F.array(F.struct(*[c.alias(n) for n, c in typed.items()])))
                           .alias("_t"))
              .select("seq", "arrival_time", "value", "_fields", "_t.*"))
    bad_integer = None
    for name in layout.integer_fields:
        check = F.col(name).isNull()
        bad_integer = check if bad_integer is None else (bad_integer | check)
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.size("_fields") != layout.field_count, F.lit("field_count"))
              .when(bad_integer, F.lit("integer"))
              .when(F.col("event_time").isNull(), F.lit("time")))
    return parsed.select("seq", "arrival_time", "value", *typed.keys(), reason.alias("reason"))


def decode(raw: DataFrame, topic: str) -> DataFrame:
    """Accepted rows of one topic, typed: seq, arrival_time and the topic's columns."""
    names = list(_typed_columns(topic, F.array()).keys())
    return (with_decoding(raw, topic)
            .where(F.col("reason").isNull())
            .select("seq", "arrival_time", *names))


def rejected(raw: DataFrame, topic: str) -> DataFrame:
    """Rejected rows of one topic: topic, seq, raw value and the first reason."""
    return (with_decoding(raw, topic)
            .where(F.col("reason").isNotNull())
            .select(F.lit(topic).alias("topic"), "seq", "value", "reason"))


def strict(decoded_with_reason: DataFrame) -> DataFrame:
    """Fail the job at the first rejected row, as the storing jobs do by default."""
    return decoded_with_reason.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit("rejected message at seq "),
                                      F.col("seq").cast("string"),
                                      F.lit(": "), F.col("reason"))).cast("string")))
