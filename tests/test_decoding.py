"""Accepted and rejected lines, one check at a time; the lines are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctflow.functions import parsing as P
from acctflow.operators import decode as D
from acctflow.sources import feeds

T = "2024-01-01T10:00:00.123Z"


def decode_one(spark, topic, line):
    raw = spark.createDataFrame([(1, 0, 0, dt.datetime(2024, 1, 1), line)], feeds.FEED_SCHEMA)
    row = D.with_decoding(raw, topic).first()
    return row


@pytest.mark.parametrize("line,amount,time", [
    (f"400,-5,{T}", -5, dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
    (f"400,+5,{T}", 5, dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
    (f"400,5,{T},,", 5, dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
    ("400,5,2024-01-01T10:00Z", 5, dt.datetime(2024, 1, 1, 10, 0)),
    ("400,5,2024-01-01T10:00:00.123+02:00", 5, dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
    ("400,007,2024-01-01T10:00:00.123456789Z", 7, dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
])
def test_accepted_transactions(spark, line, amount, time):
    row = decode_one(spark, feeds.TRANSACTIONS, line)
    assert row["reason"] is None and row["amount"] == amount and row["event_time"] == time


@pytest.mark.parametrize("line,reason", [
    ("400,5", "field_count"), (f"400,5,{T},x", "field_count"),
    (None, "null"), (",,,", "field_count"), ("", "field_count"),
    (f"400, 5,{T}", "integer"), (f"400,5.0,{T}", "integer"), (f"400,2147483648,{T}", "integer"),
    (f"400,99999999999,{T}", "integer"), (f"+,5,{T}", "integer"),
    ("400,5,2024-01-01T10:00:00", "time"), ("400,5,2024-02-30T10:00:00Z", "time"),
    ("400,5,2024-01-01 10:00:00Z", "time"), ("400,5,yesterday", "time"),
    ("400,5,2024-01-01T10:00:00Z[UTC]", "time"),
    (f"400,5,{T}\n", "time"), (f"400,5\n,{T}", "integer"),
])
def test_rejected_transactions(spark, line, reason):
    assert decode_one(spark, feeds.TRANSACTIONS, line)["reason"] == reason


def test_account_message_with_quoted_comma_is_rejected(spark):
    assert decode_one(spark, feeds.ACCOUNTS, f'400,10,"a,b",{T}')["reason"] == "field_count"


@pytest.mark.parametrize("flag,value", [("TRUE", True), ("True", True), ("tRuE", True),
                                        ("yes", False), ("1", False), ("", False),
                                        (" true", False), ("on", False)])
def test_customer_flags(spark, flag, value):
    row = decode_one(spark, feeds.CUSTOMERS, f"10,a@example.com,{flag},NY,{T}")
    assert row["reason"] is None and row["notify_preference"] is value


def test_customer_with_empty_email_is_accepted(spark):
    row = decode_one(spark, feeds.CUSTOMERS, f"10,,True,NY,{T}")
    assert row["reason"] is None and row["email"] == ""


@pytest.mark.parametrize("text,instant", [
    ("2024-01-01T10:00:00.123+02:00", dt.datetime(2024, 1, 1, 8, 0, 0, 123000)),
    ("2024-01-01T10:00:00.123Z[Europe/Berlin]", dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
    ("2024-01-01T10:00-08:00", dt.datetime(2024, 1, 1, 18, 0)),
])
def test_visit_instants_apply_the_offset(spark, text, instant):
    row = decode_one(spark, feeds.VISITS, f"5,{text}")
    assert row["reason"] is None and row["event_time"] == instant


@pytest.mark.parametrize("text,millis,seconds", [
    ("9999-12-31T23:59:59.999999", 253402300799999, 253402300799),
    ("1969-12-31T23:59:59.999999", -1, -1), ("1969-12-31T23:59:59", -1000, -1),
    ("0001-01-01T00:00:00.000001", -62135596800000, -62135596800), ("1970-01-01T00:00:01.0015", 1001, 1),
])
def test_epoch_times_round_down(spark, text, millis, seconds):
    local = F.lit(text).cast("timestamp_ntz")
    row = spark.range(1).select(P.epoch_millis(local).alias("ms"), P.epoch_seconds(local).alias("s")).first()
    assert (row.ms, row.s) == (millis, seconds)
