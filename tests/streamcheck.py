"""Helpers for stream tests: cut feeds into files and compare DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.sources import feeds


def write_cuts(spark: SparkSession, base: str, topic: str, bounds: list[int], folder: str) -> str:
    """Write a feed as one file per seq range, oldest first; returns the folder."""
    raw = feeds.read_feed(spark, base, topic)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        raw.where(cond).coalesce(1).write.mode("append").parquet(os.path.join(folder, topic))
    return os.path.join(folder, topic)


def seq_bounds(spark: SparkSession, base: str, parts: int) -> list[int]:
    """Global seq boundaries splitting all feeds into ``parts`` arrival ranges."""
    seqs = None
    for t in (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS, feeds.VISITS):
        s = feeds.read_feed(spark, base, t).select("seq")
        seqs = s if seqs is None else seqs.unionByName(s)
    return [int(x) for x in seqs.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)]


def assert_same_rows(got: DataFrame, want: DataFrame) -> int:
    cols = want.columns
    got = got.select(*cols)
    n_got, n_want = got.count(), want.count()
    assert n_got == n_want, f"{n_got} rows != {n_want}"
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    return n_got
