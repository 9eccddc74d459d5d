"""The bucketed keyed scan equals a plain sequential scan, for any bucket size."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctflow.operators.scan import Scan, keyed_scan

rows = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=60)


def brute_force(data):
    out = {}
    state = {}
    for seq, (key, v) in enumerate(data):
        s = state.setdefault(key, {"sum": 0, "max": None, "last": None})
        before = dict(s)
        if v is not None:
            s["sum"] += v
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["last"] = v
        out[seq] = (s["sum"], s["max"], s["last"], before["sum"], before["last"])
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, per_bucket=st.integers(1, 20))
def test_keyed_scan_matches_sequential_scan(spark, data, per_bucket):
    pdf = pd.DataFrame({"seq": range(len(data)), "k": [k for k, _ in data],
                        "v": [v for _, v in data]}, dtype="object")
    df = spark.createDataFrame(pdf, "seq long, k int, v int")
    scanned = keyed_scan(df, ["k"], "seq", [
        Scan("s", "sum", F.col("v")), Scan("m", "max", F.col("v")), Scan("l", "last", F.col("v")),
        Scan("s0", "sum", F.col("v"), inclusive=False), Scan("l0", "last", F.col("v"), inclusive=False),
    ], rows_per_bucket=per_bucket)
    got = {r.seq: (r.s, r.m, r.l, r.s0, r.l0) for r in scanned.collect()}
    assert got == brute_force(data)
