"""Jobs that hold records back until what they belong to is complete.

A group of ten records, or a 30-second window, can reach over micro-batches. The records of what is
still open wait in a small stored table; when a reader wants the open ends too, as at the end of a
feed, they are computed from there. No feed is read twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import reports as R
from acctflow.operators.windows import COUNT_WINDOW, VISIT_WINDOW, count_window_sum, time_window_report_rows
from acctflow.streaming import common as C
from acctflow.streaming.stored import StoredTable

VISIT_COLUMNS = ["window_start", "window_end", "visit_total", "visit_average", "message_count"]


def _waiting_records(path: str) -> StoredTable:
    """Records without a group yet; and one row per topic, without value, with the last seq it has passed."""
    return StoredTable(path, "topic string, seq long, value long, next_group long", [])


def _waiting_visits(path: str) -> StoredTable:
    return StoredTable(path, "seq long, arrival_time timestamp, visit_count int", [])


def run_count_windows(rows: DataFrame, measure: str, topics: list[str], out_path: str, waiting_path: str,
                      checkpoint: str, size: int = COUNT_WINDOW, live: bool = False):
    """Sum of each ``size`` consecutive records of several topics in ``seq`` order, over a stream.

    ``rows`` has seq, topic and the measure. Topics are read at their own pace, so a record is
    grouped once every topic has passed its ``seq``: until then, one that belongs before it may
    still come. A topic that falls silent holds the others back.
    """
    C.require_own_progress(rows.sparkSession, out_path, checkpoint)
    waiting = _waiting_records(waiting_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.select("topic", "seq", F.col(measure).cast("long").alias("value"), F.lit(None).cast("long").alias("next_group"))
        before = waiting.before(batch, batch_id)
        records = (records if before is None else records.unionByName(before)).persist()
        reached = records.groupBy("topic").agg(F.max("seq").alias("seq"), F.max("next_group").alias("next")).collect()
        passed, next_group = {r.topic: r.seq for r in reached}, max((r.next or 0 for r in reached), default=0)
        records = records.where("value is not null")
        frontier = min(passed[t] for t in topics) if passed.keys() >= set(topics) else -1
        folder = os.path.join(out_path, f"{C.BATCH}={batch_id}")
        _sums(records.where(F.col("seq") <= frontier), next_group, size).write.mode("overwrite").parquet(folder)
        done, last = spark.read.parquet(folder).agg(F.count("*"), F.max("last_seq")).first()
        rest = records if last is None else records.where(F.col("seq") > last)
        marks = spark.createDataFrame([(t, s, None, next_group + done) for t, s in passed.items()], "topic string, seq long, value long, next_group long")
        waiting.write(rest.unionByName(marks), batch_id)
        records.unpersist()

    return C.run(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), live=live)


def _sums(records: DataFrame, next_group: int, size: int) -> DataFrame:
    sums = count_window_sum(records.select("seq", "value"), F.col("value"), size)
    return R.with_sum_lines(sums.withColumn("group_index", F.col("group_index") + F.lit(next_group)))


def read_count_windows(spark: SparkSession, out_path: str, waiting_path: str, size: int = COUNT_WINDOW) -> DataFrame:
    """All complete groups with their printed lines, taking the topics to have ended where they are now."""
    records = _waiting_records(waiting_path).read(spark)
    next_group = records.agg(F.max("next_group")).first()[0] or 0
    return spark.read.parquet(out_path).drop(C.BATCH).unionByName(_sums(records.where("value is not null"), next_group, size))


def run_visit_report(visits: DataFrame, out_path: str, waiting_path: str, checkpoint: str,
                     console: bool = False, duration: str = VISIT_WINDOW, live: bool = False):
    """Totals, averages and report lines of each visit window, written once, when the window has passed.

    Visits arrive in order of ``arrival_time``, so a window has passed when a later one begins.
    Its totals go to the folder ``windows`` and its lines, as text, to ``lines``; with ``console``
    they are printed too. A retried micro-batch rewrites its own folders.
    """
    C.require_own_progress(visits.sparkSession, out_path, checkpoint)
    waiting = _waiting_visits(waiting_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "arrival_time", "visit_count")
        before = waiting.before(batch, batch_id)
        rows = rows if before is None else rows.unionByName(before)
        rows = rows.withColumn("start", F.window("arrival_time", duration)["start"]).persist()
        newest = F.lit(rows.agg(F.max("start")).first()[0])
        windows = time_window_report_rows(rows.where(F.col("start") < newest), "arrival_time", "visit_count", duration).persist()
        windows.select(*VISIT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_path, "windows", f"{C.BATCH}={batch_id}"))
        lines = R.aggregate_report(windows).select("line")
        lines.write.mode("overwrite").text(os.path.join(out_path, "lines", f"{C.BATCH}={batch_id}"))
        if console:
            for row in lines.toLocalIterator():
                print(row.line)
        waiting.write(rows.where(F.col("start") == newest), batch_id)
        windows.unpersist()
        rows.unpersist()

    return C.run(visits.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), live=live)


def _open_windows(spark: SparkSession, waiting_path: str, duration: str) -> DataFrame:
    return time_window_report_rows(_waiting_visits(waiting_path).read(spark), "arrival_time", "visit_count", duration)


def read_visit_report(spark: SparkSession, out_path: str, waiting_path: str, duration: str = VISIT_WINDOW) -> DataFrame:
    """The totals of all windows, the open one as it is now."""
    passed = spark.read.parquet(os.path.join(out_path, "windows")).select(*VISIT_COLUMNS)
    return passed.unionByName(_open_windows(spark, waiting_path, duration).select(*VISIT_COLUMNS))


def read_report_lines(spark: SparkSession, out_path: str, waiting_path: str, duration: str = VISIT_WINDOW) -> DataFrame:
    """The report lines of all windows, the open one as it is now."""
    passed = spark.read.text(os.path.join(out_path, "lines")).select(F.col("value").alias("line"))
    return passed.unionByName(R.aggregate_report(_open_windows(spark, waiting_path, duration)).select("line"))
