"""Arrival numbers for live topics.

Jobs order messages by ``seq``, which a broker doesn't supply. Here one job reads all
topics, numbers their records and stores them in the feed layout, a folder per topic;
the other jobs stream from those folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators.scan import Scan, bucket_of, keyed_scan, seq_bucketing
from acctflow.sources import feeds
from acctflow.streaming import common as C


def number_records(records: DataFrame, start: int = 0) -> DataFrame:
    """Broker records in the feed layout plus ``topic``, numbered from ``start``.

    The order is timestamp, topic, partition, offset. Records are numbered in ranges of
    time, so no task sorts all of them.
    """
    rows = records.select(
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"),
        F.unix_micros("timestamp").alias("_micros"),
        F.struct("timestamp", "topic", "partition", "offset").alias("_order"))
    numbered = keyed_scan(rows, [], "_order", [Scan("_n", "count", F.lit(1))],
                          bucket=bucket_of(F.col("_micros"), *seq_bucketing(rows, column="_micros")[:2]))
    return numbered.select((F.col("_n") + F.lit(start - 1)).cast("long").alias("seq"), *feeds.FEED_COLUMNS[1:], "topic")


def number_arrivals(records: DataFrame, out_path: str, checkpoint: str, live: bool = False):
    """Number a stream of broker records and store them, each once, over any restarts.

    Each micro-batch continues the count of the one before. A stored batch is never
    written again, so jobs that have already read it see no record twice.
    """
    C.require_own_progress(records.sparkSession, out_path, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = os.path.join(out_path, "counted", f"{C.BATCH}={batch_id}")
        start = 0
        if batch_id > 0:
            start = spark.read.parquet(os.path.join(out_path, "counted", f"{C.BATCH}={batch_id - 1}")).first()["following"]
        batch = batch.persist()
        C.publish(number_records(batch, start), os.path.join(out_path, "records", f"{C.BATCH}={batch_id}"), ["topic"])
        batch.agg((F.count("*") + F.lit(start)).alias("following")).write.mode("overwrite").parquet(folder)
        batch.unpersist()

    return C.run(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), live=live)


def topic_folder(out_path: str, topic: str) -> str:
    """Where the numbered records of one topic are, as a path that a feed stream reads."""
    return os.path.join(out_path, "records", "*", f"topic={topic}")


def read_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """All numbered records, in the feed layout plus ``topic``."""
    return spark.read.parquet(os.path.join(out_path, "records")).select(*feeds.FEED_COLUMNS, "topic")
