"""Raw message feeds: one table or stream of captured topic messages per topic.

Every feed has the same fixed five-column layout: arrival order (``seq``), the
topic partition and offset it was read from, the broker arrival time and the raw
UTF-8 line. Nothing is inferred; the schema is declared here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = "cust_feed"
ACCOUNTS = "acct_feed"
TRANSACTIONS = "txn_feed"
VISITS = "visit_feed"
TOPICS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, VISITS)

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("topic_offset", T.LongType(), False),
    T.StructField("arrival_time", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def feed_path(base: str, topic: str) -> str:
    """Location of one topic's capture under a data folder."""
    return os.path.join(base, f"{topic}.parquet")


def read_feed(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """Batch read of one feed with the fixed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path(base, topic))


def stream_feed(spark: SparkSession, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a folder of feed files with the fixed schema.

    Offline the topic is a folder of Parquet files that grows over time; files
    are taken oldest first, so each micro-batch extends the arrival order.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def subscribe(spark: SparkSession, servers: str, topics: list[str],
              starting_offsets: str = "earliest") -> DataFrame:
    """Unbounded read of live topics in one subscription, as the broker's records.

    Needs the Kafka connector on the classpath. The records carry no ``seq``:
    :func:`acctflow.streaming.arrivals.number_arrivals` gives them one and stores them
    in the feed layout that every job reads.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load())
