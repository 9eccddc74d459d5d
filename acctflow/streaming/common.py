"""Building blocks for the streaming jobs: sources, runs and idempotent sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acctflow.sources import feeds

BATCH = "batch_id"


def source_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, one file as a glob."""
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed at ``path`` (one file or a growing folder of files) as a stream."""
    return feeds.stream_feed(spark, source_path(path), max_files_per_trigger)


def run_available(writer, name: str | None = None) -> StreamingQuery:
    """Run a stream over everything available now, then stop; progress is checkpointed."""
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_live(writer, interval: str = "30 seconds", name: str | None = None) -> StreamingQuery:
    """Start a stream that keeps running, with a micro-batch (and checkpoint) every ``interval``.

    This is how the jobs run against live topics: progress and state are saved
    to the checkpoint at every trigger, so a stopped or failed job resumes there.
    """
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=interval).start()


def run(writer, live: bool = False, name: str | None = None) -> StreamingQuery:
    """Run a stream to the end of the available input, or keep it running live."""
    return run_live(writer, name=name) if live else run_available(writer, name=name)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever storage the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write df to a folder that appears whole or not at all; one that is there stays as it is."""
    spark = df.sparkSession
    if exists(spark, path):
        return
    head, name = os.path.split(path)
    unfinished = os.path.join(head, f"_{name}")  # readers skip names that begin with an underscore
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(unfinished)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (unfinished, path))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not rename {unfinished} to {path}")


def require_own_progress(spark: SparkSession, out_path: str, checkpoint: str) -> None:
    """Refuse output that another checkpoint wrote.

    A new checkpoint counts its batches from zero again, so they would replace or
    double those of the earlier run.
    """
    if exists(spark, out_path) and not exists(spark, os.path.join(checkpoint, "offsets")):
        raise ValueError(f"{out_path} was written with another checkpoint than {checkpoint}: "
                         "resume with that one, or write to a new folder")
