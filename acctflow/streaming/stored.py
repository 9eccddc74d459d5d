"""Stored tables that micro-batches change while others read them.

A table lies in part folders that are written in turn and then used again, and a small file names the
parts that make up the table now. A micro-batch adds one part with the keys it changed; when there are
`merge_every` of them, they become one. However long a job runs, the number of folders stays the same,
and a reader keeps a whole table: its parts are not written again before many more micro-batches.
"""

from __future__ import annotations

import json
import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.operators.tables import latest_by

VERSION = "version"


class Version(NamedTuple):
    """The parts that a table consisted of after a micro-batch."""

    number: int
    batch_id: int | None
    parts: list[int]


def _file(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    system.setVerifyChecksum(False)  # a local checksum file is replaced a moment after its file
    return system, system.makeQualified(place)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, None where there is none."""
    system, place = _file(spark, path)
    if not system.exists(place):
        return None
    stream = system.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step, so that a reader finds the old or the new content."""
    fs = spark._jvm.org.apache.hadoop.fs
    system, place = _file(spark, path)
    draft = fs.Path(place.getParent(), f"_{place.getName()}")
    stream = system.create(draft, True)
    stream.write(text.encode())
    stream.close()
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(place.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, place, options)


class StoredTable:
    """One row per key, the one with the greatest `order`, later micro-batches winning ties.

    Without keys, every micro-batch replaces all rows. `schema` names the columns and their types.
    """

    def __init__(self, path: str, schema: str, keys: list[str], order: list[str] | None = None, merge_every: int = 20):
        self.path, self.keys, self.order, self.merge_every = path, keys, order or [], merge_every
        self.fields = T.StructType.fromDDL(schema).fields

    def _versions(self, spark: SparkSession) -> list[Version]:
        text = read_text(spark, os.path.join(self.path, "versions.json"))
        return [Version(*v) for v in json.loads(text)] if text else []

    def _rows(self, spark: SparkSession, parts: list[int]) -> DataFrame:
        stored = T.StructType([*self.fields, T.StructField(VERSION, T.LongType())])
        return spark.read.schema(stored).parquet(*[os.path.join(self.path, f"part-{p}") for p in parts])

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The newest row of each key, with its version."""
        if not self.keys:
            return rows
        names = [*[f.name for f in self.fields], VERSION]
        return latest_by(rows, self.keys, [*self.order, VERSION], [n for n in names if n not in self.keys]).select(*names)

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """The rows of the keys in a micro-batch, as they were before it, even if it has been written already.

        None at the start.
        """
        rows = self._as_of(batch.sparkSession, batch_id)
        return rows.join(batch.select(*self.keys).distinct(), self.keys, "left_semi") if rows is not None and self.keys else rows

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows now."""
        rows = self._as_of(spark, None)
        return spark.createDataFrame([], T.StructType(self.fields)) if rows is None else rows

    def _as_of(self, spark: SparkSession, batch_id: int | None) -> DataFrame | None:
        base = self._base(self._versions(spark), batch_id)
        return self._latest(self._rows(spark, base.parts)).drop(VERSION) if base else None

    def _base(self, versions: list[Version], batch_id: int | None) -> Version | None:
        """The newest version that doesn't hold the micro-batch yet."""
        return next((v for v in reversed(versions) if batch_id is None or v.batch_id is None or v.batch_id < batch_id), None)

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add a micro-batch's rows. With its id, a retried micro-batch takes the place of its first attempt.

        Without an id, rows that are written again change nothing, as `order` decides.
        """
        spark = rows.sparkSession
        versions = self._versions(spark)
        base = self._base(versions, batch_id)
        number = versions[-1].number + 1 if versions else 0
        used = {p for v in versions for p in v.parts}
        ring = 3 * self.merge_every
        part = next(p for p in (i % ring for i in range(number, number + ring)) if p not in used)
        fresh = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.fields], F.lit(number).cast("long").alias(VERSION))
        parts = [part]
        if self.keys and base and len(base.parts) >= self.merge_every:
            fresh = self._rows(spark, base.parts).unionByName(fresh)
        elif self.keys and base:
            parts = [*base.parts, part]
        self._latest(fresh).write.mode("overwrite").parquet(os.path.join(self.path, f"part-{part}"))
        replace_text(spark, os.path.join(self.path, "versions.json"), json.dumps([*([base] if base else []), Version(number, batch_id, parts)]))
