"""Intermediate tables of one run, kept in the shared checkpoint folder.

Writing a step's result as Parquet cuts its lineage: a lost executor costs the step it was
working on, not the whole job, and the columnar files carry sizes that let Spark choose joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctflow.session import scratch_path


class Scratch:
    """Tables written by one run; `drop` deletes only what this object wrote."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, label: str) -> DataFrame:
        """Write df and return it as read back from its files."""
        path = f"{self.root}/{len(self.paths)}-{label}"
        df.write.parquet(path)
        self.paths[label] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, label: str) -> None:
        """Delete a table that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths[label])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
