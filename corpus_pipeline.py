"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.decontaminate import find_benchmark_items
from acctflow.llm.line_dedup import dedup_lines
from acctflow.llm.near_dedup import near_duplicates
from acctflow.llm.packing import pack_documents
from acctflow.llm.scratch import Scratch
from acctflow.llm.toxicity import drop_toxic, fit_toxicity


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs without the listed doc_ids. Written first, a short list has a known size and is broadcast by Spark."""
    gone = Scratch(spark, "removed").save(ids.select(F.col("doc_id").alias("_gone")).distinct(), "ids")
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, doesn't reject."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated lines. One of which no line with a word is left goes; n_chars follows the text."""
    cleaned = dedup_lines(spark, docs).where((F.col("lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.select(*[F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, t in docs.dtypes])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, those with a similarity of 0.8 or more."""
    return _without(spark, docs, near_duplicates(spark, docs, threshold=80).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(spark, docs, find_benchmark_items(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids as pieces of sequences of at most 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a data folder; the packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
