"""Ready queries over a data folder: each applies one corpus operation to the whole documents table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.decontaminate import find_benchmark_items
from acctflow.llm.labelled import fold
from acctflow.llm.line_dedup import dedup_lines
from acctflow.llm.mixing import mix_sources
from acctflow.llm.near_dedup import near_duplicates
from acctflow.llm.packing import pack_documents
from acctflow.llm.passages import repeated_passages
from acctflow.llm.quality_model import fit_quality, score_quality
from acctflow.llm.quality_rules import quality_verdicts
from acctflow.llm.ranked_search import rank_documents
from acctflow.llm.secrets import BASE_RULES, find_secrets, spans_text
from acctflow.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and the one document that stays of it."""
    return near_duplicates(spark, table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the quality rules."""
    return quality_verdicts(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share a passage with another one, and which of their words to remove."""
    return repeated_passages(spark, table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learned without a held-out quarter."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs = table(spark, folder, "documents")
    scores = score_quality(docs, fit_quality(docs, table(spark, folder, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document: counts and a digest of the base kinds, and all spans as text."""
    found = find_secrets(spark, table(spark, folder, "documents"))
    base = F.filter("found", lambda x: x["rule"] < len(BASE_RULES))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in each document."""
    return find_benchmark_items(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix of all sources takes from each document."""
    mix = mix_sources(spark, table(spark, folder, "documents"))
    taken = mix.pieces.groupBy(F.col("source_no").alias("_source_no"), F.col("first_word").alias("_first_word")).agg(F.sum("length").alias("taken"))
    same = (F.col("source_no") == F.col("_source_no")) & (F.col("first_word") == F.col("_first_word")) & (F.col("size") > 0)
    return mix.documents.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its token ids.

    The tokenizer file is word_bpe_49k.json in the folder named by the environment variable TOKENIZER_DIR.
    """
    pieces = pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that repeat earlier ones, and how many went."""
    return dedup_lines(spark, table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic and its toxic passages, learned without a held-out quarter."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")
