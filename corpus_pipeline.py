"""Prepares the documents of a corpus for training, stage by stage.

Each stage takes what its predecessor kept. ``run`` writes every stage's result
as Parquet below the shared folder, so a later stage reads files instead of
repeating earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm import benchmark_leaks, language, line_dedup, packing, shingle_join
from panelwright.llm.jobs import table
from panelwright.llm.staging import staged
from panelwright.llm.tokens import tokenizer_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def readable_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be identified; their ``lang`` becomes the identified one.

    Rows without ``doc_id`` go, since later stages decide by it.
    """
    found = language.identify(language.document_rows(docs), ("doc_id",)).where("accepted").select(
        F.col("doc_id").alias("of"), "language").dropDuplicates(["of"])
    return docs.select(*COLUMNS).join(found, F.col("doc_id") == F.col("of")).select(
        "doc_id", "text", F.col("language").alias("lang"), "source", "n_chars")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those with nothing left go."""
    return line_dedup.without_repeated_lines(docs, COLUMNS).where("removed_words = 0 or text rlike '\\\\S'").select(
        "doc_id", "text", "lang", "source", F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long").alias("n_chars"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near-duplicate documents the one with the smallest id."""
    kept = shingle_join.similar_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias("of")).distinct()
    return docs.select(*COLUMNS).join(kept, F.col("doc_id") == F.col("of"), "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks.benchmark_leaks(docs, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("of")).distinct()
    return docs.select(*COLUMNS).join(leaks, F.col("doc_id") == F.col("of"), "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, packed into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", readable_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
