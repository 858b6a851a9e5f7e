"""The corpus operators applied to the corpus tables of a folder.

Every function takes ``(spark, folder)``, reads the whole tables below
``folder`` and returns the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm import (
    benchmark_leaks,
    collocations,
    id_files,
    language,
    licences,
    line_dedup,
    lm_scores,
    packing,
    shingle_join,
    toxicity,
    vector_dups,
    warc,
)
from panelwright.llm.tokens import tokenizer_path
from panelwright.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into training sequences of 1024 ids."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as Huffman-coded token-id files and returns what reading them back gives."""
    out = fresh_dir(spark, "token-ids")
    id_files.write_id_files(table(spark, folder, "documents"), out, tokenizer_path())
    return id_files.read_id_files(spark, out, with_ids=False)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component among documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more."""
    return shingle_join.similar_documents(table(spark, folder, "documents"), percent=75, size=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later repeats of passages of 50 words or more cut out."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"), ("doc_id", "text"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return benchmark_leaks.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licences.licence_scan(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's trigram score under the counts of all other documents."""
    return lm_scores.lm_scores(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and component at a cosine of 0.95 or more."""
    return vector_dups.near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page, identified together so that they share what their hosts teach.

    Documents have a ``doc_id``, pages a ``page_id``; the other is null.
    """
    none = F.lit(None).cast("long")
    documents = language.document_rows(table(spark, folder, "documents")).withColumn("page_id", none)
    pages = language.page_rows(table(spark, folder, "pages")).withColumn("doc_id", none)
    return language.identify(documents.unionByName(pages), ("doc_id", "page_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the ids is held out from learning, to measure it."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = toxicity.train(documents, labels.where(~held_out))
    return toxicity.toxicity_scores(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC files, equal payloads once, and returns what reading them back gives."""
    out = fresh_dir(spark, "pages-warc")
    warc.write_warc(table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload")), out)
    page = "CAST(nullif(substring_index({}, ':', -1), '') AS BIGINT)"
    return warc.read_warc(spark, out).select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.expr(page.format("refers_to")).alias("refers_to"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words occur together far more often than by chance."""
    return collocations.collocations(table(spark, folder, "documents"))
