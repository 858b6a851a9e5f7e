"""A folder of headed observation CSV files, scanned as raw text lines.

Each file holds one response: a header record, then data records. Spark's CSV
reader cannot be used directly: it resolves header names case-insensitively
(``MEASURE`` and ``Measure`` would collide) and one schema would have to fit
every column layout. The files are therefore read as text with an explicit
one-column schema and split by the same rules as stored bodies
(``panelwright.sources.responses``).

Files are split for reading like any large input. The records are written once
to the shared folder with the order in which their split holds them; a record's
number in its file is its rank in the split plus the records of earlier splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.csvtext import split_fields_sql
from panelwright.session import fresh_dir
from panelwright.sources.responses import LINE_COLUMNS, header_check, header_layout, lines_from_records

# The request a file answers is the number its file name starts with.
REQUEST_FROM_NAME = r"([0-9]+)[^/]*$"


def file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty records of every file: ``request_id, _pos, _record``, where
    ``_pos`` numbers the records of a file from 0 (the header)."""
    path = fresh_dir(spark, "csv-records")
    (
        spark.read.schema("value string").option("lineSep", "\n").text(folder)
        .select(
            "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
        .write.parquet(path)
    )
    text = spark.read.parquet(path).withColumn("_filled", ~F.col("value").isin("", "\r"))
    splits = text.groupBy("_file", "_block").agg(
        F.count_if("_filled").alias("_n"), F.sum(F.octet_length("value") + 1).alias("_bytes"), F.max("_row").alias("_last"))
    whole = Window.partitionBy("_file")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bytes").over(whole).alias("_total"), F.max("_last").over(whole).alias("_end"))
    within = Window.partitionBy("_file", "_block").orderBy("_row")
    numbered = text.withColumn("_at", F.count_if("_filled").over(within) - 1).where("_filled")
    # Only a carriage return before a line feed belongs to the line end; the last record may have none.
    unended = (F.col("_row") == F.col("_end")) & (F.col("_total") > F.col("_size"))
    return numbered.join(offsets, ["_file", "_block"]).select(
        F.regexp_extract("_file", REQUEST_FROM_NAME, 1).cast("bigint").alias("request_id"),
        (F.col("_offset") + F.col("_at")).alias("_pos"),
        F.when(unended, F.col("value")).otherwise(F.regexp_replace("value", r"\r\z", "")).alias("_record"),
    )


def scan_csv_folder(spark: SparkSession, folder: str, rules: DataFrame) -> DataFrame:
    """Accepted and rejected records of the folder's files, as ``parse_bodies``
    returns them for stored bodies (``request_id, line_no, status`` and the raw
    fields). ``rules`` gives each request's ``measure_column``."""
    records = file_records(spark, folder)
    headers = records.where(F.col("_pos") == 0).selectExpr(
        "request_id", f"{split_fields_sql('_record')} AS _header")
    requests = rules.select("request_id", "spec_id", "measure_column")
    checked = headers.join(requests, "request_id", "left")
    accepted, status = header_check(F.col("_header"), F.col("spec_id").isNotNull(), F.col("measure_column"))
    files = checked.select("request_id", *header_layout(), status.alias("_body_status"), accepted.alias("_ok"))
    data = records.join(files.where("_ok"), "request_id").select(
        "request_id", "_width", "_places", "_body_status", "_pos", "_record")
    rejected = files.where(~F.col("_ok")).select(
        "request_id", "_width", "_places", "_body_status", F.lit(0).cast("bigint").alias("_pos"),
        F.lit(None).cast("string").alias("_record"))
    return lines_from_records(data.unionByName(rejected))


def csv_folder_lines(spark: SparkSession, folder: str, rules: DataFrame) -> DataFrame:
    """Accepted records as raw text lines, one row per ``(request_id, line_no)``."""
    return (
        scan_csv_folder(spark, folder, rules)
        .where(F.col("status") == "ok")
        .select(*LINE_COLUMNS)
        .dropDuplicates(["request_id", "line_no"])
    )
