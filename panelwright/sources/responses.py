"""Stored response bodies to observation lines.

A body is a whole headed CSV document in one string column. It is parsed where
it is stored: cut into records, the first record read as the header, every
later record split into fields and matched to the header by exact name. No
body passes through Python or the driver, and no schema depends on the data.

Outcome of each body and record (column ``status``):

- ``ok``: an accepted record, one output line;
- ``no_fetch``: the body's request is not in the request log;
- ``bad_header``: the header lacks ``REF_AREA``, ``TIME_PERIOD``, ``OBS_VALUE``
  or the spec's measure column (error pages and empty bodies land here);
- ``field_count``: a record of an accepted body whose field count differs from
  the header's; it keeps its line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.csvtext import split_fields_sql, split_records
from panelwright.functions.text import null_if_missing_sql
from panelwright.sources.tables import RAW_FIELDS

LINE_COLUMNS = ("request_id", "line_no") + RAW_FIELDS
REQUIRED_FIELDS = ("REF_AREA", "TIME_PERIOD", "OBS_VALUE")

# Fields that a body heads with a name of its own.
HEADINGS = {"REF_AREA_LABEL": "Reference area"}


def parse_bodies(responses: DataFrame, rules: DataFrame, repartition: bool = True,
                 fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """One row per accepted record and per rejected body or record.

    ``rules`` is the request log with each request's ``measure_column``
    (``panelwright.operators.lines.request_rules``). Columns: ``request_id,
    line_no, status`` and the raw ``fields``. Copies of a body
    give copies of its rows; callers that need one row per line drop them by
    ``(request_id, line_no)``.

    Bodies are hash-partitioned by ``request_id`` before parsing, so the parse
    is spread over all tasks however the table is stored, and the lines come
    out partitioned the way every later step groups them. Callers whose bodies
    are already partitioned so pass ``repartition=False``.
    """
    requests = rules.select("request_id", "spec_id", "measure_column")
    selected = responses.select("request_id", "body")
    if repartition:
        selected = selected.repartition("request_id")
    bodies = (
        selected
        .join(requests, "request_id", "left")
        .select(
            "request_id",
            F.col("spec_id").isNotNull().alias("_known"),
            "measure_column",
            split_records(F.col("body")).alias("_records"),
        )
        .selectExpr(
            "request_id", "_known", "measure_column", "_records",
            f"{split_fields_sql('element_at(_records, 1)')} AS _header",
        )
    )
    accepted, status = header_check(F.col("_header"), F.col("_known"), F.col("measure_column"))
    # A rejected body keeps one row (position 0, no record) to carry its reason;
    # an accepted one is exploded into its records, the header at position 0.
    # What stands beside the explosion is computed per record, so all else comes before.
    checked = bodies.select(
        "request_id", *header_layout(fields), accepted.alias("_accepted"), status.alias("_body_status"), "_records")
    records = F.when(F.col("_accepted"), F.col("_records")).otherwise(F.array(F.lit(None).cast("string")))
    exploded = checked.select(
        "request_id", "_width", "_places", "_body_status",
        F.posexplode(records).alias("_pos", "_record"),
    )
    return lines_from_records(exploded, fields)


def header_check(header: Column, known: Column, measure_column: Column) -> tuple[Column, Column]:
    """``(accepted, status)`` of a body from its header fields: status is
    ``no_fetch`` or ``bad_header`` for a rejected body and null otherwise."""
    has_all = F.lit(True)
    for name in REQUIRED_FIELDS:
        has_all = has_all & (F.array_position(header, name) > 0)
    has_all = has_all & F.coalesce(F.array_position(header, measure_column) > 0, F.lit(False))
    accepted = F.coalesce(known & has_all, F.lit(False))
    status = F.when(~known, F.lit("no_fetch")).when(~accepted, F.lit("bad_header"))
    return accepted, status


def header_layout(fields: Sequence[str] = RAW_FIELDS) -> tuple[Column, Column]:
    """``_width, _places`` of the column ``_header``: how many fields it has and
    where each of ``fields`` stands in it (0: nowhere). Found once per header,
    not once per record."""
    places = ", ".join(f"CAST(array_position(_header, '{HEADINGS.get(name, name)}') AS INT)" for name in fields)
    return F.expr("size(_header)").alias("_width"), F.expr(f"array({places})").alias("_places")


def lines_from_records(records: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Records to output rows, by the rules in the module docstring.

    ``records`` has ``request_id``, the ``header_layout`` of the same ``fields``,
    ``_body_status`` (null for an accepted body), ``_pos`` (the record's
    number, the header being 0) and ``_record`` (its text). A rejected body
    contributes one row, which becomes its rejection.
    """
    # Written as SQL text: one call builds each projection, however many
    # expression nodes it has.
    fielded = records.where("_body_status IS NOT NULL OR _pos > 0").selectExpr(
        "request_id", "_width", "_places", "_body_status", "_pos",
        f"CASE WHEN _body_status IS NULL THEN {split_fields_sql('_record')} END AS _fields")
    same_width = "size(_fields) = _width"
    out = [
        "request_id",
        "CASE WHEN _body_status IS NULL THEN CAST(_pos AS BIGINT) END AS line_no",
        f"coalesce(_body_status, CASE WHEN {same_width} THEN 'ok' ELSE 'field_count' END) AS status",
    ]
    for i, name in enumerate(fields):
        cell = f"CASE WHEN {same_width} AND _places[{i}] > 0 THEN element_at(_fields, _places[{i}]) END"
        out.append(f"{null_if_missing_sql(cell)} AS {name}")
    return fielded.selectExpr(*out)


def _rules(fetches: DataFrame, specs: DataFrame) -> DataFrame:
    return fetches.select("request_id", "spec_id").join(
        specs.select("spec_id", "measure_column"), "spec_id", "left")


def response_lines(responses: DataFrame, fetches: DataFrame, specs: DataFrame) -> DataFrame:
    """Accepted records as raw text lines, one row per ``(request_id, line_no)``.

    Empty cells and missing-value tokens are null; other cells are verbatim;
    fields absent from a body's header are null.
    """
    parsed = parse_bodies(responses, _rules(fetches, specs))
    return (
        parsed.where(F.col("status") == "ok")
        .select(*LINE_COLUMNS)
        .dropDuplicates(["request_id", "line_no"])
    )


def rejected_responses(responses: DataFrame, fetches: DataFrame, specs: DataFrame) -> DataFrame:
    """Rejected bodies (``line_no`` null) and rejected records, with a reason."""
    parsed = parse_bodies(responses, _rules(fetches, specs))
    return (
        parsed.where(F.col("status") != "ok")
        .select("request_id", "line_no", F.col("status").alias("reason"))
        .dropDuplicates(["request_id", "line_no"])
    )
