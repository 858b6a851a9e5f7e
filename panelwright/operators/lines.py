"""Line-level cleaning: gather raw lines, type them, split valid from invalid.

Order of lines is data, not position: every later step orders lines by
``(requested_at, request_id, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import lenient_double_sql, lenient_year_sql, strip_ws_sql
from panelwright.sources.responses import LINE_COLUMNS, parse_bodies
from panelwright.sources.tables import RAW_FIELDS, Inputs

RAW_LINE_COLUMNS = ("request_id", "line_no", "spec_id", "requested_at") + RAW_FIELDS
TYPED_COLUMNS = ("request_id", "line_no", "spec_id", "country", "indicator_raw", "year", "value")

# What a line needs from its spec: where its measure code is, which codes to
# keep, and the indicator it feeds.
RULE_COLUMNS = ("measure_column", "allow_list", "indicator")


def request_rules(fetches: DataFrame, specs: DataFrame) -> DataFrame:
    """The request log with each request's spec rules joined on, once.

    Columns: ``request_id, spec_id, requested_at, status_code`` and
    ``RULE_COLUMNS``. The spec table is configuration-sized, so the planner
    broadcasts it by its own size estimate; the request log grows with the
    data and is joined by ``request_id`` like any large table.
    """
    rules = specs.select("spec_id", *RULE_COLUMNS)
    return fetches.select("request_id", "spec_id", "requested_at", "status_code").join(rules, "spec_id", "left")


def successful_requests(rules: DataFrame) -> DataFrame:
    """Requests that got a response (HTTP 200), with their spec rules."""
    return rules.where(F.col("status_code") == 200).drop("status_code")


def raw_lines(inputs: Inputs, extra: Sequence[str] = ()) -> DataFrame:
    """Every line of a successful request once, landed or parsed from a body.

    Both sources are hash-partitioned by ``request_id`` (the bodies before they
    are parsed), and the union keeps that partitioning. The join with the
    request log, the removal of copies and the per-response choice of a line
    downstream all group by keys that start with ``request_id``, so they reuse
    this one exchange. When a line exists in both sources, the landed copy wins.
    ``extra`` names further fields of the observations to carry along.
    """
    rules = request_rules(inputs.fetches, inputs.specs)
    landed = inputs.observations.select(*LINE_COLUMNS, *extra, F.lit(0).alias("_src")).repartition("request_id")
    parsed = (
        parse_bodies(inputs.responses, rules, fields=(*RAW_FIELDS, *extra))
        .where(F.col("status") == "ok")
        .select(*LINE_COLUMNS, *extra, F.lit(1).alias("_src"))
    )
    return resolve_sources(landed.unionByName(parsed), rules, extra)


def resolve_sources(lines: DataFrame, rules: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per ``(request_id, line_no)`` of a successful request; among
    copies the lowest ``_src`` wins (a landed line before a parsed one).

    Copies are removed first, grouping by the line only; the request's spec
    rules are joined afterwards on ``request_id``, which the lines are already
    partitioned by. Output: ``RAW_LINE_COLUMNS``, ``extra`` and the
    spec's ``RULE_COLUMNS``.
    """
    fields = F.struct(*RAW_FIELDS, *extra)
    once = lines.groupBy("request_id", "line_no").agg(F.min_by(fields, F.col("_src")).alias("_raw"))
    return once.join(successful_requests(rules), "request_id").select(
        "request_id", "line_no", "spec_id", "requested_at",
        *[F.col(f"_raw.{c}").alias(c) for c in (*RAW_FIELDS, *extra)], *RULE_COLUMNS)


def measure_field(measure_column: F.Column) -> F.Column:
    """The raw measure code of a line, taken from the field its spec names."""
    return (
        F.when(measure_column == "MEASURE", F.col("MEASURE"))
        .when(measure_column == "TRANSACTION", F.col("TRANSACTION"))
    )


MEASURE_FIELD_SQL = "CASE measure_column WHEN 'MEASURE' THEN MEASURE WHEN 'TRANSACTION' THEN TRANSACTION END"


def typed_with_raw(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw lines (with their spec rules) plus the typed fields ``country,
    indicator_raw, year, value`` (rules in ``panelwright.functions.text``).

    The projection is written as SQL text, which builds it in one call."""
    return raw.selectExpr(
        *RAW_LINE_COLUMNS, *extra, *RULE_COLUMNS,
        f"upper({strip_ws_sql('REF_AREA')}) AS country",
        f"{strip_ws_sql(MEASURE_FIELD_SQL)} AS indicator_raw",
        f"{lenient_year_sql('TIME_PERIOD')} AS year",
        f"{lenient_double_sql('OBS_VALUE')} AS value",
    )


def is_valid() -> F.Column:
    return F.col("country").isNotNull() & F.col("year").isNotNull() & F.col("value").isNotNull()


def typed_lines(raw: DataFrame) -> DataFrame:
    """One typed row per raw line (see ``panelwright.functions.text``)."""
    return typed_with_raw(raw).select(*TYPED_COLUMNS)


def valid_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with a country, a year and a value; the measure may be null.

    Runs before any choice between lines, so an invalid line never hides a
    valid one.
    """
    return typed.where(is_valid()).select(*TYPED_COLUMNS)


def rejected_lines(typed_raw: DataFrame) -> DataFrame:
    """Lines that cleaning drops, with the first failing test as ``reason``."""
    reason = (
        F.when(F.col("country").isNull(), F.lit("no_country"))
        .when(F.col("year").isNull(), F.lit("bad_year"))
        .otherwise(F.lit("bad_value"))
    )
    return typed_raw.where(~is_valid()).select(
        "request_id", "line_no", "spec_id", reason.alias("reason"),
        "REF_AREA", "TIME_PERIOD", "OBS_VALUE",
    )
