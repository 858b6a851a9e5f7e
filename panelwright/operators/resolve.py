"""Duplicate resolution: one value per response, then per spec.

Within a response, a spec with an allow-list keeps the best-listed measure per
country and year (the first line among equals); a spec without one keeps the
last line. Across responses of a spec the newest request wins.

Both choices are expressed as a minimum or maximum over a struct whose leading
fields are the ordering key. Unlike a window, such an aggregate is combined
on the map side before the shuffle, so a key that every request delivers (an
aggregate area present in all responses) reaches the reducer as one row per
map task, not as one row per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.lines import is_valid


def allowed_lines(valid_raw: DataFrame) -> DataFrame:
    """Valid lines of specs with an allow-list whose code is listed, with the
    0-based list position as ``priority`` (lower is better).

    ``valid_raw`` carries each line's spec rules (``allow_list``, ``indicator``).
    """
    v = valid_raw
    pos = F.array_position("allow_list", F.col("indicator_raw"))
    return v.where(F.col("allow_list").isNotNull() & (pos > 0)).select(
        "request_id", "line_no", "spec_id", "country", "indicator_raw", "year", "value",
        (pos - 1).alias("priority"),
    )


def is_kept() -> F.Column:
    """Whether a valid line may supply its response's value: any line of a spec
    without an allow-list, else one whose code is listed."""
    return F.col("allow_list").isNull() | (F.array_position("allow_list", F.col("indicator_raw")) > 0)


def line_rank() -> tuple[F.Column, F.Column]:
    """``_r1, _r2``: the order of a line within its response (greater wins).
    With an allow-list the best listed code wins and then the first line;
    without one the last line."""
    has_list = F.col("allow_list").isNotNull()
    pos = F.array_position("allow_list", F.col("indicator_raw"))
    return (F.when(has_list, 1 - pos).otherwise(F.lit(0)).cast("bigint").alias("_r1"),
            F.when(has_list, -F.col("line_no")).otherwise(F.col("line_no")).cast("bigint").alias("_r2"))


def ranked_lines(valid_raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid lines that their spec keeps, with their rank in their response and the columns ``extra``."""
    return valid_raw.where(is_kept()).select(
        "request_id", "line_no", "spec_id", "requested_at", "indicator", "country", "year", "value", *line_rank(), *extra)


def resolve_responses(valid_raw: DataFrame) -> DataFrame:
    """One row per ``(request_id, country, year)``: the line each response keeps.

    Columns: ``request_id, country, year, spec_id, requested_at, indicator,
    has_list, indicator_raw, priority, line_no, value``. ``priority`` is null
    for specs without an allow-list.
    """
    v = valid_raw
    has_list = F.col("allow_list").isNotNull()
    pos = F.array_position("allow_list", F.col("indicator_raw"))
    kept = v.where(~has_list | (pos > 0)).select(
        "request_id", "spec_id", "requested_at", "indicator", "country", "year",
        has_list.alias("has_list"),
        F.when(has_list, pos - 1).alias("priority"),
        F.when(has_list, F.col("line_no")).otherwise(-F.col("line_no")).alias("_order"),
        "line_no", "indicator_raw", "value",
    )
    pick = F.min(F.struct(
        F.coalesce("priority", F.lit(0)).alias("p"), F.col("_order").alias("o"),
        "line_no", "indicator_raw", "value", "priority",
    ))
    return (
        kept.groupBy("request_id", "spec_id", "requested_at", "indicator", "has_list", "country", "year")
        .agg(pick.alias("_k"))
        .select(
            "request_id", "country", "year", "spec_id", "requested_at", "indicator", "has_list",
            F.col("_k.indicator_raw").alias("indicator_raw"),
            F.col("_k.priority").alias("priority"),
            F.col("_k.line_no").alias("line_no"),
            F.col("_k.value").alias("value"),
        )
    )


def best_measure_per_key(resolved: DataFrame) -> DataFrame:
    return resolved.where("has_list").select(
        "request_id", "country", "year", "spec_id", "indicator_raw", "priority", "line_no", "value")


def last_value_per_key(resolved: DataFrame) -> DataFrame:
    return resolved.where(~F.col("has_list")).select(
        "request_id", "country", "year", "spec_id", "indicator_raw", "line_no", "value")


def fetch_series(resolved: DataFrame) -> DataFrame:
    """Each response as a long series labelled with its spec's indicator."""
    return resolved.select(
        "request_id", "country", "year", "spec_id", "requested_at", "indicator", "indicator_raw", "value")


def spec_series_detail(resolved: DataFrame) -> DataFrame:
    """Per ``(spec_id, country, year)`` the row of the newest request having it
    (greatest ``requested_at``, then ``request_id``), with its provenance."""
    newest = F.max(F.struct(
        "requested_at", "request_id", "value", "indicator", "indicator_raw", "priority"))
    return (
        resolved.groupBy("spec_id", "country", "year")
        .agg(newest.alias("_n"))
        .select(
            "spec_id", "country", "year",
            F.col("_n.indicator").alias("indicator"),
            F.col("_n.value").alias("value"),
            F.col("_n.indicator_raw").alias("indicator_raw"),
            F.col("_n.priority").alias("priority"),
            F.col("_n.requested_at").alias("requested_at"),
            F.col("_n.request_id").alias("request_id"),
        )
    )


def spec_series(detail: DataFrame) -> DataFrame:
    return detail.select("spec_id", "country", "year", "indicator", "value")


__all__ = [
    "allowed_lines", "resolve_responses", "best_measure_per_key", "last_value_per_key",
    "fetch_series", "spec_series_detail", "spec_series", "is_valid",
]
