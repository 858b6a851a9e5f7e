"""Panels: the master (long) panel, wide pivots, complete cases and slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.operators.upsert import LatestTable, PartLog

# The headline indicators of the wide panel, in their column order.
HEADLINE = ("CPI_YOY", "UNEMPLOYMENT_RATE", "GDP_GROWTH_REAL", "RATE")

MASTER_COLUMNS = ("country", "year", "indicator", "value")


def master_detail(spec_series: DataFrame) -> DataFrame:
    """Per ``(country, indicator, year)`` the value of the greatest ``spec_id``
    among the specs of that indicator having the key, with that ``spec_id``.

    A maximum over ``(spec_id, value)`` is combined before the shuffle, so the
    shuffle carries at most one row per key and map task.
    """
    return (
        spec_series.groupBy("country", "indicator", "year")
        .agg(F.max(F.struct("spec_id", "value")).alias("_w"))
        .select("country", "year", "indicator",
                F.col("_w.value").alias("value"), F.col("_w.spec_id").alias("spec_id"))
    )


def master_from_responses(fetch_series: DataFrame) -> DataFrame:
    """The same winners as ``master_detail``, taken straight from per-response
    rows: per key the row of greatest ``(spec_id, requested_at, request_id)``.

    The later spec wins, and within a spec the newest request, which is what
    ``spec_series`` followed by ``master_detail`` select; doing it in one
    aggregation saves the shuffle on ``(spec_id, country, year)``.
    """
    return (
        fetch_series.groupBy("country", "indicator", "year")
        .agg(F.max(F.struct("spec_id", "requested_at", "request_id", "value")).alias("_w"))
        .select("country", "year", "indicator",
                F.col("_w.value").alias("value"), F.col("_w.spec_id").alias("spec_id"))
    )


def master_panel(spec_series: DataFrame) -> DataFrame:
    """The long panel: one value per country, indicator and year; later spec wins."""
    return master_detail(spec_series).select(*MASTER_COLUMNS)


def wide(master: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """One row per ``(country, year)`` of ``master`` with one column per name.

    A conditional aggregate per indicator pivots in one shuffle on
    ``(country, year)``; the columns come from the argument, so no job runs to
    discover them, and an indicator without rows gives an all-null column.
    """
    cols = [
        F.max(F.when(F.col("indicator") == F.lit(name), F.col("value"))).cast("double").alias(name)
        for name in indicators
    ]
    if not cols:
        return master.select("country", "year").distinct()
    return master.groupBy("country", "year").agg(*cols)


def wide_panel(master: DataFrame) -> DataFrame:
    """Wide panel with the headline columns CPI_YOY, UNEMPLOYMENT_RATE,
    GDP_GROWTH_REAL and RATE."""
    return wide(master, HEADLINE)


def spec_indicators(specs: DataFrame) -> list[str]:
    """Distinct indicators of a spec table, ordered by the first spec naming each.

    Collects the configuration table (one row per indicator) to name columns.
    """
    rows = (
        specs.groupBy("indicator").agg(F.min("spec_id").alias("first"))
        .orderBy("first", "indicator").collect()
    )
    return [r["indicator"] for r in rows]


def wide_panel_all(master: DataFrame, specs: DataFrame) -> DataFrame:
    """Wide panel with a column for every indicator named in the specs."""
    return wide(master, spec_indicators(specs))


def wide_panel_dynamic(master: DataFrame) -> DataFrame:
    """Wide panel with a column per indicator present in the data, by name.

    One small job finds the indicators (at most one per spec), then the pivot
    runs as in ``wide``.
    """
    names = [r[0] for r in master.select("indicator").distinct().orderBy("indicator").collect()]
    return wide(master, names)


def complete_cases(wide_df: DataFrame, required: Sequence[str] = HEADLINE) -> DataFrame:
    """Rows of a wide panel in which every required indicator is known.

    Infinite values count as known.
    """
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return wide_df.where(cond)


def panel_slice(master: DataFrame, indicator: str, country: str | None = None) -> DataFrame:
    """Rows of one indicator and, when given, one country (exact match)."""
    cond = F.col("indicator") == F.lit(indicator)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    return master.where(cond).select(*MASTER_COLUMNS)


# A master table that is updated by merges keeps each key's provenance, so an
# incoming row can be compared with the one it would replace.
MASTER_HISTORY_COLUMNS = ("country", "year", "indicator", "value", "spec_id", "requested_at", "request_id")


def master_history(spark: SparkSession, path: str) -> LatestTable:
    """The updatable master table at ``path``: per ``(country, indicator,
    year)`` the row of greatest ``(spec_id, requested_at, request_id)``."""
    schema = T.StructType([
        T.StructField("country", T.StringType()), T.StructField("year", T.LongType()),
        T.StructField("indicator", T.StringType()), T.StructField("value", T.DoubleType()),
        T.StructField("spec_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("request_id", T.LongType()),
    ])
    return LatestTable(spark, path, schema, ("country", "indicator", "year"),
                       ("spec_id", "requested_at", "request_id"))


def upsert_master(table: LatestTable, fetch_series: DataFrame) -> bool:
    """Merge per-response series rows into an updatable master table: per key
    the incoming row replaces the stored one when its ``(spec_id,
    requested_at, request_id)`` is greater; new keys are inserted; nothing is
    deleted. Merging the same rows again changes nothing, and rows of withdrawn
    responses are left out."""
    rows = fetch_series.select(*MASTER_HISTORY_COLUMNS)
    return table.merge(without_withdrawn(table, rows))


def without_withdrawn(table: LatestTable, rows: DataFrame) -> DataFrame:
    """``rows`` without those of responses withdrawn from ``table``; all of them, as they lie, if there are none."""
    withdrawn = _withdrawn(table)
    if not withdrawn.live_names():
        return rows
    return rows.join(withdrawn.read().distinct(), "request_id", "left_anti")


def _withdrawn(table: LatestTable) -> PartLog:
    """The ids of the responses withdrawn from ``table``, kept beside it."""
    return PartLog(table.spark, f"{table.path}-withdrawn", T.StructType([T.StructField("request_id", T.LongType())]))


def withdraw_responses(table: LatestTable, requests: DataFrame, fetch_series: DataFrame) -> None:
    """Take the values of faulty responses back out of an updatable master table.

    ``requests`` names them by ``request_id``; ``fetch_series`` holds the rows of
    all responses, from which each affected key gets the best value that
    remains. A key that no remaining response delivers disappears; all others
    stay as they are. The withdrawn ids are kept beside the table, so responses
    may be withdrawn again, in portions and in any order, and a withdrawal that
    stopped midway is completed by repeating it.
    """
    log = _withdrawn(table)
    log.append(requests.select("request_id").distinct())
    withdrawn = log.read().distinct()
    current = table.read()
    affected = current.join(withdrawn, "request_id", "left_semi").select(*table.key)
    remaining = (
        fetch_series.select(*MASTER_HISTORY_COLUMNS)
        .join(affected, table.key, "left_semi").join(withdrawn, "request_id", "left_anti")
    )
    table.replace(current.join(withdrawn, "request_id", "left_anti").unionByName(table.latest(remaining)))
