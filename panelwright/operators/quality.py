"""Quality reports over the stages of a panel job.

All of them are grouped aggregations with map-side combining; distinct counts
are written as two nested aggregations so that each level combines before its
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.lines import is_valid
from panelwright.operators.ranking import change_counts, change_rows


def quality_summary(fetch_series: DataFrame) -> DataFrame:
    """Per indicator: rows, columns of the long form (4), and rows beyond the
    first for each (country, indicator, year) key."""
    per_key = fetch_series.groupBy("indicator", "country", "year").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("indicator").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.lit(4).cast("bigint").alias("n_columns"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_keys"),
    )


def coverage(master: DataFrame) -> DataFrame:
    """Per indicator and country: first year, last year and number of years."""
    return master.groupBy("indicator", "country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
    )


def coverage_gaps(master: DataFrame) -> DataFrame:
    """Years missing inside each indicator-country series.

    Each row looks back at the previous year of its series and emits the years
    between the two; a series is a few dozen calendar years, so the window
    groups stay small, and no anti-join against a generated calendar is needed.
    """
    w = Window.partitionBy("indicator", "country").orderBy("year")
    prev = F.lag("year").over(w)
    return (
        master.select("indicator", "country", "year", prev.alias("_prev"))
        .where(F.col("_prev").isNotNull() & (F.col("year") - F.col("_prev") > 1))
        .select(
            "indicator", "country",
            F.explode(F.sequence(F.col("_prev") + 1, F.col("year") - 1)).alias("year"),
        )
    )


def duplicate_keys(fetch_series: DataFrame) -> DataFrame:
    """Keys delivered by more than one response, with how many responses,
    specs and distinct values they have."""
    return (
        fetch_series.groupBy("country", "indicator", "year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("spec_id").cast("bigint").alias("n_specs"),
            F.count_distinct("value").cast("bigint").alias("n_values"),
        )
        .where(F.col("n_rows") > 1)
    )


def measure_fallback(series_detail: DataFrame, specs: DataFrame) -> DataFrame:
    """For specs with an allow-list: how many series values each listed code won."""
    listed = specs.where(F.col("allow_list").isNotNull()).select("spec_id")
    return (
        series_detail.join(listed, "spec_id")
        .groupBy("spec_id", "indicator_raw")
        .agg(F.min("priority").cast("bigint").alias("priority"),
             F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def cleaning_funnel(specs: DataFrame, fetches: DataFrame, typed_raw: DataFrame) -> DataFrame:
    """Per spec, zeros included: rows surviving each cleaning stage.

    Every count comes from one chain of aggregations over the typed lines:
    per (spec, country, year, request), then per (spec, country, year), then
    per spec. A response row exists where a request has a kept line for the
    key, and a series row where any request has one, so the lines are read
    and exchanged once. The first level groups within the ``request_id``
    partitioning of the lines.
    """
    requests = (
        fetches.where(F.col("status_code") == 200)
        .groupBy("spec_id").agg(F.count(F.lit(1)).alias("n_requests"))
    )
    listed = F.col("allow_list").isNull() | F.coalesce(
        F.array_contains("allow_list", F.col("indicator_raw")), F.lit(False))
    per_request = typed_raw.groupBy("spec_id", "country", "year", "request_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(is_valid(), 1)).alias("_valid"),
        F.count(F.when(is_valid() & listed, 1)).alias("_allowed"),
    )
    per_key = per_request.groupBy("spec_id", "country", "year").agg(
        F.sum("_lines").alias("_lines"), F.sum("_valid").alias("_valid"), F.sum("_allowed").alias("_allowed"),
        F.count(F.when(F.col("_allowed") > 0, 1)).alias("_responses"),
    )
    lines = per_key.groupBy("spec_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum("_valid").alias("n_valid"),
        F.sum("_allowed").alias("n_allowed"),
        F.sum("_responses").alias("n_response_rows"),
        F.count(F.when(F.col("_responses") > 0, 1)).alias("n_series_rows"),
    )
    out = specs.select("spec_id").join(requests, "spec_id", "left").join(lines, "spec_id", "left")
    cols = ["n_requests", "n_lines", "n_valid", "n_allowed", "n_response_rows", "n_series_rows"]
    return out.select("spec_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def measure_code_profile(typed_raw: DataFrame, specs: DataFrame) -> DataFrame:
    """Per spec and measure code (null codes grouped): lines, valid lines, and
    whether the spec's allow-list admits the code."""
    rules = specs.select("spec_id", "allow_list")
    counts = typed_raw.groupBy("spec_id", "indicator_raw").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(is_valid(), 1)).cast("bigint").alias("n_valid"),
    )
    listed = F.col("allow_list").isNull() | F.coalesce(
        F.array_contains("allow_list", F.col("indicator_raw")), F.lit(False))
    return counts.join(rules, "spec_id", "left").select(
        "spec_id", "indicator_raw", "n_lines", "n_valid", listed.alias("listed"))


def area_code_variants(typed_raw: DataFrame) -> DataFrame:
    """Per normalised country: lines, distinct raw spellings, exact spellings."""
    per_spelling = (
        typed_raw.where(F.col("country").isNotNull())
        .groupBy("country", "REF_AREA")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_spelling.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_spellings"),
        F.coalesce(F.sum(F.when(F.col("REF_AREA") == F.col("country"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("n_exact"),
    )


def period_class(raw_period: F.Column, year: F.Column) -> F.Column:
    """Format class of a period text: null, year, integral_number, quarter,
    month or other (first that fits)."""
    from panelwright.functions.text import strip_ws

    t = strip_ws(raw_period)
    return (
        F.when(raw_period.isNull(), F.lit("null"))
        .when(year.isNotNull() & t.rlike(r"^[0-9]+$"), F.lit("year"))
        .when(year.isNotNull(), F.lit("integral_number"))
        .when(t.rlike(r"^[0-9]{4}-Q[1-4]$"), F.lit("quarter"))
        .when(t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.lit("month"))
        .otherwise(F.lit("other"))
    )


def period_format_profile(typed_raw: DataFrame) -> DataFrame:
    return (
        typed_raw.select("spec_id", period_class(F.col("TIME_PERIOD"), F.col("year")).alias("period_class"))
        .groupBy("spec_id", "period_class")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    )


def spec_overlap(specs: DataFrame, spec_series: DataFrame, master_detail: DataFrame) -> DataFrame:
    """For indicators fed by several specs: keys each spec supplies and wins."""
    shared = (
        specs.groupBy("indicator").agg(F.count_distinct("spec_id").alias("_n"))
        .where(F.col("_n") > 1).select("indicator")
    )
    members = specs.select("indicator", "spec_id").join(shared, "indicator").distinct()
    keys = spec_series.groupBy("spec_id").agg(F.count(F.lit(1)).alias("n_keys"))
    won = master_detail.groupBy("indicator", "spec_id").agg(F.count(F.lit(1)).alias("n_won"))
    return (
        members.join(keys, "spec_id", "left").join(won, ["indicator", "spec_id"], "left")
        .select("indicator", "spec_id",
                F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
                F.coalesce("n_won", F.lit(0)).cast("bigint").alias("n_won"))
    )


def value_revisions(fetch_series: DataFrame) -> DataFrame:
    """Keys whose value changed between successive responses of a spec.

    Responses are ordered per spec by ``(requested_at, request_id)``. A key
    of an area present in every request has one row per request of its spec,
    so the changes are counted over a range-partitioned sort
    (``panelwright.operators.ranking.change_counts``) rather than a window
    holding the whole key in one task. A key has two distinct values exactly
    when some consecutive pair differs, so no distinct count is needed.
    """
    counts = change_counts(fetch_series, ["spec_id", "country", "year"],
                           ["requested_at", "request_id"], "value")
    return counts.where((F.col("n_rows") >= 2) & (F.col("n_changes") >= 1)).select(
        "spec_id", "country", "year",
        F.col("n_rows").alias("n_requests"), "n_changes", "first_value", "last_value")


def country_counts_per_year(master: DataFrame, complete: DataFrame) -> DataFrame:
    """Per indicator and year: countries with a value, and how many of those
    country-years are complete cases."""
    marks = complete.select("country", "year", F.lit(1).alias("_c"))
    return (
        master.join(marks, ["country", "year"], "left")
        .groupBy("indicator", "year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_countries"),
            F.count("_c").cast("bigint").alias("n_headline_complete"),
        )
    )


# A value this many times its series' spread away from the median is an outlier.
OUTLIER_SPREADS = 10


def series_outliers(master: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Values far outside their own series' range, such as mixed-up units.

    A series is one indicator of one country. Its spread is the median distance
    of its finite values from their median, which a few wrong values cannot
    shift. Infinite values are always listed. Medians are exact: a series has
    one row per year, so its window is small.
    """
    series = Window.partitionBy("indicator", "country")
    finite = F.abs("value") < F.lit(float("inf"))
    distance = F.abs(F.col("value") - F.col("median"))
    return (
        master.withColumn("median", F.median(F.when(finite, F.col("value"))).over(series))
        .withColumn("spread", F.median(F.when(finite, distance)).over(series))
        .where(~finite | (distance > spreads * F.col("spread")))
        .select("indicator", "country", "year", "value", "median", "spread")
    )


def rejected_line_summary(rejected: DataFrame) -> DataFrame:
    """Per spec and reason: quarantined lines and the requests they come from,
    to find broken responses or sources without reading the lines.

    Counted per request first, so each level combines before its shuffle.
    """
    per_request = rejected.groupBy("spec_id", "reason", "request_id").agg(F.count(F.lit(1)).alias("n"))
    return per_request.groupBy("spec_id", "reason").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
    )


def value_vintages(fetch_series: DataFrame) -> DataFrame:
    """Every value each series key took, in response order: one row per
    request that delivered a key's first value or a value different from the
    previous response of its spec, with the request and its time.

    A revision audit beyond first and latest value; repeated deliveries of an
    unchanged value give no rows. Computed over a range-partitioned sort, so
    a key present in every request is spread over several tasks.
    """
    return change_rows(fetch_series, ["spec_id", "country", "year"],
                       ["requested_at", "request_id"], "value")
