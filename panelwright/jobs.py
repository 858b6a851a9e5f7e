"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the
``observations``, ``responses``, ``fetches`` and ``series_specs`` Parquet
tables, and returns a lazy DataFrame (jobs that write files do so before
returning). They are thin: the work lives in ``panelwright.operators``,
``panelwright.sources`` and ``panelwright.plans``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import approx, charts, econometrics, fetchlog, quality, quarterly, realtime, series
from panelwright.operators import lines as L
from panelwright.operators import panel as P
from panelwright.operators import resolve as R
from panelwright.plans import statements
from panelwright.plans.build import PanelPlan, build_panel
from panelwright.plans.outputs import RunFolder, read_csv
from panelwright.plans.pipeline import SERIES_COLUMNS, WIDE_SCHEMA, run_panel, spec_outputs
from panelwright.session import fresh_dir, shared_dir
from panelwright.sources import responses as S
from panelwright.sources.tables import read_inputs

# The four specs of the original Nordic preset: one each for unemployment,
# inflation, real GDP growth and the short-term interest rate.
PRESET_SPEC_IDS = (1, 2, 3, 4)


def _plan(spark: SparkSession, folder: str) -> PanelPlan:
    """The lazy panel plan over the tables in ``folder``."""
    return build_panel(read_inputs(spark, folder))


# ---- lines -----------------------------------------------------------------

def _written(spark, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes an output below the shared folder, in place of the previous one,
    and returns what was written: headed CSV if ``sort_by`` orders its rows,
    else Parquet."""
    run = RunFolder.begin(spark, f"{shared_dir(spark)}/outputs/{name}", "run")
    path = run.write_csv(name, df, sort_by) if sort_by else run.write_parquet(name, df)
    run.publish()
    return read_csv(spark, path, df.schema) if sort_by else run.read_parquet(name)


def raw_lines(spark, folder):
    """Every line of a successful request once, landed or parsed from a stored
    body, with its spec and request time; raw text as stored."""
    return _plan(spark, folder).raw.select(*L.RAW_LINE_COLUMNS)


def typed_lines(spark, folder):
    """Every raw line typed: normalised country, measure code as listed by its
    spec, lenient year and value."""
    return _plan(spark, folder).typed


def valid_lines(spark, folder):
    """Typed lines with a country, a year and a value, before any choice
    between lines."""
    return _plan(spark, folder).valid


def rejected_lines(spark, folder):
    """Lines that cleaning drops, with the first failing test (no_country,
    bad_year, bad_value) and their raw text."""
    return _written(spark, "rejected_lines", _plan(spark, folder).rejected)


def allowed_lines(spark, folder):
    """Valid lines of specs with an allow-list whose code is listed, ranked by
    list position."""
    return _plan(spark, folder).allowed


def best_measure_per_key(spark, folder):
    """Per response, country and year of a spec with an allow-list: the line of
    the best-listed code (first among equals)."""
    return R.best_measure_per_key(_plan(spark, folder).resolved)


def last_value_per_key(spark, folder):
    """Per response, country and year of a spec without allow-list: its last
    valid line."""
    return R.last_value_per_key(_plan(spark, folder).resolved)


def fetch_series(spark, folder):
    """Each successful response cleaned to one value per country and year,
    labelled with its indicator."""
    return _plan(spark, folder).fetch_series


def spec_series(spark, folder):
    """Each spec's long series: per country and year the value of the newest
    response having it; also written as one CSV per spec under its output name."""
    p = _plan(spark, folder)
    run = RunFolder.begin(spark, f"{shared_dir(spark)}/outputs/spec_series", "run")
    run.write_parquet("_stage/series", p.spec_series)
    written = run.read_parquet("_stage/series")
    run.write_csv_split({i: f"series/{name}" for i, name in spec_outputs(p.inputs.specs)},
                        written.select("spec_id", *SERIES_COLUMNS), "spec_id", ("country", "year"))
    run.publish()
    return written


def clean_series_sql(spark, folder):
    """``spec_series`` computed by the statement form of the cleaning."""
    p = _plan(spark, folder)
    return statements.clean_series(p.raw.select(*L.RAW_LINE_COLUMNS), p.inputs.specs)


# ---- bodies ----------------------------------------------------------------

def response_lines(spark, folder):
    """Stored response bodies parsed into raw text lines, one per accepted
    record."""
    i = read_inputs(spark, folder)
    return _written(spark, "response_lines", S.response_lines(i.responses, i.fetches, i.specs))


def rejected_responses(spark, folder):
    """Bodies (no request logged, unusable header) and records (wrong field
    count) that cannot be parsed, with a reason."""
    i = read_inputs(spark, folder)
    return _written(spark, "rejected_responses", S.rejected_responses(i.responses, i.fetches, i.specs))


# ---- panels ----------------------------------------------------------------

def master_panel(spark, folder):
    """All spec series stacked into one long panel, one value per country,
    indicator and year; a later spec wins."""
    return _written(spark, "master", _plan(spark, folder).master, ("country", "indicator", "year"))


def wide_panel(spark, folder):
    """The master pivoted to one row per country-year with the four headline
    indicator columns."""
    return _written(spark, "wide", _plan(spark, folder).wide, ("country", "year"))


def wide_panel_all(spark, folder):
    """The master pivoted with one column per indicator named in the specs, in
    spec order."""
    p = _plan(spark, folder)
    return P.wide_panel_all(p.master, p.inputs.specs)


def wide_panel_dynamic(spark, folder):
    """The master pivoted with one column per indicator present in the data,
    sorted by name."""
    return P.wide_panel_dynamic(_plan(spark, folder).master)


def complete_cases(spark, folder):
    """Country-years of the wide panel with all four headline indicators known."""
    return _written(spark, "complete", _plan(spark, folder).complete, ("country", "year"))


def annotated_master(spark, folder):
    """The master with each area's name and each value's unit and status flag."""
    return _plan(spark, folder).annotated


def quarterly_panel(spark, folder):
    """The long panel at quarterly frequency, from the lines whose period is a
    quarter."""
    return quarterly.quarterly_panel(_plan(spark, folder).typed_raw)


def realtime_panel(spark, folder):
    """The wide panel as it was known at the start of every month."""
    return realtime.realtime_panel(read_inputs(spark, folder))


def annual_to_quarterly(spark, folder):
    """The master's annual values spread over quarters that have them as mean."""
    return series.annual_to_quarterly(_plan(spark, folder).master)


def seasonal_adjustment(spark, folder):
    """The quarterly panel with each series' trend, seasonal effects and
    adjusted values."""
    return series.seasonal_adjustment(quarterly.quarterly_panel(_plan(spark, folder).typed_raw))


def series_levels(spark, folder):
    """Stretches of steady level in each master series."""
    return series.series_levels(_plan(spark, folder).master)


def panel_slice(spark, folder, indicator: str = "UNEMPLOYMENT_RATE", country: str | None = "NRD"):
    """One indicator, and optionally one country, cut out of the master panel."""
    return P.panel_slice(_plan(spark, folder).master, indicator, country)


def preset_complete_panel(spark, folder):
    """Complete cases built from the four preset specs only."""
    i = read_inputs(spark, folder)
    chosen = F.col("spec_id").isin(*PRESET_SPEC_IDS)
    preset = replace(i, specs=i.specs.where(chosen), fetches=i.fetches.where(chosen))
    return build_panel(preset).complete


# ---- reports ---------------------------------------------------------------

def quality_summary(spark, folder):
    """Per indicator: cleaned rows, columns of the long form, and keys repeated
    across responses."""
    return quality.quality_summary(_plan(spark, folder).fetch_series)


def coverage(spark, folder):
    """Per indicator and country: first year, last year and number of years
    with a value."""
    return quality.coverage(_plan(spark, folder).master)


def coverage_gaps(spark, folder):
    """Years missing inside each indicator-country series between its first and
    last year."""
    return quality.coverage_gaps(_plan(spark, folder).master)


def duplicate_keys(spark, folder):
    """Keys delivered by more than one response, with how many responses, specs
    and values."""
    return quality.duplicate_keys(_plan(spark, folder).fetch_series)


def measure_fallback(spark, folder):
    """For specs with an allow-list: how many series values each listed code
    supplied."""
    p = _plan(spark, folder)
    return quality.measure_fallback(p.series_detail, p.inputs.specs)


def cleaning_funnel(spark, folder):
    """Per spec: requests, lines, valid, allowed, response rows and series
    rows."""
    p = _plan(spark, folder)
    return quality.cleaning_funnel(p.inputs.specs, p.inputs.fetches, p.typed_raw)


def measure_code_profile(spark, folder):
    """Per spec and measure code: lines, valid lines and whether the spec lists
    the code."""
    p = _plan(spark, folder)
    return quality.measure_code_profile(p.typed_raw, p.inputs.specs)


def area_code_variants(spark, folder):
    """Per country: lines, distinct raw spellings and exact spellings of its
    code."""
    return quality.area_code_variants(_plan(spark, folder).typed_raw)


def period_format_profile(spark, folder):
    """Per spec: lines by time-period format (year, integral number, quarter,
    month, other, null)."""
    return quality.period_format_profile(_plan(spark, folder).typed_raw)


def spec_overlap(spark, folder):
    """For indicators fed by several specs: keys each spec supplies and keys it
    wins in the master."""
    p = _plan(spark, folder)
    return quality.spec_overlap(p.inputs.specs, p.spec_series, p.master_detail)


def value_revisions(spark, folder):
    """Series keys whose value changed between successive responses of a spec,
    with first and latest value."""
    return quality.value_revisions(_plan(spark, folder).fetch_series)


def value_vintages(spark, folder):
    """Per series key, each value it took in response order, with the request
    that first delivered it."""
    return quality.value_vintages(_plan(spark, folder).fetch_series)


def series_outliers(spark, folder):
    """Master values far outside their own series' usual range."""
    return quality.series_outliers(_plan(spark, folder).master)


def rejected_line_summary(spark, folder):
    """Per spec and reason: quarantined lines and the requests they come from."""
    return quality.rejected_line_summary(_plan(spark, folder).rejected)


def country_counts_per_year(spark, folder):
    """Per indicator and year: countries with a value, and how many of them are
    complete cases."""
    p = _plan(spark, folder)
    return quality.country_counts_per_year(p.master, p.complete)


# ---- request log -----------------------------------------------------------

def failed_fetches(spark, folder):
    """Failed requests and whether the same run later fetched the spec."""
    return fetchlog.failed_fetches(read_inputs(spark, folder).fetches)


def run_completeness(spark, folder):
    """Per run: requests, specs fetched, specs missing, span and longest pause."""
    i = read_inputs(spark, folder)
    return fetchlog.run_completeness(i.fetches, i.specs)


def late_landings(spark, folder):
    """Per request: lines landed, first and last landing, and the delay after
    the request."""
    i = read_inputs(spark, folder)
    return fetchlog.late_landings(i.observations, i.fetches)


def refetch_plan(spark, folder):
    """Area series that are missing or out of date because their newest request
    brought nothing usable, to request them again."""
    i = read_inputs(spark, folder)
    return fetchlog.refetch_plan(i.fetches, i.specs, build_panel(i).valid)


def spec_check(spark, folder):
    """Per spec: unusable measure column, empty allow-list, shared indicator,
    successful requests."""
    i = read_inputs(spark, folder)
    return fetchlog.spec_check(i.specs, i.fetches)


# ---- charts ----------------------------------------------------------------

def panel_domains(spark, folder):
    """Per indicator: its position among all indicators and its sorted
    countries (chart axes)."""
    return charts.panel_domains(_plan(spark, folder).master)


def country_ordinal(spark, folder):
    """Per indicator and country: the country's 0-based position among the
    indicator's countries."""
    return charts.country_ordinal(_plan(spark, folder).master)


def series_table(spark, folder):
    """Per indicator and country: ordinal and year-ordered vectors of years and
    values (chart series)."""
    return charts.series_table(_plan(spark, folder).master)


# ---- estimates -------------------------------------------------------------

def approx_duplicate_keys(spark, folder):
    """Per indicator: exact cleaned rows and an estimate of distinct country-
    year keys."""
    return approx.approx_duplicate_keys(_plan(spark, folder).fetch_series)


def approx_country_counts(spark, folder):
    """Per indicator and year: an estimate of the countries with a value."""
    return approx.approx_country_counts(_plan(spark, folder).master)


def approx_value_quantiles(spark, folder):
    """Per indicator: count, approximate median and 90th percentile of finite
    values."""
    return approx.approx_value_quantiles(_plan(spark, folder).master)


def panel_within_estimator(spark, folder):
    """Slope of unemployment on real GDP growth with country fixed effects, and
    the within R²."""
    return econometrics.within_estimator(_plan(spark, folder).complete)


def panel_two_way_fixed_effects(spark, folder):
    """Slope of unemployment on real GDP growth with country and year fixed
    effects."""
    return econometrics.two_way_fixed_effects(_plan(spark, folder).complete)


def panel_regression(spark, folder):
    """Unemployment on growth, inflation and the interest rate with country and
    year fixed effects; standard errors clustered by country."""
    return econometrics.panel_regression(_plan(spark, folder).complete)


# ---- whole job and files ---------------------------------------------------

def panel_run(spark, folder):
    """Run the whole batch job into a fresh folder below the shared folder and
    return the master panel it wrote."""
    master, _ = run_panel(spark, read_inputs(spark, folder), fresh_dir(spark, "panel_run"))
    return master


def panel_run_sql(spark, folder):
    """The whole batch job in its statement form; returns the master it wrote."""
    master, _ = run_panel(spark, read_inputs(spark, folder), fresh_dir(spark, "panel_run_sql"),
                          statements_form=True)
    return master


def panel_csv_roundtrip(spark, folder):
    """Write master, wide and complete panels as CSV, read the wide one back."""
    p = _plan(spark, folder)
    run = RunFolder(spark, fresh_dir(spark, "panel_csv"), "run")
    # Staged, so that the three files and the sampling before each sort do not clean the responses again.
    run.write_parquet("_stage/master", p.master)
    master = run.read_parquet("_stage/master")
    run.write_parquet("_stage/wide", P.wide_panel(master))
    wide = run.read_parquet("_stage/wide")
    run.write_csv("master", master, ("country", "indicator", "year"))
    path = run.write_csv("wide", wide, ("country", "year"))
    run.write_csv("complete", P.complete_cases(wide), ("country", "year"))
    run.publish()
    return read_csv(spark, path, WIDE_SCHEMA)
