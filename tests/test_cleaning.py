"""Cleaning decisions on a small dirty response, by allow-list."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from panelwright.operators import panel as P
from panelwright.plans.build import build_panel
from panelwright.sources.tables import OBSERVATION_SCHEMA, RESPONSE_SCHEMA, Inputs

# Made-up response lines: line order and padding matter.
DIRTY = [
    ("SWE", "UNE_LF_M", "2020", "8.1"),
    (" swe ", " UNE_LF ", "2020", "8.3"),
    ("SWE", "UNE_LF", "2020", "8.4"),
    ("NOR", "UNE_LF", "2020", ""),
    ("NOR", "UNE_LF_M", "2020", "4.4"),
    ("FIN", "EMP", "2020", "70.0"),
    ("FIN", "une_lf", "2021", "7.7"),
    ("DNK", "UNE_LF", "2020-Q1", "5.0"),
    ("DNK", "UNE_LF", "2021.0", "5.1"),
    ("DNK", "UNE_LF", "2022.5", "5.2"),
    ("", "UNE_LF", "2020", "1.0"),
    ("SWE", "UNE_LF", "2021", ".."),
    ("SWE", "UNE_LF", "2022", "NaN"),
    ("SWE", None, "2023", "-0.5"),
    ("NOR", "UNE_LF", "2021", "4.5"),
    ("NOR", "UNE_LF", "2021", "bad"),
]

ALLOW = {1: None, 2: ["UNE_LF", "UNE_LF_M"], 3: ["UNE_LF_M", "UNE_LF"], 4: []}

# Expected value per (country, year) for specs 1-3; spec 4 keeps nothing.
EXPECTED = {
    1: {("DNK", 2021): 5.1, ("FIN", 2020): 70.0, ("FIN", 2021): 7.7, ("NOR", 2020): 4.4,
        ("NOR", 2021): 4.5, ("SWE", 2020): 8.4, ("SWE", 2023): -0.5, ("", 2020): 1.0},
    2: {("DNK", 2021): 5.1, ("NOR", 2020): 4.4, ("NOR", 2021): 4.5, ("SWE", 2020): 8.3, ("", 2020): 1.0},
    3: {("DNK", 2021): 5.1, ("NOR", 2020): 4.4, ("NOR", 2021): 4.5, ("SWE", 2020): 8.1, ("", 2020): 1.0},
    4: {},
}

SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()), T.StructField("indicator", T.StringType()),
    T.StructField("dataflow", T.StringType()), T.StructField("measure_column", T.StringType()),
    T.StructField("allow_list", T.ArrayType(T.StringType())), T.StructField("start_year", T.LongType()),
    T.StructField("end_year", T.LongType()), T.StructField("source_url", T.StringType()),
    T.StructField("out_name", T.StringType()),
])
FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("spec_id", T.LongType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

T0 = dt.datetime(2025, 1, 1)


def dirty_inputs(spark) -> Inputs:
    specs = [(s, f"IND{s}", "DF", "MEASURE", ALLOW[s], 1990, None, "u", f"ind{s}.csv") for s in ALLOW]
    fetches = [(100 + s, 1, s, 1, T0 + dt.timedelta(minutes=s), 200, "u") for s in ALLOW]
    obs = [
        (100 + s, i + 1, T0, "DF", a, None, "A", m, None, None, t, v, None, None)
        for s in ALLOW for i, (a, m, t, v) in enumerate(DIRTY)
    ]
    return Inputs(
        observations=spark.createDataFrame(obs, OBSERVATION_SCHEMA),
        responses=spark.createDataFrame([], RESPONSE_SCHEMA),
        fetches=spark.createDataFrame(fetches, FETCH_SCHEMA),
        specs=spark.createDataFrame(specs, SPEC_SCHEMA),
    )


@pytest.fixture(scope="module")
def plan(spark):
    return build_panel(dirty_inputs(spark))


def test_valid_lines_drop_before_choice(plan):
    valid = plan.valid.where("spec_id = 1").collect()
    assert len(valid) == 10
    assert {(r["country"], r["year"]) for r in valid} >= {("DNK", 2021), ("SWE", 2023)}


@pytest.mark.parametrize("spec_id", sorted(ALLOW))
def test_series_by_allow_list(plan, spec_id):
    rows = plan.spec_series.where(f"spec_id = {spec_id}").collect()
    assert {(r["country"], r["year"]): r["value"] for r in rows} == EXPECTED[spec_id]
    assert len(rows) == len(EXPECTED[spec_id])


def test_rejected_reasons(plan):
    reasons = {r["line_no"]: r["reason"] for r in plan.rejected.where("spec_id = 1").collect()}
    assert reasons == {4: "bad_value", 8: "bad_year", 10: "bad_year", 12: "bad_value",
                       13: "bad_value", 16: "bad_value"}


def test_fallback_is_chosen_per_year(plan):
    rows = plan.resolved.where("spec_id = 2").collect()
    codes = {(r["country"], r["year"]): r["indicator_raw"] for r in rows}
    assert codes[("SWE", 2020)] == "UNE_LF" and codes[("NOR", 2020)] == "UNE_LF_M"


def test_empty_indicator_gives_null_column(spark, plan):
    wide = P.wide(plan.master, ["IND4", "IND1"]).collect()
    assert wide and all(r["IND4"] is None for r in wide)
