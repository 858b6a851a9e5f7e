"""Text rules: trimming, lenient numbers and years, missing tokens, CSV fields."""

import math

import pytest
from pyspark.sql import functions as F

from panelwright.functions.csvtext import split_fields, split_records
from panelwright.functions.text import (
    MISSING_TOKENS, lenient_double, lenient_double_sql, lenient_year, lenient_year_sql, norm_code, norm_country, null_if_missing,
)

# Input, expected year, expected value (None = null).
CASTS = [
    ("2020", 2020, 2020.0),
    ("2020.0", 2020, 2020.0),
    ("2020.5", None, 2020.5),
    ("2e3", 2000, 2000.0),
    ("2020-Q1", None, None),
    ("NaN", None, None),
    ("inf", None, math.inf),
    ("-Infinity", None, -math.inf),
    ("1d", None, None),
    ("1f", None, None),
    ("1_000", None, None),
    ("1,5", None, None),
    ("1.110223e-13", None, 1.110223e-13),
    (" \t2021 ", 2021, 2021.0),
    ("", None, None),
    (None, None, None),
    ("-0.5", None, -0.5),
    (".5", None, 0.5),
    ("9223372036854775807", 9223372036854775807, 9.223372036854776e18),
    ("9223372036854775808", None, 9.223372036854776e18),
    ("1e19", None, 1e19),
]


def test_lenient_casts(spark):
    df = spark.createDataFrame([(c[0],) for c in CASTS], "t string")
    rows = df.select("t", lenient_year("t").alias("y"), lenient_double("t").alias("v")).collect()
    got = {r["t"]: (r["y"], r["v"]) for r in rows}
    for text, year, value in CASTS:
        assert got[text] == (year, value), text


def test_casts_as_sql_text_agree(spark):
    # Made-up numbers with signs, padding and line ends around the short ways for plain numbers.
    texts = [c[0] for c in CASTS] + ["0999", "+199", "-199", " 199", "1 99", "2021\n", "2021\x85", "5.5\x85", "5\r\n", "\x005.5", "1e3", "5.", "-", "."]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    rows = df.selectExpr("t", f"{lenient_year_sql('t')} AS y", f"{lenient_double_sql('t')} AS v").collect()
    assert rows == df.select("t", lenient_year("t").alias("y"), lenient_double("t").alias("v")).collect()


def test_codes_are_trimmed_of_unicode_space(spark):
    # Made-up codes with tab, no-break space, ideographic space and line breaks.
    df = spark.createDataFrame([(" swe ",), ("\tnor ",), ("　fin\n",), ("  ",), (None,), ("UNE_lf",)], "c string")
    rows = df.select(norm_country("c").alias("country"), norm_code("c").alias("code")).collect()
    assert [r["country"] for r in rows] == ["SWE", "NOR", "FIN", "", None, "UNE_LF"]
    assert [r["code"] for r in rows] == ["swe", "nor", "fin", "", None, "UNE_lf"]


def test_missing_tokens_become_null(spark):
    values = list(MISSING_TOKENS) + ["", " NA", "na", "0", "x"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(null_if_missing("c")).collect()]
    assert got == [None] * (len(MISSING_TOKENS) + 1) + [" NA", "na", "0", "x"]


@pytest.mark.parametrize("record, fields", [
    ("a,b,c", ["a", "b", "c"]),
    ('SWE,"Rate, ""x"" y",8.1', ["SWE", 'Rate, "x" y', "8.1"]),
    ("a,,c,", ["a", "", "c", ""]),
    ('"",x', ["", "x"]),
    ("", [""]),
    ('"NA",1', ["NA", "1"]),
])
def test_split_fields(spark, record, fields):
    df = spark.createDataFrame([(record,)], "r string")
    assert df.select(split_fields(F.col("r"))).first()[0] == fields


def test_split_records_skips_empty_records(spark):
    body = "h1,h2\r\n\r\na,1\n\nb,2\r\n"
    df = spark.createDataFrame([(body,), ("",), ("\n\n",), ("x",)], "b string")
    got = [r[0] for r in df.select(split_records(F.col("b"))).collect()]
    assert got == [["h1,h2", "a,1", "b,2"], [], [], ["x"]]
