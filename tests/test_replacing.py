"""Outputs that replace earlier ones, and results that must not depend on how Spark splits its work."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from panelwright.operators.econometrics import within_estimator
from panelwright.plans.outputs import RunFolder, read_csv
from panelwright.sources import csvfolder
from panelwright.streaming.landed import HOUR


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_codes_with_line_breaks_come_back(spark, tmp_path):
    cells = [("A\nB", 1), ("A\r\nB", 2), ("\r", 3), ('"\n,', 4), (" \n", 5), (None, 6), ("", 7), ("\\", 8)]
    df = spark.createDataFrame(cells, "country string, year long").repartition(3)
    path = RunFolder(spark, str(tmp_path), "r").write_csv("t", df, ("year",))
    assert rows(read_csv(spark, path, df.schema)) == sorted(cells, key=repr)


def test_writing_a_name_twice_gives_the_new_rows(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path), "r")
    run.write_csv("t", spark.range(3))
    path = run.write_csv("t", spark.range(5, 7))
    assert rows(read_csv(spark, path, spark.range(1).schema)) == [(5,), (6,)]


def test_slope_is_null_for_growth_constant_within_countries(spark):
    data = [(c, y, g, float(y % 7)) for c, g in (("A", 0.1), ("B", 0.7)) for y in range(2000, 2020)]
    complete = spark.createDataFrame(data, "country string, year long, GDP_GROWTH_REAL double, UNEMPLOYMENT_RATE double")
    assert within_estimator(complete).first()["slope"] is None


def test_landing_hour_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2025-03-09 02:30:15.25' as landed_at")
        assert times.select(F.expr(HOUR).cast("string")).first()[0] == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_a_carriage_return_before_a_line_feed_is_dropped(spark, tmp_path):
    (tmp_path / "7.csv").write_bytes(b"A,B\r\n1,2\r\n\r\n3,1.5\r")
    (tmp_path / "8.csv").write_bytes(b"A,B\n1,2\r\n")
    assert rows(csvfolder.file_records(spark, str(tmp_path))) == [
        (7, 0, "A,B"), (7, 1, "1,2"), (7, 2, "3,1.5\r"), (8, 0, "A,B"), (8, 1, "1,2")]
