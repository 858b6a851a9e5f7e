"""Work on whole series and over time, against plain versions of the same rules. All series are made up."""

import datetime
import math
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from panelwright.streaming.latelines import LateLines

MASTER = "country string, year long, indicator string, value double"


def master(spark, made):
    rows = [(c, y, "X", v) for c, own in made.items() for y, v in own.items()]
    return spark.createDataFrame(rows, MASTER).repartition(3)


def test_late_lines(spark, scratch):
    rng = random.Random(9)
    start = datetime.datetime(2025, 3, 30, 1, 30)
    fetches = [(r, r % 3, start + datetime.timedelta(seconds=rng.choice([0, 60, 61.5, 4000, 9000]))) for r in range(30)]
    lines = [(r, n, start + datetime.timedelta(seconds=rng.choice([0.5, 1, 61, 62, 3600, 5000, 9000, 9000.25]))) for r in range(33) for n in range(6)]
    lines = sorted(lines + rng.sample(lines, 40), key=lambda x: x[2])
    log = {r: (s, t) for r, s, t in fetches}
    expected = defaultdict(lambda: [0, 0, None])
    for r, _, at in set(lines):
        if r in log:
            spec, asked = log[r]
            newest = max(((log[o][1], o) for o, _, t in lines if o in log and log[o][0] == spec and t < at), default=(asked, -1))
            hour = expected[at.replace(minute=0, second=0, microsecond=0)]
            hour[0] += 1
            if newest > (asked, r):
                hour[1] += 1
                hour[2] = max(hour[2] or 0, int((newest[0] - asked).total_seconds()))
    late = LateLines(spark, scratch, spark.createDataFrame(fetches, "request_id long, spec_id long, requested_at timestamp_ntz"))
    for k, first in enumerate(range(0, len(lines), 80)):
        batch = spark.createDataFrame(lines[first:first + 80], "request_id long, line_no long, landed_at timestamp_ntz")
        late.handle(batch, k)
        late.handle(batch, k)
    assert {r[0]: list(r)[1:] for r in late.counts().collect()} == dict(expected)


def test_late_lines_of_requests_most_of_an_hour_behind(spark, scratch):
    noon = datetime.datetime(2025, 3, 30, 12)
    newer = noon + datetime.timedelta(minutes=59, seconds=59)
    late = LateLines(spark, scratch, spark.createDataFrame([(1, 1, noon), (2, 1, newer)], "request_id long, spec_id long, requested_at timestamp_ntz"))
    landed = [(2, 1, noon + datetime.timedelta(minutes=61)), (1, 1, noon + datetime.timedelta(minutes=62))]
    late.handle(spark.createDataFrame(landed, "request_id long, line_no long, landed_at timestamp_ntz"), 0)
    assert [tuple(r) for r in late.counts().collect()] == [(noon + datetime.timedelta(hours=1), 2, 1, 3599)]
