"""Annotated, quarterly and per-code results against plain-Python restatements."""

import csv
import math
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute
from panelwright import jobs
from panelwright.operators import econometrics, quality
from panelwright.operators import panel as P
from panelwright.plans.build import build_panel
from panelwright.sources.tables import read_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    tables = brute.load(folder)
    return build_panel(read_inputs(spark, folder)), brute.pipeline(tables), tables, folder


def rows(df):
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out)), "duplicate rows"
    return set(out)


def texts_of_lines(t):
    """Area name, unit and status of every line, landed lines before parsed ones."""
    out = {}
    for r in t["observations"].itertuples():
        out.setdefault((int(r.request_id), int(r.line_no)), tuple(
            brute.none(v) for v in (r.REF_AREA_LABEL, r.UNIT_MEASURE, r.OBS_STATUS)))
    for r in t["responses"].itertuples():
        records = [x for x in re.split(r"\r?\n", r.body) if x]
        header = next(csv.reader(records[:1]), [])
        for i, record in enumerate(records[1:], start=1):
            cells = dict(zip(header, next(csv.reader([record]))))
            found = (cells.get(c) for c in ("Reference area", "UNIT_MEASURE", "OBS_STATUS"))
            out.setdefault((int(r.request_id), i), tuple(None if v in brute.MISSING else v for v in found))
    return out


def test_annotated_master(case):
    plan, b, t, _ = case
    texts = texts_of_lines(t)
    names = {}
    for key, v in b["typed"].items():
        label = texts[key][0]
        if v["country"] is not None and label is not None and brute.strip(label):
            names[v["country"]] = max(names.get(v["country"], ((),)), ((b["ok"][key[0]][1], *key), label))
    best = {}
    for (rid, c, y), v in b["per_resp"].items():
        key = (c, y, b["specs"][v["spec_id"]]["indicator"])
        best[key] = max(best.get(key, ((),)), ((v["spec_id"], b["ok"][rid][1], rid), v["value"], v["line_no"]))
    assert rows(plan.annotated) == {
        (c, names[c][1] if c in names else None, y, ind, value, *texts[(order[2], line)][1:])
        for (c, y, ind), (order, value, line) in best.items()}


def test_series_outliers(case):
    plan, b, _, _ = case
    series = defaultdict(dict)
    for (c, ind, y), v in b["master"].items():
        series[(ind, c)][y] = v["value"]
    expected = {}
    for key, values in series.items():
        finite = [v for v in values.values() if math.isfinite(v)]
        median = statistics.median(finite) if finite else None
        spread = statistics.median(abs(v - median) for v in finite) if finite else None
        for y, v in values.items():
            if not math.isfinite(v) or abs(v - median) > 10 * spread:
                expected[(*key, y)] = (v, median, spread)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in quality.series_outliers(plan.master).collect()}
    assert set(got) == set(expected)
    for key, found in got.items():
        assert found == pytest.approx(expected[key], rel=1e-9)


def test_outliers_of_a_constant_and_an_infinite_series(spark):
    inf = float("inf")
    values = [("A", y, "X", 3.0) for y in range(5)] + [("A", 9, "X", 3.5), ("B", 1, "X", inf), ("C", 1, "X", 2.0)]
    master = spark.createDataFrame(values, "country string, year bigint, indicator string, value double")
    assert rows(quality.series_outliers(master)) == {("X", "A", 9, 3.5, 3.0, 0.0), ("X", "B", 1, inf, None, None)}


def dummy_regression(data, k):
    """Least squares with one dummy per country and year; errors clustered by country."""
    countries, years = sorted({d[0] for d in data}), sorted({d[1] for d in data})
    dummies = np.array([[d[0] == c for c in countries] + [d[1] == y for y in years[1:]] for d in data], float)
    x, y = np.array([d[3:3 + k] for d in data]), np.array([d[2] for d in data])
    left = x - dummies @ np.linalg.lstsq(dummies, x, rcond=None)[0]
    rest = y - dummies @ np.linalg.lstsq(dummies, y, rcond=None)[0]
    inverse = np.linalg.inv(left.T @ left)
    slopes = inverse @ left.T @ rest
    error = rest - left @ slopes
    of = np.array([countries.index(d[0]) for d in data])
    scores = np.array([(left * error[:, None])[of == i].sum(axis=0) for i in range(len(countries))])
    return slopes, np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse)), len(countries), len(years)


def test_panel_regression(spark):
    # An unbalanced panel made up for the test.
    random = np.random.default_rng(5)
    data = [(f"C{c}", 2000 + y, *random.normal(size=4).tolist())
            for c in range(12) for y in range(15) if random.random() < 0.7]
    columns = ["country", "year", econometrics.Y_COLUMN, *econometrics.REGRESSORS]
    complete = spark.createDataFrame([*data, ("C1", 1990, float("inf"), 1.0, 1.0, 1.0)], columns)
    slopes, errors, n_countries, n_years = dummy_regression(data, 3)
    got = econometrics.panel_regression(complete).collect()
    assert [r["regressor"] for r in got] == list(econometrics.REGRESSORS)
    assert [r["coefficient"] for r in got] == pytest.approx(slopes, rel=1e-6)
    assert [r["std_error"] for r in got] == pytest.approx(errors, rel=1e-6)
    assert {tuple(r)[3:] for r in got} == {(len(data), n_countries, n_years)}


def test_panel_regression_without_a_unique_solution(spark):
    columns = ["country", "year", econometrics.Y_COLUMN, *econometrics.REGRESSORS]
    random = np.random.default_rng(6)
    # The third regressor is the sum of the second and a country and a year effect.
    data = [(f"C{c}", 2000 + y, *map(float, (*random.normal(size=2), y * c % 7, y * c % 7 + 0.3 * c + 0.1 * y * y)))
            for c in range(6) for y in range(8)]
    got = econometrics.panel_regression(spark.createDataFrame(data, columns)).collect()
    assert [tuple(r)[1:] for r in got] == [(None, None, 48, 6, 8)] * 3
    empty = econometrics.panel_regression(spark.createDataFrame(data, columns).where("year < 0")).collect()
    assert [tuple(r)[1:] for r in empty] == [(None, None, 0, 0, 0)] * 3


def test_withdrawn_responses(case, spark, scratch):
    plan, b, t, _ = case
    f = t["fetches"]
    faulty = {int(r) for r in f[(f.attempt > 1) | (f.request_id % 5 == 0)].request_id}
    best = {}
    for (rid, c, y), v in b["fetch_series"].items():
        if rid not in faulty:
            key = (c, y, v["indicator"])
            best[key] = max(best.get(key, ((),)), ((v["spec_id"], v["requested_at"].to_pydatetime(), rid), v["value"]))
    expected = {(*key, value, *order) for key, (order, value) in best.items()}
    table = P.master_history(spark, f"{scratch}/master")
    P.upsert_master(table, plan.fetch_series)
    before = rows(table.read())
    P.withdraw_responses(table, plan.inputs.fetches.where("false"), plan.fetch_series)
    assert rows(table.read()) == before != expected
    for portion in ("request_id % 5 = 0", "attempt > 1", "attempt > 1"):
        P.withdraw_responses(table, plan.inputs.fetches.where(portion), plan.fetch_series)
    assert rows(table.read()) == expected
    P.upsert_master(table, plan.fetch_series)
    assert rows(table.read()) == expected


def test_allowed_lines_and_codes(case):
    plan, b, _, _ = case
    allow = {s: sp["allow"] for s, sp in b["specs"].items()}
    assert rows(plan.allowed) == {
        (*k, v["spec_id"], v["country"], v["indicator_raw"], v["year"], v["value"], allow[v["spec_id"]].index(v["indicator_raw"]))
        for k, v in b["valid"].items() if allow[v["spec_id"]] is not None and v["indicator_raw"] in allow[v["spec_id"]]}
    won = Counter((k[0], v["indicator_raw"], v["priority"]) for k, v in b["spec_series"].items() if v["priority"] is not None)
    assert rows(quality.measure_fallback(plan.series_detail, plan.inputs.specs)) == {
        (s, code, priority, n) for (s, code, priority), n in won.items()}
    lines = Counter((v["spec_id"], v["indicator_raw"]) for v in b["typed"].values())
    valid = Counter((v["spec_id"], v["indicator_raw"]) for v in b["valid"].values())
    assert rows(quality.measure_code_profile(plan.typed_raw, plan.inputs.specs)) == {
        (s, code, n, valid[(s, code)], allow[s] is None or code in allow[s]) for (s, code), n in lines.items()}


def test_best_and_last_lines(case):
    plan, b, _, _ = case
    best, last = set(), set()
    for k, v in b["per_resp"].items():
        if v["priority"] is None:
            last.add((*k, v["spec_id"], v["indicator_raw"], v["line_no"], v["value"]))
        else:
            best.add((*k, v["spec_id"], v["indicator_raw"], v["priority"], v["line_no"], v["value"]))
    from panelwright.operators import resolve
    assert rows(resolve.best_measure_per_key(plan.resolved)) == best
    assert rows(resolve.last_value_per_key(plan.resolved)) == last


def test_spellings_and_periods(case):
    plan, b, _, _ = case
    spellings = defaultdict(Counter)
    periods = Counter()
    for k, v in b["typed"].items():
        raw = b["raw"][k]
        if v["country"] is not None:
            spellings[v["country"]][raw["REF_AREA"]] += 1
        text = brute.strip(raw["TIME_PERIOD"])
        periods[(v["spec_id"], "null" if text is None
                 else "year" if v["year"] is not None and re.fullmatch("[0-9]+", text)
                 else "integral_number" if v["year"] is not None
                 else "quarter" if re.fullmatch("[0-9]{4}-Q[1-4]", text)
                 else "month" if re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", text) else "other")] += 1
    assert rows(quality.area_code_variants(plan.typed_raw)) == {
        (c, sum(n.values()), len(n), n[c]) for c, n in spellings.items()}
    assert rows(quality.period_format_profile(plan.typed_raw)) == {(*k, n) for k, n in periods.items()}


def test_other_panel_forms(case, spark):
    plan, b, t, folder = case
    named = list(dict.fromkeys(b["specs"][s]["indicator"] for s in sorted(b["specs"])))
    present = sorted({ind for _, ind, _ in b["master"]})
    years = {(c, y) for c, _, y in b["master"]}
    for found, columns in ((P.wide_panel_all(plan.master, plan.inputs.specs), named), (P.wide_panel_dynamic(plan.master), present)):
        assert found.columns == ["country", "year", *columns]
        assert rows(found) == {(c, y, *(b["master"].get((c, ind, y), {}).get("value") for ind in columns)) for c, y in years}
    assert rows(jobs.panel_slice(spark, folder)) == {
        (c, y, ind, v["value"]) for (c, ind, y), v in b["master"].items() if (c, ind) == ("NRD", "UNEMPLOYMENT_RATE")}
    assert rows(P.panel_slice(plan.master, "RATE")) == {
        (c, y, ind, v["value"]) for (c, ind, y), v in b["master"].items() if ind == "RATE"}
    s, f = t["series_specs"], t["fetches"]
    preset = brute.pipeline({**t, "series_specs": s[s.spec_id <= 4], "fetches": f[f.spec_id <= 4]})
    assert rows(jobs.preset_complete_panel(spark, folder)) == {
        (*k, *(v[n] for n in brute.HEADLINE)) for k, v in preset["complete"].items()}
