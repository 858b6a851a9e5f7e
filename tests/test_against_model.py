"""Every stage and report against the plain-Python model in ``brute.py``."""

import math
from collections import Counter, defaultdict

import pytest

import brute
from panelwright.operators import  econometrics, quality
from panelwright.operators import panel as P
from panelwright.operators import resolve as R
from panelwright.plans.build import build_panel
from panelwright.sources import responses as S
from panelwright.sources.tables import read_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    tables = brute.load(folder)
    return build_panel(read_inputs(spark, folder)), brute.pipeline(tables), tables


def rows(df):
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out)), "duplicate rows"
    return set(out)


def test_raw_lines(case):
    plan, b, _ = case
    got = rows(plan.raw.select("request_id", "line_no", "REF_AREA", "MEASURE", "TRANSACTION", "TIME_PERIOD", "OBS_VALUE"))
    assert got == {(k[0], k[1], v["REF_AREA"], v["MEASURE"], v["TRANSACTION"], v["TIME_PERIOD"], v["OBS_VALUE"])
                   for k, v in b["raw"].items()}


def test_typed_and_valid(case):
    plan, b, _ = case
    def expect(d):
        return {(k[0], k[1], v["spec_id"], v["country"], v["indicator_raw"], v["year"], v["value"]) for k, v in d.items()}
    assert rows(plan.typed) == expect(b["typed"])
    assert rows(plan.valid) == expect(b["valid"])


def test_fetch_series(case):
    plan, b, _ = case
    got = rows(plan.fetch_series.select("request_id", "country", "year", "spec_id", "indicator", "indicator_raw", "value"))
    assert got == {(k[0], k[1], k[2], v["spec_id"], v["indicator"], v["indicator_raw"], v["value"])
                   for k, v in b["fetch_series"].items()}


def test_best_and_last_split_fetch_series(case):
    plan, b, _ = case
    best = R.best_measure_per_key(plan.resolved).count()
    last = R.last_value_per_key(plan.resolved).count()
    with_list = sum(1 for v in b["fetch_series"].values() if v["priority"] is not None)
    assert (best, last) == (with_list, len(b["fetch_series"]) - with_list)


def test_spec_series_master_wide_complete(case):
    plan, b, _ = case
    assert rows(plan.spec_series) == {(k[0], k[1], k[2], v["indicator"], v["value"]) for k, v in b["spec_series"].items()}
    assert rows(plan.master) == {(k[0], k[2], k[1], v["value"]) for k, v in b["master"].items()}
    # The two master rules agree: later spec over the spec series, and greatest
    # (spec_id, requested_at, request_id) over the per-response rows.
    assert rows(P.master_panel(plan.spec_series)) == rows(plan.master)
    wide = {(k[0], k[1], *[v[n] for n in brute.HEADLINE]) for k, v in b["wide"].items()}
    assert rows(plan.wide) == wide
    assert rows(plan.complete) == {w for w in wide if all(x is not None for x in w[2:])}


def test_response_lines_and_rejects(case):
    plan, b, _ = case
    i = plan.inputs
    got = rows(S.response_lines(i.responses, i.fetches, i.specs))
    assert got == {(k[0], k[1], v["REF_AREA"], v["MEASURE"], v["TRANSACTION"], v["TIME_PERIOD"], v["OBS_VALUE"])
                   for k, v in b["body_lines"].items()}
    assert rows(S.rejected_responses(i.responses, i.fetches, i.specs)) == b["rejects"]


def test_quality_summary_and_duplicates(case):
    plan, b, _ = case
    per_key = Counter((k[1], v["indicator"], k[2]) for k, v in b["fetch_series"].items())
    n_rows = Counter(v["indicator"] for v in b["fetch_series"].values())
    n_keys = Counter(ind for (_, ind, _) in per_key)
    assert rows(quality.quality_summary(plan.fetch_series)) == {
        (ind, n_rows[ind], 4, n_rows[ind] - n_keys[ind]) for ind in n_rows}
    groups = defaultdict(list)
    for k, v in b["fetch_series"].items():
        groups[(k[1], v["indicator"], k[2])].append(v)
    assert rows(quality.duplicate_keys(plan.fetch_series)) == {
        (c, ind, y, len(vs), len({v["spec_id"] for v in vs}), len({v["value"] for v in vs}))
        for (c, ind, y), vs in groups.items() if len(vs) > 1}


def test_fixed_effects_estimates(case):
    np = pytest.importorskip("numpy")
    plan, b, _ = case
    data = [(k[0], k[1], v["UNEMPLOYMENT_RATE"], v["GDP_GROWTH_REAL"]) for k, v in b["complete"].items()
            if all(v[n] is not None for n in brute.HEADLINE)
            and math.isfinite(v["UNEMPLOYMENT_RATE"]) and math.isfinite(v["GDP_GROWTH_REAL"])]
    if len(data) < 3:
        pytest.skip("too few complete cases")
    countries = sorted({d[0] for d in data})
    years = sorted({d[1] for d in data})
    y = np.array([d[2] for d in data])
    x = np.array([d[3] for d in data])
    cdum = np.array([[d[0] == c for c in countries] for d in data], dtype=float)
    ydum = np.array([[d[1] == t for t in years[1:]] for d in data], dtype=float)
    within = econometrics.within_estimator(plan.complete).first()
    beta = np.linalg.lstsq(np.column_stack([x, cdum]), y, rcond=None)[0][0]
    assert within["n_obs"] == len(data) and within["n_countries"] == len(countries)
    assert within["slope"] == pytest.approx(beta, rel=1e-6)
    two = econometrics.two_way_fixed_effects(plan.complete).first()
    beta2 = np.linalg.lstsq(np.column_stack([x, cdum, ydum]), y, rcond=None)[0][0]
    assert (two["n_obs"], two["n_countries"], two["n_years"]) == (len(data), len(countries), len(years))
    assert two["slope"] == pytest.approx(beta2, rel=1e-6)


def test_value_revisions(case):
    plan, b, _ = case
    history = defaultdict(list)
    for (rid, c, y), v in b["fetch_series"].items():
        history[(v["spec_id"], c, y)].append((v["requested_at"], rid, v["value"]))
    expected = set()
    for key, hist in history.items():
        values = [h[2] for h in sorted(hist)]
        changes = sum(1 for a, z in zip(values, values[1:]) if a != z)
        if len(values) >= 2 and len(set(values)) >= 2:
            expected.add((*key, len(values), changes, values[0], values[-1]))
    assert rows(quality.value_revisions(plan.fetch_series)) == expected


def test_rejected_line_summary(case):
    plan, b, _ = case
    rejected = [(k, v) for k, v in b["typed"].items()
                if v["country"] is None or v["year"] is None or v["value"] is None]
    groups = defaultdict(list)
    for (rid, _), v in rejected:
        reason = "no_country" if v["country"] is None else "bad_year" if v["year"] is None else "bad_value"
        groups[(v["spec_id"], reason)].append(rid)
    assert rows(quality.rejected_line_summary(plan.rejected)) == {
        (s, r, len(ids), len(set(ids))) for (s, r), ids in groups.items()}


def test_cleaning_funnel(case):
    plan, b, t = case
    specs = b["specs"]
    f = t["fetches"]
    expected = set()
    for sid, sp in specs.items():
        typed = [v for v in b["typed"].values() if v["spec_id"] == sid]
        valid = [v for v in b["valid"].values() if v["spec_id"] == sid]
        allowed = valid if sp["allow"] is None else [v for v in valid if v["indicator_raw"] in sp["allow"]]
        responses = sum(1 for v in b["fetch_series"].values() if v["spec_id"] == sid)
        series = sum(1 for k in b["spec_series"] if k[0] == sid)
        expected.add((sid, int(((f.spec_id == sid) & (f.status_code == 200)).sum()),
                      len(typed), len(valid), len(allowed), responses, series))
    assert rows(quality.cleaning_funnel(plan.inputs.specs, plan.inputs.fetches, plan.typed_raw)) == expected


def test_value_vintages(case):
    plan, b, _ = case
    history = defaultdict(list)
    for (rid, c, y), v in b["fetch_series"].items():
        history[(v["spec_id"], c, y)].append((v["requested_at"], rid, v["value"]))
    expected = set()
    for key, hist in history.items():
        previous = None
        for i, (at, rid, value) in enumerate(sorted(hist)):
            if i == 0 or value != previous:
                expected.add((*key, at.to_pydatetime(), rid, value))
            previous = value
    assert rows(quality.value_vintages(plan.fetch_series)) == expected
