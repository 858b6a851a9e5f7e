"""The plan of requests to repeat, against a plain-Python restatement."""

from datetime import datetime

import pytest

import brute
from panelwright import jobs


def expected(folder):
    tables = brute.load(folder)
    delivered = {(request, line["country"]) for (request, _), line in brute.pipeline(tables)["valid"].items()}
    requests = {}
    for r in tables["fetches"].itertuples():
        key = (brute.none(r.url) or "").split("?")[0].split("/")[-1].split(".")[0]
        for area in {brute.strip(part).upper() for part in key.split("+")} - {""}:
            requests.setdefault((int(r.spec_id), area), set()).add((r.requested_at, int(r.request_id), brute.none(r.status_code)))
    plan = set()
    for spec in {int(s) for s in tables["series_specs"].spec_id}:
        for area in {a for _, a in requests}:
            sent = sorted(requests.get((spec, area), ()), key=lambda x: x[:2])
            if not sent:
                plan.add((spec, area, "never_requested", None, None))
            elif (sent[-1][1], area) not in delivered:
                times = [at for at, request, _ in sent if (request, area) in delivered]
                reason = "no_valid_line" if sent[-1][2] == 200 else "failed"
                plan.add((spec, area, reason, sent[-1][1], max(times) if times else None))
    return plan


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_refetch_plan(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    found = [tuple(r) for r in jobs.refetch_plan(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(folder)
