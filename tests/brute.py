"""A plain-Python, single-process restatement of the panel rules.

Used only by the tests as an independent check of the Spark plans: it reads the
tables with pandas, parses bodies with the ``csv`` module and resolves
duplicates with dictionaries and sorting.
"""

from __future__ import annotations

import csv
import math
import re

import pandas as pd

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
NUM = re.compile(r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$")
WS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
EDGE = re.compile(f"^{WS}+|{WS}+$")
HEADLINE = ["CPI_YOY", "UNEMPLOYMENT_RATE", "GDP_GROWTH_REAL", "RATE"]


def none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def strip(s):
    return None if s is None else EDGE.sub("", s)


def number(s):
    s = strip(s)
    if s is None or not NUM.match(s):
        return None
    return float(s)


def year(s):
    t = strip(s)
    if t is None or not NUM.match(t):
        return None
    if re.match(r"^[+-]?\d+$", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    d = float(t)
    if math.isinf(d) or d != math.floor(d) or not (-(2.0**63) <= d < 2.0**63):
        return None
    return int(d)


def load(folder):
    t = {}
    for name in ["observations", "responses", "fetches", "series_specs"]:
        t[name] = pd.read_parquet(f"{folder}/{name}.parquet")
    return t


def parse_bodies(t):
    """(lines, rejects) from stored bodies."""
    fetch = {int(r.request_id): int(r.spec_id) for r in t["fetches"].itertuples()}
    mcol = {int(r.spec_id): r.measure_column for r in t["series_specs"].itertuples()}
    lines, rejects = {}, set()
    seen = set()
    for r in t["responses"].itertuples():
        rid = int(r.request_id)
        if rid in seen:
            continue
        seen.add(rid)
        recs = [x for x in re.split(r"\r?\n", r.body) if x != ""]
        if rid not in fetch:
            rejects.add((rid, None, "no_fetch"))
            continue
        header = next(csv.reader([recs[0]])) if recs else []
        need = ["REF_AREA", "TIME_PERIOD", "OBS_VALUE", mcol.get(fetch[rid])]
        if not all(n in header for n in need):
            rejects.add((rid, None, "bad_header"))
            continue
        for i, rec in enumerate(recs[1:], start=1):
            fields = next(csv.reader([rec]))
            if len(fields) != len(header):
                rejects.add((rid, i, "field_count"))
                continue
            row = {}
            for f in ["REF_AREA", "MEASURE", "TRANSACTION", "TIME_PERIOD", "OBS_VALUE"]:
                v = fields[header.index(f)] if f in header else None
                row[f] = None if v is None or v in MISSING else v
            lines[(rid, i)] = row
    return lines, rejects


def pipeline(t):
    """Every stage as plain Python structures."""
    ok = {}
    for r in t["fetches"].itertuples():
        if none(r.status_code) is not None and int(r.status_code) == 200:
            ok[int(r.request_id)] = (int(r.spec_id), r.requested_at)
    specs = {}
    for r in t["series_specs"].itertuples():
        al = r.allow_list
        specs[int(r.spec_id)] = dict(indicator=r.indicator, mc=r.measure_column,
                                     allow=None if al is None else list(al))
    raw = {}
    for r in t["observations"].itertuples():
        key = (int(r.request_id), int(r.line_no))
        if key[0] in ok and key not in raw:
            raw[key] = {f: none(getattr(r, f)) for f in ["REF_AREA", "MEASURE", "TRANSACTION", "TIME_PERIOD", "OBS_VALUE"]}
    body_lines, rejects = parse_bodies(t)
    for key, row in body_lines.items():
        if key[0] in ok and key not in raw:
            raw[key] = row
    typed = {}
    for key, row in raw.items():
        sid = ok[key[0]][0]
        sp = specs.get(sid)
        m = row.get(sp["mc"]) if sp and sp["mc"] in ("MEASURE", "TRANSACTION") else None
        c = strip(row["REF_AREA"])
        typed[key] = dict(spec_id=sid, country=None if c is None else c.upper(),
                          indicator_raw=strip(m), year=year(row["TIME_PERIOD"]),
                          value=number(row["OBS_VALUE"]))
    valid = {k: v for k, v in typed.items()
             if v["country"] is not None and v["year"] is not None and v["value"] is not None}
    per_resp = {}
    for (rid, ln), v in sorted(valid.items()):
        sp = specs[v["spec_id"]]
        k = (rid, v["country"], v["year"])
        if sp["allow"] is not None:
            if v["indicator_raw"] not in sp["allow"]:
                continue
            pr = sp["allow"].index(v["indicator_raw"])
            cur = per_resp.get(k)
            if cur is None or pr < cur["priority"]:
                per_resp[k] = dict(v, priority=pr, line_no=ln)
        else:
            per_resp[k] = dict(v, priority=None, line_no=ln)
    fetch_series = {}
    for (rid, c, y), v in per_resp.items():
        fetch_series[(rid, c, y)] = dict(spec_id=v["spec_id"], requested_at=ok[rid][1],
                                         indicator=specs[v["spec_id"]]["indicator"],
                                         indicator_raw=v["indicator_raw"], value=v["value"],
                                         priority=v["priority"])
    spec_series = {}
    for (rid, c, y), v in fetch_series.items():
        k = (v["spec_id"], c, y)
        cur = spec_series.get(k)
        if cur is None or (v["requested_at"], rid) > (cur["requested_at"], cur["request_id"]):
            spec_series[k] = dict(v, request_id=rid)
    master = {}
    for (sid, c, y), v in spec_series.items():
        k = (c, v["indicator"], y)
        if k not in master or sid > master[k]["spec_id"]:
            master[k] = dict(value=v["value"], spec_id=sid)
    wide = {}
    for (c, ind, y), v in master.items():
        row = wide.setdefault((c, y), {n: None for n in HEADLINE})
        if ind in row:
            row[ind] = v["value"]
    complete = {k: v for k, v in wide.items() if all(v[n] is not None for n in HEADLINE)}
    return dict(raw=raw, typed=typed, valid=valid, rejects=rejects, per_resp=per_resp,
                fetch_series=fetch_series, spec_series=spec_series, master=master,
                wide=wide, complete=complete, specs=specs, ok=ok, body_lines=body_lines)
