"""Physical plans: built-in operators only, few exchanges, pruned scans."""

import pytest

from panelwright.operators import lines as L
from panelwright.operators import panel as P
from panelwright.plans.build import build_panel
from panelwright.sources.responses import LINE_COLUMNS, response_lines
from panelwright.sources.tables import read_inputs
from panelwright.streaming.landed import StreamingPanel


@pytest.fixture(scope="module")
def plan(spark, small):
    return build_panel(read_inputs(spark, small))


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return [line.strip() for line in text.splitlines() if "Exchange hashpartitioning" in line]


def test_no_python_in_core_plans(plan):
    for df in (plan.raw, plan.fetch_series, plan.spec_series, plan.master, plan.wide, plan.complete):
        text = physical(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_master_shuffles_once_per_source_and_once_per_key(plan):
    found = exchanges(physical(plan.master))
    by_request = [e for e in found if "hashpartitioning(request_id" in e]
    by_key = [e for e in found if "hashpartitioning(country" in e]
    assert len(by_request) == 2 and len(by_key) == 1 and len(found) == 3, found


def test_wide_adds_one_exchange(plan):
    assert len(exchanges(physical(plan.wide))) == 4


def test_scan_reads_only_needed_columns(plan):
    text = plan.master._jdf.queryExecution().executedPlan().toString()
    assert "OBS_COMMENT" not in text and "REF_AREA_LABEL" not in text


def test_streamed_lines_are_never_copied_to_every_task(spark, small, scratch):
    i = read_inputs(spark, small)
    lines = i.observations.selectExpr(*LINE_COLUMNS, "0 AS _src").repartition("request_id")
    text = physical(L.resolve_sources(lines, StreamingPanel(spark, scratch, i.fetches, i.specs).rules))
    assert "SortMergeJoin" in text and "BuildLeft" not in text


def test_header_is_searched_once_per_body(spark, small):
    i = read_inputs(spark, small)
    above, bodies, _ = physical(response_lines(i.responses, i.fetches, i.specs)).partition("Generate posexplode")
    assert bodies and "array_position" not in above


def test_merge_without_withdrawn_responses_joins_nothing(spark, small, scratch, plan):
    table = P.master_history(spark, f"{scratch}/master")
    rows = plan.fetch_series.select(*P.MASTER_HISTORY_COLUMNS)
    assert P.without_withdrawn(table, rows) is rows
