"""Properties: results do not depend on how the input is split or ordered,
and the wide panel unpivots back to the master."""

import pytest
from pyspark.sql import functions as F

from panelwright.operators import panel as P
from panelwright.plans.build import build_panel
from panelwright.sources.tables import Inputs, read_inputs


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return read_inputs(spark, odd)


@pytest.mark.parametrize("seed", [1, 2])
def test_reshuffled_input_gives_the_same_panel(inputs, seed):
    def shuffle(df, n):
        return df.orderBy(F.rand(seed)).repartition(n)

    shuffled = Inputs(
        observations=shuffle(inputs.observations, 7),
        responses=shuffle(inputs.responses, 3),
        fetches=shuffle(inputs.fetches, 5),
        specs=shuffle(inputs.specs, 2),
    )
    plain, mixed = build_panel(inputs), build_panel(shuffled)
    assert as_set(mixed.fetch_series) == as_set(plain.fetch_series)
    assert as_set(mixed.master) == as_set(plain.master)
    assert as_set(mixed.rejected) == as_set(plain.rejected)


def test_wide_unpivots_to_the_headline_master(inputs):
    plan = build_panel(inputs)
    long = (
        plan.wide.unpivot(["country", "year"], list(P.HEADLINE), "indicator", "value")
        .where("value IS NOT NULL").select(*P.MASTER_COLUMNS)
    )
    assert as_set(long) == as_set(plan.master.where(F.col("indicator").isin(*P.HEADLINE)))


def test_no_plan_gathers_everything_in_one_partition(inputs):
    plan = build_panel(inputs)
    for df in (plan.raw, plan.fetch_series, plan.spec_series, plan.master, plan.wide, plan.complete):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in text
