"""Streaming tables end equal to the batch results over the same lines."""

import os

import pytest
from pyspark.sql import functions as F

from panelwright.operators import quality
from panelwright.plans.build import build_panel
from panelwright.sources import responses as S
from panelwright.sources.tables import read_inputs
from panelwright.streaming.landed import (
    LANDING_COUNTS_SQL, StreamingLines, StreamingPanel, landed_stream, response_stream, run_available,
)


def land(df, order, folder, first_stamp, n_files=3):
    """Write ``df`` as ``n_files`` Parquet files into ``folder``, in ``order``
    order, each newer than the last; returns the next free time stamp."""
    staging = folder + "-staging-" + str(first_stamp)
    df.repartitionByRange(n_files, order).sortWithinPartitions(order).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    stamp = first_stamp
    for name in sorted(n for n in os.listdir(staging) if n.endswith(".parquet")):
        target = os.path.join(folder, f"{stamp}-{name}")
        os.rename(os.path.join(staging, name), target)
        os.utime(target, (stamp, stamp))
        stamp += 10
    return stamp


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def streamed(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    i = read_inputs(spark, small)
    panel = StreamingPanel(spark, f"{root}/tables", i.fetches, i.specs, compact_every=2)
    cut = i.observations.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    stamp = land(i.observations.where(F.col("landed_at") <= cut), "landed_at", landing, 1_000_000_000)
    run_available(landed_stream(spark, landing), panel.handle, checkpoint)
    land(i.observations.where(F.col("landed_at") > cut), "landed_at", landing, stamp)
    run_available(landed_stream(spark, landing), panel.handle, checkpoint)
    return panel, build_panel(i.without_responses()), i


def test_stream_series_master_wide(streamed):
    panel, batch, _ = streamed
    assert as_set(panel.spec_series()) == as_set(batch.spec_series)
    assert as_set(panel.master_panel()) == as_set(batch.master)
    assert as_set(panel.wide_panel()) == as_set(batch.wide)


def test_stream_quality_quarantine_landing(streamed):
    panel, batch, i = streamed
    assert as_set(panel.quality_summary()) == as_set(quality.quality_summary(batch.fetch_series))
    assert as_set(panel.rejected_lines()) == as_set(batch.rejected)
    expected = i.observations.groupBy("DATAFLOW", F.date_trunc("hour", "landed_at").alias("landed_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("request_id").alias("n_requests"))
    assert as_set(panel.landing_counts()) == as_set(expected)


def test_landing_counts_match_sql_statement(streamed, small):
    duckdb = pytest.importorskip("duckdb")
    panel, _, _ = streamed
    con = duckdb.connect()
    con.execute(f"CREATE VIEW observations AS SELECT * FROM read_parquet('{small}/observations.parquet')")
    expected = {tuple(r) for r in con.execute(LANDING_COUNTS_SQL).fetchall()}
    assert as_set(panel.landing_counts()) == expected


def test_wide_panel_is_merged_from_batches_alone(spark, small, tmp_path):
    i = read_inputs(spark, small)
    panel = StreamingPanel(spark, f"{tmp_path}/tables", i.fetches, i.specs, outputs=("wide",))
    for batch in (1, 0):  # late requests after newer ones
        panel.handle(i.observations.where(F.col("request_id") % 2 == batch), 1 - batch)
    assert as_set(panel.wide_panel()) == as_set(build_panel(i.without_responses()).wide)
    assert panel.wide.parts() == [0, 1] and not panel.master.parts()


def test_replayed_batch_is_skipped(streamed):
    panel, _, i = streamed
    before = as_set(panel.landing_counts())
    panel.handle(i.observations, 0)
    assert as_set(panel.landing_counts()) == before


def test_stream_response_lines(spark, small, tmp_path):
    i = read_inputs(spark, small)
    table = StreamingLines(spark, f"{tmp_path}/tables", i.fetches, i.specs)
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    # Every body lands twice: copies arriving later add nothing.
    stamp = land(i.responses, "received_at", landing, 1_000_000_000, n_files=2)
    run_available(response_stream(spark, landing), table.handle, checkpoint)
    land(i.responses, "received_at", landing, stamp, n_files=2)
    run_available(response_stream(spark, landing), table.handle, checkpoint)
    assert as_set(table.lines()) == as_set(S.response_lines(i.responses, i.fetches, i.specs))
