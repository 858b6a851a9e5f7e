"""Panel tables kept current while observation lines and bodies stream in.

Landed observation lines (and stored response bodies) arrive as a Structured
Streaming source, in landing order and in micro-batches of any size. Each
micro-batch is turned into rows of the same rules as the batch job and merged
into tables that keep, per key, the greatest row
(``panelwright.operators.upsert``):

- a spec's series keeps per ``(spec_id, country, year)`` the line of the
  newest request, and within a request the line the batch job would choose;
- the master keeps per ``(country, indicator, year)`` the line of the
  greatest ``(spec_id, requested_at, request_id)``;
- the wide panel keeps per ``(country, year)`` and indicator the line of that same order;
- quality counts and the quarantine keep sets of keys.

Keeping the greatest row is order-free, so a late line of an older request
never displaces a newer value, and nothing has to wait for a watermark: no
line is dropped for being late. Every table receives at most one part per
micro-batch id, so a batch replayed after a failure is skipped, and a
restarted query resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.operators import lines as L
from panelwright.operators.panel import HEADLINE
from panelwright.operators.resolve import ranked_lines
from panelwright.operators.upsert import LatestCells, LatestTable, PartLog
from panelwright.sources.ingest import ResponseIngest
from panelwright.sources.responses import LINE_COLUMNS
from panelwright.sources.tables import OBSERVATION_SCHEMA, RESPONSE_SCHEMA

# Tables of a streaming panel, by output name.
OUTPUTS = ("series", "master", "wide", "quality", "rejected", "landing")

_ORDER_IN_REQUEST = ("_r1", "_r2")

SERIES_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("year", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("request_id", T.LongType()), T.StructField("_r1", T.LongType()),
    T.StructField("_r2", T.LongType()), T.StructField("indicator", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
MASTER_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("year", T.LongType()), T.StructField("spec_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("request_id", T.LongType()),
    T.StructField("_r1", T.LongType()), T.StructField("_r2", T.LongType()),
    T.StructField("value", T.DoubleType()),
])
# A cell of the wide panel: the order of the line that supplies it, then its value.
_CELL = MASTER_SCHEMA.fieldNames()[3:]
WIDE_STATE_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("year", T.LongType())]
    + [T.StructField(n, T.StructType([MASTER_SCHEMA[c] for c in _CELL])) for n in HEADLINE]
)
KEYS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("year", T.LongType()), T.StructField("indicator", T.StringType()),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("spec_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("REF_AREA", T.StringType()), T.StructField("TIME_PERIOD", T.StringType()),
    T.StructField("OBS_VALUE", T.StringType()),
])
LANDING_SCHEMA = T.StructType([
    T.StructField("DATAFLOW", T.StringType()), T.StructField("landed_hour", T.TimestampNTZType()),
    T.StructField("request_id", T.LongType()), T.StructField("n", T.LongType()),
])


# What the landing counts hold once every line has landed, as portable SQL over
# the observations table; the tests compare the streamed table with it.
LANDING_COUNTS_SQL = """
SELECT DATAFLOW, date_trunc('hour', landed_at) AS landed_hour,
       count(*) AS n_rows, count(DISTINCT request_id) AS n_requests
FROM observations
GROUP BY DATAFLOW, date_trunc('hour', landed_at)
"""


def landed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Observation lines landing as Parquet files in ``folder``, oldest file first."""
    return (spark.readStream.schema(OBSERVATION_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def response_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Response bodies landing as Parquet files in ``folder``, oldest file first."""
    return (spark.readStream.schema(RESPONSE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


# ``date_trunc`` would pass through the session time zone, where an hour may be missing.
HOUR = "landed_at - make_dt_interval(0, 0, minute(landed_at), extract(second from landed_at))"


class StreamingPanel:
    """The tables of a streaming panel below ``root``, fed batch by batch.

    ``outputs`` names the tables to maintain (see ``OUTPUTS``); ``fetches`` and
    ``specs`` are static tables. ``compact_every`` folds each table's parts
    into a base after that many batches.
    """

    def __init__(self, spark: SparkSession, root: str, fetches: DataFrame, specs: DataFrame,
                 outputs: Sequence[str] = OUTPUTS, compact_every: int = 32):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.spark = spark
        self.root = root.rstrip("/")
        # Merged with the lines as they lie: the planner underestimates lines that
        # stream in and would send a copy of the whole batch to every executor.
        self.rules = L.request_rules(fetches, specs).hint("merge")
        self.outputs = tuple(outputs)
        self.compact_every = compact_every
        self.series = LatestTable(spark, f"{self.root}/series", SERIES_SCHEMA,
                                  ("spec_id", "country", "year"),
                                  ("requested_at", "request_id") + _ORDER_IN_REQUEST)
        self.master = LatestTable(spark, f"{self.root}/master", MASTER_SCHEMA,
                                  ("country", "indicator", "year"),
                                  ("spec_id", "requested_at", "request_id") + _ORDER_IN_REQUEST)
        self.wide = LatestCells(spark, f"{self.root}/wide", WIDE_STATE_SCHEMA, ("country", "year"))
        self.keys = LatestTable(spark, f"{self.root}/quality_keys", KEYS_SCHEMA,
                                ("request_id", "country", "year"), ("indicator",))
        self.quarantine = LatestTable(spark, f"{self.root}/rejected_lines", REJECTED_SCHEMA,
                                      ("request_id", "line_no"),
                                      ("spec_id", "reason", "REF_AREA", "TIME_PERIOD", "OBS_VALUE"))
        self.landing = PartLog(spark, f"{self.root}/landing_counts", LANDING_SCHEMA)

    def _needs(self, *names: str) -> bool:
        return any(n in self.outputs for n in names)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of landed observation rows into every table."""
        of_lines = self._needs("series", "master", "wide", "quality", "rejected")
        # Only a batch that is read more than once is worth keeping.
        shared = of_lines and "landing" in self.outputs
        if shared:
            batch.persist()
        try:
            if "landing" in self.outputs:
                self.landing.append(
                    batch.groupBy("DATAFLOW", F.expr(HOUR).alias("landed_hour"), "request_id")
                    .agg(F.count(F.lit(1)).alias("n")),
                    batch_id)
            if of_lines:
                self._merge_lines(batch, batch_id)
        finally:
            if shared:
                batch.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            for table in (self.series, self.master, self.wide, self.keys, self.quarantine):
                if table.parts():
                    table.compact()

    def _merge_lines(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS, F.lit(0).alias("_src")).repartition("request_id")
        raw = L.resolve_sources(lines, self.rules)
        typed = L.typed_with_raw(raw)
        # Typed once per batch, however many tables it feeds.
        shared = len(set(self.outputs) - {"landing"}) > 1
        if shared:
            typed.persist()
        try:
            self._merge_typed(typed, batch_id)
        finally:
            if shared:
                typed.unpersist()

    def _merge_typed(self, typed: DataFrame, batch_id: int) -> None:
        if "rejected" in self.outputs:
            self.quarantine.merge(L.rejected_lines(typed), batch_id)
        ranked = ranked_lines(typed.where(L.is_valid()))
        if "series" in self.outputs:
            self.series.merge(ranked.select(*SERIES_SCHEMA.names), batch_id)
        if "quality" in self.outputs:
            self.keys.merge(ranked.select(*KEYS_SCHEMA.names), batch_id)
        if "master" in self.outputs:
            self.master.merge(ranked.select(*MASTER_SCHEMA.names), batch_id)
        if "wide" in self.outputs:
            cells = [F.when(F.col("indicator") == F.lit(n), F.struct(*_CELL)).alias(n) for n in HEADLINE]
            self.wide.merge(ranked.select("country", "year", *cells), batch_id)

    # ---- current contents -------------------------------------------------

    def spec_series(self) -> DataFrame:
        return self.series.read().select("spec_id", "country", "year", "indicator", "value")

    def master_panel(self) -> DataFrame:
        return self.master.read().select("country", "year", "indicator", "value")

    def wide_panel(self) -> DataFrame:
        return self.wide.read().select("country", "year", *[F.col(f"{n}.value").alias(n) for n in HEADLINE])

    def quality_summary(self) -> DataFrame:
        per_key = self.keys.read().groupBy("indicator", "country", "year").agg(F.count(F.lit(1)).alias("n"))
        return per_key.groupBy("indicator").agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.lit(4).cast("bigint").alias("n_columns"),
            (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_keys"),
        )

    def rejected_lines(self) -> DataFrame:
        return self.quarantine.read()

    def landing_counts(self) -> DataFrame:
        return self.landing.read().groupBy("DATAFLOW", "landed_hour").agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count_distinct("request_id").cast("bigint").alias("n_requests"),
        )


class StreamingLines:
    """A lines table kept current while response bodies stream in: each
    micro-batch is ingested once (``panelwright.sources.ingest``)."""

    def __init__(self, spark: SparkSession, root: str, fetches: DataFrame, specs: DataFrame):
        self.ingest = ResponseIngest(spark, f"{root.rstrip('/')}/response_lines")
        self.rules = L.request_rules(fetches, specs)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest.ingest(batch, self.rules, batch_id)

    def lines(self) -> DataFrame:
        return self.ingest.lines()

    def rejected(self) -> DataFrame:
        return self.ingest.rejected()


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything the source holds now, in micro-batches, then stop.

    Progress is recorded in ``checkpoint``; running again with the same
    checkpoint continues with data that arrived since.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
