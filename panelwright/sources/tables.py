"""The four input tables of a panel job and how to read them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("DATAFLOW", T.StringType()),
    T.StructField("REF_AREA", T.StringType()),
    T.StructField("REF_AREA_LABEL", T.StringType()),
    T.StructField("FREQ", T.StringType()),
    T.StructField("MEASURE", T.StringType()),
    T.StructField("TRANSACTION", T.StringType()),
    T.StructField("UNIT_MEASURE", T.StringType()),
    T.StructField("TIME_PERIOD", T.StringType()),
    T.StructField("OBS_VALUE", T.StringType()),
    T.StructField("OBS_STATUS", T.StringType()),
    T.StructField("OBS_COMMENT", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("spec_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("dataflow", T.StringType()),
    T.StructField("measure_column", T.StringType()),
    T.StructField("allow_list", T.ArrayType(T.StringType())),
    T.StructField("start_year", T.LongType()),
    T.StructField("end_year", T.LongType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("out_name", T.StringType()),
])

SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "responses": RESPONSE_SCHEMA,
    "fetches": FETCH_SCHEMA,
    "series_specs": SPEC_SCHEMA,
}

# The raw text fields of one observation line that cleaning looks at.
RAW_FIELDS = ("REF_AREA", "MEASURE", "TRANSACTION", "TIME_PERIOD", "OBS_VALUE")

# The two fields a spec may name as the one holding its measure code.
MEASURE_COLUMNS = ("MEASURE", "TRANSACTION")


@dataclass(frozen=True)
class Inputs:
    """Landed observation lines, stored bodies, the request log and the specs."""

    observations: DataFrame
    responses: DataFrame
    fetches: DataFrame
    specs: DataFrame

    def with_specs(self, specs: DataFrame) -> "Inputs":
        return replace(self, specs=specs)

    def without_responses(self) -> "Inputs":
        """The same inputs with no stored bodies (landed lines only)."""
        spark = self.responses.sparkSession
        return replace(self, responses=spark.createDataFrame([], RESPONSE_SCHEMA))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read ``observations``, ``responses``, ``fetches`` and ``series_specs``
    Parquet tables from ``folder``.

    No join side is forced to broadcast: the spec table is configuration and
    small, and the planner broadcasts it by its own size estimate
    (``spark.sql.autoBroadcastJoinThreshold``); the other tables grow with the
    data and are joined by shuffle once they exceed that bound.
    """
    def table(name: str) -> DataFrame:
        # Explicit schemas: no footer has to be read to plan a query.
        return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return Inputs(
        observations=table("observations"),
        responses=table("responses"),
        fetches=table("fetches"),
        specs=table("series_specs"),
    )
