"""The master panel with what its source lines say about each value.

Readers of a published panel need to know which area a code stands for, in
which unit a value is and whether it is provisional or estimated. These texts
come from the very line that supplied the value, exactly as the source wrote
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.text import strip_ws
from panelwright.operators.lines import is_valid
from panelwright.operators.resolve import is_kept, line_rank

# Fields a line needs besides those that cleaning reads.
TEXT_FIELDS = ("REF_AREA_LABEL", "UNIT_MEASURE", "OBS_STATUS")


def annotated_master(typed_raw: DataFrame) -> DataFrame:
    """Every master value with its area's newest name, its unit and its status.

    ``typed_raw`` carries ``TEXT_FIELDS``. An area's name may stand in a line
    that cleaning drops, so one aggregation over all lines keeps per key both
    the winning line and the newest name; only then are an area's few keys
    brought together to find its newest name. The lines are read once, and an
    area present in every response is combined before each shuffle.
    """
    winner = F.max(F.when(is_valid() & is_kept(), F.struct(
        "spec_id", "requested_at", "request_id", *line_rank(), "value", "UNIT_MEASURE", "OBS_STATUS")))
    named = F.length(strip_ws("REF_AREA_LABEL")) > 0
    newest_name = F.max(F.when(named, F.struct("requested_at", "request_id", "line_no", "REF_AREA_LABEL")))
    keys = typed_raw.where("country IS NOT NULL").groupBy("country", "indicator", "year").agg(
        winner.alias("_w"), newest_name.alias("_n"))
    area = F.max("_n").over(Window.partitionBy("country"))
    return keys.withColumn("_area", area).where("_w IS NOT NULL").select(
        "country", F.col("_area.REF_AREA_LABEL").alias("area_name"), "year", "indicator",
        F.col("_w.value").alias("value"), F.col("_w.UNIT_MEASURE").alias("unit"),
        F.col("_w.OBS_STATUS").alias("status"))
