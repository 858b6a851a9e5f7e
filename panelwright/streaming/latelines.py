"""How many lines land after a newer request of their spec, counted per landing hour as they stream in.

Whether a line is late depends on the newest request (by time, then id) among
its spec's lines that landed before it. Lines arrive in landing order, so per
spec two earlier lines are enough to carry over from batch to batch: the newest
one of all, and the newest one that landed before the last landing time, for
lines that share that time but arrive in the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.streaming.buckets import BUCKET, BucketStore
from panelwright.streaming.landed import HOUR

_MARK = "spec_id bigint, landed_at timestamp_ntz, requested_at timestamp_ntz, request_id bigint"

SCHEMAS = {
    "counts": "landed_hour timestamp_ntz, n_lines bigint, n_late_lines bigint, max_late_seconds bigint",
    "newest": _MARK,
    "last_lines": "request_id bigint, line_no bigint",
}


def _micros(interval: str) -> str:
    """Microseconds of a day-time interval, free of time zones."""
    return (f"CAST(extract(DAY FROM {interval}) * 86400000000 + extract(HOUR FROM {interval}) * 3600000000"
            f" + extract(MINUTE FROM {interval}) * 60000000L + extract(SECOND FROM {interval}) * 1000000 AS BIGINT)")


def _newness() -> F.Column:
    return F.struct("requested_at", "request_id")


class LateLines:
    """The hourly counts below ``root``; ``fetches`` is the static request log.

    ``handle`` takes batches of observation lines in ``landed_at`` order. Lines
    of unknown requests are ignored and copies of a line count once.
    """

    def __init__(self, spark: SparkSession, root: str, fetches: DataFrame):
        self.store = BucketStore(spark, root, SCHEMAS)
        # As in ``StreamingPanel``, so that no batch is sent whole to every executor.
        self.fetches = fetches.select("request_id", "spec_id", "requested_at").hint("merge")

    def counts(self) -> DataFrame:
        """Per landing hour: lines, late lines, and by how many seconds the latest was behind (null without late lines)."""
        return self.store.read("counts").groupBy("landed_hour").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_late_lines").alias("n_late_lines"), F.max("max_late_seconds").alias("max_late_seconds"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if batch_id <= store.last_batch():
            return
        store.discard()
        lines = batch.select("request_id", "line_no", "landed_at").dropDuplicates(["request_id", "line_no"]).join(
            store.read("last_lines"), ["request_id", "line_no"], "left_anti").join(self.fetches, "request_id")
        # Lines of one request that land together are late together.
        together = lines.groupBy("spec_id", "requested_at", "request_id", "landed_at").agg(F.count(F.lit(1)).alias("n"))
        known = store.read("newest")
        store.write("counts", self._counted(together, known).withColumn(BUCKET, F.lit(batch_id)), [batch_id])
        self._carry_over(batch, together, known)
        store.commit(batch_id)

    @staticmethod
    def _counted(together: DataFrame, known: DataFrame) -> DataFrame:
        minute = F.expr("landed_at - make_dt_interval(0, 0, 0, extract(SECOND FROM landed_at))")
        marks = together.unionByName(known.withColumn("n", F.lit(0).cast("bigint"))).withColumn("minute", minute)
        # The newest request of all earlier minutes, from one row per spec and minute ...
        earlier = Window.partitionBy("spec_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
        minutes = marks.groupBy("spec_id", "minute").agg(F.max(_newness()).alias("own")).select(
            "spec_id", "minute", F.max("own").over(earlier).alias("before"))
        # ... and of the same minute up to the moment before.
        within = Window.partitionBy("spec_id", "minute").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
        judged = marks.withColumn("micros", F.expr(_micros("(landed_at - minute)"))).withColumn("inside", F.max(_newness()).over(within)).join(
            minutes, ["spec_id", "minute"]).where("n > 0").withColumn("newest", F.greatest("inside", "before"))
        late = F.col("newest") > _newness()
        behind = F.expr(f"{_micros('(newest.requested_at - requested_at)')} div 1000000")
        return judged.groupBy(F.expr(HOUR).alias("landed_hour")).agg(
            F.sum("n").alias("n_lines"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("n_late_lines"),
            F.max(F.when(late, behind)).alias("max_late_seconds"))

    def _carry_over(self, batch: DataFrame, together: DataFrame, known: DataFrame) -> None:
        marks = together.drop("n").unionByName(known)
        last = marks.groupBy("spec_id").agg(F.max("landed_at").alias("last"))
        newest = F.max(F.struct("requested_at", "request_id", "landed_at"))
        per_spec = marks.join(last, "spec_id").groupBy("spec_id").agg(
            newest.alias("all"), F.max(F.when(F.col("landed_at") < F.col("last"), F.struct("requested_at", "request_id", "landed_at"))).alias("before"))
        kept = per_spec.select("spec_id", F.explode(F.array("all", "before")).alias("m")).where("m IS NOT NULL").select(
            "spec_id", "m.landed_at", "m.requested_at", "m.request_id", F.lit(0).alias(BUCKET))
        self.store.write("newest", kept, [0])
        # A copy of a line has its landing time too, so only the last time's lines can still be repeated.
        end = batch.agg(F.max("landed_at").alias("end"))
        same = batch.join(end, F.col("landed_at") == F.col("end")).select("request_id", "line_no").distinct()
        self.store.write("last_lines", same.withColumn(BUCKET, F.lit(0)), [0])
