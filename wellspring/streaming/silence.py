"""Alerts for sampling points that stop reporting before their monitoring is complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.session import remove_stage, stage
from wellspring.streaming.queries import _run, read_result_stream
from wellspring.streaming.store import VersionedTable

POINT = ("PWSID", "FacilityID", "SamplePointID")
#: Groundwater points are sampled up to seven months apart.
LIMIT_DAYS = 215
#: Sample events after which a point has finished, and the number that is enough where all its water is groundwater.
EVENTS, GROUNDWATER_EVENTS = 4, 2
ALERTS = "PWSID string, FacilityID string, SamplePointID string, LastReportedAt timestamp, NumEvents bigint"


def later_than(end: Column, start: Column, days: float) -> Column:
    """Whether ``end`` is more than ``days`` days of 24 hours after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > F.lit(int(days * 86_400_000_000))


def reports(batch: DataFrame) -> DataFrame:
    """One row per sampling point and arrival time: the sample events named and whether all rows are groundwater."""
    return batch.filter(F.col("PWSID").isNotNull()).groupBy(*POINT, "ReportedAt").agg(
        F.collect_set("SampleEventCode").alias("Events"),
        F.min(F.col("FacilityWaterType").eqNullSafe(F.lit("GW"))).alias("Groundwater"),
        F.lit(False).alias("Alerted"),
    )


def follow(known: DataFrame, clock: Column, limit_days: float) -> DataFrame:
    """Each report with all events up to it, and whether its point fell silent after it.

    ``known`` holds, for each point, its last state and its new reports; the
    window sorts these alone.
    """
    by_time = Window.partitionBy(*POINT).orderBy("ReportedAt")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = known.withColumns({
        "Next": F.lead("ReportedAt").over(by_time),
        "Events": F.array_distinct(F.flatten(F.collect_list("Events").over(so_far))),
        "Groundwater": F.min("Groundwater").over(so_far),
    })
    count = F.size("Events")
    finished = (count >= EVENTS) | ((count >= GROUNDWATER_EVENTS) & F.col("Groundwater"))
    return rows.withColumn("Silent", later_than(F.coalesce("Next", clock), F.col("ReportedAt"), limit_days) & ~finished)


def silent_point_alerts(spark: SparkSession, source: str, root: str, limit_days: float = LIMIT_DAYS,
                        trigger_once: bool = True, max_files: int | None = None) -> DataFrame:
    """One alert per silence of a sampling point, emitted once, also across restarts.

    A point falls silent when its next result, or the newest result of any
    point, arrives more than ``limit_days`` after its last one.  Results are
    expected in the order of ``ReportedAt`` from one micro-batch to the next.
    The state is one row per point: its last arrival, the sample events so far,
    and whether that silence was already told.  State and alerts are committed
    per micro-batch, so a repeated batch changes nothing.
    """
    points, alerts = VersionedTable(spark, f"{root}/points"), VersionedTable(spark, f"{root}/alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts.is_committed(batch_id):
            return
        state, new = points.base(batch_id), reports(batch)
        known = new if state is None else (
            state.unionByName(new).groupBy(*POINT, "ReportedAt").agg(  # a repeated row is no new report
                F.array_distinct(F.flatten(F.collect_list("Events"))).alias("Events"),
                F.min("Groundwater").alias("Groundwater"), F.max("Alerted").alias("Alerted")))
        known, reported = stage(spark, known, "point_reports")
        clock = F.lit(known.agg(F.max("ReportedAt")).first()[0])
        followed, path = stage(spark, follow(known, clock, limit_days), "followed_points")
        last = followed.filter(F.col("Next").isNull())
        points.commit(last.select(*POINT, "ReportedAt", "Events", "Groundwater", (F.col("Alerted") | F.col("Silent")).alias("Alerted")), batch_id)
        silent = followed.filter(F.col("Silent") & ~F.col("Alerted"))
        alerts.commit(silent.select(*POINT, F.col("ReportedAt").alias("LastReportedAt"), F.size("Events").cast("bigint").alias("NumEvents")), batch_id)
        for staged in (reported, path):
            remove_stage(spark, staged)

    stream = read_result_stream(spark, source, max_files=max_files).select(*POINT, "ReportedAt", "SampleEventCode", "FacilityWaterType")
    _run(stream.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint"), trigger_once)
    found = alerts.read_all()
    return spark.createDataFrame([], ALERTS) if found is None else found
