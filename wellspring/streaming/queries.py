"""Structured Streaming jobs over arriving lab results.

Results are read as a file stream with the fixed schema; every query runs
with a checkpoint, so a restart resumes after the last committed micro-batch.
Sinks are exactly-once: the parquet file sink for appends, and versioned
stored tables (numbered by batch id) for tables that change, written from
``foreachBatch``.  ``trigger_once`` processes what is available and stops,
which is how a scheduled job runs; omit it to keep the query running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.aggregates import first_non_null
from wellspring.functions.columns import collection_day, detected_flag, imputed_value, lag_days, week_start
from wellspring.operators.samples import keyed_results
from wellspring.operators.survey import survey_features
from wellspring.plans import pipeline
from wellspring.schemas import AREA_TABLE, SAMPLE_COLUMNS, SAMPLES
from wellspring.session import bound_tasks
from wellspring.sources.tables import ORDER
from wellspring.streaming.store import VersionedTable

# Files taken into one micro-batch, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000
LATE_AFTER_DAYS = 365


def read_result_stream(spark: SparkSession, folder: str, pattern: str = "samples*.parquet",
                       max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Results arriving in ``folder`` as parquet files or folders of them, with ``_seq`` = (ReportedAt, file, row).

    Without ``max_files``, all waiting files make one micro-batch.  The state of a
    new query is dealt to as many tasks as the waiting files need.
    """
    bound_tasks(spark, f"{folder}/{pattern}")
    reader = spark.readStream.schema(SAMPLES)
    raw = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(f"{folder}/{pattern}")
    order = F.struct(
        F.col("ReportedAt").alias("t"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("pos"),
    ).alias(ORDER)
    return raw.select(*SAMPLE_COLUMNS, order)


def distinct_results(stream: DataFrame) -> DataFrame:
    """Drop exact repeats, however late they come; the state holds a 128-bit hash per distinct row."""
    values = [*SAMPLE_COLUMNS, *[F.col(c).isNull() for c in SAMPLE_COLUMNS]]
    hashes = {"_row_hash": F.xxhash64(*values), "_row_check": F.xxhash64(F.lit(1), *values)}
    return stream.withColumns(hashes).dropDuplicates(list(hashes)).drop(*hashes)


def _run(writer, trigger_once: bool) -> None:
    q = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def ingest_results(spark: SparkSession, source: str, root: str, trigger_once: bool = True) -> DataFrame:
    """Append distinct results with a parsed ``CollectionDay`` to a results table.

    The file sink and checkpoint together give exactly-once appends: a
    restart neither loses nor repeats rows.
    """
    rows = distinct_results(read_result_stream(spark, source)).select(
        *SAMPLE_COLUMNS, collection_day().alias("CollectionDay")
    )
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/results").option("checkpointLocation", f"{root}/_checkpoint")
    )
    _run(writer, trigger_once)
    return spark.read.schema(rows.schema).parquet(f"{root}/results")


def _summary_aggregates() -> list:
    return [
        F.avg("_v").alias("MeanConcentration"),
        F.max("_v").alias("MaxConcentration"),
        first_non_null("MRL", ORDER).alias("MRL"),
        first_non_null("Units", ORDER).alias("Units"),
        (F.sum("_d") / F.count(F.lit(1))).alias("DetectionRate"),
        F.count(F.lit(1)).alias("NumSamples"),
        F.sum("_d").cast("bigint").alias("NumDetections"),
        first_non_null("State", ORDER).alias("State"),
    ]


def _streaming_summary(stream: DataFrame) -> DataFrame:
    rows = keyed_results(stream).withColumn("_v", imputed_value()).withColumn("_d", detected_flag())
    return rows.groupBy("PWSID", "Contaminant").agg(*_summary_aggregates())


def _upsert_each_batch(table: VersionedTable, keys: list[str],
                       after: Callable[[DataFrame, int], None] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = table.upsert(batch, keys, batch_id)
        if after is not None:
            after(stored, batch_id)
    return handle


def running_summary(spark: SparkSession, source: str, root: str, trigger_once: bool = True) -> DataFrame:
    """Keep the per-system summary of distinct results current as results arrive.

    Spark's state store holds one aggregate buffer per (PWSID, Contaminant);
    each micro-batch emits the changed groups, which are upserted into the
    stored summary.
    """
    summary = _streaming_summary(distinct_results(read_result_stream(spark, source)))
    table = VersionedTable(spark, f"{root}/summary", summary.schema)
    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(_upsert_each_batch(table, ["PWSID", "Contaminant"]))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    _run(writer, trigger_once)
    return table.read()


def weekly_detections(spark: SparkSession, source: str, root: str, trigger_once: bool = True) -> DataFrame:
    """Results and detections per (collection week, contaminant), late arrivals set aside.

    Rows reported more than a year after collection go to a late-rows table
    instead of the counts.  Each batch's counts are added to the stored
    counts as a new version and its late rows are committed as that batch's
    part of the late-rows table, so a retried batch cannot repeat its effect.
    """
    rows = (
        distinct_results(read_result_stream(spark, source))
        .filter(F.col("Contaminant").isNotNull())
        .withColumn("CollectionDay", collection_day())
        .filter(F.col("CollectionDay").isNotNull())
        .withColumn("LagDays", lag_days("CollectionDay"))
    )
    counts = VersionedTable(spark, f"{root}/weekly", None)
    late = VersionedTable(spark, f"{root}/late", None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late.commit(batch.filter(F.col("LagDays") > LATE_AFTER_DAYS).drop(ORDER), batch_id)
        fresh = (
            batch.filter(F.col("LagDays") <= LATE_AFTER_DAYS)
            .groupBy(week_start("CollectionDay").alias("WeekStart"), "Contaminant")
            .agg(F.count(F.lit(1)).alias("NumResults"), F.sum(detected_flag()).cast("bigint").alias("NumDetections"))
        )
        prior = counts.base(batch_id)
        merged = fresh if prior is None else (
            prior.unionByName(fresh).groupBy("WeekStart", "Contaminant")
            .agg(F.sum("NumResults").cast("bigint").alias("NumResults"),
                 F.sum("NumDetections").cast("bigint").alias("NumDetections"))
        )
        counts.commit(merged, batch_id)

    writer = rows.writeStream.outputMode("append").foreachBatch(handle).option(
        "checkpointLocation", f"{root}/_checkpoint")
    _run(writer, trigger_once)
    out = counts.read()
    if out is None:
        return spark.createDataFrame([], "WeekStart date, Contaminant string, NumResults bigint, NumDetections bigint")
    return out


def new_detection_alerts(spark: SparkSession, source: str, root: str, trigger_once: bool = True,
                         max_files: int | None = None) -> DataFrame:
    """One alert per (PWSID, Contaminant): its first detection, emitted once, also across restarts.

    Within a micro-batch the earliest detection per key wins (ReportedAt,
    then input order); keys alerted by an earlier batch are skipped.  All
    waiting files make one batch, since files need not come in the order of
    their rows; the query keeps no stream state that a large batch could
    swell.  Each batch's alerts are committed once, as that batch's part of the
    alerts table.
    """
    detections = keyed_results(read_result_stream(spark, source, max_files=max_files)).filter(detected_flag() == 1)
    alerts = VersionedTable(spark, f"{root}/alerts", None)
    fields = ["SampleID", "AnalyticalResultValue", "Units", "ReportedAt"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("PWSID", "Contaminant").agg(
            F.min_by(F.struct(*fields), F.col(ORDER)).alias("_a")
        ).select("PWSID", "Contaminant", *[F.col(f"_a.{c}").alias(c) for c in fields])
        earlier = alerts.read_all(below=batch_id)
        if earlier is not None:
            first = first.join(earlier.select("PWSID", "Contaminant"), ["PWSID", "Contaminant"], "left_anti")
        alerts.commit(first, batch_id)

    writer = detections.writeStream.outputMode("append").foreachBatch(handle).option(
        "checkpointLocation", f"{root}/_checkpoint")
    _run(writer, trigger_once)
    schema = "PWSID string, Contaminant string, SampleID string, AnalyticalResultValue double, Units string, " \
             "ReportedAt timestamp"
    out = alerts.read_all()
    return spark.createDataFrame([], schema) if out is None else out


def area_refresh(spark: SparkSession, source: str, zips: DataFrame, survey: DataFrame, registry: DataFrame,
                 root: str, trigger_once: bool = True) -> DataFrame:
    """Keep the area table current as results arrive; ZIP, survey and registry are static.

    The streaming aggregation keeps the per-system summary of all results
    (repeats count, as in the batch job) in Spark's state store; after each
    micro-batch the stored summary is upserted and the area table rebuilt
    from it.  The summary is far smaller than the results, so the rebuild,
    including state resolution, does not rescan results.
    """
    summary = _streaming_summary(read_result_stream(spark, source))
    table = VersionedTable(spark, f"{root}/summary", summary.schema)
    areas = VersionedTable(spark, f"{root}/area_table", AREA_TABLE)
    features = survey_features(survey)

    def rebuild(stored: DataFrame, batch_id: int) -> None:
        system = pipeline.system_rows(pipeline.located_summary(stored, zips), survey, features=features)
        areas.commit(pipeline.area_table(system, registry), batch_id)

    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(_upsert_each_batch(table, ["PWSID", "Contaminant"], rebuild))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    _run(writer, trigger_once)
    return areas.read()
