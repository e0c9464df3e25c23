"""What new lab results change in the area table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.columns import utc_date
from wellspring.operators.areas import area_measures, attach_registry
from wellspring.operators.geography import exclude_contaminants, exclude_territories
from wellspring.plans.pipeline import located_summary
from wellspring.session import remove_stage, stage
from wellspring.sources.sinks import replace_table
from wellspring.streaming.incremental import finish_summary, merge_states, summary_state

KEY = ("Zip3", "Contaminant")
COUNTS = ("NumSamples", "NumDetections", "NumSystems")
MEASURES = (*COUNTS, "DetectionRate", "MeanConcentration")


def newest_quarter(samples: DataFrame) -> dt.datetime | None:
    """Midnight UTC on the first day of the quarter of the latest arrival; null without results."""
    start = samples.agg(F.trunc(utc_date(F.max("ReportedAt")), "quarter")).first()[0]
    return start and dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)


def release_measures(summary: DataFrame, zips: DataFrame, registry: DataFrame) -> DataFrame:
    """The compared measures of the area table built from one release's summary."""
    rows = attach_registry(exclude_territories(exclude_contaminants(located_summary(summary, zips))), registry)
    return rows.groupBy(*KEY).agg(*area_measures(rows)).select(*KEY, *MEASURES)


def release_comparison(spark: SparkSession, samples: DataFrame, zips: DataFrame, registry: DataFrame, out: str,
                       cutoff: dt.datetime | None = None) -> DataFrame:
    """Area rows that results reported since ``cutoff`` added, removed or changed, with both releases' measures.

    The default cutoff is the start of the newest quarter.  Results are read
    once, into partial summaries before and since the cutoff; the old release
    is built from the first, the new one from both.  The comparison is
    written under ``out``.
    """
    cutoff = cutoff or newest_quarter(samples)
    earlier = F.coalesce(F.col("ReportedAt") < F.lit(cutoff), F.lit(False))
    parts, path = stage(spark, summary_state(samples.withColumn("earlier", earlier), batch=("earlier",)), "releases")
    old = release_measures(finish_summary(parts.filter("earlier")), zips, registry)
    new = release_measures(finish_summary(merge_states(parts)), zips, registry)

    both = old.select(*KEY, F.struct(*MEASURES).alias("old")).join(
        new.select(*KEY, F.struct(*MEASURES).alias("new")), list(KEY), "full")
    same = [F.col(f"old.{c}") == F.col(f"new.{c}") for c in COUNTS]
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~(same[0] & same[1] & same[2]), "changed")
    )
    pairs = [F.col(f"{side}.{c}").alias(f"{side.title()}{c}") for c in MEASURES for side in ("old", "new")]
    compared = both.select(*KEY, change.alias("Change"), *pairs).filter(F.col("Change").isNotNull())
    stored = replace_table(compared, out)
    remove_stage(spark, path)
    return stored
