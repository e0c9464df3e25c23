"""Running annual averages per sampling point, as the drinking-water rule judges them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.config import MAXIMUM_LEVELS
from wellspring.functions.columns import collection_day, in_ugl, is_non_detect
from wellspring.operators.quality import latest_results

POINT = ("PWSID", "FacilityID", "SamplePointID", "Contaminant")
RESULT = (*POINT, "CollectionDate", "Units", "AnalyticalResultsSign", "AnalyticalResultValue")


def compliance_value() -> F.Column:
    """A result in µg/L as compliance averages count it: a non-detect is zero, whatever its units."""
    return F.when(is_non_detect(), F.lit(0.0)).otherwise(in_ugl("AnalyticalResultValue"))


def running_annual_averages(samples: DataFrame, limits: Mapping[str, float] = MAXIMUM_LEVELS) -> DataFrame:
    """Per sampling point, regulated contaminant and calendar quarter: the running annual average.

    ``limits`` are in µg/L.  Corrections are applied first.  The average is the
    plain mean of this quarter's mean and those of the three quarters before;
    quarters without values are left out.  The window holds one row per
    quarter of a sampling point.
    """
    regulated = samples.filter(F.col("Contaminant").isin(*limits))
    day = collection_day()
    quarters = (
        latest_results(regulated, columns=RESULT)
        .filter(F.col("PWSID").isNotNull() & day.isNotNull())
        .withColumns({"Quarter": F.trunc(day, "quarter"), "_value": compliance_value()})
        .filter(F.col("_value").isNotNull())
        .groupBy(*POINT, "Quarter").agg(F.avg("_value").alias("QuarterMean"))
    )
    year = Window.partitionBy(*POINT).orderBy(F.year("Quarter") * 4 + F.quarter("Quarter")).rangeBetween(-3, 0)
    limit = F.create_map(*[F.lit(x) for name, level in limits.items() for x in (name, float(level))])
    return quarters.select(
        *POINT, "Quarter", "QuarterMean",
        F.avg("QuarterMean").over(year).alias("RunningAverage"),
        F.count(F.lit(1)).over(year).cast("int").alias("NumQuarters"),
    ).withColumn("Exceeds", (F.col("RunningAverage") > limit[F.col("Contaminant")] * (1 + 1e-9)).cast("int"))
