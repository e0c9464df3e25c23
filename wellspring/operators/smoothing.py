"""Detection rates of small areas, drawn towards their state's rate (empirical-Bayes shrinkage)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shrunk_rate(group: Window, towards: Column, n: str = "NumSystems", d: str = "NumDetectingSystems") -> Column:
    """Each unit's rate d/n, drawn towards a common rate the more, the fewer systems it has.

    What the units of ``group`` truly differ by is their spread around that
    rate, less the spread that chance alone gives units of their size.
    """
    systems, rate = F.col(n), F.col(d) / F.col(n)
    chance = towards * (1 - towards)
    spread = F.sum(systems * (rate - towards) * (rate - towards)).over(group) / F.sum(systems).over(group)
    true_spread = F.greatest(spread - chance / F.avg(systems).over(group), F.lit(0.0))
    weight = F.when(true_spread > 0, true_spread / (true_spread + chance / systems)).otherwise(0.0)
    return towards + weight * (rate - towards)


def smoothed_detection_rates(exposure: DataFrame) -> DataFrame:
    """Per state, ZIP prefix and contaminant: the share of systems with detections, as counted and smoothed.

    ``exposure`` has a row per area and, with a null Zip3, one per state.
    States are drawn towards the nation's rate, then areas towards their
    state's smoothed one.  Windows hold one row per state or per area of a
    state.
    """
    nation, state = Window.partitionBy("Contaminant"), Window.partitionBy("State", "Contaminant")
    states = exposure.filter(F.col("Zip3").isNull()).withColumn(
        "_nation", F.sum("NumDetectingSystems").over(nation) / F.sum("NumSystems").over(nation))
    states = states.select(
        F.col("State").alias("_state"), F.col("Contaminant").alias("_contaminant"), shrunk_rate(nation, F.col("_nation")).alias("StateRate"))
    same = F.col("State").eqNullSafe(F.col("_state")) & (F.col("Contaminant") == F.col("_contaminant"))
    areas = exposure.filter(F.col("Zip3").isNotNull()).join(states, same)
    return areas.select(
        "State", "Zip3", "Contaminant", "NumSystems",
        (F.col("NumDetectingSystems") / F.col("NumSystems")).alias("RawRate"), "StateRate",
        shrunk_rate(state, F.col("StateRate")).alias("SmoothedRate"),
    )
