"""Population-weighted rollup of the system table per ZIP prefix and contaminant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.config import SOURCE_COLUMNS
from wellspring.functions.aggregates import (
    any_flag,
    count_systems,
    first_by,
    modal_value,
    rollup_response,
    total,
    weighted_mean,
)
from wellspring.operators.registry import registry_weights
from wellspring.schemas import AREA_COLUMNS

WEIGHT = "PopulationServed"
ONCE = "_system_once"


def require_population(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """Keep rows whose population is present and above zero."""
    return df.filter(F.col(weight) > 0)


def weighted_shares(cols, weight: str = WEIGHT) -> list:
    """Population share of each 0/1 flag column, null when any flag is null."""
    return [weighted_mean(c, weight).alias(c) for c in cols]


def usable_weights(registry: DataFrame) -> DataFrame:
    """Registry rows with a positive population; ``_system_once`` is 1 on one row per PWSID.

    The flag lets a rollup count systems with a plain sum instead of a
    distinct aggregate.  A system has at most one row per quarter, so the
    numbering window holds a handful of rows.
    """
    w = Window.partitionBy("PWSID").orderBy("PopulationServed", "ServiceConnections", "WaterSourceType")
    return (
        require_population(registry_weights(registry))
        .withColumn(ONCE, (F.row_number().over(w) == 1).cast("int"))
    )


def attach_registry(system_table: DataFrame, registry: DataFrame) -> DataFrame:
    """Join every registry row of the system (repeats repeat it) and keep positive populations.

    Null, zero, negative and unparseable populations cannot weight a row.
    The left join plus the null-rejecting filter is an inner join.
    """
    return system_table.join(usable_weights(registry), "PWSID", "inner")


def area_measures(weighted: DataFrame, weight: str = WEIGHT) -> list:
    """Weighted mean and detection rate, and the numbers of results, detections and systems of an area."""
    systems = F.sum(ONCE) if ONCE in weighted.columns else count_systems("PWSID")
    return [
        weighted_mean("MeanConcentration", weight).alias("MeanConcentration"),
        weighted_mean("DetectionRate", weight).alias("DetectionRate"),
        total("NumSamples").cast("bigint").alias("NumSamples"),
        total("NumDetections").cast("bigint").alias("NumDetections"),
        systems.cast("bigint").alias("NumSystems"),
    ]


def rollup_areas(weighted: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """One row per (Zip3, Contaminant).

    Means, the detection rate and source shares are weighted by population
    and null if any input is null.  ``MaxConcentration`` is the weighted mean
    of system maxima, not a maximum.  MRL and Units come from the smallest
    PWSID.  Counts and populations are summed (0 when empty), systems are
    counted once, State and water source type are the most frequent values
    (ties to the smallest), answers roll up Yes > DK > No, and treatment is an
    any-flag.
    """
    keys = ["Zip3", "Contaminant"]
    aggs = [
        *area_measures(weighted, weight),
        weighted_mean("MaxConcentration", weight).alias("MaxConcentration"),
        first_by("MRL", "PWSID").alias("MRL"),
        first_by("Units", "PWSID").alias("Units"),
        total(weight).cast("double").alias("PopulationServed"),
        total("ServiceConnections").cast("double").alias("ServiceConnections"),
        rollup_response("PriorPFAS").alias("PriorPFAS"),
        rollup_response("KnownPFASSources").alias("KnownPFASSources"),
        any_flag("HasPFASTreatment").cast("int").alias("HasPFASTreatment"),
        modal_value("State").alias("State"),
        modal_value("WaterSourceType").alias("WaterSourceType"),
        *weighted_shares(SOURCE_COLUMNS, weight),
    ]
    return weighted.groupBy(*keys).agg(*aggs).select(*AREA_COLUMNS)


def weighted_area_concentration(located: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (Zip3, Contaminant): population-weighted mean concentration, population, systems.

    No survey features and no exclusions: the minimal answer to "how much of
    each contaminant does the population of each area drink".
    """
    weighted = located.join(usable_weights(registry), "PWSID", "inner")
    return weighted.groupBy("Zip3", "Contaminant").agg(
        weighted_mean("MeanConcentration", WEIGHT).alias("MeanConcentration"),
        F.sum(WEIGHT).alias("PopulationServed"),
        F.sum(ONCE).cast("bigint").alias("NumSystems"),
    )
