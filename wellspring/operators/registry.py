"""Registry cleaning: numeric weights, the current row per system, populations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.columns import to_number
from wellspring.schemas import REGISTRY


def registry_weights(registry: DataFrame) -> DataFrame:
    """Per registry row (repeats kept): PopulationServed, WaterSourceType, ServiceConnections.

    Counts parse only when they are plain decimal numbers after trimming, so
    ``1,250``, ``unknown``, ``NaN`` and ``12d`` are null.
    """
    return registry.select(
        "PWSID",
        to_number("POPULATION_SERVED_COUNT").alias("PopulationServed"),
        F.col("GW_SW_CODE").alias("WaterSourceType"),
        to_number("SERVICE_CONNECTIONS_COUNT").alias("ServiceConnections"),
    )


def registry_latest(registry: DataFrame) -> DataFrame:
    """One row per PWSID: the row of its greatest submission quarter (YYYYQn sorts in time order)."""
    cols = REGISTRY.fieldNames()
    return (
        registry.groupBy("PWSID")
        .agg(F.max_by(F.struct(*cols), F.col("SUBMISSIONYEARQUARTER")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def system_population(registry: DataFrame, *carry: str) -> DataFrame:
    """Per registered PWSID, the population of its latest row, 0 unless parsed and above 0; ``carry`` keeps columns."""
    pop = to_number("POPULATION_SERVED_COUNT")
    return registry_latest(registry).select(
        "PWSID", *carry, F.when(pop > 0, pop).otherwise(F.lit(0.0)).alias("Population")
    )


def population_or_zero(df: DataFrame, populations: DataFrame) -> DataFrame:
    """Attach ``Population`` to rows by PWSID; unregistered systems get 0."""
    return df.join(populations, "PWSID", "left").withColumn(
        "Population", F.coalesce(F.col("Population"), F.lit(0.0))
    )
