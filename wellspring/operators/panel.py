"""Population-weighted exposure per ZIP prefix, quarter by quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.config import IMPUTATION_DIVISOR
from wellspring.functions.columns import to_number


def quarterly_levels(curated: DataFrame) -> DataFrame:
    """Per system, contaminant and quarter of collection: the mean of its values in µg/L, non-detects imputed."""
    value = F.when(F.col("Detected") == 1, F.col("ValueUgL")).otherwise(F.col("MRLUgL") / F.lit(IMPUTATION_DIVISOR))
    rows = curated.select("PWSID", "Contaminant", F.trunc("CollectionDay", "quarter").alias("Measured"), value.alias("value"))
    return rows.dropna().groupBy("PWSID", "Contaminant", "Measured").agg(F.avg("value").alias("Level"))


def carried_forward(levels: DataFrame) -> DataFrame:
    """Levels for every quarter from a system's first on: where it has no values, the latest earlier level.

    Quarters are those with a value anywhere.  Each level is valid until the
    system's next one, so the as-of join is a lookup in the short list of
    quarters.
    """
    quarters = levels.agg(F.array_sort(F.collect_set("Measured"))).scalar()
    by_time = Window.partitionBy("PWSID", "Contaminant").orderBy("Measured")
    until = levels.withColumn("_until", F.lead("Measured").over(by_time)).withColumn("_quarters", quarters)
    valid = F.filter("_quarters", lambda q: (q >= F.col("Measured")) & (F.col("_until").isNull() | (q < F.col("_until"))))
    return until.withColumn("Quarter", F.explode(valid)).drop("_until", "_quarters")


def population_in(quarter: Column) -> Column:
    """The population of the last registry row not after ``quarter``, else of the first; ``_rows`` holds them in order."""
    label = F.concat(F.year(quarter), F.lit("Q"), F.quarter(quarter))
    known = F.filter("_rows", lambda row: row["quarter"] <= label)
    return F.when(F.size(known) > 0, F.element_at(known, -1)).otherwise(F.element_at("_rows", 1))["population"]


def quarterly_exposure_panel(curated: DataFrame, bridge: DataFrame, registry: DataFrame) -> DataFrame:
    """Per ZIP prefix, contaminant and quarter: the population-weighted mean level and who it rests on.

    Later samples never change an earlier quarter.  Each system counts with
    the population registered at the time; systems without one are left out.
    """
    population = to_number("POPULATION_SERVED_COUNT")
    row = F.struct(F.col("SUBMISSIONYEARQUARTER").alias("quarter"), population.alias("population"))
    people = registry.filter(population > 0).groupBy("PWSID").agg(F.array_sort(F.collect_set(row)).alias("_rows"))
    rows = carried_forward(quarterly_levels(curated)).join(people, "PWSID").withColumn("_people", population_in(F.col("Quarter")))
    return rows.drop("_rows").join(bridge, "PWSID").groupBy("Zip3", "Contaminant", "Quarter").agg(
        (F.sum(F.col("Level") * F.col("_people")) / F.sum("_people")).alias("MeanConcentration"),
        F.sum("_people").alias("PopulationServed"),
        F.count(F.lit(1)).alias("NumSystems"),
        F.sum((F.col("Quarter") == F.col("Measured")).cast("bigint")).alias("NumMeasured"),
    )
