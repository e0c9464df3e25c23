"""How many people drink water with each contaminant: by area and state, and estimated nationwide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.analysis import detecting_systems
from wellspring.operators.registry import population_or_zero, system_population

LARGE_SYSTEM = 10_000


def exposure_by_area_and_state(located: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (State, Zip3, Contaminant), and per state with a null Zip3: people served and share exposed.

    Each system counts once in a group, however many prefixes it serves there.
    Its prefixes are gathered first, at most one per area, and the state total
    is one more entry of that list, so a single aggregate gives both levels.
    """
    systems = located.groupBy("State", "Contaminant", "PWSID").agg(
        F.max((F.col("NumDetections") > 0).cast("int")).alias("Detecting"),
        F.collect_set("Zip3").alias("_areas"),
    )
    whole_state = F.array(F.lit(None).cast("string"))
    rows = population_or_zero(systems, system_population(registry)).withColumn(
        "Zip3", F.explode(F.concat(whole_state, "_areas")))
    tested, detecting = F.col("PopulationTested"), F.col("PopulationDetecting")
    return (
        rows.groupBy("State", "Zip3", "Contaminant")
        .agg(
            F.count(F.lit(1)).alias("NumSystems"),
            F.sum("Detecting").cast("bigint").alias("NumDetectingSystems"),
            F.sum("Population").alias("PopulationTested"),
            F.sum(F.col("Population") * F.col("Detecting")).alias("PopulationDetecting"),
        )
        .withColumn("ExposedShare", F.when(tested > 0, detecting / tested))
    )


def national_exposure_estimate(samples: DataFrame, registry: DataFrame, large: float = LARGE_SYSTEM) -> DataFrame:
    """Per contaminant, the people served by systems that would detect it, with a standard error.

    A stratified ratio estimate: registered systems are grouped by water source
    and by whether they serve more than ``large`` people.  The detecting share
    of the tested population in each stratum stands for its whole population.
    Strata without tested systems are not covered.  The error is null when a
    stratum has a single tested system among several.
    """
    d, pop = F.col("Detecting"), F.col("Population")
    stratum = ["_source", "_large"]
    systems = (
        system_population(registry, "GW_SW_CODE").filter(pop > 0)
        .select("PWSID", "Population", F.struct("GW_SW_CODE").alias("_source"), (pop > large).alias("_large"))
    )
    strata = systems.groupBy(*stratum).agg(
        F.count(F.lit(1)).alias("_systems"), F.sum("Population").alias("_people"))
    tested = detecting_systems(samples).join(systems, "PWSID").groupBy("Contaminant", *stratum).agg(
        F.count(F.lit(1)).alias("_tested"), F.sum("Population").alias("_tested_people"),
        F.sum(pop * d).alias("_exposed"), F.sum(pop * pop * d).alias("_squares_exposed"),
        F.sum(pop * pop * (1 - d)).alias("_squares_other"),
    )
    n, whole, people, tested_people = (F.col(c) for c in ("_tested", "_systems", "_people", "_tested_people"))
    share = F.col("_exposed") / tested_people
    squares = F.col("_squares_exposed") * F.pow(1 - share, F.lit(2)) + F.col("_squares_other") * share * share
    variance = (
        F.when(n == whole, F.lit(0.0))
        .when(n > 1, F.pow(people / tested_people, F.lit(2)) * (1 - n / whole) * n / (n - 1) * squares)
    )
    parts = tested.join(strata, stratum).withColumns({"_estimate": people * share, "_variance": variance})
    return parts.groupBy("Contaminant").agg(
        F.sum("_tested").alias("NumTested"),
        F.sum("_estimate").alias("EstimatedPopulation"),
        F.sum("_people").alias("CoveredPopulation"),
        (F.sum("_estimate") / F.sum("_people")).alias("EstimatedShare"),
        F.when(F.count("_variance") == F.count(F.lit(1)), F.sqrt(F.sum("_variance"))).alias("StandardError"),
    )
