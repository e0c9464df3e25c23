"""Where rows go: what each exclusion step of the area table removes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.config import EXCLUDED_CONTAMINANTS, EXCLUDED_TERRITORIES
from wellspring.operators.geography import area_bridge, resolve_states
from wellspring.operators.registry import registry_weights

STEPS = ("no_zip", "contaminant", "territory", "no_population")


def row_loss_report(summary: DataFrame, zips: DataFrame, registry: DataFrame) -> DataFrame:
    """Per exclusion step, in order: rows before it, rows it drops and systems it removes entirely.

    Rows are counted per system first, by how far they get; the steps are then
    sums over one row per system.  The last step counts rows after the join to
    every registry row of their system, as the area table weights them.
    """
    rows = resolve_states(summary.join(area_bridge(zips), "PWSID", "left"))
    kept = [
        F.col("Zip3").isNotNull(),
        ~F.col("Contaminant").isin(*EXCLUDED_CONTAMINANTS),
        F.col("State").isNull() | ~F.col("State").isin(*EXCLUDED_TERRITORIES),
    ]
    after = [F.count_if(reduce(and_, kept[:i + 1])).alias(f"after_{i + 1}") for i in range(len(kept))]
    systems = rows.groupBy("PWSID").agg(F.count(F.lit(1)).alias("after_0"), *after)
    weights = registry_weights(registry).groupBy("PWSID").agg(
        F.count(F.lit(1)).alias("_registered"), F.count_if(F.col("PopulationServed") > 0).alias("_usable"))
    joined = F.col("after_3") * F.coalesce("_registered", F.lit(1))
    systems = systems.join(weights, "PWSID", "left").withColumns(
        {"joined": joined, "after_4": F.col("after_3") * F.coalesce("_usable", F.lit(0))})

    sums, report = [], []
    for number, name in enumerate(STEPS, 1):
        before = F.col("joined" if name == "no_population" else f"after_{number - 1}")
        left = F.col(f"after_{number}")
        sums += [F.coalesce(F.sum(before), F.lit(0)).alias(f"in_{number}"),
                 F.coalesce(F.sum(before - left), F.lit(0)).alias(f"dropped_{number}"),
                 F.count_if((before > 0) & (left == 0)).alias(f"lost_{number}")]
        report.append(F.struct(
            F.lit(number).alias("StepNo"), F.lit(name).alias("Step"), F.col(f"in_{number}").alias("RowsIn"),
            F.col(f"dropped_{number}").alias("RowsDropped"), F.col(f"lost_{number}").alias("SystemsLost")))
    return systems.agg(*sums).select(F.inline(F.array(*report)))
