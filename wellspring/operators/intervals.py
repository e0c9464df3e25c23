"""Confidence intervals of area means, from resampled water systems."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Resamples per area, and how many draws are held at a time.
RESAMPLES, DRAWS = 4000, 1_000_000


def resampled_bounds(weighted: np.ndarray, weights: np.ndarray, seed: int, resamples: int) -> tuple[float, float]:
    """The 2.5 % and 97.5 % points of the weighted mean when systems are drawn anew with replacement."""
    chance, count, means = np.random.default_rng(seed), len(weights), []
    for first in range(0, resamples, step := max(1, DRAWS // count)):
        drawn = chance.integers(count, size=(min(step, resamples - first), count))
        means.append(weighted[drawn].sum(axis=1) / weights[drawn].sum(axis=1))
    ordered = np.sort(np.concatenate(means))
    at = int(0.025 * resamples)
    return ordered[at], ordered[-1 - at]


def area_mean_intervals(weighted: DataFrame, seed: int = 1, resamples: int = RESAMPLES) -> DataFrame:
    """Per ZIP prefix and contaminant: the population-weighted mean and its 95 % bootstrap interval.

    ``weighted`` has system rows with their registered populations.  A draw
    takes a system with all its rows, so each system is first reduced to two
    sums.  An area then is one short row: the systems that serve one prefix.
    Bounds are null where the mean is, and equal it for a single system.
    """
    keys, value, people = ["Zip3", "Contaminant"], F.col("MeanConcentration"), F.col("PopulationServed")
    systems = weighted.groupBy(*keys, "PWSID").agg(
        F.sum(people * value).alias("x"), F.sum(people).alias("w"), F.min(value).alias("low"), F.max(value).alias("high"),
        F.count(value).alias("known"), F.count(F.lit(1)).alias("rows"))
    by_system = F.array_sort(F.collect_list(F.struct("PWSID", "x", "w")))
    areas = systems.groupBy(*keys).agg(
        F.when(F.min("low") == F.max("high"), F.min("low")).otherwise(F.sum("x") / F.sum("w")).alias("mean"),
        (F.sum("known") == F.sum("rows")).alias("whole"), by_system.alias("systems"))
    areas = areas.select(
        *keys, F.when(F.col("whole"), F.col("mean")).alias("MeanConcentration"), F.size("systems").cast("bigint").alias("NumSystems"),
        F.transform("systems", lambda s: s["x"]).alias("x"), F.transform("systems", lambda s: s["w"]).alias("w"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower, upper = [], []
            for area in batch.to_pylist():
                bounds = (area["MeanConcentration"],) * 2
                if area["MeanConcentration"] is not None and area["NumSystems"] > 1:
                    own_seed = crc32(f"{seed}:{area['Zip3']}:{area['Contaminant']}".encode())
                    bounds = resampled_bounds(np.array(area["x"]), np.array(area["w"]), own_seed, resamples)
                lower.append(bounds[0])
                upper.append(bounds[1])
            made = [pa.array(lower, pa.float64()), pa.array(upper, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *made], names=[*batch.schema.names[:4], "Lower", "Upper"])

    # an area's draws cost far more than its bytes, so areas are dealt out evenly
    return areas.repartition(*keys).mapInArrow(
        run, "Zip3 string, Contaminant string, MeanConcentration double, NumSystems bigint, Lower double, Upper double")
