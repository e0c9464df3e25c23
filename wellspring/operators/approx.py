"""Approximate and sampled views of results, cheap at national scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.columns import area_prefix
from wellspring.operators.analysis import QUANTILES, detected_values
from wellspring.schemas import SAMPLE_COLUMNS
from wellspring.sources.tables import ORDER


def approx_concentration_quantiles(samples: DataFrame, probs: Sequence[float] = QUANTILES,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per contaminant, quantiles of detected µg/L values within a rank error of n / accuracy.

    A mergeable quantile sketch per task replaces sorting; counts and maxima are exact.
    """
    values = detected_values(samples)
    return values.groupBy("Contaminant").agg(
        F.count(F.lit(1)).alias("NumValues"),
        F.percentile_approx("ValueUgL", list(probs), accuracy).alias("_q"),
        F.max("ValueUgL").alias("MaxValue"),
    ).select(
        "Contaminant", "NumValues", *[F.col("_q")[i].alias(f"P{round(p * 100)}") for i, p in enumerate(probs)],
        "MaxValue",
    )


def approx_distinct_systems_per_zip3(samples: DataFrame, zips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ZIP prefix, an estimate of the distinct sampled systems it contains.

    HyperLogLog++ sketches replace the exact distinct; for small counts the
    sketch's linear counting is effectively exact.
    """
    sampled = samples.filter(F.col("PWSID").isNotNull()).select("PWSID").distinct()
    rows = zips.filter(F.col("PWSID").isNotNull() & F.col("ZIPCODE").isNotNull()).join(sampled, "PWSID", "left_semi")
    return rows.groupBy(area_prefix("ZIPCODE").alias("Zip3")).agg(
        F.approx_count_distinct("PWSID", rsd).cast("bigint").alias("NumSystems")
    )


def heavy_systems(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Systems holding at least ``min_share`` of all result rows, with their row counts.

    Counting per system is already a tiny shuffle (map-side partial counts
    send one row per system per task), so the counts are exact.  The total
    is one number, counted first and used as a literal threshold.
    """
    rows = samples.filter(F.col("PWSID").isNotNull())
    total = rows.count()
    counts = rows.groupBy("PWSID").agg(F.count(F.lit(1)).alias("ApproxResults"))
    return counts.filter(F.col("ApproxResults") >= F.lit(min_share * total))


def stratified_result_sample(samples: DataFrame, fraction: float = 0.01, seed: int = 42,
                             order: str = ORDER) -> DataFrame:
    """Each result kept independently with probability ``fraction``, reproducibly per seed.

    The draw is a hash of the seed and the row's input position, so it does
    not depend on partitioning and a recomputed partition draws the same
    rows; exact repeats are drawn independently.  Every contaminant is
    sampled at the same rate, so each stratum keeps about ``fraction`` of its rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(f"{order}.path"), F.col(f"{order}.pos")), F.lit(1 << 53)) / F.lit(
        float(1 << 53))
    return samples.filter(u < F.lit(fraction)).select(*SAMPLE_COLUMNS)
