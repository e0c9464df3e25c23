"""Detections that look as if ng/L and µg/L were confused."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.ordered import exact_quantiles, exclusive_prefix_sums

#: Between the two units.
FACTOR = 1000.0


def slip(value: Column, median: Column) -> Column:
    """1 if dividing ``value`` by 1000 brings it nearer to ``median`` as a ratio, -1 if multiplying does, else 0."""
    limit = math.sqrt(FACTOR)
    return F.when(value > median * limit, 1).when(value < median / limit, -1).otherwise(0)


def middle_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: its size ``n`` and the sorted values at positions n//2 - 1, n//2 and n//2 + 1 (``lower``, ``middle``, ``upper``).

    Equal values are counted together, and running counts are taken in
    buckets, so no task sorts a whole group.
    """
    counted = exclusive_prefix_sums(rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")), keys, value, ["c"])
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def at(offset: int) -> Column:
        place = F.floor(F.col("n") / 2) + offset
        return F.max(F.when((F.col("c_before") <= place) & (place < F.col("c_before") + F.col("c")), F.col(value)))

    return counted.join(sizes, keys).groupBy(*keys).agg(
        F.max("n").alias("n"), at(-1).alias("lower"), at(0).alias("middle"), at(1).alias("upper"))


def median_of_others(value: Column) -> Column:
    """The median of a group without one row of the given value, from the group's ``middle_values``; null without other rows."""
    lower, middle, upper = F.col("lower"), F.col("middle"), F.col("upper")
    even = F.when(value <= lower, middle).otherwise(lower)
    odd = F.when(value < middle, (middle + upper) / 2).when(value > middle, (lower + middle) / 2).otherwise((lower + upper) / 2)
    return F.when(F.col("n") % 2 == 0, even).when(F.col("n") > 1, odd)


def unit_slip_candidates(curated: DataFrame) -> DataFrame:
    """Detections 1000 times too high or low against both their contaminant's median and the system's other detections.

    Only systems with a value that slips nationally are looked at closely, and
    a system without other detections is judged by the national median alone.
    """
    keys = ["PWSID", "Contaminant"]
    rows = curated.filter("Detected = 1 AND ValueUgL > 0").select("SampleID", "Contaminant", "PWSID", "ValueUgL")
    national = exact_quantiles(rows, ["Contaminant"], "ValueUgL", [0.5]).select("Contaminant", F.get("q", F.lit(0)).alias("NationalMedianUgL"))
    value = F.col("ValueUgL")
    suspects = rows.join(national, "Contaminant").withColumn("_slip", slip(value, F.col("NationalMedianUgL"))).filter("_slip <> 0")
    middles = middle_values(rows.join(suspects.select(*keys).distinct(), keys, "left_semi"), keys, "ValueUgL")
    others = median_of_others(value)
    agreed = suspects.join(middles, keys).filter(others.isNull() | (slip(value, others) == F.col("_slip")))
    suggested = F.when(F.col("_slip") == 1, value / FACTOR).otherwise(value * FACTOR)
    return agreed.select("SampleID", "Contaminant", "PWSID", "ValueUgL", suggested.alias("SuggestedUgL"), "NationalMedianUgL")
