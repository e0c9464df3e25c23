"""Attaching ZIP prefixes, resolving region codes to states, and exclusions.

A system serving several prefixes is copied whole into each of them: nothing
is apportioned, so area totals cannot be added across areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.config import (
    AREA_PREFIX_LENGTH,
    EXCLUDED_CONTAMINANTS,
    EXCLUDED_TERRITORIES,
    FULL_COVERAGE,
    MIN_DETECTIONS,
)
from wellspring.functions.columns import area_prefix, is_numeric_code


def area_bridge(zips: DataFrame, length: int = AREA_PREFIX_LENGTH) -> DataFrame:
    """Distinct (PWSID, Zip3) pairs; Zip3 is the ZIP code's first characters as written."""
    return (
        zips.filter(F.col("PWSID").isNotNull() & F.col("ZIPCODE").isNotNull())
        .select("PWSID", area_prefix("ZIPCODE", length).alias("Zip3"))
        .distinct()
    )


def attach_areas(summary: DataFrame, bridge: DataFrame) -> DataFrame:
    """Copy each summary row once per prefix its system serves; unserved systems drop out."""
    return summary.join(bridge, "PWSID", "inner")


def area_state_lookup(located: DataFrame) -> DataFrame:
    """Per Zip3, the code-point-smallest real (non-null, non-digit) State seen in it.

    Deduplicated pairs all tie at one, so the most frequent state is the
    smallest.  The result has at most one row per prefix and is small, so the
    join that uses it is broadcast by adaptive execution when it fits.  Rows
    are counted per pair first, since a minimum of text sorts all rows it gets;
    a plain distinct would be optimized away before a minimum.
    """
    return (
        located.filter(F.col("State").isNotNull() & ~is_numeric_code("State"))
        .groupBy("Zip3", "State")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter("_n > 0")
        .groupBy("Zip3")
        .agg(F.min("State").alias("_area_state"))
    )


def attach_area_state(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``_area_state``, the lookup's state for the row's Zip3 (null on a miss)."""
    return df.join(lookup, "Zip3", "left")


def resolve_states(located: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Replace all-digit State codes with their prefix's state, null when there is none.

    Applied per row, so one system may get different states in different
    prefixes.  Built from every located row, before any exclusion.
    """
    lookup = area_state_lookup(located) if lookup is None else lookup
    cols = located.columns
    return (
        attach_area_state(located, lookup)
        .withColumn("State", F.when(is_numeric_code("State"), F.col("_area_state")).otherwise(F.col("State")))
        .select(*cols)
    )


def exclude_contaminants(df: DataFrame, names: Sequence[str] = EXCLUDED_CONTAMINANTS) -> DataFrame:
    """Drop the listed contaminants (exact text); unlisted ones stay."""
    return df.filter(~F.col("Contaminant").isin(*names))


def exclude_territories(df: DataFrame, codes: Sequence[str] = EXCLUDED_TERRITORIES) -> DataFrame:
    """Drop rows whose State is a listed territory; a null State stays."""
    return df.filter(F.col("State").isNull() | ~F.col("State").isin(*codes))


def drop_unresolved(df: DataFrame) -> DataFrame:
    """Drop rows whose State is null (unresolved region codes included)."""
    return df.filter(F.col("State").isNotNull())


def contaminant_coverage(located: DataFrame, n: int = FULL_COVERAGE) -> DataFrame:
    """Per (PWSID, Zip3): number of contaminant rows and whether it equals ``n``."""
    return (
        located.groupBy("PWSID", "Zip3")
        .agg(F.count(F.lit(1)).alias("NumContaminants"))
        .withColumn("Complete", (F.col("NumContaminants") == F.lit(n)).cast("int"))
    )


def require_coverage(located: DataFrame, n: int = FULL_COVERAGE) -> DataFrame:
    """Keep (PWSID, Zip3) pairs with exactly ``n`` contaminant rows.

    The window is partitioned by system and prefix, so each group holds at
    most one row per contaminant.
    """
    w = Window.partitionBy("PWSID", "Zip3")
    return (
        located.withColumn("_coverage", F.count(F.lit(1)).over(w))
        .filter(F.col("_coverage") == F.lit(n))
        .drop("_coverage")
    )


def detections_by_contaminant(located: DataFrame) -> DataFrame:
    """Total detections per contaminant over located rows, ranked (1 = most).

    A system serving k prefixes counts k times.  Ties share the smallest rank.
    The ranking window runs over one row per contaminant.
    """
    totals = located.groupBy("Contaminant").agg(F.sum("NumDetections").cast("bigint").alias("NumDetections"))
    return totals.withColumn(
        "Rank", F.rank().over(Window.orderBy(F.col("NumDetections").desc())).cast("int")
    )


def drop_rare_contaminants(df: DataFrame, totals: DataFrame, min_detections: int = MIN_DETECTIONS) -> DataFrame:
    """Keep rows of contaminants whose detection total is at least ``min_detections``."""
    keep = totals.filter(F.col("NumDetections") >= F.lit(min_detections)).select("Contaminant")
    return df.join(keep, "Contaminant", "left_semi")
