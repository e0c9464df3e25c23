"""Rising and falling concentrations, judged by ranks so that non-detects need no value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers within this share of each other count as equal.
SAME = 1e-9
POINT = ("PWSID", "FacilityID", "SamplePointID")


def higher(x: Column, y: Column, or_equal: bool = False) -> Column:
    """Whether ``x`` is above ``y``, or at least not below it; false without both."""
    slack = F.greatest(F.abs(x), F.abs(y)) * F.lit(SAME)
    return F.coalesce(x >= y - slack if or_equal else x > y + slack, F.lit(False))


def order_of(a: Column, b: Column) -> Column:
    """1 if result ``b`` is certainly higher than ``a``, -1 if certainly lower, else 0.

    A non-detect is lower than any detection at or above its reporting level.
    """
    both = (a["detected"] == 1) & (b["detected"] == 1)
    up = F.when(both, higher(b["value"], a["value"])).otherwise((b["detected"] == 1) & higher(b["value"], a["mrl"], or_equal=True))
    down = F.when(both, higher(a["value"], b["value"])).otherwise((a["detected"] == 1) & higher(a["value"], b["mrl"], or_equal=True))
    neither = (a["detected"] == 0) & (b["detected"] == 0)
    return F.when(neither, 0).when(up, 1).when(down, -1).otherwise(0)


def pair_scores(results: str) -> Column:
    """Per result of an array: its pairs that rise and fall, and sums over its pairs by value and by day."""
    names = ("rises", "falls", "values", "value_pairs", "days", "day_pairs")

    def of(a: Column) -> Column:
        def add(total: Column, b: Column) -> Column:
            value, day = order_of(a, b), F.signum(F.datediff(b["day"], a["day"])).cast("int")
            parts = ((day == 1) & (value == 1), (day == 1) & (value == -1), value, F.abs(value), day, F.abs(day))
            return F.struct(*[(total[name] + part.cast("bigint")).alias(name) for name, part in zip(names, parts)])

        return F.aggregate(results, F.struct(*[F.lit(0).cast("bigint").alias(name) for name in names]), add)

    return F.transform(results, of)


def concentration_trends(curated: DataFrame) -> DataFrame:
    """Per system and contaminant: rises and falls between results of one sampling point, and how unlikely their balance is.

    ``Z`` divides rises less falls by the standard deviation that this
    difference has when each point's results are dealt out anew over its
    collection days.  That is the variance of a general rank correlation, which
    needs only each result's sums over its pairs.

    A sampling point has about one result per contaminant and collection day,
    so its results fit one row.  Points without any detection have no rises and
    falls and are left out before results are gathered.
    """
    result = F.struct(F.col("CollectionDay").alias("day"), F.col("Detected").alias("detected"),
                      F.col("ValueUgL").alias("value"), F.col("MRLUgL").alias("mrl"))
    points = curated.filter(F.col("CollectionDay").isNotNull()).groupBy(*POINT, "Contaminant").agg(
        F.collect_list(result).alias("_results"), F.max("Detected").alias("_any"))
    scored = points.filter((F.col("_any") == 1) & (F.size("_results") > 1)).select("PWSID", "Contaminant", pair_scores("_results").alias("_s"))

    def total(part) -> Column:
        return F.aggregate("_s", F.lit(0.0), lambda sum_, s: sum_ + part(s))

    def square(name: str):
        return lambda s: s[name] * s[name]

    sums = scored.select(
        "PWSID", "Contaminant", F.size("_s").cast("double").alias("n"),
        total(lambda s: s["rises"]).alias("rises"), total(lambda s: s["falls"]).alias("falls"),
        total(lambda s: s["value_pairs"]).alias("a"), total(square("values")).alias("a2"),
        total(lambda s: s["day_pairs"]).alias("b"), total(square("days")).alias("b2"),
    )
    n = F.col("n")
    chains = F.when(n > 2, (F.col("a2") - F.col("a")) * (F.col("b2") - F.col("b")) / (n * (n - 1) * (n - 2))).otherwise(0.0)
    variance = chains + F.col("a") * F.col("b") / (2 * n * (n - 1))
    systems = sums.withColumn("v", variance).groupBy("PWSID", "Contaminant").agg(
        F.sum("rises").cast("bigint").alias("NumRises"), F.sum("falls").cast("bigint").alias("NumFalls"), F.sum("v").alias("_v"))
    return systems.filter("NumRises + NumFalls > 0").select(
        "PWSID", "Contaminant", "NumRises", "NumFalls", ((F.col("NumRises") - F.col("NumFalls")) / F.sqrt("_v")).alias("Z"))
