"""Order statistics computed without sending a whole group to one task.

Exact quantiles and running sums need values in sorted order, and the
obvious window ``partitionBy(group).orderBy(value)`` puts a whole group (a
contaminant can hold a third of all results) into one task.  Instead,
values are first collapsed to distinct values with counts, then placed in
fine, order-preserving buckets (about 4,096 per power of two).  Bucket
totals form a small table whose running sums give each bucket's offset;
only inside one bucket are rows ordered, and a bucket holds only distinct
values within a relative width of 0.02%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 1 << 12
_OFFSET = 1 << 32
_MAX = (1 << 63) - 1


def order_bucket(x: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bigint that never decreases as ``x`` grows; equal values share a bucket."""
    mag_pos = F.floor(F.log2(x) * F.lit(float(per_octave)))
    mag_neg = F.floor(F.log2(-x) * F.lit(float(per_octave)))
    return (
        F.when(F.isnan(x), F.lit(_MAX))
        .when(x == F.lit(float("inf")), F.lit(_MAX - 1))
        .when(x == F.lit(float("-inf")), F.lit(-_MAX + 1))
        .when(x > 0, F.lit(_OFFSET) + mag_pos)
        .when(x < 0, -(F.lit(_OFFSET) + mag_neg))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def exclusive_prefix_sums(df: DataFrame, keys: Sequence[str], order: str,
                          weights: Sequence[str]) -> DataFrame:
    """Add ``{w}_before``: the sum of ``w`` over rows of the same keys with a smaller ``order``.

    Rows must be distinct in (keys, order); collapse repeats first.
    """
    keys = list(keys)
    b = df.withColumn("_bk", order_bucket(F.col(order).cast("double")))
    totals = b.groupBy(*keys, "_bk").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bk", *[F.coalesce(F.sum(f"_bt_{w}").over(wb), F.lit(0)).alias(f"_off_{w}") for w in weights]
    )
    wi = Window.partitionBy(*keys, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(offsets, [*keys, "_bk"], "inner")
    for w in weights:
        out = out.withColumn(f"{w}_before", F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(wi), F.lit(0)))
    return out.drop("_bk", *[f"_off_{w}" for w in weights])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group: ``n`` (non-null values) and ``q``, an array of quantiles at ``probs``.

    Linear interpolation between order statistics at position p * (n - 1),
    counting from 0, as Spark's ``percentile`` and the usual default of
    numerical libraries.  Exact, and distributed at every step: each bucket
    row finds the target ranks it holds from the group size, and every join
    includes the bucket id.
    """
    keys = list(keys)
    x = F.col(value).cast("double")
    vals = df.select(*keys, x.alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    comp = vals.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c")).withColumn("_bk", order_bucket(F.col("_x")))
    buckets = comp.groupBy(*keys, "_bk").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_end", F.sum("_bc").over(w))
        .withColumn("_start", F.col("_end") - F.col("_bc"))
        .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*keys)))
    )
    wanted = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"), F.lit(side).alias("side"))
        for i, p in enumerate(probs) for side in (0, 1)
    ])
    located = (
        buckets.select(*keys, "_bk", "_start", "_end", "_n", F.explode(wanted).alias("_t"))
        .select(*keys, "_bk", "_start", "_end", "_n", "_t.i", "_t.p", "_t.side")
        .withColumn("pos", F.col("p") * (F.col("_n") - 1))
        .withColumn("rank", F.when(F.col("side") == 0, F.floor("pos")).otherwise(F.ceil("pos")).cast("bigint"))
        .filter((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_end")))
        .withColumn("local", F.col("rank") - F.col("_start"))
    )
    needed = located.select(*keys, "_bk").distinct()
    wi = Window.partitionBy(*keys, "_bk").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = (
        comp.join(needed, [*keys, "_bk"], "left_semi")
        .withColumn("_lend", F.sum("_c").over(wi))
        .withColumn("_lstart", F.col("_lend") - F.col("_c"))
    )
    picked = (
        located.join(inner, [*keys, "_bk"], "inner")
        .filter((F.col("local") >= F.col("_lstart")) & (F.col("local") < F.col("_lend")))
        .select(*keys, "_n", "i", "side", "pos", "_x")
    )
    per_p = picked.groupBy(*keys, "i").agg(
        F.max("_n").alias("_n"),
        F.max("pos").alias("pos"),
        F.max(F.when(F.col("side") == 0, F.col("_x"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("_x"))).alias("hi"),
    ).withColumn(
        "qv",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(
            (F.ceil("pos") - F.col("pos")) * F.col("lo") + (F.col("pos") - F.floor("pos")) * F.col("hi")
        ),
    )
    return per_p.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        F.array(*[F.max(F.when(F.col("i") == i, F.col("qv"))) for i in range(len(probs))]).alias("q"),
    )
