"""Data-quality profiles of a table, returned as small DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("NumRows")).withColumn("NumColumns", F.lit(len(df.columns)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, only for columns that have any.

    One pass computes every column's count; the unpivot runs on one row.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "ColumnName", "NullCount")
    return long.filter(F.col("NullCount") > 0)


def cardinality(df: DataFrame, num_columns: int | None = None) -> DataFrame:
    """Rows, columns, distinct ZIP prefixes and distinct contaminants of an area table."""
    return df.agg(
        F.count(F.lit(1)).alias("NumRows"),
        F.lit(num_columns if num_columns is not None else len(df.columns)).cast("int").alias("NumColumns"),
        F.count_distinct("Zip3").alias("DistinctZip3"),
        F.count_distinct("Contaminant").alias("DistinctContaminants"),
    )


def describe_numeric(df: DataFrame, c: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of a column.

    The quartiles are Spark's exact ``percentile``, which keeps one counter per
    distinct value.  That suits profiles of the output tables, which have one
    row per prefix and contaminant; use ``functions.ordered.exact_quantiles``
    for columns of raw results.
    """
    x = F.col(c).cast("double")
    quartiles = F.percentile(x, [0.25, 0.5, 0.75])
    return df.agg(
        F.count(x).alias("Count"), F.avg(x).alias("Mean"), F.stddev_samp(x).alias("StdDev"),
        F.min(x).alias("Min"), quartiles.alias("_q"), F.max(x).alias("Max"),
    ).select(
        "Count", "Mean", F.when(F.col("Count") >= 2, F.col("StdDev")).alias("StdDev"), "Min",
        F.col("_q")[0].alias("Q1"), F.col("_q")[1].alias("Median"), F.col("_q")[2].alias("Q3"), "Max",
    )
