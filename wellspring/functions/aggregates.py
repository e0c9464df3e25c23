"""Aggregate expressions with the job's null and ordering rules.

Each returns a Column for use inside ``groupBy().agg()``; all are partial
aggregates, so Spark combines them map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.functions.columns import col


def first_non_null(c: str | Column, order: str | Column) -> Column:
    """The first non-null value of ``c`` by ``order``; null if all are null.

    ``min_by`` ignores rows whose ordering is null, so nulling the ordering of
    null values skips them.
    """
    return F.min_by(col(c), F.when(col(c).isNotNull(), col(order)))


def first_by(c: str | Column, order: str | Column) -> Column:
    """The value of ``c`` on the row with the least ``order``, even if null."""
    return F.min_by(col(c), col(order))


def weighted_mean(c: str | Column, weight: str | Column) -> Column:
    """sum(w * x) / sum(w), or null when any ``x`` in the group is null.

    Missing values propagate instead of biasing the mean low.  A group whose
    values are all equal returns that value exactly, so equal areas compare
    equal instead of differing in the last bit of a rounded sum.
    """
    x, w = col(c), col(weight)
    mean = F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.sum(x * w) / F.sum(w))
    return F.when(F.count(x) == F.count(F.lit(1)), mean)


def total(c: str | Column) -> Column:
    """Sum skipping nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def count_systems(c: str | Column = "PWSID") -> Column:
    """Exact number of distinct systems in the group."""
    return F.count_distinct(col(c))


def modal_value(c: str | Column) -> Column:
    """Most frequent non-null value; ties go to the smallest; null if none."""
    return F.mode(col(c), deterministic=True)


def rollup_response(c: str | Column) -> Column:
    """Yes if any Yes, else DK if any DK, else No if any answer, else null."""
    x = col(c)
    return (
        F.when(F.max((x == F.lit("Yes")).cast("int")) == 1, F.lit("Yes"))
        .when(F.max((x == F.lit("DK")).cast("int")) == 1, F.lit("DK"))
        .when(F.count(x) > 0, F.lit("No"))
    )


def any_flag(c: str | Column) -> Column:
    return F.max(col(c))
