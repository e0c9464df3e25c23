"""Bounded, repeatable samples of labelled rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Parts of a label that are ordered side by side.
PARTS = 16


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(-1))


def sampled_ids(rows: DataFrame, label: str, per_label: int) -> dict[int, object]:
    """At most ``per_label`` ids of each label value, by the order of their hashes, with their labels.

    The first ids of hashed parts of a label are found on their own, so the
    task that puts a label together gets a bounded number of them.
    """
    kept = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    for group in ([label, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        kept = kept.withColumn("place", place).where(F.col("place") <= per_label)
    return {row["doc_id"]: row[label] for row in kept.orderBy("doc_id", label).collect()}
