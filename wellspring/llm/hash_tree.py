"""Sharding by a hierarchical weighted hash tree: region, then rack, then shard.

At each level a row draws a hash number for every child, weighted by what hangs
below it, and goes to the smallest draw.  The draws depend on the id and the
child alone.  When a weight changes, rows move only into or out of the subtree
whose weight changed; a shard that opens as a region of its own takes rows only
into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]
#: Rows of a shard are numbered in so many parts, each on its own.
PARTS = 1024


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards of weight 1, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def grown_tree(shards: int, first: int) -> Tree:
    """The tree of a store that began with ``first`` shards: each later one has a region and rack of its own.

    A shard that joined an old rack would draw rows to its neighbours too; in a
    region of its own it takes rows only into itself.
    """
    if shards < first:
        raise ValueError(f"a store that began with {first} shards cannot have {shards}")
    tree = even_tree(first)
    regions, racks = len(tree), sum(map(len, tree.values()))
    return tree | {regions + k: {racks + k: {first + k: 1.0}} for k in range(shards - first)}


def weight(node: dict | float) -> float:
    return sum(map(weight, node.values())) if isinstance(node, dict) else node


def smallest_draw(key: Column, level: str, children: dict[int, dict | float]) -> Column:
    """The child with the smallest exponential draw; each wins in proportion to its weight."""
    draws = []
    for child, below in children.items():
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + F.lit(1)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(chance) / F.lit(weight(below))).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"] if len(draws) > 1 else F.lit(next(iter(children)))


def among(parent: Column, choices: dict[int, Column]) -> Column:
    """The column that belongs to the value of ``parent``."""
    (first, column), *rest = choices.items()
    chosen = F.when(parent == first, column)
    for value, column in rest:
        chosen = chosen.when(parent == value, column)
    return chosen


def place(rows: DataFrame, tree: Tree, name: str, key: str = "doc_id") -> DataFrame:
    """``rows`` with the shard that ``tree`` gives each ``key`` as column ``name``; null keys share one shard."""
    racks = {region: smallest_draw(F.col(key), "rack", below) for region, below in tree.items()}
    shards = {rack: smallest_draw(F.col(key), "shard", below) for region in tree.values() for rack, below in region.items()}
    return (
        rows.withColumn("a region", smallest_draw(F.col(key), "region", tree))
        .withColumn("a rack", among(F.col("a region"), racks))
        .withColumn(name, among(F.col("a rack"), shards))
        .drop("a region", "a rack")
    )


def shard_documents(documents: DataFrame, shards: int = 16, parts: int = PARTS, first: int = 16) -> DataFrame:
    """The shard of every document, its gapless place there, and its shard after one more is added.

    ``first`` is the number of shards that the store began with.  The id, it and
    ``shards`` decide alone, so a store can grow one shard at a time, and each
    new one takes rows only into itself.

    ``size`` is the text's UTF-8 length plus 1 (null texts count as empty, long
    ones in full).  Columns other than ``doc_id`` and ``text`` are ignored.
    Places are given part by part: rows are numbered within small hashed parts
    of a shard, and the parts' counts say where each part begins.  Repeated rows
    each get a place.
    """
    text, tree = F.coalesce("text", F.lit("")), grown_tree(shards, first)
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = place(rows, tree, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    begins = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    slotted = rows.withColumn("within", within).join(begins, ["shard", "part"])
    slotted = slotted.withColumn("slot", F.col("begin") + F.col("within") - 1)
    return place(slotted, grown_tree(shards + 1, first), "grown_shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
