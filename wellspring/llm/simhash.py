"""Near-duplicates by SimHash: fingerprints that differ in a few bits share blocks of bits.

A fingerprint is split into six blocks.  Two that differ in at most three bits
agree in three whole blocks, so joining on every choice of three blocks finds
all such pairs.  Where too many fingerprints share three blocks, the other bits
are split again in the same way.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.llm.components import connected_components
from wellspring.llm.texts import scan_texts
from wellspring.session import stage

#: Words per shingle, the most bits in which linked fingerprints differ, and the seed of the shingle hash.
SHINGLE, DISTANCE, SEED = 3, 3, 42
BLOCKS = 6
#: Fingerprints that may share a key before it is refined.
CROWD = 2000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in more than half of the shingle hashes; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(own, SEED) for own in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE, carry=("doc_id",)) -> DataFrame:
    """``bits``: the fingerprint of every whole text as a signed number.  A-Z are lowered; null texts have no words."""
    return scan_texts(documents, {"bits": "bigint"}, lambda: lambda texts: [[fingerprint(text, shingle) for text in texts]], carry)


def block_masks(within: int, blocks: int, distance: int = DISTANCE) -> list[int]:
    """Masks of every choice of blocks that must agree, out of the set bits of ``within``."""
    bits = [bit for bit in range(64) if within >> bit & 1]
    parts = [sum(1 << int(bit) for bit in own) for own in np.array_split(bits, blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def close_pairs(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints ``bits`` that differ in at most ``distance`` bits (some repeated)."""
    masks = block_masks((1 << 64) - 1, max(BLOCKS, distance + 1), distance)
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(signed(mask)).alias("key")) for k, mask in enumerate(masks)])
    keyed = prints.select("bits", F.inline(keys))
    crowds = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).drop("n")
    crowds, _ = stage(prints.sparkSession, crowds, "crowded_keys")

    def pairs(rows: DataFrame, on: list[str]) -> DataFrame:
        other = rows.withColumnRenamed("bits", "other")
        near = (F.col("bits") < F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= distance)
        return rows.join(other, on).where(near).select(F.col("bits").alias("a"), F.col("other").alias("b"))

    if crowds.isEmpty():
        return pairs(keyed, ["choice", "key"])
    finer = F.lit(None)
    for k, mask in enumerate(masks):
        rest = block_masks((1 << 64) - 1 - mask, distance + 4, distance)
        own = F.array(*[F.struct(F.lit(j).alias("part"), F.col("bits").bitwiseAND(signed(more)).alias("rest")) for j, more in enumerate(rest)])
        finer = F.when(F.col("choice") == k, own).otherwise(finer)
    crowded = keyed.join(crowds, ["choice", "key"], "left_semi").select("bits", "choice", "key", F.inline(finer))
    return pairs(keyed.join(crowds, ["choice", "key"], "left_anti"), ["choice", "key"]).union(pairs(crowded, ["choice", "key", "part", "rest"]))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, carry=("doc_id",)) -> DataFrame:
    """The ``carry`` columns, ``fingerprint``, ``component_id`` and ``component`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints that differ in at most ``distance`` bits.  Equal fingerprints
    are compared once, whatever the number of copies.  Documents without words
    share the fingerprint 0 and are linked like any others.  ``component`` (one of
    its fingerprints, as a number) tells components apart even where ids repeat or
    are null.  Texts are read whole, however long; of the other columns those in
    ``carry`` are kept.
    """
    rows, _ = stage(documents.sparkSession, fingerprints(documents, shingle, carry), "fingerprints")
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    groups, _ = connected_components(close_pairs(prints.select("bits"), distance))
    rooted = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    ids = rooted.join(smallest, "root").select("bits", "component_id", F.col("root").alias("component"))
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(ids, "bits").select(*carry, text.alias("fingerprint"), "component_id", "component")
