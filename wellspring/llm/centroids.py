"""Exact centroid clustering over subvector dictionaries.

Vectors are cut into chunks, and the components of a chunk into small blocks.
Each block keeps its distinct subvectors once and a code per vector, without
loss.  In a round, only the distinct subvectors are compared with the
centroids; a vector's distance is the sum of its codes' partial distances.
Chunks have dictionaries of their own, so the memory in use does not grow with
the table, and only counts and sums of clusters leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import remove_stage, stage

#: Components per block, and vectors per chunk.  Longer blocks have too many distinct subvectors to save work.
BLOCK, CHUNK = 2, 50_000
#: Scaled components lie within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27


class Chunk:
    """Vectors of whole numbers, as ``codes`` (block, vector) into the distinct ``entries`` of each block."""

    def __init__(self, entries: list[np.ndarray], codes: np.ndarray):
        self.entries, self.codes = entries, codes

    @classmethod
    def of(cls, vectors: np.ndarray) -> Chunk:
        entries, codes = [], np.empty((-(-vectors.shape[1] // BLOCK), len(vectors)), np.int32)
        for block in range(len(codes)):
            found, codes[block] = distinct_rows(vectors[:, block * BLOCK : (block + 1) * BLOCK])
            entries.append(found)
        return cls(entries, codes)

    def pack(self) -> list:
        """The dictionaries' sizes, their entries one after the other, and the codes."""
        return [[len(own) for own in self.entries], b"".join(own.astype("<i4").tobytes() for own in self.entries), self.codes.astype("<i4").tobytes()]

    @classmethod
    def unpack(cls, sizes: list[int], entries: bytes, codes: bytes, components: int) -> Chunk:
        flat, own, at = np.frombuffer(entries, "<i4").astype(np.int64), [], 0
        for block, size in enumerate(sizes):
            width = min(BLOCK, components - block * BLOCK)
            own.append(flat[at : at + size * width].reshape(size, width))
            at += size * width
        return cls(own, np.frombuffer(codes, "<i4").reshape(len(sizes), -1))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the first of equally near ones) and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for block, (entries, codes) in enumerate(zip(self.entries, self.codes, strict=True)):
            steps = entries[:, None] - centroids[:, block * BLOCK : (block + 1) * BLOCK]
            total += (steps**2).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """The sum of the vectors of each cluster, from how often it has each distinct subvector."""
        found = []
        for entries, codes in zip(self.entries, self.codes, strict=True):
            counts = np.bincount(cluster * len(entries) + codes, minlength=clusters * len(entries))
            found.append(counts.reshape(clusters, -1) @ entries)
        return np.concatenate(found, axis=1)


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the number of each row's own one."""
    keys = np.zeros(len(rows), np.int64)
    for column in rows.T:
        keys = keys * (2 * LARGEST + 1) + column
    _, firsts, codes = np.unique(keys, return_index=True, return_inverse=True)
    return rows[firsts], codes


def encode_chunks(vectors: DataFrame, components: int) -> DataFrame:
    """One row per chunk of ``vectors`` (id, whole components): its ids and the parts of ``Chunk.pack``."""
    id_type = vectors.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encoded() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            flat = table.column(1).combine_chunks().flatten().to_numpy()
            ids = table.column(0).combine_chunks()
            lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            sizes, entries, codes = Chunk.of(flat.reshape(-1, components)).pack()
            made = [lists, pa.array([sizes], pa.list_(pa.int32())), pa.array([entries], pa.binary()), pa.array([codes], pa.binary())]
            return pa.RecordBatch.from_arrays(made, names=["ids", "sizes", "entries", "codes"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held += [batch] if batch.num_rows else []
            if sum(own.num_rows for own in held) >= CHUNK:
                yield encoded()
                held = []
        if held:
            yield encoded()

    return vectors.mapInArrow(run, f"ids array<{id_type}>, sizes array<int>, entries binary, codes binary")


def read_chunks(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple[pa.Array, Chunk]]:
    """The ids and vectors of every encoded chunk, one at a time."""
    for batch in batches:
        for at in range(batch.num_rows):
            ids, sizes, entries, codes = (column[at] for column in batch.columns)
            yield ids.values, Chunk.unpack(sizes.as_py(), entries.as_py(), codes.as_py(), components)


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """How many vectors each centroid is nearest to, and the sum of each of their components."""
    clusters, components = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, components), np.int64)
        for _, chunk in read_chunks(batches, components):
            cluster, _ = chunk.nearest(centroids)
            counts += np.bincount(cluster, minlength=clusters)
            sums += chunk.sums(cluster, clusters)
        used = np.flatnonzero(counts)
        made = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(made, names=["cluster", "n", "sums"])

    parts = chunks.mapInArrow(run, "cluster bigint, n bigint, sums array<bigint>").select("cluster", "n", F.posexplode("sums"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in parts.groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("cluster", "pos").collect():
        found.setdefault(row["cluster"], (row["n"], []))[1].append(row["total"])
    return found


def assign(chunks: DataFrame, centroids: np.ndarray, id_name: str, id_type: str) -> DataFrame:
    """Every vector's id, nearest centroid and squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in read_chunks(batches, centroids.shape[1]):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_name, "cluster", "distance"])

    return chunks.mapInArrow(run, f"`{id_name}` {id_type}, cluster int, distance bigint")


def whole_vectors(vectors: DataFrame, id_name: str, vector: str, components: int, scale: int) -> DataFrame:
    """Ids and vectors with ``components`` finite components, each scaled and rounded down."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(vector).isNotNull() & (F.size(vector) == components) & finite
    bound = F.lit(float(LARGEST))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(-bound, F.least(bound, x.cast("double") * scale))).cast("int"))
    return vectors.where(usable).select(F.col(id_name), scaled.alias("vector"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: str = "1",
    id_name: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Clusters of all vectors by exact k-means in whole numbers, with the spread of each cluster.

    Components are multiplied by ``scale`` and rounded down.  The first
    centroids are the vectors whose ids have the smallest SHA-256 after
    ``seed``.  A round gives each vector to its nearest centroid (of equally
    near ones to the first) and moves each centroid to its vectors' mean,
    rounded down; a centroid without vectors stays.

    Vectors that are null, of another length, or hold null or non-finite
    components take no part.  Rows with a null id are clustered but start no
    centroid; repeated rows count each time.  Scaled components beyond 2**27
    count as that bound.  Fewer vectors than ``clusters`` give fewer clusters,
    and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_name, vector, components, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_name).cast("string")), 256)
    firsts = whole.where(F.col(id_name).isNotNull()).select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(clusters)
    centroids = np.array([row["vector"] for row in firsts.collect()], np.int64).reshape(-1, components)
    if not len(centroids):  # without an id there is no start either
        nothing = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], f"`{id_name}` {whole.schema[0].dataType.simpleString()}, {nothing}")

    chunks, encoded = stage(spark, encode_chunks(whole, components), "vector_chunks")
    for _ in range(rounds):
        for cluster, (count, sums) in cluster_sums(chunks, centroids).items():
            centroids[cluster] = [total // count for total in sums]
    found, _ = stage(spark, assign(chunks, centroids, id_name, whole.schema[0].dataType.simpleString()), "vector_clusters")
    remove_stage(spark, encoded)

    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [
        (cluster, inertia.get(cluster, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())
        for cluster, own in enumerate(centroids.tolist())
    ]
    told = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(told), "cluster").select(id_name, "cluster", "distance", *told.columns[1:])
