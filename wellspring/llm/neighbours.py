"""Approximate nearest neighbours on robust-pruned directed graphs, one per shard of the vectors.

A graph grows in batches: a greedy search for each new vector proposes
neighbours, and pruning keeps a proposal only if no kept neighbour is clearly
nearer to it, which leaves short links beside long ones.  A query walks each
shard's graph with a beam; the nearest of all shards are its answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import stage

#: Vectors per shard and queries per block, so that a task holds tens of megabytes: every query visits every shard, so
#: large ones cost least; beyond this size, building their graphs costs more than that saves.
SHARD_SIZE, QUERY_BLOCK = 10_000, 20_000
#: Links per vector, width of the beam, and how much nearer a kept neighbour must be to drop a proposal.
LINKS, BEAM, RELAX = 32, 64, 1.2


class Sphere:
    """Vectors with one more component that gives all the same length, so that the nearest has the largest inner product.

    Where one vector is far longer than the rest, their extra components are
    huge and almost equal.  Differences are therefore taken first and squared
    then, the extra one from the squared lengths.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.squares = vectors, (vectors**2).sum(axis=1)
        self.rest = np.sqrt(self.squares.max() - self.squares)

    def steps(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The differences between each of ``points`` and the nodes in its row of ``others``."""
        both = self.rest[others] + self.rest[points][:, None]
        extra = (self.squares[points][:, None] - self.squares[others]) / np.where(both > 0, both, 1)
        found = np.empty((*others.shape, self.vectors.shape[1] + 1))
        np.subtract(self.vectors[others], self.vectors[points][:, None], out=found[:, :, :-1])
        found[:, :, -1] = extra
        return found

    def apart(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The squared lengths of these differences."""
        steps = self.steps(points, others)
        return np.einsum("pod,pod->po", steps, steps)

    def middle(self) -> int:
        """The node nearest to the mean."""
        return int((((self.vectors - self.vectors.mean(axis=0)) ** 2).sum(axis=1) + (self.rest - self.rest.mean()) ** 2).argmin())


def beam_search(
    far_from: Callable[[np.ndarray, np.ndarray], np.ndarray], count: int, links: np.ndarray, entries: np.ndarray, beam: int, small_first: bool = False
) -> np.ndarray:
    """For ``count`` queries side by side: the ``beam`` nearest nodes found (-1: none), nearest first.

    ``far_from`` gives, for some query numbers and a row of nodes for each,
    values that grow with the distance.  ``links`` has one row of node numbers
    per node, filled up with -1.  Walks start from all ``entries``, at most
    ``beam``.  With ``small_first``, the smaller of two equally near nodes comes
    first and stays in a full beam.
    """
    lines = np.arange(count)
    seen = np.zeros((count, len(links) + 1), bool)
    seen[:, [*entries, -1]] = True
    nodes = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf)
    opened = np.ones((count, beam), bool)
    nodes[:, : len(entries)], opened[:, : len(entries)] = entries, False
    far[:, : len(entries)] = far_from(lines, nodes[:, : len(entries)])
    while len(lines):
        best = np.where(opened[lines], np.inf, far[lines]).argmin(axis=1)
        going = ~opened[lines, best]
        lines, best = lines[going], best[going]
        if not len(lines):
            break
        opened[lines, best] = True
        near = links[nodes[lines, best]]
        fresh = ~seen[lines[:, None], near]
        seen[lines[:, None], near] = True
        all_far = np.concatenate([far[lines], np.where(fresh, far_from(lines, near), np.inf)], axis=1)
        all_nodes = np.concatenate([nodes[lines], near], axis=1)
        order = np.lexsort((all_nodes, all_far), axis=1) if small_first else np.argsort(all_far, axis=1, kind="stable")
        order = order[:, :beam]
        far[lines] = np.take_along_axis(all_far, order, axis=1)
        nodes[lines] = np.take_along_axis(all_nodes, order, axis=1)
        marks = np.concatenate([opened[lines], ~fresh], axis=1)
        opened[lines] = np.take_along_axis(marks, order, axis=1) | np.isinf(far[lines])
    return np.where(np.isinf(far), -1, nodes)


def robust_prune(sphere: Sphere, points: np.ndarray, proposed: np.ndarray, links: int) -> np.ndarray:
    """For each point, up to ``links`` proposals, nearest first, none of them much nearer to a kept one than to the point."""
    proposed = np.where(proposed == points[:, None], -1, proposed)
    order = np.sort(proposed, axis=1)
    order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
    there = sphere.steps(points, order)
    squares = np.einsum("pod,pod->po", there, there)
    to_point = np.where(order < 0, np.inf, squares)
    kept, lines, left = np.full((len(points), links), -1), np.arange(len(points)), to_point.copy()
    for place in range(links):
        nearest = left.argmin(axis=1)
        found = np.isfinite(left[lines, nearest])
        if not found.any():
            break
        kept[found, place] = order[lines, nearest][found]
        # seen from the point, rounding is small beside the distances that are compared
        between = squares + squares[lines, nearest][:, None] - 2 * np.matmul(there, there[lines, nearest][:, :, None])[:, :, 0]
        left[RELAX * between <= to_point] = np.inf
        left[lines, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, links: int = LINKS, beam: int = BEAM, batch: int = 256) -> tuple[np.ndarray, int]:
    """Links of every vector, and the node nearest to the mean, where searches start."""
    count, sphere = len(vectors), Sphere(vectors)
    entry = sphere.middle()
    graph = np.full((count, links), -1)
    if count <= links + 1:  # everything can be linked
        return np.array([[k for k in range(count) if k != own] + [-1] * (links + 1 - count) for own in range(count)], int).reshape(count, links), entry
    order = np.random.default_rng(3).permutation(count)
    order = np.concatenate([[entry], order[order != entry]])
    at, size = 1, 1
    while at < count:
        points = order[at : at + size]
        found = beam_search(lambda lines, nodes: sphere.apart(points[lines], nodes), len(points), graph, np.array([entry]), beam)
        graph[points] = robust_prune(sphere, points, np.concatenate([found, graph[points]], axis=1), links)
        source, place = np.nonzero(graph[points] >= 0)
        target, source = graph[points][source, place], points[source]
        by_target = np.argsort(target, kind="stable")
        target, source = target[by_target], source[by_target]
        touched, firsts, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), counts.max()), -1)
        back[np.repeat(np.arange(len(touched)), counts), np.arange(len(target)) - np.repeat(firsts, counts)] = source
        for first in range(0, len(touched), batch):
            own = slice(first, first + batch)
            width = counts[own].max()
            merged = np.concatenate([graph[touched[own]], back[own, :width]], axis=1)
            graph[touched[own]] = robust_prune(sphere, touched[own], merged, links)
        at += size
        size = min(2 * size, batch)
    return graph, entry


def build_shard(index: pd.DataFrame) -> pd.DataFrame:
    """One row with the packed vectors and graph of a shard; nodes are numbered in the order of their smallest ids."""
    index = index.sort_values(["first_id", "member"])
    vectors = np.stack(index["embedding"].to_numpy()).astype(np.float64)
    graph, entry = build_graph(vectors)
    packed = [index["member"].to_numpy(np.int64).tobytes(), vectors.tobytes(), graph.astype(np.int32).tobytes()]
    return pd.DataFrame([[index["shard"].iloc[0], entry, *packed]], columns=["shard", "entry", "members", "vectors", "links"])


def search_shard(shards: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The members of one shard that a walk for each query of a block finds nearest, with exact inner products."""
    found_rows = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "member": np.zeros(0, np.int64), "score": np.zeros(0)})]
    for shard in shards.itertuples():
        members = np.frombuffer(shard.members, np.int64)
        vectors = np.frombuffer(shard.vectors).reshape(len(members), -1)
        links = np.frombuffer(shard.links, np.int32).reshape(len(members), -1)
        # few links lead to vectors that are much longer than the rest, yet they are the answers of many queries
        longest = np.argsort(-(vectors**2).sum(axis=1), kind="stable")[: BEAM - 1]
        entries = np.union1d(longest, [shard.entry])
        for first in range(0, len(queries), 500):
            own = queries.iloc[first : first + 500]
            wanted = np.stack(own["embedding"].to_numpy())
            found = beam_search(
                lambda lines, nodes: -np.matmul(vectors[nodes], wanted[lines, :, None])[:, :, 0], len(own), links, entries, max(BEAM, 2 * nearest), True
            )
            scores = np.where(found < 0, -np.inf, np.einsum("qd,qbd->qb", wanted, vectors[found]))
            order = np.lexsort((found, -scores), axis=1)[:, : nearest + 2]
            found, scores = np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)
            # where more vectors than fit are equally near, a walk need not meet those with the smallest ids
            for query in np.flatnonzero((scores[:, -2] == scores[:, -1]) & np.isfinite(scores[:, -1])):
                all_scores = np.einsum("qd,qbd->qb", wanted[query][None], vectors[None])[0]
                found[query] = np.lexsort((np.arange(len(members)), -all_scores))[: nearest + 2]
                scores[query] = all_scores[found[query]]
            line, place = np.nonzero(np.isfinite(scores[:, :-1]))
            found_rows.append(pd.DataFrame({"query_id": own["vec_id"].to_numpy()[line], "member": members[found[line, place]], "score": scores[line, place]}))
    return pd.concat(found_rows)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that is not zero, as doubles."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & some)


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = 20, shard_size: int = SHARD_SIZE) -> DataFrame:
    """The ``nearest`` vectors by inner product for every row where ``queries`` holds, itself left out.

    Equal vectors are one node of a graph, so that thousands of copies neither
    crowd it nor hide each other.  Ties go to the smaller ``vec_id``.  Vectors
    that are null, zero or hold null or non-finite components take no part.
    All vectors must have the same number of components.  Columns other than
    ``vec_id`` and ``embedding`` are ignored.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0))).distinct()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    first_ids = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1)
    copies, _ = stage(spark, first_ids.withColumn("first_id", F.first("vec_id").over(same)), "vectors")
    # a member is named by a hash of its vector as well, since one id may stand on several vectors
    copies = copies.withColumn("member", F.xxhash64("first_id", "embedding"))
    index = copies.where("place = 1").select("member", "first_id", "embedding")
    shards = max(1, -(-index.count() // shard_size))
    wanted = rows.where(queries)
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))

    kind = "shard int, entry int, members binary, vectors binary, links binary"
    dealt = index.withColumn("shard", F.pmod("member", F.lit(shards)).cast("int"))
    graphs, _ = stage(spark, dealt.groupBy("shard").applyInPandas(build_shard, kind), "graphs")
    each_block = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    each_shard = wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    found = (
        each_block.groupBy("shard", "block")
        .cogroup(each_shard.groupBy("shard", "block"))
        .applyInPandas(lambda own, asked: search_shard(own, asked, nearest), "query_id bigint, member bigint, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = found.join(copies.select("member", "vec_id"), "member").where("vec_id <> query_id")
    ranked = answers.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
