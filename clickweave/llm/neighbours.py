"""Nearest vectors through a forest of random-projection trees.

A tree splits space by hyperplanes between two random vectors, each through the median of the
vectors it divides. The planes are fitted on a bounded sample; every vector is then sent down every
tree and stored under its leaf. A query takes leaves from all trees through one priority queue, the
smallest sum of squared distances to the planes it lies beyond first, until they hold the wanted
share of the vectors. Leaves meet their queries in Spark, distances are exact, and only the best of
each leaf go on to the final ranking.

Vectors without clusters in many dimensions are nearly equally far from each other, and then a high
recall needs a large share; for clustered vectors ``share`` can be far smaller.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 4_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    planes: np.ndarray  # (trees, nodes, dimensions), of unit length
    offsets: np.ndarray  # (trees, nodes)
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
        rng = np.random.default_rng(seed)
        planes, offsets = np.zeros((trees, 2**depth - 1, sample.shape[1])), np.zeros((trees, 2**depth - 1))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                rows = members.pop(node)
                a, b = sample[rng.choice(rows if len(rows) > 1 else len(sample), 2)]
                plane = a - b if np.any(a != b) else rng.standard_normal(sample.shape[1])
                planes[tree, node] = plane / np.linalg.norm(plane)
                place = sample[rows] @ planes[tree, node]
                offsets[tree, node] = np.median(place) if len(rows) else 0.0
                beyond = place > offsets[tree, node]
                members[2 * node + 1], members[2 * node + 2] = rows[~beyond], rows[beyond]
        return cls(planes, offsets, depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, as (trees, vectors)."""
        out = np.zeros((len(self.planes), len(vectors)), dtype=np.int64)
        for tree, at in enumerate(out):
            for _ in range(self.depth):
                beyond = np.einsum("ij,ij->i", vectors, self.planes[tree, at]) > self.offsets[tree, at]
                at[:] = 2 * at + 1 + beyond
        return out - (2**self.depth - 1)

    def visit(self, query: np.ndarray, wanted: int, sizes: np.ndarray) -> list[tuple[int, int]]:
        """Leaves of all trees in the order of one queue until they hold ``wanted`` vectors."""
        margins = self.planes @ query - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        found, held, inner = [], 0, 2**self.depth - 1
        while queue and held < wanted:
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append((tree, node - inner))
                held += sizes[tree, node - inner]
                continue
            beyond = int(margins[tree, node] > 0)
            heapq.heappush(queue, (far, tree, 2 * node + 1 + beyond))
            heapq.heappush(queue, (far + margins[tree, node] ** 2, tree, 2 * node + 2 - beyond))
        return found


def usable(vector: Column) -> Column:
    """Vectors that can be ranked: not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame, is_query: Column, k: int = 10, share: float = 1.3, trees: int = 4, depth: int = 6
) -> DataFrame:
    """The ``k`` nearest found vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them. The score
    is the Euclidean distance in double precision; ties go to the smaller id. ``share`` is how many
    stored vectors a query reads per vector in the table, over all trees together; it reads more where
    that could hold fewer than ``k`` others, since every tree stores each vector. Vectors that are
    not ``usable``, or have no id, or whose length is not the commonest of the sample, take no part. Of equal
    vectors only the ``k + 1`` smallest ids are stored, since no other can be among the nearest.
    """
    double = F.transform("embedding", lambda x: x.cast("double")).alias("embedding")
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", double, is_query.alias("is_query"))
    sample = [row[0] for row in good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()]
    sizes = pd.Series([len(v) for v in sample], dtype=int)
    dimensions = int(sizes.mode().iloc[0]) if len(sizes) else 1
    forest = Forest.fit(np.array([v for v in sample if len(v) == dimensions] or [[1.0]]), trees, depth)
    good = good.where(F.size("embedding") == dimensions)

    alike = Window.partitionBy("embedding").orderBy("vec_id")
    stored = good.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).select("vec_id", "embedding")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for tree, leaf in enumerate(forest.leaves(np.stack(batch["embedding"]))):
                    yield batch.assign(tree=tree, leaf=leaf)

    placed = stored.mapInPandas(place, "vec_id long, embedding array<double>, tree int, leaf int")
    counts = np.zeros((trees, 2**depth), dtype=np.int64)
    for row in placed.groupBy("tree", "leaf").count().collect():  # at most trees * 2^depth rows
        counts[row["tree"], row["leaf"]] = row["count"]
    total, largest = int(counts[0].sum()), int(counts.max())
    blocks = largest // BLOCK_VECTORS + 1
    query_blocks = total // 50 // BLOCK_QUERIES + 1
    wanted = max(int(share * total), trees * (k + 1))  # k others and the query itself, once per tree

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, vector in zip(batch["vec_id"], batch["embedding"]):
                found = forest.visit(np.asarray(vector), wanted, counts)
                yield pd.DataFrame(found, columns=["tree", "leaf"]).assign(query_id=query_id, query=[vector] * len(found))

    visits = good.where("is_query").select("vec_id", "embedding").mapInPandas(
        visit, "tree int, leaf int, query_id long, query array<double>"
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    left = visits.withColumn("block", every(blocks)).withColumn("part", part("query_id", query_blocks))
    right = placed.withColumn("block", part("vec_id", blocks)).withColumn("part", every(query_blocks))

    def nearest(queries: pd.DataFrame, leaf: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(leaf):
            ids, stack = leaf["vec_id"].to_numpy(), np.stack(leaf["embedding"])
            for query_id, query in zip(queries["query_id"], queries["query"]):
                score = np.sqrt(((stack - query) ** 2).sum(axis=1))
                score[ids == query_id] = np.inf
                best = np.lexsort((ids, score))[:k]
                best = best[np.isfinite(score[best])]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    group = ["tree", "leaf", "block", "part"]
    found = left.groupBy(group).cogroup(right.groupBy(group)).applyInPandas(nearest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
