"""Nearest neighbours through low-dimensional stable projections.

Gaussian projections are 2-stable: the squared projected distance of two vectors,
divided by their squared distance, follows a chi-square law with one degree of
freedom per projection.  Each shard indexes its vectors' projections in a kd-tree
and visits them in order of projected distance, measuring true distances.  It
stops when the law says that a vector nearer than the worst one held would have
been met already, but for the chance ``miss``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
MISS = 0.01
SHARD_ROWS = 50_000
QUERY_ROWS = 20_000
_LEAF = 64


def chi_square_bound(dimensions: int, miss: float) -> float:
    """The value that a chi-square variable of an even number of dimensions exceeds with chance ``miss``."""
    beyond = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1.0
    while beyond(high) > miss:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) > miss else (low, middle)
    return high


class KdTree:
    """Leaves of a few points each, under boxes that are split at the median of their widest side."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        part = self.points[rows]
        low, high = part.min(axis=0), part.max(axis=0)
        if len(rows) <= _LEAF or not (high > low).any():
            return low, high, rows, None
        by = np.argpartition(part[:, np.argmax(high - low)], len(rows) // 2)
        return low, high, None, (self._build(rows[by[: len(rows) // 2]]), self._build(rows[by[len(rows) // 2 :]]))

    def leaves(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Leaves in order of their box's squared distance, which is a floor for all that follow."""
        queue, n = [(0.0, 0, self.root)], 0
        while queue:
            distance, _, (_, _, rows, children) = heapq.heappop(queue)
            if children is None:
                yield distance, rows
                continue
            for child in children:
                n += 1
                gap = np.maximum(0, np.maximum(child[0] - point, point - child[1]))
                heapq.heappush(queue, (float(gap @ gap), n, child))


def _search(k: int, miss: float):
    bound = chi_square_bound(PROJECTIONS, miss)

    def found(_: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            vectors, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["vec_id"].to_numpy()
            axes = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS))
            tree = KdTree(vectors @ axes)
            for query, vector in zip(queries["vec_id"], queries["vector"], strict=True):
                vector = np.asarray(vector, np.float64)
                best, best_ids = np.zeros(0), np.zeros(0, np.int64)
                for floor, leaf in tree.leaves(vector @ axes):
                    if len(best) == k and floor > bound * best[-1]:
                        break
                    apart = vectors[leaf] - vector
                    near, near_ids = np.einsum("ij,ij->i", apart, apart), ids[leaf]
                    use = near_ids != query
                    if len(best) == k:
                        use &= near <= best[-1]
                    if not use.any():
                        continue
                    best, best_ids = np.append(best, near[use]), np.append(best_ids, near_ids[use])
                    by = np.lexsort((best_ids, best))[:k]
                    best, best_ids = best[by], best_ids[by]
                out.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": np.sqrt(best)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    return found


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, vector`` (doubles) of rows whose vector is finite, without nulls and not zero."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(F.col("vec_id").cast("long"), vector.alias("vector"))


def nearest_vectors(
    table: DataFrame, queries: DataFrame, k: int = 10, miss: float = MISS, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` by Euclidean distance for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored, and a row is
    never its own neighbour.  Vectors that are null, all zero, or hold a null or a
    non-finite component take no part; only vectors of equal length meet.  Returns
    ``query_id, rank, vec_id, score``, nearest first, ties by smaller ``vec_id``;
    ids must be unique.  Every row is indexed; ``miss`` bounds the chance that a
    neighbour is passed over.

    A task holds one shard of the table and one block of the queries.
    """
    rows, asked = usable_vectors(table), usable_vectors(queries)
    shards = rows.count() // shard_rows + 1
    blocks = asked.count() // query_rows + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    key = ["length", "shard", "block"]
    rows = rows.withColumns({"length": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")}).withColumn("block", every(blocks))
    asked = asked.withColumns({"length": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")}).withColumn("shard", every(shards))
    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(_search(k, miss), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
