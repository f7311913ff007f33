"""Approximate nearest neighbours through a low-dimensional stable projection and a kd-tree.

Gaussian projections keep distances up to a chi-square factor. The projected
vectors of a block are indexed by a kd-tree, whose leaves are visited from the
nearest on. All vectors in a leaf are verified by their true distance. The search
ends when a closer vector would have to lie unusually far away in the projection,
which a chi-square quantile tells.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of the index, and queries that search a block together.
BLOCK, QUERIES = 40_000, 2_000
#: Projected dimensions (even), and the chance with which the stopping test keeps a nearer vector from being missed.
DIMENSIONS, SURE = 8, 0.995
LEAF = 64


def chi_square_quantile(p: float, degrees: int = DIMENSIONS) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with probability p."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


class Tree:
    """The leaves of a kd-tree over some points: their rows and bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves, boxes, todo = [], [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            here = points[rows]
            low, high = here.min(0), here.max(0)
            axis = int((high - low).argmax())
            if len(rows) <= LEAF or high[axis] == low[axis]:
                self.leaves.append(rows)
                boxes.append((low, high))
            else:
                order = rows[np.argpartition(here[:, axis], len(rows) // 2)]
                todo += [order[:len(rows) // 2], order[len(rows) // 2:]]
        self.low, self.high = (np.array(x) for x in zip(*boxes))

    def nearest_leaves(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves from the nearest on, with the squared distances of their boxes."""
        apart = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        squares = (apart * apart).sum(1)
        order = squares.argsort()
        return order, squares[order]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k nearest other vectors found in the block: ids and distances."""
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    by_id = np.lexsort((ids, group.ravel()))
    first = np.searchsorted(group.ravel()[by_id], np.arange(len(distinct) + 1))
    # The same directions in every block and run.
    plane = np.random.default_rng(11).normal(size=(vectors.shape[1], DIMENSIONS))
    tree, limit = Tree(distinct @ plane), chi_square_quantile(SURE)
    for own, query in zip(query_ids, queries):
        leaves, squares = tree.nearest_leaves(query @ plane)
        best_ids, best, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(leaves) and (len(best) < k or squares[at] < limit * best[-1] ** 2):
            rows = np.concatenate([tree.leaves[x] for x in leaves[at:at + step]])
            apart = distinct[rows] - query
            distances = np.sqrt((apart * apart).sum(1))
            if len(best) == k:
                rows, distances = rows[distances <= best[-1]], distances[distances <= best[-1]]
            # Of equal vectors the k + 1 smallest ids are enough, one of which may be the query's own.
            found = [by_id[first[r]:min(first[r] + k + 1, first[r + 1])] for r in rows]
            new = np.concatenate([best_ids, *(ids[x] for x in found)])
            scores = np.concatenate([best, np.repeat(distances, [len(x) for x in found])])
            new, scores = new[new != own], scores[new != own]
            order = np.lexsort((new, scores))[:k]
            best_ids, best, at, step = new[order].astype(np.int64), scores[order], at + step, min(2 * step, 64)
        yield own, best_ids, best


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other vectors for each row that ``queries`` marks: query_id, rank, vec_id, score (Euclidean distance).

    Every block of queries searches every block of the index. Vectors that are NULL,
    zero or hold NULL or non-finite parts take no part, nor do rows without a key.
    A repeated key counts once, with its smallest vector. Only vectors of equal length are compared. Equal
    distances go to the smaller key. Other columns are left out.
    """
    usable = vectors.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("n"), queries.alias("asks"))
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = -(-rows // BLOCK) or 1, -(-asking // QUERIES) or 1
    place = F.xxhash64(F.lit("block"), "id")
    index = usable.select("id", "v", "n", F.pmod(place, F.lit(blocks)).cast("long").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    asked = usable.where("asks").select("id", "v", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(place, F.lit(chunks)).cast("int").alias("chunk"))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(asked):
            one = [_one_each(x) for x in (index, asked)]
            for own, ids, scores in search_block(*one[0], *one[1], k):
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ["n", "block", "chunk"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_each(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids, values = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy())
    order = np.lexsort((*values.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else ids.argsort()
    ids, values = ids[order], values[order]
    kept = np.concatenate([[True], ids[1:] != ids[:-1]])
    return ids[kept], values[kept]


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
