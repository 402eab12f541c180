"""Approximate nearest neighbours by largest inner product.

Every vector gets one more component that makes all norms equal, so the largest inner product
is the smallest distance. Stable random projections to a few dimensions keep distances up to a
chi-square factor. Each block of the table is indexed by a kd-tree over its projections; a
search takes the tree's cells in order of their distance to the projected query, verifies
their vectors exactly, and stops when the chi-square test says that a vector beyond the next
cell would be nearer than those found with no more than the allowed probability.

Queries meet the table in blocks against blocks, each holding a bounded number of rows.

Defined results: vectors that are null, zero or hold null or non-finite components take no
part, nor do those of another length than most; ties go to the smaller id; a query with fewer candidates gets them all; an empty table
gives no rows; columns other than the id and the vector are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.vectors import matrix, of_usual_length, usable
from wholesail.session import written

DIMENSIONS = 8
LEAF_ROWS = 64
MISSED = 0.02
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 1_024


def chi_square_quantile(share: float, dimensions: int) -> float:
    """Where the chi-square distribution (an even number of degrees) reaches ``share``."""
    low, high = 0.0, 1e3
    for _ in range(80):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if 1 - tail < share else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over projected points: cells of at most ``LEAF_ROWS`` with their bounds."""

    def __init__(self, points: np.ndarray):
        self.cells: list[np.ndarray] = []
        stack = [np.arange(len(points))]
        while stack:
            own = stack.pop()
            if len(own) <= LEAF_ROWS:
                self.cells.append(own)
                continue
            axis = int(np.ptp(points[own], axis=0).argmax())
            half = np.argpartition(points[own, axis], len(own) // 2)
            stack += [own[half[: len(own) // 2]], own[half[len(own) // 2 :]]]
        self.low = np.array([points[c].min(axis=0) for c in self.cells])
        self.high = np.array([points[c].max(axis=0) for c in self.cells])

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Squared distance from the query to every cell's bounds."""
        return (np.maximum(0, np.maximum(self.low - query, query - self.high)) ** 2).sum(axis=1)


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 largest_norm: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best ids of a block and their inner products."""
    rng = np.random.default_rng(5)
    directions = rng.normal(size=(x.shape[1] + 1, DIMENSIONS))
    # A query's added component is 0, a vector's fills its norm up to the largest.
    fill = np.sqrt(np.maximum(0, largest_norm**2 - (x**2).sum(axis=1)))
    tree = ProjectedTree(np.c_[x, fill] @ directions)
    limit = chi_square_quantile(1 - MISSED, DIMENSIONS)
    for query_id, q in zip(query_ids, queries, strict=True):
        cell_distance = tree.distances(np.append(q, 0) @ directions)
        order = np.argsort(cell_distance)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order):
            if len(best) == k:
                reach = q @ q + largest_norm**2 - 2 * best[-1]  # squared distance of the k-th
                if cell_distance[order[at]] > limit * max(reach, 0):
                    break
            rows = np.concatenate([tree.cells[c] for c in order[at : at + step]])
            rows = rows[ids[rows] != query_id]
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, x[rows] @ q)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            at, step = at + step, step * 2
        yield int(query_id), best_ids, best


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner product) of the ``k``
    nearest other vectors found for each row that ``is_query`` marks."""
    valid = written(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
                    .where(usable("vector")))
    valid = of_usual_length(valid, "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    n, n_queries, largest = valid.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0)), F.max(norm)).first()
    blocks, query_blocks = (max(1, -(-a // b)) for a, b in ((n, BLOCK_ROWS), (n_queries, BLOCK_QUERIES)))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    table = dealt(valid.select("vec_id", "vector"), "block", blocks, "query_block", query_blocks)
    queries = dealt(valid.where("asks").select("vec_id", "vector"), "query_block", query_blocks, "block", blocks)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            found = list(search_block(rows.column("vec_id").to_numpy(), matrix(rows.column("vector")),
                                      asked.column("vec_id").to_numpy(), matrix(asked.column("vector")), k, largest))
        return pa.table({"query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                         "vec_id": pa.array(np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)])),
                         "score": pa.array(np.concatenate([f[2] for f in found] or [np.zeros(0)]))})

    by_block = (table.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block"))
                .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return by_block.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
