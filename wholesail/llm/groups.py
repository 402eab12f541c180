"""Helpers for grouped work inside tasks and for groups that span tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.session import written


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the edges between them, from batches sorted by ``keys``
    (numbers without nulls). Holds one batch and one group at most."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        edges = group_edges(table, keys)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), edges[:-1]
        held = table.slice(edges[-2]) if len(edges) > 1 else table
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def group_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.array([0])
    new = np.zeros(table.num_rows, bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new), [table.num_rows]])


class Forest:
    """Disjoint sets of the numbers below ``n``, each rooted at its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``
    (columns ``a`` and ``b``, of one type).

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are tied to the smallest neighbour. Paths halve with each round. The
    smallest neighbours are written before they meet the links, so that Spark can split
    the links of a node that has very many."""
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        large = written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = written(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
