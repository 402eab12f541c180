"""Near-duplicate embeddings by p-stable hashing.

Vectors are normalised and projected on random Gaussian directions; the projections, cut into
steps, form a bucket key, once per table. Within a bucket, pairs of equal label are checked by
their exact cosine. A pair that meets in several tables counts in the first of them, which
both keys tell, so links are counted without ever listing pairs. Equal vectors are one class
with a number of copies. Buckets too large for one task are dealt out in blocks against
blocks.

The number of projections in a key grows with the logarithm of the largest label's rows, so
that unrelated vectors seldom meet however many there are, and the number of tables with it:
two vectors at the least cosine share a bucket of some table with probability 0.99, closer ones
almost surely. No pair below it is ever linked.

Defined results: vectors that are null, zero or hold null or non-finite components, and those
without a label or of another length than most, link with nothing; an empty table gives no rows; columns other than those
named are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.groups import connected_components, whole_groups
from wholesail.llm.vectors import matrix, of_usual_length, usable
from wholesail.session import written

LEAST_PROJECTIONS = 12
MISSED = 0.01
STEP = 4.0
LARGE_BUCKET = 400


def same_step(cosine: float) -> float:
    """The probability that a projection puts two unit vectors of this cosine in one step."""
    width = STEP / math.sqrt(2 - 2 * cosine)
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))


def key_shape(rows: int, least_cosine: float) -> tuple[int, int]:
    """How many tables, and projections in a key, for ``rows`` vectors of one label: a bucket
    holds no more than ``LARGE_BUCKET`` unrelated vectors on average."""
    projections = max(LEAST_PROJECTIONS, math.ceil(math.log(max(rows, 1) / LARGE_BUCKET) / -math.log(same_step(0))))
    tables = math.ceil(math.log(MISSED) / math.log1p(-(same_step(least_cosine) ** projections)))
    return tables, projections


def bucket_keys(unit: np.ndarray, tables: int, projections: int, seed: int = 11) -> np.ndarray:
    """A 64-bit bucket key per vector and table."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(unit.shape[1], tables * projections))
    shift = rng.uniform(0, STEP, tables * projections)
    mix = rng.integers(1, 1 << 62, projections, dtype=np.int64) * 2 + 1
    steps = np.floor((unit @ directions + shift) / STEP).astype(np.int64)
    with np.errstate(over="ignore"):
        return (steps.reshape(-1, tables, projections) * mix).sum(axis=2)


def with_keys(batches: Iterator[pa.RecordBatch], tables: int, projections: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("vector"))
            keys = bucket_keys(x / np.linalg.norm(x, axis=1, keepdims=True), tables, projections)
            yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))


def bucket_links(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Per class of a bucket: links found first in this table, and the smallest class that it
    reaches over them."""
    for table, edges in whole_groups(batches, ["label", "table", "key", "low", "high"]):
        x, keys = matrix(table.column("vector")), matrix(table.column("keys").cast(pa.list_(pa.int64())))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        rep, copies, block, t, low, high = (table.column(c).to_numpy() for c in ("rep", "copies", "block", "table", "low", "high"))
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a < 2:
                continue
            linked = x[a:b] @ x[a:b].T >= least_cosine
            np.fill_diagonal(linked, False)
            if low[a] != high[a]:
                linked &= block[a:b, None] != block[None, a:b]
            i, j = np.nonzero(linked)
            if t[a]:
                new = (keys[a + i, : t[a]] != keys[a + j, : t[a]]).all(axis=1)
                i, j = i[new], j[new]
            if len(i):
                members = np.unique(i)
                n = np.bincount(i, copies[a + j], minlength=b - a)
                root = rep[a:b].copy()
                while True:  # smallest neighbour's smallest, until it settles
                    before = root.copy()
                    np.minimum.at(root, i, before[j])
                    if (root == before).all():
                        break
                found.append((rep[a + members], n[members].astype(np.int64), root[members]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "n", "b"])


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links`` (vectors of equal label at this cosine or more), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether it is that one)."""
    own = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    valid = own.where(usable("vector") & F.col("label").isNotNull())
    classes = written(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    classes = of_usual_length(classes, "vector")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    shape = key_shape(largest or 0, least_cosine)
    keyed = written(classes.mapInArrow(lambda b: with_keys(b, *shape), f"{schema_of(classes)}, keys array<long>"))

    buckets = keyed.select("label", F.posexplode("keys").alias("table", "key"))
    large = written(buckets.groupBy("label", "table", "key").count().where(F.col("count") > LARGE_BUCKET))
    blocks = F.coalesce(F.ceil(F.col("count") / LARGE_BUCKET), F.lit(1))
    placed = (keyed.select("*", F.posexplode("keys").alias("table", "key")).join(large, ["label", "table", "key"], "left")
              .withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("count", "other"))
    order = ["label", "table", "key", "low", "high"]
    links = written(placed.repartition(*order).sortWithinPartitions(*order)
                    .mapInArrow(lambda b: bucket_links(b, least_cosine), "a long, n long, b long"))

    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    found = written(classes.join(counts, classes.rep == counts.a, "left")
                    .join(connected_components(links), F.col("rep") == F.col("node"), "left")
                    .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "rep").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return own.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
