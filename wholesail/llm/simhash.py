"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in over half the hashes of the text's word shingles.
Fingerprints that differ in few bits agree on most of their quarters, so each distinct
fingerprint goes to one shard per choice of agreeing quarters. A shard is indexed by a
BK-tree, whose children are keyed by their distance to the parent; a search follows only
edges within the radius of the distance it measured. Shards with more fingerprints than one
task should search are linked through the fingerprints one bit away, which any two within
two bits of each other share.

Defined results: a text without words, or a null one, has fingerprint zero and is linked like
any other; fewer words than a shingle form one shingle; an empty table gives no rows; columns
other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.groups import Forest, connected_components, whole_groups
from wholesail.llm.tokens import small_batches
from wholesail.session import written

HASH_SEED = 42
LARGE_SHARD = 1_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text; only A-Z are lower-cased, and only ASCII white space
    separates words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed number)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own)], ["doc_id", "fingerprint"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), text_col).mapInArrow(compute, "doc_id long, fingerprint long")


class BKTree:
    """Distinct 64-bit values under the Hamming distance."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near_and_add(self, value: int, radius: int) -> list[int]:
        """Places of the earlier values within ``radius``; then adds the value."""
        near, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                near.append(node)
            for d, child in self.children[node].items():
                if distance - radius <= d <= distance + radius:
                    open_nodes.append(child)
        node = 0
        while self.values:
            distance = (self.values[node] ^ value).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = len(self.values)
                break
            node = self.children[node][distance]
        self.values.append(value)
        self.children.append({})
        return near


def shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Ties each fingerprint of a shard to the smallest that it reaches there."""
    for table, edges in whole_groups(batches, ["quarters", "shard"]):
        values, a, b = table.column("fingerprint").to_numpy(), [], []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if end - start < 2:
                continue
            own = np.sort(values[start:end])
            tree, forest = BKTree(), Forest(len(own))
            for i, value in enumerate(own.view(np.uint64).tolist()):
                for j in tree.near_and_add(value, radius):
                    forest.join(i, j)
            roots = np.array([forest.root(i) for i in range(len(own))])
            tied = roots != np.arange(len(own))
            a.append(own[tied])
            b.append(own[roots[tied]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` (0 to 2)."""
    if not 0 <= radius <= 2:
        raise ValueError("fingerprints are linked at 0 to 2 differing bits")
    quarters = [F.lit(0xFFFF << 16 * q if q < 3 else -(1 << 48)) for q in range(4)]
    keys = [F.struct(F.lit(i).alias("quarters"), F.col("fingerprint").bitwiseAND(quarters[p].bitwiseOR(quarters[q])).alias("shard"))
            for i, (p, q) in enumerate(combinations(range(4), 2))]
    shards = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    large = written(shards.groupBy("quarters", "shard").count().where(F.col("count") > LARGE_SHARD).drop("count"))
    small = (shards.join(large, ["quarters", "shard"], "left_anti")
             .repartition("quarters", "shard").sortWithinPartitions("quarters", "shard"))
    links = small.mapInArrow(lambda batches: shard_links(batches, radius), "a long, b long")

    flips = F.array(F.lit(0), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    beside = (shards.join(large, ["quarters", "shard"], "left_semi").select("fingerprint").distinct()
              .select("fingerprint", F.explode(flips).alias("flip"))
              .select("fingerprint", "flip", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("beside")))
    # At most 65 fingerprints share a neighbour, and any two of those are within two bits.
    near = Window.partitionBy("beside")
    first = F.min("fingerprint").over(near) if radius == 2 else F.when(F.max(F.col("flip") == 0).over(near), F.col("beside"))
    within = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return links.union(beside.select(F.col("fingerprint").alias("a"), first.alias("b")).where(within & (F.col("a") != F.col("b"))))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest document id reachable
    over fingerprints at most ``radius`` bits apart."""
    own = written(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    found = written(labelled.join(smallest, "component").select("fingerprint", "component_id"))
    return own.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
