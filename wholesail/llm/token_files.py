"""Token ids in files that give any token without decoding a block.

Ids are stored as directly addressable codes: each id is cut into 8-bit chunks, the first
chunks of all ids form level 0, the second chunks of those that need one form level 1, and
so on. A bitmap per level says which ids go on to the next, and a directory of counts per
512 bits of it turns a place in one level into the place in the next.

The files are Parquet, so they lie in any store Spark can write; a row is a block of
neighbouring documents. Blocks and rows are in ascending order of document id.

Defined results: a null or empty text is stored as its end token alone; an empty table
gives no blocks; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wholesail.llm.tokens import ChunkedEncoder, library_encoder, small_batches

DIRECTORY_BITS = 512
BLOCKS = ("part int, first long, doc_ids array<long>, ends array<long>, "
          "chunks array<binary>, more array<binary>, before array<binary>")
BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("ends", pa.list_(pa.int64())), ("chunks", pa.list_(pa.binary())),
                          ("more", pa.list_(pa.binary())), ("before", pa.list_(pa.binary()))])


class AddressableCodes:
    """Levels of chunks with their continuation bitmaps and rank directories."""

    def __init__(self, chunks: list[bytes], more: list[bytes], before: list[bytes]):
        self.chunks = [np.frombuffer(c, np.uint8) for c in chunks]
        self.more = [np.frombuffer(m, np.uint8) for m in more]
        self.before = [np.frombuffer(b, "<u4") for b in before]

    @staticmethod
    def levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        chunks, more, before = [], [], []
        while len(ids):
            chunks.append((ids & 0xFF).astype(np.uint8).tobytes())
            ids = ids >> 8
            goes_on = ids > 0
            bits = np.packbits(goes_on, bitorder="little")
            more.append(bits.tobytes())
            counts = np.add.reduceat(goes_on, np.arange(0, len(goes_on), DIRECTORY_BITS), dtype=np.int64)
            before.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            ids = ids[goes_on]
        return chunks, more, before

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, touching one chunk and at most one directory span a level."""
        value = 0
        for level, chunks in enumerate(self.chunks):
            value |= int(chunks[i]) << (8 * level)
            bits = self.more[level]
            if not bits[i >> 3] >> (i & 7) & 1:
                return value
            span = i // DIRECTORY_BITS
            own = np.unpackbits(bits[span * DIRECTORY_BITS // 8 : (i >> 3) + 1], bitorder="little")
            i = int(self.before[level][span]) + int(own[: i - span * DIRECTORY_BITS].sum())
        raise IndexError(i)

    def all(self) -> np.ndarray:
        ids = np.zeros(len(self.chunks[0]) if self.chunks else 0, "<u4")
        places = np.arange(len(ids))
        for level, (chunks, bits) in enumerate(zip(self.chunks, self.more, strict=True)):
            ids[places] |= chunks.astype("<u4") << np.uint32(8 * level)
            places = places[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)]
        return ids


@lru_cache(maxsize=2)
def worker_encoder(definition: str) -> ChunkedEncoder:
    """Kept by the Python worker, so that its cache serves many tasks."""
    return library_encoder(definition)


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id``, and write the ids under ``path`` by document id."""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = worker_encoder(shipped.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            encoded = [ids + end for ids in encoder.encode(batch.column(1).to_pylist())]
            ends = np.cumsum([len(ids) // 4 for ids in encoded])
            levels = AddressableCodes.levels(np.frombuffer(b"".join(encoded), "<u4"))
            row = [part, first, batch.column(0).to_pylist(), ends.tolist(), *levels]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_SCHEMA.types, strict=True)],
                                             schema=BLOCK_SCHEMA)
            first += int(ends[-1])

    ordered = docs.select(docs[id_col].cast("long").alias("doc_id"), text_col)
    (ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers)."""
    files = spark.read.schema(BLOCKS).parquet(path)
    # One row per written partition: how many ids lie in the partitions before it.
    total = F.max(F.col("first") + F.element_at("ends", -1)).alias("total")
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    parts = files.groupBy("part").agg(total).select("part", before.alias("earlier"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            ids = AddressableCodes(row["chunks"], row["more"], row["before"]).all()
            starts = [0, *row["ends"][:-1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array([row["first"] + s for s in starts], pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, row["ends"], strict=True)], pa.binary()),
            ], ["doc_id", "start", "ids"])

    moved = files.join(parts, "part").withColumn("first", F.col("first") + F.col("earlier")).drop("part", "earlier")
    return moved.mapInArrow(documents, "doc_id long, start long, ids binary")
