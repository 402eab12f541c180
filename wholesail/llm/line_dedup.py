"""Removal of lines that stand in many documents, such as licence and navigation lines.

Lines are compared by a key: white space at both ends is cut off and A-Z lower-cased. Documents
send out the 128-bit hashes of their long keys, each once; the hashes are counted, and the
documents get back those that they must drop. Texts are split again to drop these lines, so only
hashes are exploded and the rest of the text keeps its order.

Defined results: a null text is one empty line; an empty table gives no rows; rows that share an
id count as documents of their own; a document without an id counts, but keeps all its lines;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tokens import small_batches
from wholesail.session import written

WHITE_SPACE = " \t\n\v\f\r"


def line_keys(lines: list[str], shortest: int) -> list[bytes | None]:
    """The hash of each line's key, None for keys of fewer than ``shortest`` code points."""
    keys = (line.strip(WHITE_SPACE) if len(line) >= shortest else "" for line in lines)
    # Lower-casing bytes leaves all letters but A-Z alone.
    return [xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= shortest else None for key in keys]


def drop_common_lines(docs: DataFrame, shortest: int = 40, documents: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the ``text`` left, ``n_lines`` before and ``n_dropped`` of them.

    Lines whose key has at least ``shortest`` code points and stands in at least ``documents``
    documents are dropped, except in the document with the largest id that holds them."""
    own = docs.select(docs[id_col].cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [set(line_keys((text or "").split("\n"), max(shortest, 1))) - {None} for text in batch.column(1).to_pylist()]
            halves = np.frombuffer(b"".join(key for keys in found for key in keys), "<i8").reshape(-1, 2)
            of = pa.array(np.repeat(np.arange(len(found)), [len(keys) for keys in found]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["doc_id", "a", "b"])

    lines = written(own.mapInArrow(hash_lines, "doc_id long, a long, b long"))
    common = written(lines.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= documents).drop("n"))
    dropped = written(lines.join(common, ["a", "b"]).where("doc_id < keeper").select("doc_id", "a", "b"))
    by_document = dropped.groupBy("doc_id").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, *halves in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                lines = kept = (text or "").split("\n")
                if halves[0]:
                    gone = {row.tobytes() for row in np.array(halves, "<i8").T.copy()}
                    kept = [line for line, key in zip(lines, line_keys(lines, max(shortest, 1)), strict=True) if key not in gone]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "text", "n_lines", "n_dropped"])

    return own.join(by_document, "doc_id", "left").mapInArrow(reassemble, "doc_id long, text string, n_lines long, n_dropped long")
