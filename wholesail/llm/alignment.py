"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text falls
into groups that hold the same bytes on both sides, and these two tokens are linked. The ends of
both sides are merged by merge path: diagonals through the grid of both lists are searched for
the place where the merge crosses them, which cuts it into independent pieces of equal work. Each
piece finds the ends that both sides have in it; ends that a border separates are stitched.

How well two tokens belong together shows over the whole corpus: the number of links of each id
pair, and whether a link is among the most frequent of its second id. Texts are encoded once, in
batches; a batch asks for the counts of its distinct pairs, not of its tokens.

Defined results: texts that are null or empty, or that a tokenizer changes, have no tokens and
no groups; an empty table gives no rows; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wholesail.llm.tokens import rank_encoder, token_bytes
from wholesail.session import written

PIECE = 1 << 14
BATCH_CHARS = 1 << 19
PAIR_BITS = np.int64(32)


def crossings(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` are merged before each piece, and at the end. Of equal
    ends, that of ``a`` comes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[searching] = a[middle[searching]] <= b[(diagonal - middle - 1)[searching]]
        low, high = np.where(searching & first, middle + 1, low), np.where(searching & ~first, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``a`` and in ``b``, both rising, stand the ends that both have."""
    in_a, in_b = crossings(a, b, piece)
    found = []
    for a0, a1, b0, b1 in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:  # the border ran between equal ends
            found.append(([a0 - 1], [b0]))
        if a0 < a1 and b0 < b1:
            at = np.searchsorted(b[b0:b1], a[a0:a1])
            same = np.flatnonzero(b[b0:b1][np.minimum(at, b1 - b0 - 1)] == a[a0:a1])
            found.append((a0 + same, b0 + at[same]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side).astype(np.int64) for side in zip(*found))


class TokenizerPair:
    """A byte-level tokenizer (its JSON) and a sentencepiece model (its bytes)."""

    def __init__(self, definition: str, model: bytes):
        self.encode_a = rank_encoder(definition, specials=False)
        self.encode_b = SentencePieceProcessor(model_proto=model)
        size = self.encode_b.get_piece_size()
        pieces = [self.encode_b.id_to_piece(i) for i in range(size)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.encode_b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        own = token_bytes(definition) | {t["id"]: t["content"].encode() for t in json.loads(definition)["added_tokens"]}
        self.lengths = [np.array([len(own.get(i, b"")) for i in range(max(own) + 1)]), np.array([len(p) for p in self.bytes_b])]
        self.kinds = [np.min_scalar_type(len(n) - 1) for n in self.lengths]  # the smallest that hold all ids

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers; none where either doesn't keep the text's bytes."""
        a, b = [], []
        for text, ids in zip(texts, self.encode_b.encode([t or "" for t in texts], num_threads=1), strict=True):
            kept = text and b"".join(map(self.bytes_b.__getitem__, ids)) == (" " + text).encode()
            a.append((self.encode_a(" " + text) if kept else np.zeros(0)).astype(self.kinds[0]))
            b.append(np.array(ids if kept else [], self.kinds[1]))
        return a, b


@lru_cache(maxsize=2)
def tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def links_of(pair: TokenizerPair, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the joined ids of whole texts: the places of linked tokens on both sides, and the id
    pairs as one number each."""
    at_a, at_b = common_ends(np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b]))
    return at_a, at_b, (b[at_b].astype(np.int64) << PAIR_BITS) | a[at_a]


@lru_cache(maxsize=1)
def decimal_digits(size: int) -> np.ndarray:
    """The digits of each number below ``size`` as bytes, filled up with zero bytes on the left."""
    width = len(str(size - 1))
    return np.array([str(i).rjust(width, "\0") for i in range(size)], f"S{width}").view(np.uint8).reshape(size, width)


def written_groups(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups in decimal, as ``a1,a2|b1;``, and where each group ends in that."""
    # Each token's place when the groups' tokens stand one after another, side a first.
    group_a, group_b = np.searchsorted(at_a, np.arange(len(a))), np.searchsorted(at_b, np.arange(len(b)))
    ends_a, ends_b = at_a + 1, at_b + 1
    before = np.concatenate([[0], ends_b])
    place_a, place_b = np.arange(len(a)) + before[group_a], np.arange(len(b)) + ends_a[group_b]
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    mark[place_a[at_a]], mark[place_b[at_b]] = ord("|"), ord(";")
    digits = decimal_digits(1 << 17)
    letters = np.concatenate([digits[ids], mark[:, None]], axis=1)
    ends = np.cumsum((letters != 0).sum(axis=1))
    return letters[letters != 0].tobytes(), ends[place_b[at_b]]


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of about ``BATCH_CHARS`` code points at a time."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(id_)
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars >= BATCH_CHARS:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def align_tokens(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the tokens ``n_a`` and ``n_b`` of both tokenizers, their ``groups`` in decimal
    (``a1,a2|b1;a3|b2,b3``), ``n_groups`` and ``n_links``; ``n_best``: links whose id pair is
    linked more often than, or as often as, any other pair of the same second id; ``count_sum``:
    how often the pairs of all links are linked in the corpus, added up.

    The first tokenizer gets a space before the text, as the second adds one itself."""
    shipped = docs.sparkSession.sparkContext.broadcast((definition, model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*shipped.value)
        for number, (ids, texts) in enumerate(text_batches(batches)):
            sides = pair.encode(texts)
            a, b = (np.concatenate(side) for side in sides)
            pairs, times = np.unique(links_of(pair, a, b)[2], return_counts=True)
            row = {"batch": (TaskContext.get().partitionId() << 32) + number, "ids": ids,
                   "n_a": [len(x) for x in sides[0]], "n_b": [len(x) for x in sides[1]], "a": zstandard.compress(a.tobytes()), "b": zstandard.compress(b.tobytes()),
                   "pairs": pairs, "times": times}
            yield pa.RecordBatch.from_pylist([row], encoded_schema)

    numbers = pa.list_(pa.int64())
    encoded_schema = pa.schema([("batch", pa.int64()), ("ids", numbers), ("n_a", numbers), ("n_b", numbers),
                                ("a", pa.binary()), ("b", pa.binary()), ("pairs", numbers), ("times", numbers)])
    encoded = written(docs.select(docs[id_col].cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, "batch long, ids array<long>, n_a array<long>, n_b array<long>, a binary, b binary, pairs array<long>, times array<long>"))

    asked = encoded.select("batch", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("batch", "p.pairs", "p.times")
    counts = written(asked.groupBy("pairs").agg(F.sum("times").alias("count")))
    second = F.shiftright("pairs", 32).alias("b")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    scored = written(counts.select("*", second).join(most, "b").select("pairs", "count", (F.col("count") == F.col("most")).alias("best")))
    answers = (asked.join(scored, "pairs").groupBy("batch").agg(F.collect_list(F.struct("pairs", "count", "best")).alias("answers")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*shipped.value)
        for batch in batches:
            for row in range(batch.num_rows):
                yield aligned_batch(pair, {name: batch.column(name)[row] for name in batch.schema.names})

    return encoded.drop("pairs", "times").join(answers, "batch", "left").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_batch(pair: TokenizerPair, row: dict[str, pa.Scalar]) -> pa.RecordBatch:
    """The documents of a batch, one row each."""
    a, b = (np.frombuffer(zstandard.decompress(row[side].as_buffer()), kind) for side, kind in zip("ab", pair.kinds, strict=True))
    n_a, n_b = (row[n].values.to_numpy() for n in ("n_a", "n_b"))
    at_a, at_b, pairs = links_of(pair, a, b)
    text, ends = written_groups(a, b, at_a, at_b)
    # Every document's tokens end together, so its groups follow those of the one before.
    upto = np.concatenate([[0], np.searchsorted(at_a, np.cumsum(n_a))])
    text_upto = np.concatenate([[0], ends])[upto]
    groups = [text[i : max(i, j - 1)].decode() for i, j in zip(text_upto[:-1], text_upto[1:])]
    count = best = np.zeros(0, np.int64)
    if row["answers"].is_valid:
        answers = row["answers"].values
        known, count, best = (answers.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("pairs", "count", "best"))
        order = np.argsort(known)
        at = order[np.searchsorted(known, pairs, sorter=order)]
        count, best = count[at], best[at]

    def added(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[upto])

    links = np.diff(upto)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (row["ids"].values, n_a, n_b, links, links, added(best), added(count), groups)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
