"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding gives every prefix of a piece of text one definite last token. It is
the only vocabulary token that ends there, itself survives encoding, and is compatible
with the last token of what stands before it: no merge would have crossed their border.
One pass of an automaton over the piece lists the tokens ending at each place; the table
of last tokens then yields the encoding by following it back from the end.

Defined results: a null or empty text has no ids and decodes to the empty text; an empty
table gives no rows; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wholesail.llm.tokens import BYTE_LEVEL_PATTERN, ChunkedEncoder, byte_letters, small_batches, token_bytes, unmarked

NEVER = float("inf")
# Entries that each cache of a Python worker holds at most between batches: some 30 MB.
CACHED = 150_000


class PrefixEncoder:
    """Encodes pieces of text with the merges of a byte-level tokenizer ``definition``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merge_rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(pairs)}
        self.left_edges: dict[int, list] = {}
        self.right_edges: dict[int, list] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.letters = byte_letters()
        self.automaton = ahocorasick.Automaton()
        whole: dict[int, bool] = {}
        # Parts have smaller ranks than what they merge into, so they are judged first.
        for token in sorted(token_bytes(definition), key=lambda t: self.parts.get(t, (0, 0, -1))[2]):
            a, b, rank = self.parts.get(token, (None, None, None))
            whole[token] = rank is None or (whole[a] and whole[b] and self.border_holds(a, b, rank))
        for text, token in vocab.items():
            if whole.get(token):
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one side of the token while it is being merged, each with
        the rank of the merge that swallows it."""
        known = self.right_edges if side else self.left_edges
        if token not in known:
            pieces, until = [], NEVER
            at: int | None = token
            while at is not None:
                pieces.append((at, until))
                a, b, until = self.parts.get(at, (None, None, NEVER))
                at = b if side else a
            known[token] = pieces
        return known[token]

    def border_holds(self, a: int, b: int, before: float = NEVER) -> bool:
        """Whether no merge of rank below ``before`` crosses the border of these neighbours.
        Merges of equal rank go from left to right."""
        for left, left_until in self.edge(a, 1):
            for right, right_until in self.edge(b, 0):
                rank = self.merge_rank.get((left, right))
                if rank is not None and rank < min(left_until, before) and (rank <= right_until):
                    return False
        return True

    def compatible(self, a: int, b: int) -> bool:
        if (holds := self.known_pairs.get((a, b))) is None:
            holds = self.known_pairs[a, b] = self.border_holds(a, b)
        return holds

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1").translate(self.letters)
        last, start = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        known = self.known_pairs
        for end, (token, length) in self.automaton.iter(text):
            if last[end + 1] < 0:
                at = end + 1 - length
                if at:
                    before = last[at]
                    if before < 0:
                        continue
                    holds = known.get((before, token))
                    if not (self.compatible(before, token) if holds is None else holds):
                        continue
                last[end + 1], start[end + 1] = token, at
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]


@lru_cache(maxsize=2)
def prefix_encoder(definition: str) -> ChunkedEncoder:
    """Encodes whole texts; kept by the Python worker, so that its cache serves many tasks."""
    encoder, pieces = PrefixEncoder(definition), regex.compile(BYTE_LEVEL_PATTERN)
    specials = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
    any_special = re.compile("(" + "|".join(map(re.escape, specials)) + ")")

    known_pieces: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        joined = []
        for piece in pieces.findall(text):
            if (own := known_pieces.get(piece)) is None:
                found = encoder.encode_piece(piece)
                own = known_pieces[piece] = struct.pack(f"<{len(found)}I", *found)
            joined.append(own)
        return b"".join(joined)

    def add(new: list[str], known: dict[str, bytes]) -> None:
        if len(known_pieces) > CACHED:
            known_pieces.clear()
        if len(encoder.known_pairs) > CACHED:
            encoder.known_pairs.clear()
        for chunk in new:
            known[chunk] = ids(unmarked(chunk))

    def whole(text: str) -> bytes:
        parts = any_special.split(text) if specials else [text]
        return b"".join(struct.pack("<I", specials[part]) if part in specials else ids(part) for part in parts)

    return ChunkedEncoder(add, whole, specials, keeps_space=True, cached_chunks=CACHED)


@lru_cache(maxsize=2)
def decoding_table(definition: str) -> list[bytes]:
    table = token_bytes(definition) | {t["id"]: t["content"].encode() for t in json.loads(definition)["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the token ids as little-endian unsigned 32-bit integers."""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(shipped.value)
        for batch in small_batches(batches):
            ids = pa.array(encoder.encode(batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), text_col).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids`` with special tokens written out; bytes that are not
    UTF-8 become replacement characters."""
    shipped = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = decoding_table(shipped.value).__getitem__
        for batch in small_batches(batches):
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
