"""Encoding whole texts through a cache of white-space separated chunks.

Byte-pair tokenizers never merge across the chunk borders used here, and natural text
repeats its chunks, so a document's ids are the joined ids of its chunks; only chunks
not seen lately by this Python worker are encoded. Ids are carried as little-endian
unsigned 32-bit bytes.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

CACHE_CHUNKS = 1_000_000
ROWS_AT_ONCE = 256
SPACE_RUN = re.compile(r" \s")
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_BREAK = re.compile(r" (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def spaced_chunks(text: str) -> list[str]:
    """Split before each space that a non-space follows, leaving that space out of the
    chunk after it: a byte-level pattern always starts a new piece there."""
    return WORD_BREAK.split(text) if SPACE_RUN.search(text) else text.split(" ")


class ChunkedEncoder:
    """Encodes texts with ``add_chunks``, which puts the ids of new chunks into the cache.

    ``keeps_space``: chunks after the first start with the space that was cut off (for
    tokenizers that see white space); otherwise white space only separates. Texts that
    hold a special token's string or a null character go to ``encode_whole``."""

    def __init__(self, add_chunks: Callable[[list[str], dict[str, bytes]], None],
                 encode_whole: Callable[[str], bytes], specials: Iterable[str], keeps_space: bool,
                 cached_chunks: int = CACHE_CHUNKS):
        self.add_chunks, self.encode_whole, self.cached_chunks = add_chunks, encode_whole, cached_chunks
        self.specials, self.keeps_space = ("\0", *specials), keeps_space
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids per text; a null text has none."""
        split = [None if t and any(s in t for s in self.specials) else self._chunks(t or "") for t in texts]
        if len(self.known) > self.cached_chunks:
            self.known.clear()
        new = list({c for chunks in split if chunks for c in chunks}.difference(self.known))
        self.add_chunks(new, self.known)
        ids = self.known.__getitem__
        return [self.encode_whole(t) if chunks is None else b"".join(map(ids, chunks))
                for t, chunks in zip(texts, split, strict=True)]

    def _chunks(self, text: str) -> list[str]:
        if not self.keeps_space:
            return text.replace("\n", " ").split(" ")
        first, *rest = spaced_chunks(text)
        # A leading mark tells a text's first chunk, which has no space, from the others.
        return ["\0" + first, *rest]


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable bytes
    stand for themselves, the others for the letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes of each ordinary token of a byte-level vocabulary."""
    spec = json.loads(definition)
    back = {letter: b for b, letter in byte_letters().items()}
    special = {t["id"] for t in spec["added_tokens"]}
    return {i: bytes(map(back.__getitem__, token)) for token, i in spec["model"]["vocab"].items() if i not in special}


def rank_encoder(definition: str, specials: bool = True) -> Callable[[str], np.ndarray]:
    """Encodes whole texts with a byte-level vocabulary whose ids follow its merge order;
    the same ids as the tokenizers library gives, several times faster. Without ``specials``
    the strings of special tokens are ordinary text."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks={b: i for i, b in token_bytes(definition).items()},
        special_tokens={t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]})
    allowed = "all" if specials else set()
    return lambda text: encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


def library_encoder(definition: str) -> ChunkedEncoder:
    """A chunked encoder giving exactly the ids of the tokenizers library for the
    byte-level tokenizer ``definition`` (its JSON), without truncation, padding or added
    tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(definition)
    keeps_space = spec["pre_tokenizer"]["type"] == "ByteLevel"
    pattern = regex.compile(BYTE_LEVEL_PATTERN if keeps_space
                            else spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    letters, tokenize, normalizer = byte_letters(), tokenizer.model.tokenize, tokenizer.normalizer

    def joined(text: str) -> bytes:
        if text.isalpha():
            pieces = (text,)
        elif keeps_space and text[:1] == " " and text[1:].isalpha():
            pieces = (text,)
        else:
            pieces = pattern.findall(text)
        ids = [t.id for piece in pieces
               for t in tokenize(piece.encode().decode("latin-1").translate(letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def normal(chunk: str) -> str:
        if keeps_space:
            return unmarked(chunk)
        return chunk.lower() if chunk.isascii() or not normalizer else normalizer.normalize_str(chunk)

    marks = {mark: joined(mark) for mark in ",."}

    def ends_in_letter(word: str) -> bool:
        """Also once normal: some letters become a letter and a combining mark."""
        return word[-1:].isalpha() and (word[-1:].isascii() or normal(word)[-1:].isalpha())

    def add(new: list[str], known: dict[str, bytes]) -> None:
        for chunk in new:
            # A comma or full stop after a letter is a piece of its own.
            if chunk[-1:] in marks and ends_in_letter(chunk[:-1]):
                word = chunk[:-1]
                if word not in known:
                    known[word] = joined(normal(word))
                known[chunk] = known[word] + marks[chunk[-1]]
            elif chunk not in known:
                known[chunk] = joined(normal(chunk))

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return ChunkedEncoder(add, whole,
                          [t["content"] for t in spec["added_tokens"]], keeps_space)


def unmarked(chunk: str) -> str:
    """The text that a cached chunk of a space-keeping tokenizer stands for."""
    return chunk[1:] if chunk[:1] == "\0" else " " + chunk


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows, to bound what Python holds of long texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
