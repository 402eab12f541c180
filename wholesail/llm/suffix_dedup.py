"""Removal of long byte strings that occur more than once.

Every string of ``LENGTH`` bytes has one anchor, the 32-byte gram with the smallest hash in it,
so equal strings have equal anchors at equal places and meet under the anchor's hash. The
strings of a document that share an anchor form a block. Blocks whose anchor occurs nowhere
else hold no repeats; where all blocks of an anchor are equal, all their strings repeat. Only
anchors with different blocks need a closer look: their distinct blocks are cut into cells
aligned to the anchor, a suffix array over the cells brings equal stretches together, and the
bytes around the cells decide each string. Anchors with more distinct blocks than one task
should hold are taken apart first: neighbouring strings of a block form a run, known by the
bytes that they all hold. Most runs are either unique or copies of one another; only runs that
differ, at the edge of a shared passage, are cut further.

Grams, blocks and runs are compared by 64-bit hashes.

Defined results: a null text is empty; matches never cross documents; a string that overlaps
its own other occurrence counts as repeated; documents without an id, or with one that others
have too, are documents of their own; an empty table gives no rows; columns other than the id
and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.groups import whole_groups
from wholesail.llm.suffix_array import suffix_array
from wholesail.llm.tokens import small_batches
from wholesail.session import written

LENGTH = 200
GRAM = 32
CELL = 16
CELLS = (LENGTH - CELL + 1) // CELL
LARGE_ANCHOR = 20_000  # distinct blocks of some 7 MB, a few seconds of one task
PLACES = LENGTH - GRAM + 1  # of an anchor in a string
RUNS = (16, 4, 1)
PLACE_BITS = np.uint64((1 << 26) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_HASHES = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BLOCK = "gram long, block long, start int, n int, anchor int"


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, joined from halves."""
    power, whole, at, hashes = BYTE_HASHES[data], None, 0, 1
    while True:
        if length & hashes:
            end = len(data) - length + 1
            part = power[at : at + end]
            whole = part if whole is None else (whole ^ (whole >> np.uint64(31))) * MIX + part
            at += hashes
        if 2 * hashes > length:
            return (whole ^ (whole >> np.uint64(32))) * MIX
        power = (power[:-hashes] ^ (power[:-hashes] >> np.uint64(29))) * MIX + power[hashes:]
        hashes *= 2


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from minima towards both ends of blocks."""
    fill = np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)
    rows = np.concatenate([values, fill]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def blocks_of(text: bytes) -> list[np.ndarray]:
    """The columns of ``BLOCK`` for a text: each block's anchor hash and content hash, its first
    string, its number of strings, and the anchor's place from there."""
    if len(text) < LENGTH:
        return [np.zeros(0, np.int64)] * 5
    grams = string_hashes(np.frombuffer(text, np.uint8), GRAM)
    places = np.arange(len(grams), dtype=np.uint64) & PLACE_BITS
    smallest = smallest_in_windows((grams & ~PLACE_BITS) | places, LENGTH - GRAM + 1) & PLACE_BITS
    strings = np.arange(len(smallest))
    anchor = strings + ((smallest.astype(np.int64) - strings) & int(PLACE_BITS))
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.append(start[1:], len(anchor))
    block = [xxhash.xxh3_64_intdigest(text[a : b + LENGTH - 1]) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
    return [grams[anchor[start]].view(np.int64), np.array(block, np.uint64).view(np.int64), start, end - start, anchor[start] - start]


def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids = batch.column(0).to_numpy()
        found = [blocks_of((t or "").encode()) for t in batch.column(1).to_pylist()]
        doc = np.repeat(ids, [len(f[0]) for f in found])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         ["doc_id", "gram", "block", "start", "n", "anchor"])


def spans_of(flags: np.ndarray) -> np.ndarray:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))


def repeated_strings(contents: list[bytes], strings: np.ndarray, anchors: np.ndarray) -> list[np.ndarray]:
    """For distinct blocks: which of their strings occur again in them."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    lengths = np.array([len(c) for c in contents])
    begin = np.cumsum(lengths) - lengths
    shift = anchors % CELL
    cells = (lengths - shift) // CELL
    owner = np.repeat(np.arange(len(contents)), cells)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    place = begin[owner] + shift[owner] + nth * CELL
    halves = np.ascontiguousarray(data[place[:, None] + np.arange(CELL)]).view("<u8")
    _, letters = np.unique((halves[:, 0] ^ (halves[:, 0] >> np.uint64(29))) * MIX + halves[:, 1], return_inverse=True)

    # One symbol per cell, 1 after each block, 0 at the end.
    where = np.arange(len(owner)) + owner
    symbols = np.ones(len(owner) + len(contents) + 1, np.int64)
    symbols[where], symbols[-1] = letters + 2, 0
    order = np.array(suffix_array(symbols.tolist()))
    cell_at = np.full(len(symbols), -1)
    cell_at[where[nth + CELLS <= cells[owner]]] = np.flatnonzero(nth + CELLS <= cells[owner])
    order = order[cell_at[order] >= 0]
    new = np.zeros(len(order), bool)
    for k in range(CELLS):
        new[1:] |= symbols[order[1:] + k] != symbols[order[:-1] + k]
    alike = np.cumsum(new)
    several = np.bincount(alike)[alike] > 1 if len(alike) else np.zeros(0, bool)
    cell, alike = cell_at[order[several]], alike[several].astype(np.uint64)

    # A string starts up to 15 bytes before its first whole cell and ends after its last one.
    at, block = place[cell], owner[cell]
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    right = [np.zeros(len(at), np.uint64)]
    for k in range(LENGTH - CELL * CELLS):
        right.append((right[-1] ^ (right[-1] >> np.uint64(30))) * MIX + BYTE_HASHES[padded[at + CELL * CELLS + k]])
    left, flags = alike * MIX, np.zeros(len(data), bool)
    for before in range(CELL):
        if before:
            left = (left ^ (left >> np.uint64(28))) * MIX + BYTE_HASHES[data[np.maximum(at - before, 0)]]
        start = at - before - begin[block]
        own = np.flatnonzero((start >= 0) & (start < strings[block]))
        key = (left[own] ^ (left[own] >> np.uint64(27))) * MIX + right[LENGTH - CELL * CELLS - before][own]
        _, same, count = np.unique(key, return_inverse=True, return_counts=True)
        flags[at[own[count[same] > 1]] - before] = True
    return [flags[b : b + n] for b, n in zip(begin, strings, strict=True)]


def look_closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in each distinct block; a block with copies repeats whole."""
    for table, _ in whole_groups(batches, ["gram"]):
        strings, anchors = (table.column(c).to_numpy().astype(np.int64) for c in ("n", "anchor"))
        flags = repeated_strings(table.column("content").to_pylist(), strings, anchors)
        spans = [np.array([0, n]) if copies > 1 else spans_of(f)
                 for f, n, copies in zip(flags, strings, table.column("copies").to_numpy(), strict=True)]
        yield pa.RecordBatch.from_arrays([*(pa.array(table.column(c).to_numpy()) for c in ("gram", "block")),
                                          pa.array(spans, pa.list_(pa.int32()))], ["gram", "block", "spans"])


def take_apart(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts blocks into runs of ``size`` neighbouring strings, counted from the anchor, so that equal
    strings lie in equal runs. Each run is known by the bytes that all its strings hold and by all
    its bytes. Blocks are cut whole, or where ``runs`` names the four times longer runs to cut."""

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = range(-(-PLACES // size))
        for batch in small_batches(batches):
            rows = []
            for i, (content, strings, anchor, runs) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("content", "n", "anchor", "runs")), strict=True)):
                for run in every if runs is None else (4 * r + k for r in runs for k in range(4)):
                    last = anchor - run * size
                    first, end = max(0, last - size + 1), min(strings, last + 1)
                    if first < end:
                        rows.append((i, run, first, end, xxhash.xxh3_64_intdigest(content[last : last + LENGTH - size + 1]),
                                     xxhash.xxh3_64_intdigest(content[first : end + LENGTH - 1])))
            of, run, first, end, core, whole = np.array(rows, np.uint64).reshape(-1, 6).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(c).to_numpy()[of]) for c in ("gram", "block", "copies")]
                + [pa.array(c, pa.int32()) for c in (run, first, end)] + [pa.array(core), pa.array(whole)],
                ["gram", "block", "copies", "run", "first", "end", "core", "whole"])

    return cut_runs


def spans_in_runs(contents: DataFrame) -> DataFrame:
    """``spans`` of repeated strings in each distinct block (``gram``, ``block``), however many
    blocks share an anchor. A block with copies counts as often as it occurs.

    A run whose common bytes occur once holds no repeats; where all runs with the same common
    bytes are equal, all their strings repeat. Only runs at the edge of a shared passage are
    neither: they are cut in four, down to single strings, so each copy of a passage costs a few
    rows a step."""
    todo, found = contents.withColumn("runs", F.lit(None).cast("array<int>")), None
    for size in RUNS:
        runs = written(todo.mapInArrow(take_apart(size), "gram long, block long, copies long, run int, first int, end int, core long, whole long"))
        cores = written(runs.groupBy("core").agg(F.sum("copies").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
                        .where("n > 1").select("core", (F.col("a") != F.col("b")).alias("differ")))
        shared = written(runs.join(cores, "core").select("gram", "block", "run", "first", "end", "differ"))
        repeated = shared.where("not differ").select("gram", "block", F.array("first", "end").alias("span"))
        found = repeated if found is None else found.union(repeated)
        edges = shared.where("differ").groupBy("gram", "block").agg(F.collect_list("run").alias("runs"))
        todo = contents.join(edges, ["gram", "block"])
    return found.groupBy("gram", "block").agg(F.flatten(F.collect_list("span")).alias("spans"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, and ``start`` and ``end`` of runs of strings that occur again (their first
    bytes). ``docs`` has ``doc_id`` and ``text``."""
    blocks = written(docs.mapInArrow(find_blocks, f"doc_id long, {BLOCK}"))
    anchors = written(blocks.groupBy("gram").agg(F.count("*").alias("rows"), F.min("block").alias("a"), F.max("block").alias("b"))
                      .where("rows > 1").select("gram", (F.col("a") != F.col("b")).alias("differ")))
    repeated = written(blocks.join(anchors, "gram"))
    same = repeated.where("not differ").select("doc_id", "start", (F.col("start") + F.col("n")).alias("end"))

    # One place per distinct block, to fetch its bytes from.
    distinct = (repeated.where("differ").groupBy("gram", "block")
                .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n", "anchor")).alias("place")))
    wanted = (distinct.groupBy("place.doc_id").agg(F.collect_list(F.struct(
        "gram", "block", "copies", "place.start", "place.n", "place.anchor")).alias("blocks")))
    fetched = (docs.join(wanted, "doc_id").select(F.encode("text", "utf-8").alias("bytes"), F.explode("blocks").alias("b"))
               .select("b.gram", "b.block", "b.copies", "b.n", "b.anchor",
                       F.expr(f"substring(bytes, b.start + 1, b.n + {LENGTH - 1})").alias("content")))
    contents = written(fetched)
    large = written(contents.groupBy("gram").count().where(F.col("count") > LARGE_ANCHOR).select("gram"))
    near = (contents.join(large, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(look_closer, "gram long, block long, spans array<int>"))
    far = spans_in_runs(contents.join(large, "gram", "left_semi"))
    spans = written(near.union(far).where(F.size("spans") > 0))
    pairs = F.transform(F.sequence(F.lit(0), (F.size("spans") / 2).cast("int") - 1), lambda i: F.struct(
        F.get("spans", 2 * i).alias("a"), F.get("spans", 2 * i + 1).alias("b")))
    differing = (repeated.where("differ").join(spans, ["gram", "block"]).select("doc_id", "start", F.explode(pairs).alias("s"))
                 .select("doc_id", (F.col("start") + F.col("s.a")).alias("start"), (F.col("start") + F.col("s.b")).alias("end")))
    return same.union(differing)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    for batch in small_batches(batches):
        rows = []
        for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends")), strict=True):
            data = (text or "").encode()
            gone = np.zeros(len(data) + 1, np.int32)
            if starts:
                np.add.at(gone, starts, 1)
                np.add.at(gone, np.array(ends) + LENGTH - 1, -1)
            covered = np.cumsum(gone)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~covered].tobytes() if starts else data
            rows.append((kept, len(data), len(data) - len(kept), len(spans_of(covered)) // 2))
        made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.binary(), *[pa.int64()] * 3], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), *made], ["doc_id", "row", *names])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: the bytes ``kept``, ``n_bytes`` of the text, ``n_removed`` of them, and
    ``n_spans``, the number of removed runs; ``row`` holds the columns named in ``carry``."""
    carried = [F.col(c) for c in carry if c != text_col]
    row = F.struct(*carried) if carried else F.lit(None).cast("int")
    # Rows of equal id and text share a key, as they lose the same passages.
    own = docs.select(F.xxhash64(id_col, text_col).alias("doc_id"), F.col(id_col).cast("long").alias("id"),
                      F.col(text_col).alias("text"), row.alias("row"))
    spans = (repeated_spans(own.select("doc_id", "text")).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    kind = own.schema["row"].dataType.simpleString()
    return own.join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id long, row {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
