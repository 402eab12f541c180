"""Best-fit packing: fill training sequences of a fixed length with whole documents.

Documents are cut only when they are longer than a sequence. How many pieces there are
of each length is a histogram of at most ``capacity`` rows, whatever the corpus size, so
the packing itself is planned on that histogram: one plan entry fills many sequences the
same way. Spark then deals the pieces out to the planned places.

The plan comes from bin completion: take the largest remaining length, enumerate the
fillings of the room beside it that no other filling dominates, branch over them, and cut
branches whose unavoidable waste can't beat the best plan so far. The first plan always
takes the filling that fits best; it is the first incumbent. Fillings are made one at a time,
and plans that stray least from the best fits are tried first.

Defined results: a null or empty text is a document of one end token; equal lengths are
dealt in the order of the scan; an empty table gives no rows; columns other than the id
and the text are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.tokens import rank_encoder, small_batches
from wholesail.session import written

MAX_NODES = 10_000
FIRST_FITS = 4

PIECES = """doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"""


@dataclass(frozen=True)
class Filling:
    """``times`` sequences that each hold pieces of these lengths, in this order."""
    lengths: tuple[int, ...]
    times: int


def best_fits(counts: np.ndarray, room: int, width: int) -> list[tuple[int, ...]]:
    """Up to ``width`` undominated fillings of ``room`` with available lengths, least waste
    first. Each extends a run of the largest lengths that fit by the best last one or two."""
    left, taken, found = counts.copy(), (), {}
    while room > 0:
        lengths = np.flatnonzero(left[: room + 1])
        lengths = lengths[lengths > 0]
        if not len(lengths):
            break
        # The largest available length that fits beside each first choice.
        rest = room - lengths
        at = np.searchsorted(lengths, rest, side="right") - 1
        second = np.where(at >= 0, lengths[at], 0)
        twice = (second == lengths) & (left[lengths] < 2)
        second = np.where(twice & (at >= 1), lengths[np.maximum(at - 1, 0)], np.where(twice, 0, second))
        for k in np.argsort(rest - second, kind="stable")[:width]:
            pair = (int(lengths[k]), int(second[k]))
            filling = tuple(sorted((*taken, *(x for x in pair if x)), reverse=True))
            found[filling] = sum(filling)
        largest = int(lengths[-1])
        if (single := tuple(sorted((*taken, largest), reverse=True))) not in found:
            found[single] = sum(single)
        taken, room = (*taken, largest), room - largest
        left[largest] -= 1
        if max(found.values()) == sum(taken) + room:
            break
    ranked = sorted(found, key=lambda f: (-found[f], len(f), f))
    kept: list[tuple[int, ...]] = []
    for filling in ranked:
        if not any(dominates(k, filling) for k in kept):
            kept.append(filling)
        if len(kept) == width:
            break
    return kept


def dominates(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    """Whether the lengths of ``b`` fit into the places that ``a`` takes (first fit of the
    descending lengths; it may miss a domination, never invent one)."""
    places = list(a)
    for length in b:
        for i, place in enumerate(places):
            if place >= length:
                places[i] = place - length
                break
        else:
            return False
    return True


def is_dominated(filling: tuple[int, ...], waste: int, counts: np.ndarray) -> bool:
    """Whether a piece left out could take the place of none, one or several of those in
    ``filling``, no smaller than they are together, and still fit."""
    single = several = 0  # bit s: some one piece, or some two or more together, have length s
    for length in filling:
        several |= (several | single) << length
        single |= 1 << length
    left = counts[: sum(filling) + waste + 1].copy()
    for length, n in Counter(filling).items():
        left[length] -= n
    for length in map(int, np.flatnonzero(left)):
        reach = ((1 << (waste + 1)) - 1) << max(0, length - waste) & ((1 << (length + 1)) - 1)
        if length <= waste or several & reach or single & reach & ~(1 << length):
            return True
    return False


def all_fillings(counts: np.ndarray, room: int, spare: Callable[[], int]) -> Iterator[tuple[int, ...] | None]:
    """Every undominated filling of ``room`` that wastes no more than ``spare()``, the best fits
    first. None stands for a combination left out, so that a search can count its steps."""
    first = best_fits(counts, room, FIRST_FITS) or [()]
    yield from first
    lengths = [int(x) for x in np.flatnonzero(counts[: room + 1])[::-1]]

    def combine(at: int, room: int) -> Iterator[tuple[tuple[int, ...], int]]:
        ended = True
        for i in range(at, len(lengths)):
            length = lengths[i]
            for times in range(min(int(counts[length]), room // length), 0, -1):
                ended = False
                for rest, waste in combine(i + 1, room - times * length):
                    yield (length,) * times + rest, waste
        if ended:
            yield (), room

    for filling, waste in combine(0, room):
        fits = waste <= spare() and filling not in first and not is_dominated(filling, waste, counts)
        yield filling if fits else None


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: lengths over half the capacity need a sequence each, and what can't
    fit beside the largest of them adds its volume."""
    volume, pieces = np.cumsum(counts * np.arange(len(counts))), np.cumsum(counts)
    half = capacity // 2
    low = np.arange(half + 1)
    large = pieces[capacity - low] - pieces[half]
    spare = large * capacity - (volume[capacity - low] - volume[half])
    small = volume[half] - np.where(low > 0, volume[low - 1], 0)
    beside = pieces[-1] - pieces[half] + np.maximum(0, -(-(small - spare) // capacity))
    return int(max(-(-volume[-1] // capacity), beside.max()))


def plan_sequences(lengths: dict[int, int], capacity: int, max_nodes: int = MAX_NODES) -> list[Filling]:
    """Fillings that place every piece, for a histogram of piece lengths. They are as few as can
    be if the search ends by itself or meets the lower bound; after ``max_nodes`` steps it
    returns the best plan found, which still places every piece."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    if not counts.any():
        return []
    sizes = np.arange(capacity + 1)
    best: list[Filling] = []
    fewest, bound = None, fewest_sequences(counts, capacity)

    def branches(left: np.ndarray, used: int) -> Iterator[Filling | None]:
        """The next fillings: as often as the pieces allow, and once."""
        largest, volume = int(np.flatnonzero(left)[-1]), int(left @ sizes)
        beside = left.copy()
        beside[largest] -= 1

        def spare() -> int:
            return capacity if fewest is None else (fewest - 1 - used) * capacity - volume

        for option in all_fillings(beside, capacity - largest, spare):
            if option is None:
                yield None
                continue
            filling = (largest, *option)
            times = int(min(left[x] // k for x, k in Counter(filling).items()))
            yield Filling(filling, times)
            if times > 1:
                yield Filling(filling, 1)

    # Open nodes: steps away from the best fits, sequences left, order of arrival, the node.
    open_nodes = [(0, 0, 0, counts, 0, None, branches(counts, 0))]
    steps = 0
    while open_nodes and (fewest is None or (steps < max_nodes and fewest > bound)):
        strayed, depth, order, left, used, path, options = heapq.heappop(open_nodes)
        steps += 1
        if fewest is not None and used + fewest_sequences(left, capacity) >= fewest:
            continue
        option = next(options, False)
        if option is False:
            continue
        heapq.heappush(open_nodes, (strayed + (option is not None), depth, order, left, used, path, options))
        if option is None:
            continue
        rest = left.copy()
        for x, k in Counter(option.lengths).items():
            rest[x] -= k * option.times
        now, taken = used + option.times, (option, path)
        if rest.any():
            heapq.heappush(open_nodes, (strayed, depth - 1, steps, rest, now, taken, branches(rest, now)))
        elif fewest is None or now < fewest:
            fewest, best = now, []
            while taken:
                best.append(taken[0])
                taken = taken[1]
    return best[::-1]


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's pieces, with its place among those of its length in the same task."""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = rank_encoder(shipped.value), Counter(), TaskContext.get().partitionId()
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], NAMES)

    return docs.select(id_col, text_col).mapInArrow(cut, PIECES)


TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
NAMES = [c.split()[0] for c in PIECES.split(", ")]


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, number, start and length in tokens, the CRC-32 of
    its ids, and its sequence and offset there."""
    pieces = written(token_pieces(docs, definition, capacity, end_id, id_col, text_col))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    # One row per task of the scan, with at most `capacity` entries.
    earlier = (by_part.withColumn("before", before).groupBy("part")
               .agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(places_by_length(plan_sequences(histogram, capacity)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                sequence[own], offset[own] = find_places(places.value[int(length)], ranks[own], int(length))
            kept = [batch.column(c) for c in NAMES[:5]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*NAMES[:5], "sequence_id", "offset"])

    ranked = (pieces.join(earlier, "part")
              .select(*NAMES[:5], (F.col("nth") + F.col("before")[F.col("length")]).alias("rank")))
    return ranked.mapInArrow(deal, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                   "sequence_id long, offset long")


def places_by_length(plan: list[Filling]) -> dict[int, np.ndarray]:
    """Per length, its blocks of places: first rank, pieces per sequence, first sequence,
    offset of the first of them."""
    blocks: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for filling in plan:
        offset = 0
        for length, each in sorted(Counter(filling.lengths).items(), reverse=True):
            blocks.setdefault(length, []).append((ranks[length], each, sequence, offset))
            ranks[length] += each * filling.times
            offset += each * length
        sequence += filling.times
    return {length: np.array(b, np.int64) for length, b in blocks.items()}


def find_places(blocks: np.ndarray, ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these ranks among those of their length."""
    first, each, sequence, offset = blocks[np.searchsorted(blocks[:, 0], ranks, side="right") - 1].T
    return sequence + (ranks - first) // each, offset + (ranks - first) % each * length
