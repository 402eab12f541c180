"""Turning documents into fill-in-the-middle examples, and back.

A text is cut at two random places into prefix, middle and suffix, which are written in another
order with a marker before each. Cuts fall between units: code points, or matches of a pattern
such as words. An indexable skip list over the units finds the places: each express lane joins
16 links of the lane below and knows how many units and how many code points it passes, so
adding up widths on the way down leads from a unit's rank to its exact place in the text.

Every document draws its own numbers from its id, so a run can be repeated. Defined results: a
null text is empty; a null id draws like an empty one; an empty table gives no rows; columns other
than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tokens import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
JOINED = 16


class SkipList:
    """Places of units in a text. ``lanes`` go from the units themselves up to the fastest lane;
    each has, per link, the units and the code points that it passes."""

    def __init__(self, points: np.ndarray):
        self.lanes = [(np.ones(len(points), np.int64), points)]
        while len(self.lanes[-1][0]) > JOINED:
            starts = np.arange(0, len(self.lanes[-1][0]), JOINED)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))
        self.n = len(points)

    def place(self, rank: int) -> int:
        """Code points before the unit with this rank, counted from 0."""
        passed, place, link = 0, 0, 0
        for units, points in reversed(self.lanes):
            link *= JOINED
            while link < len(units) and passed + units[link] <= rank:
                passed, place, link = passed + int(units[link]), place + int(points[link]), link + 1
        return place


def units_of(text: str, pattern: regex.Pattern | None) -> np.ndarray:
    """The length of each unit. What ``pattern`` leaves between matches belongs to the match before."""
    if pattern is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in pattern.finditer(text) if m.end() > m.start()]
    if text and (not starts or starts[0]):
        starts.insert(0, 0)
    return np.diff(np.array([*starts, len(text)], np.int64)) if text else np.zeros(0, np.int64)


def rearranged(text: str, draws: tuple[int, int, int, int], plain_percent: int, suffix_first_percent: int,
               pattern: regex.Pattern | None) -> tuple:
    """Units, form, and the lengths of prefix and middle in code points, then the example."""
    units = SkipList(units_of(text, pattern))
    first, second, plain, order = draws
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return units.n, "plain", None, None, text
    a, b = (units.place(rank) for rank in sorted((first % (units.n + 1), second % (units.n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return units.n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its units ``n``, the ``form`` of its example (``psm``: prefix, suffix, middle;
    ``spm``: suffix first; ``plain``: the text as it is), ``prefix_chars``, ``middle_chars`` and the
    example as ``output``. Texts that are empty or hold a marker stay plain."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = unit and regex.compile(unit)
        for batch in small_batches(batches):
            texts, numbers = batch.column(1).to_pylist(), zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True)
            made = [rearranged(text or "", draw, plain_percent, suffix_first_percent, pattern) for text, draw in zip(texts, numbers, strict=True)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*made, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.col(text_col), *draws).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Before the first marker is nothing; no text that was cut holds a marker.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
