"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits read as the Latin letters
they imitate, invisible characters dropped, everything else a word border. An automaton then
finds the lexicon's words and the exception phrases that excuse a word they contain. The sum
of the weights, alone and per hundred words, gives the score through a logistic curve.

Words, weights, exceptions and the curve are learned from a bounded sample of labelled texts,
of which copies count once. Defined results: a null or empty text scores as one without any
match; without labels of both kinds every score is 0; an empty table gives no rows; columns
other than those named are ignored.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tokens import small_batches
from wholesail.session import written

TEXTS_PER_CLASS = 10_000
LEXICON_WORDS = 2_000
LEAST_WEIGHT = 2.5
LEAST_SHARE = 0.002

# Cyrillic and Greek letters that look like the Latin letters below them.
LOOK_ALIKES = ("аеорсухкмтвніјѕԁһԛԝαεορτυχκνι",
               "aeopcyxkmtbhijsdhqwaeoptuxkvi")
# Digits and signs written for letters.
SUBSTITUTES = ("0134578@$", "oieastbas")
# Zero-width characters, soft hyphen and byte-order mark.
INVISIBLE = "​‌‍⁠­﻿"


def folding() -> dict[int, str | None]:
    """The folding of single characters, applied after lower-casing."""
    table: dict[int, str | None] = {ord(c): " " for c in string.punctuation + "«»“”„‘’…–—¿¡"}
    table |= {0xFEE0 + ord(c): c for c in string.ascii_lowercase}  # full-width letters
    table |= {ord(a): b for pair in (LOOK_ALIKES, SUBSTITUTES) for a, b in zip(*pair, strict=True)}
    return table | dict.fromkeys(map(ord, INVISIBLE))


FOLDING = folding()


def fold(text: str | None) -> list[str]:
    """The folded words of a text."""
    return (text or "").lower().translate(FOLDING).split()


@dataclass(frozen=True)
class Lexicon:
    """``weights`` of words, ``exceptions``: phrases of two words that excuse the lexicon's
    word in them, ``curve``: intercept and slopes of total and relative weight."""
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]


class Matcher:
    """Finds lexicon words and exception phrases in folded words."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        terms = Counter(weights)
        for phrase in exceptions:
            terms[phrase] -= max((weights.get(w, 0) for w in phrase.split()), default=0)
        for term, weight in terms.items():
            self.automaton.add_word(f" {term} ", weight)
        self.automaton.make_automaton()

    def features(self, words: list[str]) -> tuple[float, float]:
        """Logarithms of the total weight and of the weight per hundred words."""
        total = sum(w for _, w in self.automaton.iter(f" {' '.join(words)} ")) if len(self.automaton) else 0
        total = max(total, 0.0)
        return math.log1p(total), math.log1p(100 * total / max(len(words), 1))


def counted(batches: Iterator[pa.RecordBatch], terms: Callable[[list[str]], set[str]]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each class (column 1) the terms of a text (column 0) occur."""
    for batch in small_batches(batches, 2048):
        n = Counter((term, toxic) for text, toxic in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True)
                    for term in terms(fold(text)))
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in n], pa.string()), pa.array([k[1] for k in n], pa.int32()),
                                          pa.array(n.values(), pa.int64())], ["term", "toxic", "n"])


COUNTS = "term string, toxic int, n long"


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` texts of each class, drawn by a hash of the id, with the number of
    texts each stands for. Texts that share the smallest hash of their five-word
    sequences count as copies."""
    own = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("i"), F.col(label_col).cast("int").alias("toxic"))
    n = {r["toxic"]: r["count"] for r in own.groupBy("toxic").count().collect()}
    stands_for = F.when(F.col("toxic") == 1, max(1.0, n.get(1, 0) / per_class)).otherwise(max(1.0, n.get(0, 0) / per_class))
    drawn = own.withColumn("stands_for", stands_for).where(
        F.pmod(F.xxhash64(F.col("i").cast("string")), F.lit(1_000_000)) * F.col("stands_for") < 1_000_000)
    # The words are bound once; named inside the inner function, they would be split anew for each sequence.
    mark = F.transform(F.array(F.split("text", r"\s+")), lambda words: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 5)))))[0]
    # At most two classes of about `per_class` ids: a few hundred kilobytes.
    return (docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(drawn.limit(4 * per_class)), "i")
            .withColumn("mark", mark).dropDuplicates(["toxic", "mark"]).select("text", "toxic", "stands_for"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", per_class: int = TEXTS_PER_CLASS) -> Lexicon:
    """Learn from the documents that ``labels`` marks 0 or 1."""
    sample = written(labelled_sample(docs, labels, id_col, text_col, label_col, per_class))
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return Lexicon({}, (), (-math.inf, 0.0, 0.0))

    def frequent(terms, least: int, toxic: int, most: int) -> list[str]:
        found = (sample.mapInArrow(lambda b: counted(b, terms), COUNTS).where(F.col("toxic") == toxic)
                 .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        return [r["term"] for r in found.orderBy(F.desc("n"), "term").limit(most).collect()]

    def totals(terms) -> dict[str, list[int]]:
        n: dict[str, list[int]] = {}
        for r in sample.mapInArrow(lambda b: counted(b, terms), COUNTS).groupBy("term", "toxic").agg(F.sum("n").alias("n")).collect():
            n.setdefault(r["term"], [0, 0])[r["toxic"]] = r["n"]
        return n

    least = max(2, math.ceil(LEAST_SHARE * texts[1]))
    candidates = frozenset(frequent(set, least, 1, 4 * LEXICON_WORDS))
    weights = {}
    for word, (clean, toxic) in totals(candidates.intersection).items():
        weight = math.log((toxic + 0.5) / (texts[1] + 1)) - math.log((clean + 0.5) / (texts[0] + 1))
        weight -= math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))  # one standard error
        if weight >= LEAST_WEIGHT:
            weights[word] = weight
    weights = dict(sorted(weights.items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS])

    def phrases(words: list[str]) -> set[str]:
        return {f"{a} {b}" for a, b in zip(words, words[1:], strict=False) if a in weights or b in weights}

    excused = frozenset(frequent(phrases, max(3, math.ceil(LEAST_SHARE * texts[0])), 0, LEXICON_WORDS))
    both = totals(lambda words: phrases(words) & excused) if excused else {}
    exceptions = tuple(sorted(p for p, (clean, toxic) in both.items() if toxic * 10 < clean))
    return Lexicon(weights, exceptions, fit_curve(sample, weights, exceptions))


def fit_curve(sample: DataFrame, weights: dict[str, float], exceptions: tuple[str, ...]) -> tuple[float, float, float]:
    """Logistic regression on the two features, by Newton's method with a small penalty."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(weights, exceptions)
        for batch in small_batches(batches):
            rows = [matcher.features(fold(t)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in zip(*rows, strict=True)), *batch.columns[1:]],
                                             ["total", "relative", "toxic", "stands_for"])

    rows = np.array(sorted(map(tuple, sample.mapInArrow(features, "total double, relative double, toxic int, stands_for double").collect())))
    x, y, w = np.c_[np.ones(len(rows)), rows[:, :2]], rows[:, 2], rows[:, 3]
    beta, penalty = np.zeros(3), np.diag([1e-3, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (w * (y - p)) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, beta))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``: how likely the text is toxic, from 0 to 1."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        intercept, total, relative = lexicon.curve
        for batch in small_batches(batches):
            features = (matcher.features(fold(t)) for t in batch.column(1).to_pylist())
            scores = [1 / (1 + math.exp(min(700.0, -(intercept + total * a + relative * b)))) if lexicon.weights else 0.0
                      for a, b in features]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), text_col).mapInArrow(score, "doc_id long, score double")
