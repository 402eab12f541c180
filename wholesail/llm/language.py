"""Language identification with a small byte convolutional network.

Filters of several widths run over the UTF-8 bytes of fixed-length windows, each keeps its
highest response per window, and a softmax layer turns these into languages. The network is
trained in numpy on windows of labelled texts; a document's languages are scored by the
mean over all its windows, so long texts count whole.

Defined results: ``und`` with score 0 for a null text or one without any letter, and for
every text when there is no labelled one; an empty table gives no rows; columns other than
those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tokens import small_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 800
SAMPLE_CHARS = 1024
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``tables[w][j]``: response of each filter of width w to each byte at place j."""
    languages: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pairs(self) -> list[list[np.ndarray]]:
        """The tables of neighbouring places summed per byte pair: fewer look-ups per byte."""
        return [[(t[j][:, None] + t[j + 1][None]).reshape(-1, FILTERS) if j + 1 < w else t[j]
                 for j in range(0, w, 2)] for w, t in self.tables.items()]

    def pooled(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """Highest response of every filter in each row of ``windows``."""
        double = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = []
        for width, tables in zip(self.tables, pairs, strict=True):
            n = windows.shape[1] - width + 1
            total = tables[0][double[:, :n]]
            for k, table in enumerate(tables[1:], 1):
                index = double if 2 * k + 1 < width else windows
                total += table[index[:, 2 * k : 2 * k + n]]
            out.append(total.max(axis=1))
        return np.maximum(np.hstack(out) + self.bias, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.dense_bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def windows_of(text: str) -> np.ndarray:
    """The UTF-8 bytes in rows of ``WINDOW``; the last row overlaps the one before it, and a
    text shorter than a window is repeated to fill one."""
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) <= WINDOW:
        return np.resize(data, (1, WINDOW))
    whole = data[: len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return whole if len(data) % WINDOW == 0 else np.vstack([whole, data[-WINDOW:]])


def train(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on windows of these texts; every language weighs the same."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    rows = [windows_of(t) for t in texts]
    x = np.vstack(rows)
    y = np.repeat([names.index(lang) for lang in languages], [len(r) for r in rows])
    weight = (1 / np.bincount(y, minlength=len(names)))[y] * len(y) / len(names)
    features = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                      np.zeros(features, np.float32), rng.normal(0, 0.3, (features, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    params = [*net.tables.values(), net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 128):
            own = order[at : at + 128]
            grads = gradients(net, x[own], y[own], weight[own])
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Of the weighted cross-entropy, in the order tables, bias, dense layer, its bias. Only
    the place of each filter's highest response passes its gradient on."""
    best, tops = [], []
    for width, table in net.tables.items():
        n = x.shape[1] - width + 1
        response = sum(table[j][x[:, j : j + n]] for j in range(width))
        best.append(response.argmax(axis=1))
        tops.append(response.max(axis=1))
    hidden = np.maximum(np.hstack(tops) + net.bias, 0)
    error = net.probabilities(hidden)
    error[np.arange(len(y)), y] -= 1
    error *= (weight / len(y))[:, None]
    back = (error @ net.dense.T) * (hidden > 0)
    tables = []
    for k, (width, table) in enumerate(net.tables.items()):
        g, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(width):
            np.add.at(g[j], (np.take_along_axis(x, best[k] + j, axis=1), np.arange(FILTERS)[None]), own)
        tables.append(g)
    return [*tables, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on about ``per_language`` texts of each language, drawn by a hash of their ids;
    of each, a stretch of ``SAMPLE_CHARS`` characters at a place drawn alike. None without
    any labelled text."""
    known = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    spread = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)])
    place = F.pmod(F.xxhash64(F.col(id_col)), F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1)
    drawn = (known.where(spread < share[F.col(lang_col)] * 1_000_000)
             .select(F.substring(F.col(text_col), (place + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("t"), F.col(lang_col).alias("l"))
             .limit(2 * per_language * len(counts)).collect())
    rows = sorted((r["t"], r["l"]) for r in drawn if r["t"])
    return train([t for t, _ in rows], [lang for _, lang in rows]) if rows else None


def identify_language(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language."""
    shipped = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shipped.value
        pairs = net.pairs() if net else []
        for batch in small_batches(batches):
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                if net is None or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                windows = windows_of(text)
                # A few windows at a time keep the responses in the processor's cache.
                pooled = np.vstack([net.pooled(windows[i : i + 32], pairs) for i in range(0, len(windows), 32)])
                mean = net.probabilities(pooled).mean(axis=0)
                names.append(net.languages[int(mean.argmax())])
                scores.append(float(min(1.0, mean.max())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), text_col).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
