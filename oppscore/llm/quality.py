"""Score the quality of texts from trusted good examples and unlabelled text alone.

Positive-unlabelled learning: the unlabelled texts are a mix of good and bad ones, and an estimate
of the good share (the class prior) tells how much of the positives' risk is hidden in them. The
non-negative risk stops the model from explaining unlabelled good texts as bad. The model adds up
one weight for each feature's bin; features describe form, not vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.llm.words import slices, split_words

#: Most trusted positives, and about as many unlabelled texts, that a fit reads.
FIT_ROWS = 20_000
#: Shares of the fit texts at which a feature's bins end.
CUTS = [1, 2, 4, 7, 10, 15, 25, 50, 75, 85, 90, 93, 96, 98, 99]

_CLASSES = [
    [b for b in range(65, 91)],
    [b for b in range(48, 58)],
    [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"],
    [ord("!"), ord("?")],
    [ord("."), ord(","), ord(";"), ord(":")],
    [10],
]


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of six kinds of characters, word length, word count, share of
    distinct words, of words that repeat the one before, and of words that hold a symbol."""
    words = split_words(texts)
    size = np.maximum(np.diff(words.offsets), 1)

    def inside(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[borders[1:]] - sums[borders[:-1]]

    columns = []
    for kind in _CLASSES:
        table = np.zeros(256, bool)
        table[kind] = True
        columns.append(inside(table[words.data], words.offsets) / size)
    n = np.diff(words.bounds)
    some = np.maximum(n, 1)
    text_of = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((words.hashes, text_of))
    h, t = words.hashes[order], text_of[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    again = np.zeros(len(h), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    columns += [inside(words.ends - words.starts, words.bounds) / some, np.log1p(n)]
    columns += [inside(new, words.bounds) / some, inside(again, words.bounds) / some]
    symbol = np.zeros(256, bool)
    symbol[_CLASSES[2]] = True
    if len(h):
        columns.append(inside(symbol[words.data[words.ends - 1]], words.bounds) / some)
    else:
        columns.append(np.zeros(len(n)))
    return np.column_stack(columns)


@dataclass
class QualityModel:
    """``edges`` end the bins of each feature; ``weights`` has one weight for each bin."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        width = self.edges.shape[1] + 1
        return np.column_stack([np.searchsorted(e, x[:, j], "left") + j * width for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[self.bins(x)].sum(axis=1)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled: where scores are high, nearly all texts are
    positives, so the unlabelled have that share of what the positives have there."""
    cuts = np.quantile(positive, np.linspace(0.05, 0.5, 25))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts, "left") / len(scores)
    return float(np.clip(np.median(above(unlabelled) / above(positive)), 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit on feature rows. A first pass tells positives from unlabelled rows, which gives the
    prior; the second minimises the non-negative risk under it."""
    edges = np.quantile(np.concatenate([positive, unlabelled]), np.array(CUTS) / 100, axis=0).T
    width = len(CUTS) + 1
    decay = 1e-3 + 2 / len(positive)
    model = QualityModel(edges, np.zeros(len(edges) * width), 0.5)
    bins_p, bins_u = model.bins(positive), model.bins(unlabelled)

    def gradient(bins: np.ndarray, label: int) -> tuple[np.ndarray, float]:
        g = model.weights[bins].sum(axis=1)
        p = 1 / (1 + np.exp(-g))
        slope = np.bincount(bins.ravel(), np.repeat(p - label, bins.shape[1]), len(model.weights)) / len(bins)
        return slope, float(np.logaddexp(0, -g if label else g).mean())

    for first in (True, False):
        model.weights = np.zeros(len(model.weights))
        mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
        for step in range(1, steps + 1):
            down_p, _ = gradient(bins_p, 1)
            down_u, risk_u = gradient(bins_u, 0)
            if first:
                slope = down_p + down_u
            else:
                hidden, risk_hidden = gradient(bins_p, 0)
                rest = down_u - model.prior * hidden
                slope = model.prior * down_p + rest if risk_u >= model.prior * risk_hidden else -rest
            slope = slope + decay * model.weights
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            model.weights = model.weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        if first:
            model.prior = estimate_prior(model.score(positive), model.score(unlabelled))
    return model


def learn(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit on at most ``FIT_ROWS`` texts whose ``doc_id`` is in ``trusted``, smallest hashes first,
    and on an even share of about as many of all ``docs``. Without trusted texts or without any,
    every text scores 0.5."""
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    share = max(1, docs.count() // FIT_ROWS)
    # At most FIT_ROWS ids.
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")
    even = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(share)) == 0
    picked = marked.where(F.col("good") | even).select(F.col("good").isNotNull().alias("good"), even.alias("even"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))
                yield pa.record_batch([batch.column("good"), batch.column("even"), rows], names=["good", "even", "x"])

    rows = picked.mapInArrow(run, "good boolean, even boolean, x array<double>").toArrow()
    good, alike = (np.array(rows[name].to_pylist(), bool) for name in ("good", "even"))
    if not good.any() or not alike.any():
        n_features = features(pa.array([""])).shape[1]
        return QualityModel(np.zeros((n_features, 0)), np.zeros(n_features), 0.5)
    x = np.array(rows["x"].to_pylist())
    return fit(x[good], x[alike])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of each whole text. Null counts as empty, an empty
    text is scored by its form like any other, repeated rows score alike, and no rows give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(features(batch.column("text"))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
