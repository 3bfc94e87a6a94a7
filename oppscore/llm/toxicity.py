"""Score texts for toxicity by their nearest labelled examples.

A text is compared with labelled examples by the cosine of TF-IDF vectors. The nearest ones vote by
their similarity, the vote is calibrated to a probability, and the voters are returned as evidence.
Terms are words and the first bytes of words, which also catch inflected and compound forms. Only
terms that speak for toxicity beyond chance span the vectors, so most harmless texts have no vector
and are scored by the examples without one.

Examples are searched exactly through an inverted index in blocks. Each block keeps the largest
weight of each term, which bounds the similarity of its examples; blocks that can't reach the best
examples found so far are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.llm.words import NOT_LETTERS, prefixes, shingles, slices, split_words

#: Most labelled texts that a fit reads, most terms it keeps, and the neighbours that vote.
FIT_ROWS = 20_000
MAX_TERMS = 4_096
NEIGHBOURS = 15
BLOCK = 64

EVIDENCE = "array<struct<doc_id:long,similarity:double,toxic:int>>"


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of each text, with repeats, and the text of each: words and their first 4 and 6 bytes."""
    words = split_words(texts, NOT_LETTERS)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    terms = [words.hashes]
    rows = [text_of]
    for size in (4, 6):
        start = prefixes(words, size)
        terms.append(start[start > 0])
        rows.append(text_of[start > 0])
    return np.concatenate(terms), np.concatenate(rows)


def counted(terms: np.ndarray, rows: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in the sorted vocabulary, count) of the terms that are in it."""
    place = np.searchsorted(vocabulary, terms)
    place[place == len(vocabulary)] = 0
    inside = vocabulary[place] == terms if len(vocabulary) else np.zeros(len(terms), bool)
    pairs, counts = np.unique(rows[inside] * len(vocabulary) + place[inside], return_counts=True)
    return pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts


@dataclass
class ExampleIndex:
    """Postings of unit vectors by term, in blocks of ``BLOCK`` examples."""

    n_examples: int
    n_terms: int
    examples: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    borders: np.ndarray = field(init=False)
    largest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.blocks = -(-self.n_examples // BLOCK)
        order = np.lexsort((self.examples, self.terms))
        self.examples, self.terms, self.weights = self.examples[order], self.terms[order], self.weights[order]
        cell = self.terms * self.blocks + self.examples // BLOCK
        self.borders = np.searchsorted(cell, np.arange(self.n_terms * self.blocks + 1))
        self.largest = np.zeros((self.n_terms, self.blocks))
        np.maximum.at(self.largest, (self.terms, self.examples // BLOCK), self.weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their similarities, ties to the smaller example."""
        bound = weights @ self.largest[terms]
        best, sims = np.zeros(0, np.int64), np.zeros(0)
        for block in np.lexsort((np.arange(self.blocks), -bound)):
            if bound[block] <= 0 or len(best) == k and bound[block] < sims[-1] - 1e-12:
                break
            if len(best) == k and bound[block] < sims[-1] + 1e-12 and block * BLOCK > best[-1]:
                continue
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                a, b = self.borders[term * self.blocks + block], self.borders[term * self.blocks + block + 1]
                scores[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(scores > 0)
            best, sims = np.concatenate([best, hit + block * BLOCK]), np.concatenate([sims, scores[hit]])
            order = np.lexsort((best, -sims.round(12)))[:k]
            best, sims = best[order], sims[order]
        return best, sims


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    idf: np.ndarray
    index: ExampleIndex
    ids: np.ndarray
    labels: np.ndarray
    background: float
    slope: float = 6.0
    shift: float = -3.0

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(text, terms, weights) of each text that has a vector."""
        rows, terms, counts = counted(*text_terms(texts), self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        for row, a, b in _runs(rows):
            yield row, terms[a:b], weights[a:b] / np.linalg.norm(weights[a:b])

    def vote(self, near: np.ndarray, sims: np.ndarray) -> float:
        """Share of toxic neighbours by similarity; the background counts as half a neighbour."""
        return float((sims @ self.labels[near] + 0.5 * self.background) / (sims.sum() + 0.5))

    def calibrated(self, vote: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * vote + self.shift)))


def _runs(sorted_rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
    if len(sorted_rows):
        at = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
        yield from zip(sorted_rows[at].tolist(), at.tolist(), [*at[1:].tolist(), len(sorted_rows)], strict=True)


def _calibrate(model: ToxicityModel, votes: np.ndarray, labels: np.ndarray) -> None:
    """Logistic regression of the labels on votes cast without the voter itself."""
    x = np.column_stack([votes, np.ones(len(votes))])
    w = np.array([model.slope, model.shift])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        pull = 0.01 * (w - [6.0, -3.0])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - labels) + pull)
    model.slope, model.shift = w.tolist()


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``FIT_ROWS`` rows of ``labels`` (``doc_id``, ``toxic``), smallest hashes
    first. Document frequencies are counted over all ``docs``; near copies of an example don't
    count as evidence of their own when terms are chosen. Without examples of both labels, every
    text scores about the share of toxic ones: 1 if all are, 0 if none is or there are none."""
    chosen = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FIT_ROWS).dropDuplicates(["doc_id"])
    # At most FIT_ROWS rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                runs, borders = shingles(split_words(batch.column("text")), 4)
                least = [int(runs[a:b].min()) >> 1 if b > a else 0 for a, b in zip(borders, borders[1:])]
                yield pa.record_batch([batch.column("doc_id"), pa.array(least, pa.int64())], names=["doc_id", "sketch"])

    sketches = texts.mapInArrow(sketched, "doc_id long, sketch long")
    distinct = sketches.groupBy("sketch").agg(F.min("doc_id").alias("doc_id")).select("doc_id")

    def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                terms, rows = text_terms(batch.column("text"))
                order = np.lexsort((rows, terms))
                terms, rows = terms[order], rows[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
                found, at = np.unique(terms[new], return_inverse=True)
                toxic = batch.column("toxic").to_numpy()[rows[new]]
                counts = np.bincount(at, toxic, len(found)).astype(np.int64)
                yield pa.record_batch([found.view(np.int64), counts, np.bincount(at, 1 - toxic, len(found)).astype(np.int64)], names=["term", "bad", "good"])

    # At most FIT_ROWS ids.
    counts = texts.join(F.broadcast(distinct), "doc_id").mapInArrow(term_counts, "term long, bad long, good long")
    counts = counts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    sizes = {r.toxic: r.n for r in texts.join(F.broadcast(distinct), "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad_all, good_all = sizes.get(1, 0), sizes.get(0, 0)
    base = bad_all / max(1, bad_all + good_all)
    nothing = ExampleIndex(0, 0, *(np.zeros(0, np.int64),) * 3)
    if not bad_all or not good_all:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), nothing, np.zeros(0), np.zeros(0), base, 0.0, math.log((base + 1e-6) / (1 - base + 1e-6)))
    n = F.col("bad") + F.col("good")
    gain = 2 * (F.col("bad") * F.log(F.col("bad") / (n * base)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - base)))).otherwise(0))
    # A gain of 25 comes about by chance once in about two million terms.
    telling = counts.where((F.col("bad") >= max(3, bad_all // 200)) & (F.col("bad") > 2 * F.col("good")) & (gain > 25))
    kept = telling.orderBy(gain.desc(), "term").limit(MAX_TERMS).select("term").collect()
    vocabulary = np.sort(np.array([r.term for r in kept], np.int64).view(np.uint64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(len(vocabulary), np.int64), 0
        for whole in batches:
            for batch in slices(whole, "text"):
                _, terms, _ = counted(*text_terms(batch.column("text")), vocabulary)
                total += np.bincount(terms, minlength=len(vocabulary))
                seen += batch.num_rows
        places = np.append(np.flatnonzero(total), -1)
        yield pa.record_batch([places, np.append(total[places[:-1]], seen)], names=["term", "n"])

    found = docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequency = {r.term: r.n for r in found}
    idf = np.log((1 + frequency.get(-1, 0)) / (1 + np.array([frequency.get(i, 0) for i in range(len(vocabulary))]))) + 1
    model = ToxicityModel(vocabulary, idf, nothing, np.zeros(0), np.zeros(0), base)

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                terms: list[list[int]] = [[] for _ in range(batch.num_rows)]
                weights: list[list[float]] = [[] for _ in range(batch.num_rows)]
                for row, t, w in model.vectors(batch.column("text")):
                    terms[row], weights[row] = t.tolist(), w.tolist()
                yield pa.record_batch(
                    [batch.column("doc_id"), batch.column("toxic"), pa.array(terms, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64()))],
                    names=["doc_id", "toxic", "terms", "weights"],
                )

    rows = sorted(texts.mapInArrow(weighted, "doc_id long, toxic int, terms array<long>, weights array<double>").collect())
    vectors = [r for r in rows if r.terms]
    silent = [r.toxic for r in rows if not r.terms]
    model.background = (sum(silent) + 0.5 * base) / (len(silent) + 0.5)
    model.ids, model.labels = np.array([r.doc_id for r in vectors], np.int64), np.array([r.toxic for r in vectors], float)
    each = [len(r.terms) for r in vectors]
    flat = lambda name, kind: np.array([x for r in vectors for x in r[name]], kind)
    model.index = ExampleIndex(len(vectors), len(vocabulary), np.repeat(np.arange(len(vectors)), each), flat("terms", np.int64), flat("weights", float))
    votes = []
    for i, r in enumerate(vectors):
        near, sims = model.index.nearest(np.array(r.terms), np.array(r.weights), NEIGHBOURS + 1)
        votes.append(model.vote(near[near != i], sims[near != i]))
    n_silent = len(silent)
    _calibrate(model, np.array(votes + [model.background] * n_silent), np.concatenate([model.labels, silent]))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``evidence``, the nearest examples, of each text.

    Null counts as empty. A text without telling terms, an empty one too, gets the score of the
    examples without them, and no evidence. Repeated rows score alike; no rows give none.
    """
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                scores = np.full(batch.num_rows, model.calibrated(model.background))
                evidence: list[list[dict]] = [[] for _ in range(batch.num_rows)]
                for row, terms, weights in model.vectors(batch.column("text")):
                    near, sims = model.index.nearest(terms, weights, NEIGHBOURS)
                    scores[row] = model.calibrated(model.vote(near, sims))
                    evidence[row] = [
                        {"doc_id": int(model.ids[i]), "similarity": float(s), "toxic": int(model.labels[i])}
                        for i, s in zip(near[:5], sims[:5], strict=True)
                    ]
                yield pa.record_batch([batch.column("doc_id"), scores, pa.array(evidence, kind)], names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, score double, evidence {EVIDENCE}")
