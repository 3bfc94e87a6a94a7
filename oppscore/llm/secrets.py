"""Find secrets in texts: fixed patterns, and strings that look random rather than named.

Patterns know the usual shapes: an assignment to a telling name, an access key, long hexadecimal
runs. Other secrets are found by how their characters follow one another. Two character Markov
models, one of random strings and one of ordinary identifiers, are trained from labelled samples;
a long token is a secret if the first explains it much better than the second. Ordinary samples are
long tokens of the corpus, and names, paths and dates put together from its words, so that forms
which the sampled texts lack are known too.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern, group whose length counts, and its least length. Shorter matches are dropped after
#: matching, so text inside them isn't searched again.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Mean log-likelihood ratio for each pair of characters from which a token counts as random.
LEAST_RATIO = 0.2
#: Most labelled samples that a fit reads.
FIT_SAMPLES = 20_000
#: Most ordinary samples of each kind, found and put together, that one text gives.
TEXT_SAMPLES = 4
WORD = re.compile(r"\b[A-Za-z]{2,}\b")

SPANS = "array<struct<kind:string,start:int,end:int,ratio:double>>"

_CODES = np.full(256, 0, np.int64)
_CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))


def _transitions(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _CODES[np.frombuffer(text.encode(), np.uint8)]
    return codes[:-1], codes[1:]


def random_strings(n: int, seed: int = 5) -> list[str]:
    """Strings as key generators write them: hexadecimal in either case, base 32, 62 and 64."""
    rng = np.random.default_rng(seed)
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", ALPHABET[:26] + "234567", ALPHABET[:62], ALPHABET[:64]]
    return ["".join(rng.choice(list(alphabets[i % 5]), 40)) for i in range(n)]


def fit_ratio(samples: list[tuple[str, int]]) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters: random (label 1) to ordinary (label 0).

    Secrets of the corpus can be among the ordinary samples: those that look random even to models
    that learnt from them are left out of the final fit."""
    first = _fit(samples)
    return _fit([(text, label) for text, label in samples if label or first[_transitions(text)].mean() < LEAST_RATIO])


def _fit(samples: list[tuple[str, int]]) -> np.ndarray:
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for text, label in samples:
        np.add.at(counts[label], _transitions(text), 1)
    # After a character with few samples, the next one follows the shares in all samples.
    shares = counts.sum(axis=1) + 0.5
    shares /= shares.sum(axis=1, keepdims=True)
    follows = (counts + 5 * shares[:, None, :]) / (counts.sum(axis=2, keepdims=True) + 5)
    # One pair that words of the corpus lack, as in an abbreviation, doesn't decide a whole token.
    logs = np.log(0.9 * follows + 0.1 * shares[:, None, :])
    return logs[1] - logs[0]


def fixed_spans(text: str) -> list[tuple[str, int, int, float | None]]:
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((kind, m.start(), m.end(), None))
    return found


def open_tokens(text: str, found: list[tuple[str, int, int, float | None]]) -> Iterator[re.Match]:
    """Long tokens that no span of ``found`` touches. Both come in order, so one pass compares them."""
    spans = sorted((a, b) for _, a, b, _ in found)
    at, reach = 0, 0
    for m in TOKEN.finditer(text):
        # Of the spans that start before the token ends, the one that reaches furthest decides.
        while at < len(spans) and spans[at][0] < m.end():
            reach, at = max(reach, spans[at][1]), at + 1
        if reach <= m.start():
            yield m


def find_spans(text: str, ratio: np.ndarray) -> list[tuple[str, int, int, float | None]]:
    found = fixed_spans(text)
    scored = [(RANDOM, m.start(), m.end(), float(ratio[_transitions(m.group())].mean())) for m in open_tokens(text, found)]
    return sorted(found + [s for s in scored if s[3] >= LEAST_RATIO], key=lambda s: (s[1], KINDS.index(s[0])))


def learn(samples: DataFrame) -> np.ndarray:
    """The ratio of :func:`fit_ratio` from ``samples`` (``text``, ``label``), at most
    ``FIT_SAMPLES`` of them, smallest hashes first."""
    usable = samples.where(F.col("text").rlike(f"^[{ALPHABET}]{{2,}}$") & F.col("label").isin(0, 1))
    chosen = usable.select("text", "label").orderBy(F.xxhash64("text"), "text", "label").limit(FIT_SAMPLES)
    return fit_ratio([(r.text, r.label) for r in chosen.collect()])


def scan(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``spans``, the secrets of each whole ``text``.

    ``samples`` has ``text`` and ``label``, 1 for random strings and 0 for ordinary identifiers;
    the models read at most ``FIT_SAMPLES`` of them, smallest hashes first. Spans are sorted by
    start, then in the order of ``KINDS``; positions are code points, the end exclusive. Fixed
    patterns may overlap one another; a random string is only told where none of them matched. A
    null or empty text has an empty list, repeated rows have equal lists, and no rows give no
    rows. A column of ``docs`` named ``spans`` is replaced.
    """
    ratio = learn(samples)
    docs = docs.drop("spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("ratio", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            spans = [
                [dict(zip(("kind", "start", "end", "ratio"), s, strict=True)) for s in find_spans(v.as_py() or "", ratio)]
                for v in batch.column(at)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "spans"])

    return docs.mapInArrow(run, docs.withColumn("spans", F.lit(None).cast(SPANS)).schema)


def made_name(words: list[str], rng: random.Random) -> str:
    """A name, path, date or number as people write them, from some of ``words``."""

    def number() -> str:
        year, month, day = rng.randint(1970, 2039), rng.randint(1, 12), rng.randint(1, 28)
        dated = [f"{year}-{month:02}-{day:02}", f"{year}/{month:02}/{day:02}", f"{year}{month:02}{day:02}", f"{year}"]
        return rng.choice([*dated, str(rng.randrange(10 ** rng.randint(1, 10)))])

    def part() -> str:
        if not words or rng.random() < 0.15:
            return rng.choice("-_/").join(number() for _ in range(rng.randint(1, 2)))
        chosen = [rng.choice(words).lower() for _ in range(rng.randint(1, 4))]
        style = rng.randrange(6)
        if style == 0:
            return "".join(w.title() for w in chosen)
        if style == 1:
            return chosen[0] + "".join(w.title() for w in chosen[1:])
        if style in (2, 3):
            return "_".join(chosen).upper()
        return rng.choice("-_").join(chosen)

    name, between = part(), rng.choice("///__--=+")
    while len(name) < 20:
        name += between + part()
    return name


def identifiers(docs: DataFrame) -> DataFrame:
    """Ordinary identifiers of a corpus as label-0 samples: long tokens that no fixed pattern
    touches, and names put together from words, up to ``TEXT_SAMPLES`` of each for a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                rng, words = random.Random(zlib.crc32(text.encode())), WORD.findall(text)
                tokens = sorted({m.group() for m in open_tokens(text, fixed_spans(text))})
                out += rng.sample(tokens, min(TEXT_SAMPLES, len(tokens)))
                out += [made_name(words, rng) for _ in range(TEXT_SAMPLES)]
            yield pa.record_batch([pa.array(out, pa.string()), pa.array([0] * len(out), pa.int32())], names=["text", "label"])

    return docs.select("text").mapInArrow(run, "text string, label int")


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: str, spans: list[tuple[str, int, int, float | None]], mask: str) -> str:
    """``text`` with each span replaced; of spans that overlap, the first leaves the mask."""
    parts, at = [], 0
    for _, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, samples: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; texts without one stay as
    they are, null included. ``n_chars``, if there, follows the new length. Repeated rows change
    alike, and no rows give no rows."""
    ratio = learn(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            texts, lengths = columns["text"].to_pylist(), columns["n_chars"].to_pylist() if "n_chars" in columns else []
            for i, text in enumerate(texts):
                spans = find_spans(text or "", ratio)
                if spans:
                    texts[i] = masked(text, spans, mask)
                    if lengths:
                        lengths[i] = len(texts[i])
            columns["text"] = pa.array(texts, columns["text"].type)
            if lengths:
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)
