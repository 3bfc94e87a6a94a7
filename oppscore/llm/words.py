"""Words of whole text batches as 64-bit hashes, without a Python object per word.

Jobs over billions of words spend their time in per-word Python calls. Here an Arrow column of
texts is read as one run of bytes, in which word borders and word hashes come from a few numpy
operations. Words are the runs of bytes other than space and the ASCII controls tab to carriage
return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oppscore.functions.pieces import text_bytes

#: Bytes of text handled at once. Temporary arrays take about 40 times as much memory.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII but letters: borders for words without digits and punctuation.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


@dataclass
class Words:
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text i; ``starts`` and ``ends`` are
    their byte positions in ``data``, which holds the texts one after another from ``offsets``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest slice needs them."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def split_words(texts: pa.Array, borders: np.ndarray = _SPACE) -> Words:
    """``borders`` marks the bytes that separate words, white space if not given."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets, np.zeros(1, np.uint64))
    space = np.ones(n + 2, dtype=bool)
    space[1:-1] = borders[data]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | first[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | first[1:])) + 1
    up, down = _Powers.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets, sums)


def prefixes(words: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word, and 0 for shorter words."""
    long = words.ends - words.starts >= size
    at = words.starts[long]
    _, down = _Powers.upto(len(words.data) + 1)
    out = np.zeros(len(long), np.uint64)
    out[long] = mix((words.sums[at + size] - words.sums[at]) * down[at] + np.uint64(size))
    return out


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and number of words of each shingle, and the borders of each text's shingles."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    borders = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(borders[-1]) + np.repeat(words.bounds[:-1] - borders[:-1], runs)
    return at, np.repeat(np.minimum(counts, size), runs), borders


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and their borders by text. A text of fewer words
    has its whole sequence as its only run; one without words has none."""
    at, length, borders = _runs(words, size)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        total = total * _BASE + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(total), borders


def shingle_bytes(words: Words, size: int) -> np.ndarray:
    """Bytes in the words of each shingle, in the order of ``shingles``."""
    at, length, _ = _runs(words, size)
    sums = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    return sums[at + length] - sums[at]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
