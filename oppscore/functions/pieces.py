"""Which of many short pieces occur in each text, found in whole columns of texts at once.

A regular expression that lists every piece of a text makes a string for each of its characters.
Here an Arrow column is read as one run of characters, whose pieces are numbers from a few numpy
operations, and only those that are looked for become strings.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled at once, one text at least. Temporary arrays take about 30 times as much memory.
SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a piece's number that tell most other pieces from those looked for.
_MARK_BITS = 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, null as empty, and the border of each text in them."""
    texts = texts.fill_null("")
    _, borders, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0 or borders is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(borders, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _characters(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each UTF-8 character, and the borders counted in characters."""
    if not len(data) or data.max() < 0x80:
        return data.astype(np.uint64), borders
    later = np.append((data & 0xC0) == 0x80, [False] * 4)
    starts = np.flatnonzero(~later[: len(data)])
    padded, values = np.append(data, [0] * 4).astype(np.uint64), data[starts].astype(np.uint64)
    inside = np.ones(len(starts), bool)
    for k in range(1, 4):
        inside &= later[starts + k]
        values = np.where(inside, (values << np.uint64(8)) | padded[starts + k], values)
    return values, np.searchsorted(starts, borders)


def _numbers(characters: np.ndarray, length: int) -> np.ndarray:
    """A number for the piece of ``length`` characters from each character on."""
    n = max(len(characters) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += characters[k : k + n]
        total *= _BASE
    return total


class PieceFinder:
    """Finds distinct pieces of one or more characters."""

    def __init__(self, pieces: list[str]):
        self.pieces = sorted(pieces, key=lambda piece: (len(piece), piece))

    @cached_property
    def _tables(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: sorted numbers of its pieces, where these stand in ``pieces``, and marks."""
        lengths, tables = np.array([len(piece) for piece in self.pieces], int), []
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            data, borders = text_bytes(pa.array([self.pieces[i] for i in at], pa.string()))
            characters, borders = _characters(data, borders)
            numbers = _numbers(characters, length)[borders[:-1]]
            order = np.argsort(numbers)
            marks = np.zeros(1 << _MARK_BITS, bool)
            marks[numbers >> np.uint64(64 - _MARK_BITS)] = True
            tables.append((length, numbers[order], at[order], marks))
        return tables

    def _find(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and piece of each distinct find, by text."""
        characters, borders = _characters(data, borders)
        finds = [np.zeros(0, np.int64)]
        for length, known, piece, marks in self._tables:
            numbers = _numbers(characters, length)
            at = np.flatnonzero(marks[numbers >> np.uint64(64 - _MARK_BITS)])
            place = np.minimum(np.searchsorted(known, numbers[at]), len(known) - 1)
            text = np.searchsorted(borders, at, "right") - 1
            inside = (known[place] == numbers[at]) & (at + length <= borders[text + 1])
            finds.append(text[inside] * len(self.pieces) + piece[place[inside]])
        return np.divmod(np.unique(np.concatenate(finds)), max(len(self.pieces), 1))

    def find(self, texts: pa.Array) -> pa.Array:
        """The list of distinct pieces in each text."""
        data, borders = text_bytes(texts)
        counts, found, first = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(borders, borders[first] + SLICE_BYTES, "right")) - 1)
            text, piece = self._find(data[borders[first] : borders[last]], borders[first : last + 1] - borders[first])
            counts[first:last] = np.bincount(text, minlength=last - first)
            found.append(piece)
            first = last
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(self.pieces, pa.string()).take(pa.array(np.concatenate(found))))


def pieces_in(text: Column, pieces: list[str]) -> Column:
    """Those of the distinct, non-empty ``pieces`` that occur in ``text``, each once; none for null."""
    finder = PieceFinder(pieces)

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return finder.find(texts)

    return found(text)
