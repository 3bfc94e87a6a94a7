"""Pack documents into as few token sequences as can be, without cutting those that fit into one.

The linear grouping scheme: long documents are sorted by length and dealt into groups of equal
number, and every length is rounded up to the longest of its group. With so few sizes, the best
configurations (which sizes share a sequence) and how often to use each follow from a small linear
program. Actual documents then take the places of the rounded ones, and short documents go where
they fit best.

Only the number of documents of each length is needed to plan all of this, and there are no more
lengths than a sequence has tokens. So the plan is made in one place at any size of the corpus. It
deals in runs of equal sequences, and gives each document its place by its length and its number
among the documents of that length.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oppscore.llm.packing import word_tokenizer
from oppscore.llm.words import slices
from oppscore.session import work_dir

#: Groups of long documents, and so sizes in a configuration.
GROUPS = 64
#: Documents of up to this share of a sequence are short. Where short ones are plenty they fill all
#: gaps and a large share does; a smaller one is tried while the plan needs more sequences than its
#: tokens fill, since then it matters which long documents share a sequence.
SHORT = (1 / 2, 1 / 4, 1 / 16)
#: The linear program ends when no configuration gains more than this share of a sequence.
LEAST_GAIN = 2e-3
#: Its last step in any case; each of them leaves a valid solution.
MAX_STEPS = 1_000


def best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence for the highest sum of prices."""
    value, choices = np.zeros(capacity + 1), []
    while True:
        # One document more than before, the last one of each size in turn.
        longer, choice = value.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes.tolist()):
            option = value[: capacity + 1 - size] + prices[i]
            better = option > longer[size:] + 1e-12
            longer[size:][better] = option[better]
            choice[size:][better] = i
        if (choice < 0).all():
            break
        choices.append(choice)
        value = longer
    counts, left = np.zeros(len(sizes), int), capacity
    for choice in reversed(choices):
        if choice[left] >= 0:
            counts[choice[left]] += 1
            left -= sizes[choice[left]]
    return counts


def configurations(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Configurations of the sizes and how often each is used, whole times only.

    The fewest sequences that hold all demands, by the simplex method: it starts with one size to a
    sequence and takes in the configuration that current prices favour, until none gains.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(MAX_STEPS):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = best_configuration(sizes, prices, capacity)
        if entering @ prices <= 1 + LEAST_GAIN:
            break
        change = np.linalg.solve(basis, entering)
        used = np.linalg.solve(basis, demands)
        basis[:, np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf).argmin()] = entering
    times = np.floor(np.linalg.solve(basis, demands) + 1e-6).astype(int)
    for column in np.flatnonzero(times > 0):
        yield basis[:, column].round().astype(int), int(times[column])


class Plan:
    """Where the documents of each length go, given how many there are.

    ``places`` has a row for each stretch of documents of one length: the length, the number of its
    first document, documents to a sequence, the first sequence, and where in it they begin.
    """

    def __init__(self, counts: dict[int, int], capacity: int, short: float):
        self.capacity, self.counts, self.short = capacity, counts, short
        self.next = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []
        #: Runs of sequences (first, number) by the room they have left.
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        self._long()
        for length in sorted(counts, reverse=True):
            self._fit(length, counts[length] - self.next[length])
        self.places.sort()

    def _keep(self, first: int, number: int, room: int) -> None:
        if number and room:
            if room not in self.runs:
                self.runs[room] = []
                insort(self.rooms, room)
            self.runs[room].append((first, number))

    def _put(self, length: int, each: int, first: int, number: int, room: int) -> None:
        """``each`` documents of this length into each of ``number`` sequences with this room."""
        if number and each:
            self.places.append((length, self.next[length], each, first, self.capacity - room))
            self.next[length] += each * number
        self._keep(first, number, room - each * length)

    def _groups(self) -> tuple[np.ndarray, list[list[list[int]]]]:
        """The rounded size of each group, and its documents as [length, number] from the longest down."""
        lengths = [length for length in sorted(self.counts, reverse=True) if self.short * self.capacity < length < self.capacity]
        total = sum(self.counts[length] for length in lengths)
        size, sizes, groups = -(-total // GROUPS), [], []
        room = 0
        for length in lengths:
            left = self.counts[length]
            while left:
                if room == 0:
                    room = size
                    if not sizes or sizes[-1] != length:
                        sizes.append(length)
                        groups.append([])
                part = min(left, room)
                groups[-1].append([length, part])
                left, room = left - part, room - part
        return np.array(sizes, int), groups

    def _long(self) -> None:
        """Long documents in the places of the rounded ones; those that are left over are fitted later."""
        sizes, groups = self._groups()
        if not groups:
            return
        demands = np.array([sum(number for _, number in group) for group in groups])
        for counts, times in configurations(sizes, demands, self.capacity):
            columns = np.repeat(np.arange(len(groups)), counts).tolist()
            while times:
                # Sequences are equal until the documents of the longest remaining length run out.
                run = min(times, *(groups[c][0][1] // columns.count(c) for c in columns))
                room, number = self.capacity, max(run, 1)
                for column in columns:
                    stretch = next(s for s in groups[column] if s[1] >= number)
                    length = stretch[0]
                    self.places.append((length, self.next[length], 1, self.sequences, self.capacity - room))
                    self.next[length] += number
                    stretch[1] -= number
                    room -= length
                self._keep(self.sequences, number, room)
                self.sequences += number
                times -= number
                for column in set(columns):
                    groups[column] = [s for s in groups[column] if s[1]]

    def _fit(self, length: int, left: int) -> None:
        """Documents of one length to where the least room is left that holds them, then to new sequences."""
        while left:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                number = -(-left // (self.capacity // length))
                self._keep(self.sequences, number, self.capacity)
                self.sequences += number
                continue
            room = self.rooms[at]
            first, number = self.runs[room].pop()
            if not self.runs[room]:
                del self.runs[room], self.rooms[at]
            each = room // length
            full = min(number, left // each)
            self._put(length, each, first, full, room)
            left -= full * each
            if full < number and left:
                self._put(length, left, first + full, 1, room)
                full, left = full + 1, 0
            self._keep(first + full, number - full, room)

    def locate(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents, by their lengths and their numbers among those of that length."""
        length, first, each, sequence, offset = np.array(self.places, np.int64).reshape(-1, 5).T
        # Stretches are sorted by length and first number, so one search over both finds each document's.
        starts = np.searchsorted(length, np.arange(self.capacity + 2))
        at = starts[lengths]
        step = 1 << int(len(length)).bit_length()
        while step:
            ahead = at + step
            inside = ahead < starts[lengths + 1]
            inside[inside] = first[ahead[inside]] <= numbers[inside]
            at = np.where(inside, ahead, at)
            step >>= 1
        nth = numbers - first[at]
        return sequence[at] + nth // each[at], offset[at] + nth % each[at] * lengths


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan of fewest sequences for ``counts`` documents of each length."""
    fewest = -(-sum(length * n for length, n in counts.items()) // capacity)
    plans = []
    for short in SHORT:
        plans.append(Plan(counts, capacity, short))
        if plans[-1].sequences == fewest:
            break
    return min(plans, key=lambda plan: plan.sequences)


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())]
)


def _cut(definition: str, capacity: int, end_id: int):
    """Tokenize documents and cut those that are too long; ``nth`` counts a task's pieces of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, borders = tokenizer.encode(batch.column("text"))
                ids = np.insert(ids, borders[1:], end_id).astype(np.uint32)
                borders = borders + np.arange(len(borders))
                tokens = np.diff(borders)
                pieces = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(tokens[doc] - start, capacity)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(doc), np.int64)
                nth[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(length, minlength=capacity + 1)
                raw, at = ids.tobytes(), borders[doc] + start
                cut = [raw[4 * a : 4 * b] for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                columns = [batch.column("doc_id").take(pa.array(doc)), piece, start, length, np.full(len(doc), part), nth, cut]
                yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, _PIECES.types, strict=True)], schema=_PIECES)

    return run


def pack(docs: DataFrame, definition: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Whole documents in few sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``definition`` is the JSON of a
    lower-casing tokenizer that never joins text across white space; ``end_id`` closes each document.
    Only documents of more than ``length`` tokens are cut, into pieces of that length and a rest. A
    null or empty text is its end id alone; repeated rows are packed once each; no rows give none.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of its document before
    it), ``length``, ``sequence_id``, ``offset`` in the sequence, without gaps, and ``ids``, 4 bytes each,
    lowest first.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/best-fit-{uuid.uuid4().hex}"
    schema = "doc_id long, piece int, start long, length int, part int, nth long, ids binary"
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_cut(definition, length, end_id), schema)
        .write.option("compression", "zstd")
        .parquet(path)
    )
    pieces = spark.read.parquet(path)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one row for each length that a sequence can hold.
    plan = best_plan({row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.locate(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "at.sequence_id", "at.offset", "ids")
