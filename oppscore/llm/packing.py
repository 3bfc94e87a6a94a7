"""Pack a corpus into token sequences of one length by cutting its concatenation.

Every document's ids, closed by an end id, follow one another in one endless stream, which is cut
every ``length`` tokens. Two passes give each document its place without sorting or gathering:
the first tokenizes and numbers tokens within each partition, the second adds the tokens of all
partitions before it. Only the last sequence of the corpus can be short.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oppscore.llm.words import slices, split_words
from oppscore.session import work_dir

#: Words whose ids a worker remembers, at about 40 bytes each; beyond it the memory starts anew.
REMEMBERED_WORDS = 2_000_000
#: Ids of these words, which are long where texts have no white space, at 4 bytes each.
REMEMBERED_IDS = 16_000_000
#: Words that are tokenized in one text.
JOINED_WORDS = 256
#: No word has it in it, so it can stand between words.
BORDER = "\n"


class Column:
    """A numpy array to append to, at a cost in proportion to what is appended."""

    def __init__(self, kind: type):
        self.room, self.size = np.zeros(1 << 10, kind), 0

    def __len__(self) -> int:
        return self.size

    @property
    def values(self) -> np.ndarray:
        return self.room[: self.size]

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            grown = np.zeros(max(end, len(self.room) * 3 // 2), self.room.dtype)
            grown[: self.size] = self.values
            self.room = grown
        self.room[self.size : end] = values
        self.size = end


class HashRows:
    """Numbers of distinct 64-bit hashes in the order they came, from a table of open addressing."""

    def __init__(self):
        self.hashes = Column(np.uint64)
        self.slots = np.full(1 << 12, -1, np.int32)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 if it is not there."""
        mask, known = len(self.slots) - 1, self.hashes.room
        at = (hashes & np.uint64(mask)).astype(np.int64)
        rows = self.slots[at]
        taken = np.flatnonzero((rows >= 0) & (known[rows] != hashes))
        while len(taken):
            at[taken] = (at[taken] + 1) & mask
            row = self.slots[at[taken]]
            rows[taken] = row
            taken = taken[(row >= 0) & (known[row] != hashes[taken])]
        return rows

    def add(self, hashes: np.ndarray) -> None:
        """Number hashes that are distinct and not there yet."""
        first = len(self.hashes)
        self.hashes.append(hashes)
        if 2 * len(self.hashes) > len(self.slots):
            self.slots = np.full(1 << (2 * len(self.hashes)).bit_length(), -1, np.int32)
            first = 0
        mask, rows = len(self.slots) - 1, np.arange(first, len(self.hashes), dtype=np.int32)
        at = (self.hashes.values[first:] & np.uint64(mask)).astype(np.int64)
        while len(rows):
            free = self.slots[at] < 0
            self.slots[at[free]] = rows[free]
            left = self.slots[at] != rows
            rows, at = rows[left], (at[left] + 1) & mask


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins text across white space.

    Each distinct word is tokenized once and its ids are remembered, which is several times
    faster than tokenizing running text. Words that differ in the case of A-Z only share their
    ids, so the tokenizer must lower its input.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.add_special_tokens([AddedToken(BORDER, normalized=False)])
        self.border_id = self.tokenizer.token_to_id(BORDER)
        self.forget()

    def forget(self) -> None:
        """Start the memory anew: words by their hashes, with where and how many ids each has."""
        self.words = HashRows()
        self.at, self.sizes, self.ids = Column(np.int64), Column(np.int32), Column(np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        # Many words in one text cost half as much as a text for each.
        joined = [BORDER.join([*texts[i : i + JOINED_WORDS], ""]) for i in range(0, len(texts), JOINED_WORDS)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
        borders = np.flatnonzero(ids == self.border_id)
        ends = borders - np.arange(len(borders))
        sizes = np.diff(ends, prepend=0)
        self.words.add(hashes)
        self.at.append(len(self.ids) + ends - sizes)
        self.sizes.append(sizes)
        self.ids.append(np.delete(ids, borders))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the border of each text in them."""
        words = split_words(texts)
        if len(self.words) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self.forget()
        rows = self.words.find(words.hashes)
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            distinct, first = np.unique(words.hashes[unknown], return_index=True)
            data, new = words.data.tobytes(), unknown[first]
            spans = zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)
            self._learn(distinct, [data[a:b].decode() for a, b in spans])
            rows[unknown] = self.words.find(words.hashes[unknown])
        sizes = self.sizes.values[rows].astype(np.int64)
        borders = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(borders[-1]) + np.repeat(self.at.values[rows] - borders[:-1], sizes)
        return self.ids.values[source], borders[words.bounds]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which remembers words from one task to the next."""
    return WordTokenizer(definition)


def _tokenized(definition: str, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, borders = tokenizer.encode(batch.column("text"))
                ids = np.insert(ids, borders[1:], end_id).astype(np.uint32)
                borders = borders + np.arange(len(borders))
                n = np.diff(borders)
                raw = ids.tobytes()
                yield pa.record_batch(
                    [
                        batch.column("doc_id").cast(pa.int64()),
                        pa.array(np.full(len(n), part, np.int32)),
                        pa.array(before + borders[:-1]),
                        pa.array(n),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)], pa.binary()),
                    ],
                    schema=schema,
                )
                before += int(borders[-1])

    return run


def pack(docs: DataFrame, definition: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens without gaps.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``definition`` is the JSON of
    a lower-casing tokenizer that never joins text across white space. A null or empty text is a
    document of its end id alone; repeated rows are packed once each; no rows give no pieces.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``, 4 bytes
    each, lowest first.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/packing-{uuid.uuid4().hex}"
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_tokenized(definition, end_id), "doc_id long, part int, before long, n_tokens long, ids binary")
        .write.option("compression", "zstd")
        .parquet(path)
    )
    tokenized = spark.read.parquet(path)
    totals = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row for each task of the first pass, so the broadcast stays small at any size.
    placed = tokenized.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("n_tokens") - 1) / length)
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("at"), F.col("n_tokens"))
    return pieces.select(
        "doc_id",
        start.alias("start"),
        (end - start).alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (F.col("at") + start - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
    )
