"""Spelling variants: frequent words, the words one edit away from each, and the form they stand for.

Near words are found by sorted-list dynamic programming. A word is compared with a sorted list of
words from top to bottom. The rows of its edit matrix that belong to the prefix which a list word
shares with the one before it stay as they are, and only the band of one edit around the diagonal is
filled in. Where a prefix alone is already further away than one edit, all words with it are skipped.

The vocabulary is never in one place. One edit leaves the first or the last half of a word alone, so
each word goes to the lists of words of its length that share a half with it, read forwards or
backwards. A list that is too long is split once more by the halves of what is still open.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.session import work_dir

#: Letters of words; A-Z count as a-z.
LETTERS = "a-z\u00c0-\u00ff"
#: Words in one list; longer lists are split.
LIST_WORDS = 20_000
#: How many times as frequent as a variant its form must be.
MORE_FREQUENT = 5
_END = "\U0010ffff"


def words_of(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``doc_id`` and ``word``, lower-cased: every longest run of letters, if of ``shortest`` characters."""
    lowered = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def shared_prefixes(words: list[str], start: int) -> list[int]:
    """How many characters each word of a sorted list shares with the one before it."""
    shared = [start] * len(words)
    for i in range(1, len(words)):
        a, b, d = words[i - 1], words[i], start
        most = min(len(a), len(b))
        while d < most and a[d] == b[d]:
            d += 1
        shared[i] = d
    return shared


def one_edit_away(word: str, listed: list[str], shared: list[int], start: int = 0) -> Iterator[int]:
    """Places in a sorted list of the words at distance one from ``word``.

    All words have their first ``start`` characters in common; ``shared`` is from
    ``shared_prefixes``. ``rows[d]`` has the distances of a list word's first d characters to the
    first d - 1, d and d + 1 characters of ``word``, with 2 for anything more.
    """
    size, padded = len(word), word + "\0\0"
    rows = [(1 if start else 2, 0, 1)] * (size + 2)
    filled, at, n = start, 0, len(listed)
    while at < n:
        other = listed[at]
        d = min(shared[at], filled)
        less, same, more = rows[d]
        end = min(len(other), size + 1)
        while d < end and (less < 2 or same < 2 or more < 2):
            c = other[d]
            less = min(less + (d == 0 or padded[d - 1] != c), same + 1, 2)
            same = min(same + (padded[d] != c), more + 1, less + 1, 2)
            more = min(more + (padded[d + 1] != c), same + 1, 2)
            d += 1
            rows[d] = less, same, more
        filled = d
        if less == same == more == 2 or d < len(other):
            # Whatever starts like this is too far away or too long.
            at = bisect_left(listed, other[:d] + _END, at + 1)
            continue
        if abs(d - size) < 2 and (less, same, more)[size - d + 1] == 1:
            yield at
        at += 1


def _lists(vocabulary: DataFrame) -> DataFrame:
    """Every word once for each list it belongs to, under the list's key.

    ``size`` is the length of the shorter word of the pairs that a list is for, ``text`` the word as
    the list reads it and ``part`` the half in common. ``last`` and ``open`` are for lists that were
    split, by the first or the last half of what follows ``part``.
    """
    length = F.char_length("word")
    shortest = vocabulary.agg(F.min(length)).first()[0] or 0
    words = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= shortest)
    words = words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    words = words.withColumn("text", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    half = F.floor(F.col("size") / 2).cast("int")
    words = words.withColumn("part", F.left("text", half))
    key = ["size", "backwards", "part"]
    long = words.groupBy(*key).agg(F.count("*").alias("entries")).where(F.col("entries") > LIST_WORDS)
    quarter = F.floor((F.col("size") - half) / 2).cast("int")
    is_long = F.col("entries").isNotNull()
    words = words.join(long, key, "left").withColumn("last", F.explode(F.when(is_long, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    still_open = F.when(F.col("last"), F.right("text", quarter)).otherwise(F.substring("text", half + 1, quarter))
    return words.select(*key, "last", F.when(is_long, still_open).otherwise(F.lit("")).alias("open"), "text", "n")


_KEY = ("size", "backwards", "part", "last", "open")
_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("fewer", pa.int64()), ("form", pa.string())])


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each list how many near words it has there, and the most frequent of them.

    Rows come sorted by list and text. ``fewer`` is the count of ``form`` below zero, so that the
    least pair is the most frequent word, the smaller one of equals.
    """
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "text", "n")), strict=True))
    found = []
    for (size, backwards, part, last, _), entries in groupby(rows, key=lambda row: row[: len(_KEY)]):
        entries = list(entries)
        texts, counts = [row[-2] for row in entries], [row[-1] for row in entries]
        if len(texts) < 2 or all(len(text) > size for text in texts):
            continue
        half, quarter = len(part), (size - size // 2) // 2
        words = [text[::-1] for text in texts] if backwards else texts
        shared = shared_prefixes(texts, half)
        for text, word in zip(texts, words, strict=True):
            near = [
                i
                for i in one_edit_away(text, texts, shared, half)
                # A pair that agrees in both halves is found in one list only.
                if min(len(text), len(texts[i])) == size
                and not (backwards and word[:half] == words[i][:half])
                and not (last and text[half : half + quarter] == texts[i][half : half + quarter])
            ]
            if near:
                found.append((word, len(near), *min((-counts[i], words[i]) for i in near)))
        if len(found) > 10_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _FOUND.types, strict=True)], schema=_FOUND)
            found = []
    if found:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _FOUND.types, strict=True)], schema=_FOUND)


def _roots(links: DataFrame, root: str) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each turn doubles the steps followed."""
    spark, turn, moved = links.sparkSession, 0, True
    links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{root}/0")
    while moved:
        known = spark.read.parquet(f"{root}/{turn}")
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        known.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{root}/{turn}")
        moved = not spark.read.parquet(f"{root}/{turn}").where("moved").isEmpty()
    return spark.read.parquet(f"{root}/{turn}").select("word", "root")


def variants(words: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """Group the spellings of frequent words.

    ``words`` has one row per occurrence in ``word``; other columns are ignored, and so are nulls.
    Words of ``shortest`` characters and ``fewest`` occurrences count. Returns a row for each: ``word``,
    ``n`` occurrences, ``n_near`` words that differ by one character inserted, deleted or replaced,
    ``form``, the most frequent near word (ties: the first by code points) if it is at least five times
    as frequent, else null, with its occurrences ``form_n``, and ``root``, where the forms of forms
    end; a word without a form is its own root. No words give no rows.
    """
    spark, root = words.sparkSession, f"{work_dir(words.sparkSession)}/spelling-{uuid.uuid4().hex}"
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counts.where(F.col("n") >= fewest).write.parquet(f"{root}/vocabulary")
    vocabulary = spark.read.parquet(f"{root}/vocabulary")
    lists = _lists(vocabulary).repartition(*_KEY).sortWithinPartitions(*_KEY, "text")
    found = lists.mapInArrow(_scan_lists, "word string, n_near long, fewer long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("fewer", "form")).alias("best"))
    frequent = -F.col("best.fewer") >= MORE_FREQUENT * F.col("n")
    vocabulary.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.fewer")).alias("form_n"),
    ).write.parquet(f"{root}/forms")
    forms = spark.read.parquet(f"{root}/forms")
    ends = _roots(forms.where("form is not null"), f"{root}/roots")
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
