"""Exact duplicates through an extendible-hash index kept in files on shared storage.

Texts are equal when they are the same after each run of white space became one space. The index
has one chain for each key, the hash of a text; different texts that share a key follow one another
in its chain. The directory starts with one bucket for all keys; doubling it looks at one more bit
of the key, and a bucket splits for as long as it holds more chains than its capacity. Buckets lie
in files in key order, so one task owns a range of keys, and with it whole buckets. A document
finds its bucket through the directory, and its text by its place in the chain of its key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oppscore.session import work_dir

#: Chains a bucket holds before it splits, at about 100 bytes each.
BUCKET_CHAINS = 65_536


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def key_of(text: Column, key_bits: int) -> Column:
    """The leading bits of the hash of a normalised text, as a number of the full 64 bits."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits), 64 - key_bits)


def directory(chains: DataFrame, capacity: int, doublings: int) -> DataFrame:
    """The bucket of each cell, a cell being the keys that share their first ``doublings`` bits.

    A cell's bucket is the shortest prefix of it with no more than ``capacity`` chains, which is
    where repeated doubling ends. All prefix lengths are counted in one aggregation. ``depth`` is
    the length of that prefix; a cell that is itself overfull stays one bucket.
    """
    cells = chains.groupBy(F.shiftrightunsigned("key", 64 - doublings).alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(doublings))))
    prefix = F.expr(f"shiftright(cell, {doublings} - depth)")
    sized = levels.withColumn("bucket", prefix).groupBy("depth", "bucket").agg(F.sum("n").alias("size"))
    fits = levels.withColumn("bucket", prefix).join(sized, ["depth", "bucket"])
    fits = fits.where((F.col("size") <= capacity) | (F.col("depth") == doublings))
    return fits.groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("b")).select("cell", "b.depth", "b.bucket")


def cell_of(key: Column, doublings: int) -> Column:
    return F.shiftrightunsigned(key, 64 - doublings)


def build_index(docs: DataFrame, capacity: int = BUCKET_CHAINS, key_bits: int = 64) -> tuple[DataFrame, DataFrame, int]:
    """Write the index of ``docs``; returns its buckets and its directory, as read back from their
    files, and how often the directory doubled.

    Buckets have ``depth``, ``bucket``, ``key`` and ``chain``, the SHA-256 of each different text of
    the key. Texts of a key are compared byte by byte when they are chained. Copies are merged before
    they are sent to the owner of their key, so a text that fills a third of the corpus arrives
    once from each task.
    """
    spark = docs.sparkSession
    root = f"{work_dir(spark)}/exact-index-{uuid.uuid4().hex}"
    texts = docs.select(normalised(F.col("text")).alias("body"))
    chained = texts.groupBy(key_of(F.col("body"), key_bits).alias("key")).agg(F.collect_set("body").alias("bodies"))
    chain = F.array_sort(F.transform("bodies", lambda body: F.sha2(body, 256)))
    chained.select("key", chain.alias("chain")).write.parquet(f"{root}/chains")
    chains = spark.read.parquet(f"{root}/chains")
    doublings = max(4, (16 * chains.count() // capacity).bit_length())
    directory(chains, capacity, doublings).write.parquet(f"{root}/directory")
    cells = spark.read.parquet(f"{root}/directory")
    placed = chains.withColumn("cell", cell_of(F.col("key"), doublings)).join(cells, "cell")
    placed.select("depth", "bucket", "key", "chain").repartitionByRange("key").write.parquet(f"{root}/buckets")
    return spark.read.parquet(f"{root}/buckets"), cells, doublings


def exact_groups(docs: DataFrame, capacity: int = BUCKET_CHAINS, key_bits: int = 64) -> DataFrame:
    """Which row stays of each group of equal texts.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null counts as empty, and all empty
    texts are equal. Returns a row for each row read: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of its group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Rows that repeat a ``doc_id`` with the same text count as copies, each kept if their id is.
    No rows give no rows. ``key_bits`` under 64 makes different texts share keys. The index stays
    below the work folder until its owner removes it.
    """
    buckets, cells, doublings = build_index(docs, capacity, key_bits)
    body = normalised(F.col("text"))
    members = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), key_of(body, key_bits).alias("key"), F.sha2(body, 256).alias("text_sha256")
    )
    addressed = members.withColumn("cell", cell_of(F.col("key"), doublings)).join(cells, "cell")
    found = addressed.join(buckets, ["depth", "bucket", "key"]).withColumn("link", F.array_position("chain", F.col("text_sha256")))
    found = found.select("doc_id", "key", "link", "text_sha256")
    groups = found.groupBy("key", "link").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.join(groups, ["key", "link"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a smaller ``doc_id`` already has. Where one ``doc_id``
    has several texts, each is judged by itself."""
    dropped = exact_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text"))
    same = docs["doc_id"].cast("long").eqNullSafe(dropped["dropped_id"]) & (F.sha2(normalised(docs["text"]), 256) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti")
