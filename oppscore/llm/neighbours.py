"""Approximate nearest neighbours of vectors by inner product, through a graph of neighbours.

NN-descent builds the graph: a neighbour of a neighbour is likely a neighbour too. Each turn joins
every vector with its neighbours in both directions, compares those with one another, and keeps
the best of each. Queries then walk the graph greedily towards larger inner products. Tight groups
have links among themselves only, so a walk starts at the best of many landmarks spread over the
shard, and at the query's own place if it has one.

Vectors get one more coordinate that brings all to the same length, so near in the graph means a
large inner product; queries have 0 there. Vectors of very different lengths would all look alike
then: those between two powers of two form a band. Bands are dealt into shards of a bounded size,
each with a graph of its own, and a query's answers from all shards are merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oppscore.session import work_dir

#: Vectors in a shard, whose graph one task holds while it answers queries.
SHARD_VECTORS = 65_536
#: Neighbours kept for each vector, and those of each direction that a turn compares.
NEIGHBOURS, COMPARED = 24, 12
TURNS = 7
#: Best vectors a search remembers, those it walks on from at once, and its entry points.
BEAM, STEP, ENTRIES = 768, 16, 256
#: One in so many vectors of a shard is a landmark, which every query is compared with.
LANDMARK_SHARE = 8
#: Queries that walk at once, and the most that one task answers.
QUERY_BLOCK, TASK_QUERIES = 256, 16_384


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, finite throughout, and not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _as_vectors(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` brought to length 1, whatever their scale."""
    scaled = vectors.astype(np.float64)
    scaled /= np.maximum(np.abs(scaled).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the vectors that met at one neighbour; gives each its better ones."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            met = whole.column("met").slice(at, 1000)
            sizes = np.diff(met.offsets.to_numpy())
            flat = met.flatten()
            ids, new, low = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            vectors = np.frombuffer(b"".join(flat.field(3).to_pylist()), np.float16).astype(np.float32).reshape(len(ids), -1)
            place = np.full((len(sizes), sizes.max(initial=1)), -1)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place[row, np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.arange(len(ids))
            x = vectors[place] * (place >= 0)[:, :, None]
            scores = x @ x.transpose(0, 2, 1)
            fresh = new[place] & (place >= 0)
            good = (fresh[:, :, None] | fresh[:, None, :]) & (place >= 0)[:, :, None] & (place >= 0)[:, None, :]
            good &= (scores > low[place][:, :, None]) & (ids[place][:, :, None] != ids[place][:, None, :])
            scores = np.where(good, scores, -np.inf)
            best = np.argsort(-scores, axis=2)[:, :, :4]
            r, i, k = np.nonzero(np.isfinite(np.take_along_axis(scores, best, 2)))
            j = best[r, i, k]
            yield pa.record_batch([ids[place[r, i]], ids[place[r, j]], scores[r, i, j].astype(np.float32)], names=["id", "near", "score"])


def build_graph(vectors: DataFrame, root: str, turns: int = TURNS) -> DataFrame:
    """``id``, ``near`` and ``score`` of the neighbours of each row of ``vectors`` (``shard``,
    ``id``, ``vector``, all of one length). Each turn is written below ``root``."""
    spark = vectors.sparkSession

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            halved = _unit(_as_vectors(b.column("vector"), np.float64)).astype(np.float16)
            yield pa.record_batch([b.column("shard"), b.column("id"), pa.array([v.tobytes() for v in halved], pa.binary())], names=["shard", "id", "vector"])

    vectors.select("shard", "id", "vector").mapInArrow(halves, "shard int, id long, vector binary").write.parquet(f"{root}/vectors")
    short = spark.read.parquet(f"{root}/vectors")
    # To begin with, neighbours by chance: those next in some random orders of hashes.
    starts = None
    for seed in range(COMPARED // 2):
        cell = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, short.count() // 64)))
        order = Window.partitionBy("shard", cell).orderBy(F.xxhash64("id", F.lit(-1 - seed)))
        pairs = short.select("id", F.lead("id").over(order).alias("near")).where("near is not null")
        starts = pairs if starts is None else starts.unionByName(pairs)
    edges = starts.distinct().select("id", "near", F.lit(-1e30).cast("float").alias("score"), F.lit(True).alias("new"))
    for turn in range(turns + 1):
        edges.write.parquet(f"{root}/{turn}")
        edges = spark.read.parquet(f"{root}/{turn}")
        if turn == turns:
            return edges
        picked = lambda at: Window.partitionBy(at).orderBy(F.desc("new"), F.xxhash64("id", "near", F.lit(turn)))
        one_way = lambda at, other: (
            edges.withColumn("r", F.row_number().over(picked(at))).where(F.col("r") <= COMPARED).select(F.col(at).alias("middle"), F.col(other).alias("id"), "new")
        )
        both = one_way("id", "near").unionByName(one_way("near", "id")).groupBy("middle", "id").agg(F.max("new").alias("new"))
        low = edges.groupBy("id").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("score")).otherwise(F.lit(-1e30)).cast("float").alias("low"))
        carried = short.join(low, "id", "left").select("id", F.coalesce("low", F.lit(-1e30)).cast("float").alias("low"), "vector")
        met = both.join(carried, "id").groupBy("middle").agg(F.collect_list(F.struct("id", "new", "low", "vector")).alias("met"))
        found = met.select("met").mapInArrow(_compared, "id long, near long, score float").withColumn("new", F.lit(True))
        old = edges.where(F.col("score") > -1e29).withColumn("new", F.lit(False))
        merged = found.unionByName(old).groupBy("id", "near").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "near"))
        edges = merged.withColumn("r", rank).where(F.col("r") <= NEIGHBOURS).drop("r")


def greedy_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``vectors`` with large inner products for each query, walking ``graph``, which has
    the neighbours' rows of each row and fills up with ``len(vectors)``. ``own`` is the row of each
    query itself, or ``len(vectors)``."""
    n, q = len(vectors), len(queries)
    beam = min(max(BEAM, 2 * k), n)
    vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    graph = np.vstack([graph, np.full((1, graph.shape[1]), n)])
    rows = np.arange(q)[:, None]
    seen = np.zeros((q, n + 1), bool)
    ids, scores, done = np.full((q, beam), n), np.full((q, beam), -np.inf, np.float32), np.ones((q, beam), bool)
    landmarks = np.unique(np.linspace(0, n - 1, max(min(n, ENTRIES), n // LANDMARK_SHARE)).astype(np.int64))
    entries = min(ENTRIES, len(landmarks))
    next_ids = landmarks[np.argpartition(-(queries @ vectors[landmarks].T), entries - 1, axis=1)[:, :entries]]
    next_ids = np.hstack([next_ids, own[:, None]])
    while True:
        next_ids = np.sort(next_ids, axis=1)
        new = ~seen[rows, next_ids] & (next_ids < n)
        new[:, 1:] &= next_ids[:, 1:] != next_ids[:, :-1]
        seen[rows, next_ids] = True
        found = np.where(new, (vectors[next_ids] @ queries[:, :, None])[:, :, 0], -np.inf)
        ids, scores, done = np.hstack([ids, next_ids]), np.hstack([scores, found]), np.hstack([done, ~new])
        best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        ids, scores, done = (np.take_along_axis(x, best, 1) for x in (ids, scores, done))
        if done.all():
            ids[~np.isfinite(scores)] = n
            return ids
        ahead = np.argsort(np.where(done, np.inf, -scores), axis=1)[:, :STEP]
        live = ~np.take_along_axis(done, ahead, 1)
        np.put_along_axis(done, ahead, True, 1)
        next_ids = graph[np.where(live, np.take_along_axis(ids, ahead, 1), n)].reshape(q, -1)


def _answers(k: int):
    def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if shard.num_rows == 0 or asked.num_rows == 0:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        shard = shard.sort_by("id").combine_chunks()
        ids, near = shard["id"].to_numpy(), shard["near"].combine_chunks()
        # Long vectors and long queries would overflow: only directions matter on the walk.
        exact, asked_exact = (_as_vectors(t["vector"].combine_chunks(), np.float64) for t in (shard, asked))
        vectors, queries, asked_ids = _unit(exact), _unit(asked_exact), asked["query_id"].to_numpy()
        own = np.searchsorted(ids, asked_ids)
        own[ids[np.minimum(own, len(ids) - 1)] != asked_ids] = len(ids)
        sizes = np.diff(near.offsets.to_numpy())
        graph = np.full((len(ids), max(1, sizes.max())), len(ids))
        row = np.repeat(np.arange(len(ids)), sizes)
        graph[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.searchsorted(ids, near.flatten().to_numpy())
        out = []
        members = shard["members"].to_pylist()
        for at in range(0, len(queries), QUERY_BLOCK):
            block = slice(at, at + QUERY_BLOCK)
            for i, found in enumerate(greedy_search(vectors, graph, queries[block], own[block], k), at):
                found = found[found < len(ids)]
                scores = (exact[found] * asked_exact[i]).sum(axis=1)
                query = int(asked_ids[i])
                hits = [(-s, m, query) for row, s in zip(found.tolist(), scores.tolist(), strict=True) for m in members[row] if m != query]
                out += sorted(hits)[:k]
        return pa.table([pa.array([h[2] for h in out], pa.int64()), pa.array([h[1] for h in out], pa.int64()), pa.array([-h[0] for h in out], pa.float64())], names=names)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, turns: int = TURNS) -> DataFrame:
    """The ``k`` vectors found nearest to each query by inner product.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller ``vec_id``. A query is not its
    own answer. Vectors that are null, zero, or hold a null or non-finite component take no part,
    as queries neither. Equal vectors are one in the graph and all count as answers. Repeated rows
    count once. Vectors must be of one length; without any there are no rows.
    """
    spark = vectors.sparkSession
    root = f"{work_dir(spark)}/neighbours-{uuid.uuid4().hex}"
    clean = lambda df: df.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), "embedding").dropDuplicates(["id"])
    order = Window.partitionBy("embedding").orderBy("id")
    # The first k + 1 of equal vectors are enough for any query.
    ranked = clean(vectors).withColumn("r", F.row_number().over(order)).where(F.col("r") <= k + 1)
    classes = ranked.groupBy("embedding").agg(F.min("id").alias("id"), F.collect_list("id").alias("members"))
    classes = classes.withColumn("square", F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    classes.write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    classes = classes.withColumn("band", F.floor(F.log2("square") / 2).cast("int"))
    # A row for each power of two between the shortest and the longest vector.
    sizes = classes.groupBy("band").agg(F.count("*").alias("n"), F.max("square").alias("longest")).orderBy("band").collect()
    shards, bands = 0, []
    for band, n, longest in sizes:
        bands.append((band, shards, -(-n // SHARD_VECTORS), longest))
        shards += bands[-1][2]
    bands = F.broadcast(spark.createDataFrame(bands, "band int, first int, parts int, longest double"))
    extra = F.sqrt(F.greatest(F.col("longest") - F.col("square"), F.lit(0.0)))
    placed = classes.join(bands, "band").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("shard"), "id", "members", F.concat("embedding", F.array(extra.cast("float"))).alias("vector")
    )
    edges = build_graph(placed, f"{root}/graph", turns).select("id", "near")
    back = edges.withColumn("r", F.row_number().over(Window.partitionBy("near").orderBy(F.xxhash64("id", "near")))).where(F.col("r") <= NEIGHBOURS)
    linked = edges.unionByName(back.select(F.col("near").alias("id"), F.col("id").alias("near"))).distinct().groupBy("id").agg(F.collect_list("near").alias("near"))
    nodes = placed.join(linked, "id", "left").withColumn("near", F.coalesce("near", F.array().cast("array<long>")))

    asked = clean(queries)
    # Each block of queries gets a copy of every shard: enough blocks to keep all cores busy, and
    # beyond that as few as a task can answer.
    n_asked, wanted = asked.count(), -(-2 * spark.sparkContext.defaultParallelism // max(1, shards))
    blocks = max(1, -(-n_asked // TASK_QUERIES), min(-(-n_asked // QUERY_BLOCK), wanted))
    asked = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.col("id").alias("query_id"),
        F.concat("embedding", F.array(F.lit(0.0).cast("float"))).alias("vector"),
    )
    nodes = nodes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = nodes.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_answers(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
