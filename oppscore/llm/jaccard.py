"""Link documents whose sets of word shingles are nearly equal, and group them by their links.

Shingles are hashed into groups, and a document's counts by group make it a point. The smaller of
two points' coordinates, summed up, bound how many shingles the documents can share. An R-tree of
points keeps the largest coordinates below each node, which bounds whole nodes in the same way, so
most pairs are never looked at; the shingles of those that survive are compared.

One tree over a corpus would have to look at every document for each, since texts of one length
lie close to one another. So the tree is split into cells without losing a link: of two linked
documents, the first few shingles in any fixed order have one in common (few: all but the least
overlap, and one more). Each such shingle is a cell, and shingles that are frequent in the corpus
come last in that order. In a cell of near copies, a first turn compares all with the smallest
document only; documents already connected then are not compared again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oppscore.llm.components import components
from oppscore.llm.words import shingle_bytes, shingles, slices, split_words
from oppscore.session import work_dir

#: Groups that shingles are hashed into, the dimensions of a point.
GROUPS = 64
#: Groups for a closer look at pairs, which long texts need: by few groups they all look alike.
FINE_GROUPS = 1_024
#: Groups by which texts of so many shingles or more are compared within their cells already, once
#: the tree finds them close. A passage that many short texts share is no link between them.
CLOSER = {0: 256, 1_000: FINE_GROUPS}
#: Pairs whose fine points are compared at once, at about 12 kB each.
PAIRS_AT_ONCE = 1_000
#: Points below a leaf of the tree.
LEAF = 32
#: Points of a cell that one task compares at once; larger cells are compared in parts, all with all.
CELL_POINTS = 4_096
#: Counters, by leading bits of the hash, that tell frequent shingles.
COUNTER_BITS = 17
#: Marks, by leading bits of an id's hash, that tell which texts to read again, and how many lie in one row.
MARK_BITS, ROW_BITS = 24, 15


@dataclass(frozen=True)
class Rule:
    """Documents are linked if 100 x shared shingles >= ``percent`` x all shingles of both."""

    words: int
    percent: int

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Shingles that a document of ``size`` shares with any document it is linked to."""
        return -(-self.percent * size // 100)

    def enough(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether documents with ``sizes`` shingles together are linked by ``shared`` ones."""
        return (100 + self.percent) * shared >= self.percent * sizes


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    runs, borders = shingles(split_words(texts), words)
    return [np.unique(runs[a:b]) for a, b in zip(borders, borders[1:])]


def packed_point(shingle_set: np.ndarray, groups: int) -> bytes:
    """Counts by group, a byte each; 255 stands for that many or more."""
    counts = np.bincount((shingle_set % np.uint64(groups)).astype(np.int64), minlength=groups)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def closer_point(shingle_set: np.ndarray) -> bytes:
    """The point of a text by more groups than its place in the tree, and by most for a long text."""
    return packed_point(shingle_set, max(groups for size, groups in CLOSER.items() if len(shingle_set) >= size))


def unpacked_points(column: pa.ChunkedArray | pa.Array, groups: int) -> np.ndarray:
    """Points that never bound a pair too low: full counts become larger than any document."""
    points = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, groups).astype(np.int32)
    return np.where(points == 255, 1 << 24, points)


def _counters(rule: Rule):
    """Counters of a task that stand out from its others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                runs, _ = shingles(split_words(batch.column("text")), rule.words)
                counts += np.bincount((runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
        usual = counts.mean()
        high = np.flatnonzero(counts > 2 * usual + 6 * np.sqrt(usual) + 4)
        yield pa.record_batch([high, counts[high]], names=["counter", "n"])

    return run


def _prefixes(rule: Rule, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = split_words(batch.column("text"))
                runs, borders = shingles(words, rule.words)
                rank = np.where(frequent[(runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], 1 << 40, 0) - shingle_bytes(words, rule.words)
                sets, firsts = [], []
                for a, b in zip(borders, borders[1:]):
                    s, at = np.unique(runs[a:b], return_index=True)
                    sets.append(s)
                    few = len(s) - int(rule.least_overlap(np.int64(len(s)))) + 1 if len(s) else 0
                    firsts.append(s[np.argsort(rank[a:b][at], kind="stable")[:few]].view(np.int64))
                points = pa.array([packed_point(s, GROUPS) for s in sets], pa.binary())
                fine = pa.array([closer_point(s) for s in sets], pa.binary())
                sizes = np.array([len(s) for s in sets], np.int64)
                whole_set = np.array([int((s * (s | np.uint64(1))).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                yield pa.record_batch([batch.column("doc_id"), sizes, whole_set, pa.array(firsts, pa.list_(pa.int64())), points, fine], names=["doc_id", "n_shingles", "whole_set", "cells", "point", "fine"])

    return run


def mark_of(doc: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc), 64 - MARK_BITS)


def marks(docs: DataFrame) -> np.ndarray:
    """Bits, set at the ``mark_of`` each ``doc``: 2 MB however many there are.

    Sent to every task, they pick the texts of ``docs`` and few others where the texts lie, so the
    corpus isn't shuffled to find them.
    """
    mark, row = mark_of(F.col("doc")), 1 << ROW_BITS
    rows = docs.groupBy(F.shiftright(mark, ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(mark % row).alias("bits"))
    out = np.zeros((1 << (MARK_BITS - ROW_BITS), row // 8), np.uint8)
    for r in rows.collect():
        out[r.row] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def _sets(rule: Rule, marked: np.ndarray):
    """Shingle sets of the texts whose ``mark`` is set, and maybe of a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            mark = whole.column("mark").to_numpy()
            chosen = whole.filter(pa.array((marked[mark >> 3] >> (mark & 7) & 1).astype(bool)))
            for batch in slices(chosen, "text"):
                sets = shingle_sets(batch.column("text"), rule.words)
                columns = [[len(s) for s in sets], [packed_point(s, FINE_GROUPS) for s in sets], [s.tobytes() for s in sets]]
                yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary()))], names=["doc", "n", "point", "shingles"])

    return run


def _near_enough(rule: Rule, groups: int):
    """Pairs whose points allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAIRS_AT_ONCE):
                batch = whole.slice(at, PAIRS_AT_ONCE)
                x, y = (unpacked_points(batch.column(c), groups) for c in ("point_a", "point_b"))
                sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
                good = rule.enough(np.minimum(x, y).sum(axis=1, dtype=np.int64), sizes)
                yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good))

    return run


def tree_pairs(points: np.ndarray, sizes: np.ndarray, second: np.ndarray, group: np.ndarray, rule: Rule) -> np.ndarray:
    """Rows (i, j) of points that may be linked, i on the first side and j on the second.

    Points of one ``group`` are connected already and not paired. The tree is packed in order of
    size; from the root down, pairs of nodes whose bound is too low are given up.
    """
    same = not second.any()
    if second.all():
        return np.zeros((0, 2), np.int64)
    sides = [np.arange(len(points))] * 2 if same else [np.flatnonzero(~second), np.flatnonzero(second)]
    sides = [side[np.argsort(sizes[side], kind="stable")] for side in sides]
    levels = []
    for side in sides:
        starts = np.arange(0, len(side), LEAF)
        corners, least = np.maximum.reduceat(points[side], starts), np.minimum.reduceat(sizes[side], starts)
        levels.append([(corners, least)])
        while len(corners) > 1:
            starts = np.arange(0, len(corners), 4)
            corners, least = np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)
            levels[-1].append((corners, least))
    deep = max(map(len, levels))
    for level in levels:
        level.extend([level[-1]] * (deep - len(level)))
    pairs = np.zeros((1, 2), np.int64)
    for depth in range(deep - 1, -1, -1):
        (corner_a, least_a), (corner_b, least_b) = levels[0][depth], levels[1][depth]
        if depth < deep - 1:
            wide = [4 if len(level[depth]) and len(level[depth][0]) != len(level[depth + 1][0]) else 1 for level in levels]
            a = (pairs[:, :1] * wide[0] + np.arange(wide[0]))[:, :, None]
            b = (pairs[:, 1:] * wide[1] + np.arange(wide[1]))[:, None, :]
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            inside = (a < len(corner_a)) & (b < len(corner_b))
            if same:
                inside &= a <= b
            pairs = np.column_stack([a[inside], b[inside]])
        bound = np.minimum(corner_a[pairs[:, 0]], corner_b[pairs[:, 1]]).sum(axis=1, dtype=np.int64)
        pairs = pairs[rule.enough(bound, least_a[pairs[:, 0]] + least_b[pairs[:, 1]])]
    out = [np.zeros((0, 2), np.int64)]
    for a, b in pairs.tolist():
        i, j = sides[0][a * LEAF : (a + 1) * LEAF], sides[1][b * LEAF : (b + 1) * LEAF]
        shared = np.minimum(points[i][:, None, :], points[j][None, :, :]).sum(axis=2, dtype=np.int64)
        good = rule.enough(shared, sizes[i][:, None] + sizes[j][None, :]) & (group[i][:, None] != group[j][None, :])
        if same and a == b:
            good = np.triu(good, 1)
        x, y = np.nonzero(good)
        out.append(np.column_stack([i[x], j[y]]))
    return np.concatenate(out)


def closer_pairs(pairs: np.ndarray, sizes: np.ndarray, fine: pa.ChunkedArray, rule: Rule) -> np.ndarray:
    """``pairs`` without those whose ``closer_point`` rules out a link."""
    if not len(pairs):
        return pairs
    points = fine.to_pylist()
    common = np.array(list(map(len, points)))[pairs].min(axis=1)
    good = np.zeros(len(pairs), bool)
    for groups in np.unique(common).tolist():
        some = np.flatnonzero(common == groups)
        rows, place = np.unique(pairs[some], return_inverse=True)
        # The groups of a coarser point are sums of those of a finer one.
        coarse = np.stack([unpacked_points(pa.array([points[row]]), len(points[row])).reshape(-1, groups).sum(axis=0) for row in rows.tolist()])
        for at in range(0, len(some), PAIRS_AT_ONCE):
            x, y = place.reshape(-1, 2)[at : at + PAIRS_AT_ONCE].T
            few = some[at : at + PAIRS_AT_ONCE]
            good[few] = rule.enough(np.minimum(coarse[x], coarse[y]).sum(axis=1, dtype=np.int64), sizes[pairs[few]].sum(axis=1))
    return pairs[good]


def _cell_pairs(rule: Rule):
    """Candidate pairs of rows sorted by (cell, part_a, part_b); a cell may span batches."""

    def pairs_of(rows: pa.Table) -> pa.RecordBatch:
        found = tree_pairs(unpacked_points(rows["point"], GROUPS), rows["n"].to_numpy(), rows["second"].to_numpy(), rows["group"].to_numpy(), rule)
        found = closer_pairs(found, rows["n"].to_numpy(), rows["fine"], rule)
        docs = rows["doc"].to_numpy()[found]
        return pa.record_batch([docs.min(axis=1, initial=1 << 62), docs.max(axis=1, initial=-(1 << 62))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
            keys = np.column_stack([rows[c].to_numpy() for c in ("cell", "part_a", "part_b")])
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                yield pairs_of(rows.slice(a, b - a))
            rest = rows.slice(int(starts[-1]))
        if rest is not None and rest.num_rows:
            yield pairs_of(rest)

    return run


def _linked(rule: Rule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                total = len(x) + len(y)
                keep.append(bool(rule.enough(min(len(x), len(y)), total)) and bool(rule.enough(len(np.intersect1d(x, y, True)), total)))
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def shared_cells(rows: DataFrame) -> DataFrame:
    """The ``rows`` (``doc``, ``n_shingles``, ``cell``) of cells with several documents, each with its
    cell's ``leader``, the smallest document.

    Near copies have many shingles in common, and so many cells with the same members. These are
    one cell here, named after its members. If others ever share that name, only more pairs are
    compared.
    """
    whole = Window.partitionBy("cell")
    # Half of a hash's bits, so that no sum overflows.
    members = F.sum(F.shiftrightunsigned(F.xxhash64("doc"), 32)).over(whole)
    told = rows.select("doc", "n_shingles", F.min(F.struct("doc", "n_shingles")).over(whole).alias("leader"), F.max("doc").over(whole).alias("last"), members.alias("members"))
    shared = told.where("leader.doc < last")
    return shared.select("doc", "n_shingles", "leader", F.xxhash64("leader.doc", "last", "members").alias("cell")).distinct()


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of each document.

    A document's set holds the distinct runs of ``words`` words of its whole text, in lower case
    for A-Z; a text of fewer words is one run. Two documents are linked if the shared runs are at
    least ``percent`` per cent of all runs of both. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to.

    Null and empty texts have no runs and are linked with nothing; repeated rows are linked like
    other equal texts; other columns are ignored; no rows give no rows.
    """
    rule, spark = Rule(words, percent), docs.sparkSession
    root = f"{work_dir(spark)}/near-copies-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counters = texts.select("text").mapInArrow(_counters(rule), "counter long, n long").select("counter").distinct().collect()
    frequent = np.zeros(1 << COUNTER_BITS, bool)
    frequent[[r.counter for r in counters]] = True

    sets = written(texts.mapInArrow(_prefixes(rule, frequent), "doc_id long, n_shingles long, whole_set long, cells array<long>, point binary, fine binary"), "sets")
    # Documents with one and the same set are one from here on.
    classes = sets.where("n_shingles > 0").groupBy("n_shingles", "whole_set").agg(F.min("doc_id").alias("doc"))
    rows = sets.join(classes.select("doc"), sets.doc_id == F.col("doc"), "left_semi").select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("cells").alias("cell"))
    cells = written(shared_cells(rows), "cells")
    points = sets.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "point", "fine")

    def bounded(pairs: DataFrame, points: DataFrame, groups: int) -> DataFrame:
        side = lambda c: points.select(F.col("doc").alias(c), F.col("n").alias(f"n_{c}"), F.col("point").alias(f"point_{c}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_near_enough(rule, groups), "a long, b long")

    def links(candidates: DataFrame, name: str) -> DataFrame:
        pairs = written(candidates, f"{name}-candidates").distinct()
        members = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
        marked = texts.withColumn("mark", mark_of(F.col("doc_id")))
        found = written(marked.mapInArrow(_sets(rule, marks(members)), "doc long, n long, point binary, shingles binary"), f"{name}-sets")
        closer = written(bounded(pairs, found.drop("shingles"), FINE_GROUPS), f"{name}-closer")
        side = lambda c: found.select(F.col("doc").alias(c), F.col("shingles").alias(f"set_{c}"))
        return written(closer.join(side("a"), "a").join(side("b"), "b").mapInArrow(_linked(rule), "a long, b long"), name)

    n, m = F.col("n_shingles"), F.col("leader.n_shingles")
    sized = cells.where((F.col("doc") > F.col("leader.doc")) & (100 * F.least(n, m) >= percent * F.greatest(n, m)))
    pairs = sized.select(F.col("leader.doc").alias("a"), F.col("doc").alias("b")).distinct()
    to_leader = links(bounded(pairs, points, GROUPS), "to_leader")
    known = components(to_leader)
    # Leaders are done: each was compared with its whole cell.
    grouped = cells.where("doc > leader.doc").join(known.withColumnRenamed("node", "doc"), "doc", "left").select("cell", "doc", F.coalesce("component", "doc").alias("group"))
    whole = Window.partitionBy("cell")
    sized_cells = grouped.select("*", F.count("*").over(whole).alias("n"), F.min("group").over(whole).alias("low"), F.max("group").over(whole).alias("high"))
    open_cells = sized_cells.where("low < high").withColumn("parts", F.ceil(F.col("n") / CELL_POINTS).cast("int"))
    parted = open_cells.withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    parted = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parted = parted.select(
        "cell", "doc", "group", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"), (F.col("part") > F.col("other")).alias("second")
    )
    # Points grow with the corpus, so they are never sent to every task.
    placed = parted.join(points.hint("merge"), "doc").repartition("cell", "part_a", "part_b").sortWithinPartitions("cell", "part_a", "part_b")
    candidates = placed.mapInArrow(_cell_pairs(rule), "a long, b long")
    all_links = to_leader.unionByName(links(candidates, "others"))

    found = classes.join(components(all_links).withColumnRenamed("node", "doc"), "doc", "left")
    found = found.select("n_shingles", "whole_set", F.coalesce("component", "doc").alias("component_id"))
    return sets.join(found, ["n_shingles", "whole_set"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one of the smallest id, of each group of near copies."""
    dropped = near_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
