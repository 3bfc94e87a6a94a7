"""One digest for a whole dataset, and for each row a proof that it belongs to it.

Rows are hashed into leaves. Runs of ``FAN_OUT`` digests are hashed into one until each group has a
single digest, and the groups' digests are hashed into the root in the same way.

The tree is built by time-forward processing: nodes are visited in the order of their labels
(height, place), and each sends its digest to its parent through a priority queue ordered by label,
so a parent finds all its children's digests at the head of the queue when its turn comes. The
queue is external: it lies in written tables, one for every ``BLOCK_HEIGHT`` levels, and a task
takes from it the messages of one block, a subtree of bounded size. A second sweep visits the nodes
in reverse and hands every child what its parent knows of the way to the root, so each leaf ends up
with its own proof. No group passes through one task, however many rows it has.
"""

from __future__ import annotations

import hashlib
import uuid
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oppscore.session import work_dir

#: Digests that are hashed into one.
FAN_OUT = 3
#: Levels of the tree that one task builds at once.
BLOCK_HEIGHT = 7
BLOCK = FAN_OUT**BLOCK_HEIGHT

PROOF = "array<struct<before string, after string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its count of bytes, a colon and its text; a null as '-'."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings on the way to the root, in order."""
    steps = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(steps, ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def height(n: int) -> int:
    """Levels above ``n`` nodes in a row, within one block."""
    levels = 0
    while n > 1 and levels < BLOCK_HEIGHT:
        n, levels = -(-n // FAN_OUT), levels + 1
    return levels


def build_block(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest over ``digests``, and the children's digests of each node in order of labels."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        parent, run = place // FAN_OUT, [digest]
        while queue and queue[0][0] == level and queue[0][1] // FAN_OUT == parent:
            run.append(heappop(queue)[2])
        children[level + 1, parent] = run
        heappush(queue, (level + 1, parent, hashlib.sha256("".join(run).encode()).hexdigest()))
    return queue[0][2], children


def block_proofs(children: dict[tuple[int, int], list[str]], levels: int, known: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each leaf of a block its siblings up to the root, given those of the block's top node.

    A proof is kept as (step, rest) while it travels down, so that nodes share what they have in common.
    """
    rest = None
    for step in reversed(known):
        rest = (step, rest)
    ways = {(levels, 0): rest}
    for (level, place), run in reversed(children.items()):
        way = ways.pop((level, place))
        for i in range(len(run)):
            ways[level - 1, place * FAN_OUT + i] = (("".join(run[:i]), "".join(run[i + 1 :])), way)
    proofs = []
    for _, way in sorted(ways.items(), key=lambda item: item[0]):
        steps = []
        while way is not None:
            step, way = way
            steps.append(step)
        proofs.append(steps)
    return proofs


def _climb(block: pa.Table) -> pa.Table:
    """One block of a tree to its top node, addressed to the block above."""
    block = block.sort_by("at")
    n = block["n"][0].as_py()
    top, _ = build_block(block["digest"].to_pylist(), height(n))
    row = {"tree": block["tree"][0].as_py(), "at": block["at"][0].as_py() // BLOCK, "n": -(-n // BLOCK), "digest": top}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("digest", pa.string())]))


def _deliver(block: pa.Table, message: pa.Table) -> pa.Table:
    """The nodes of one block with their proofs, given what its top node knows."""
    block = block.sort_by("at")
    levels = height(block["n"][0].as_py())
    _, children = build_block(block["digest"].to_pylist(), levels)
    known = [(step["before"], step["after"]) for step in message["proof"][0].as_py()]
    proofs = block_proofs(children, levels, known)
    steps = [step for proof in proofs for step in proof]
    sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
    borders = np.concatenate([[0], np.cumsum([len(proof) for proof in proofs])]).astype(np.int32)
    out = block.select(["tree", "at", "digest", "row"])
    out = out.append_column("proof", pa.ListArray.from_arrays(borders, pa.StructArray.from_arrays(sides, ["before", "after"])))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([message[name][0].as_py()] * len(block), pa.string()))
    return out


class _Forest:
    """Trees over rows (tree, row, digest), each tree's rows in the order of ``order``."""

    def __init__(self, rows: DataFrame, order: list[str], root: str):
        spark = rows.sparkSession
        rows.write.parquet(f"{root}/rows")
        # Places come from sorted ranges of rows: the place within a range, after all earlier ranges.
        by = ["tree", *order]
        ranged = spark.read.parquet(f"{root}/rows").repartitionByRange(*by).sortWithinPartitions(*by)
        ranged.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{root}/sorted")
        placed = spark.read.parquet(f"{root}/sorted").withColumn("part", F.shiftright("id", 33))
        ranges = placed.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("size"))
        tree = Window.partitionBy("tree")
        earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.select(
            "tree", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n")
        )
        nodes = placed.join(ranges, ["tree", "part"]).select("tree", (F.col("id") + F.col("shift")).alias("at"), "n", "digest", "row")
        nodes.write.parquet(f"{root}/0")
        self.queues = [spark.read.parquet(f"{root}/0")]
        longest = self.queues[0].agg(F.max("n")).first()[0] or 0
        while longest > 1 or len(self.queues) == 1:
            blocks = self.queues[-1].select("tree", "at", "n", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK))
            path = f"{root}/{len(self.queues)}"
            blocks.applyInArrow(_climb, "tree string, at long, n long, digest string").write.parquet(path)
            self.queues.append(spark.read.parquet(path))
            longest = -(-longest // BLOCK)

    def tops(self) -> DataFrame:
        """tree and digest of each tree's top node."""
        return self.queues[-1].select("tree", "digest")

    def proofs(self, known: DataFrame) -> DataFrame:
        """Each row with its proof; ``known`` has tree, proof, subroot and root of every top node."""
        messages = known.withColumn("at", F.lit(0).cast("long"))
        for level in reversed(range(len(self.queues) - 1)):
            nodes = self.queues[level]
            if level > 0:
                nodes = nodes.withColumn("row", F.lit(None).cast("string"))
            added = StructType.fromDDL(f"proof {PROOF}, subroot string, root string")
            schema = StructType([nodes.schema[name] for name in ("tree", "at", "digest", "row")] + added.fields)
            blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK)).cogroup(messages.groupBy("tree", "at"))
            messages = blocks.applyInArrow(_deliver, schema)
        return messages


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, the digest of their group, ``root``, that of all, and ``proof``.

    ``leaf`` names the column with each row's digest (``leaf_digest``), ``group`` a text column and
    ``order`` the column that orders a group's rows; equal ones are ordered by digest. Groups are
    ordered by their names' bytes. A null group is a group of its own and comes first, as a null
    in ``order`` does. Repeated rows are leaves of their own. No rows give no rows. Other columns are
    kept, but for earlier ones named subroot, root or proof.

    ``proof`` lists, from the leaf upwards, the digests before and after it in its run; both are
    empty where a run has one digest only. Intermediate tables stay in the session's work folder.
    """
    root = f"{work_dir(rows.sparkSession)}/merkle-{uuid.uuid4().hex}"
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A mark before each name keeps the null group apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    groups = _Forest(leaves, [f"row.{order}", "digest"], f"{root}/groups")
    subroots = groups.tops().select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    whole = _Forest(subroots, ["row"], f"{root}/whole")
    top = whole.tops().select("tree", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    known = whole.proofs(top).select(F.col("row").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    known.write.parquet(f"{root}/subroots")
    return groups.proofs(rows.sparkSession.read.parquet(f"{root}/subroots")).select("row.*", "subroot", "root", "proof")
