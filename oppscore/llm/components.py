"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of each node in ``links`` (a, b).

    Nodes hand their neighbours to the smallest node they know, in turns to larger and to smaller
    neighbours, until every component is a star around its smallest node. Each turn is written to
    the shared folder, so a lost executor costs one turn.
    """
    spark, root = links.sparkSession, f"{work_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"

    def star(edges: DataFrame, both: bool) -> DataFrame:
        """``edges`` have a > b. Each a links its neighbours to the smallest of them."""
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else edges
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = near.join(least, "a")
        # To all neighbours: the larger ones move; to the smaller ones: they and the node itself.
        out = moved.where("b > a") if both else moved.unionByName(least.select("a", F.col("a").alias("b"), "m"))
        return out.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        edges.write.parquet(f"{root}/{turn}")
        edges = spark.read.parquet(f"{root}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        edges = star(star(edges, True), False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
