"""Ranking inside groups without gathering a group in one task, and bounded top-k.

``top_k`` keeps the first k rows per group with ``row_number() <= k``; Spark plans it with a
WindowGroupLimit on both sides of the shuffle, so each map task forwards at most k rows per
group and a very large group never reaches one task whole.

``rank_within`` numbers every row of its group. Rows are range-partitioned on (group, order), so
a large group spreads over many partitions; within a partition the rows of one group are
contiguous and numbered by their position, and each partition's offset inside the group comes
from a table of per-partition counts (one row per partition and group it holds).

``value_places`` does the same for distinct values and their counts, for medians and shared ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oppscore.session import materialize


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (order must break every tie).

    ``rank`` names a column for their places, from 1.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return (top.withColumn(rank, F.col("_rn").cast("bigint")) if rank else top).drop("_rn")


def rank_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str = "rank",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group by ``order`` (``order`` must break every tie)."""
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Checkpointed so that the counts and the numbered rows below read the very same numbering.
    ranged = materialize(
        df.repartitionByRange(n_parts, *[F.col(g) for g in group], *order)
        .sortWithinPartitions(*[F.col(g) for g in group], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    segments = ranged.groupBy("_pid", *group).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Joined on (partition, group): a group spread over many partitions stays spread.
    ranked = ranged.join(offsets, ["_pid", *group]).withColumn(
        name, F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)
    )
    return ranked.drop("_mid", "_pid", "_first", "_offset")


def value_places(df: DataFrame, group: list[str], value: str, descending: bool = False) -> DataFrame:
    """Per group and distinct ``value``: ``n`` rows have it, ``before`` rows come before it.

    Equal values are counted before they are sorted, so a value that most rows share is one row
    here, where a sort of all rows would put them in one task.
    """
    n_parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order = F.desc(value) if descending else F.asc(value)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    ranged = materialize(
        counts.repartitionByRange(n_parts, *[F.col(g) for g in group], order).withColumn("_pid", F.spark_partition_id())
    )
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid", *group).agg(F.sum("n").alias("_n"))
    offsets = totals.select("_pid", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(offsets, ["_pid", *group])
    return placed.select(*group, value, "n", (F.col("_offset") + F.col("_inside")).alias("before"))
