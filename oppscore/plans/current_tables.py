"""Current-version tables kept by upserts: one row per key, the latest fetch wins.

A table is a series of committed versions ``version=<n>`` below its folder; an upsert reads the
newest complete version, merges the new rows in, and commits the next version. Readers always see
a complete version, a stopped upsert leaves only an uncommitted folder that the next upsert
replaces, and re-applying rows yields the same rows again (the latest fetch is a maximum, so it
is idempotent and order-free).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oppscore.operators import current
from oppscore.sinks import files


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(map(int, files.partitions(spark, folder, "version"))) if files.exists(spark, folder) else []


def latest_version(spark: SparkSession, folder: str) -> int | None:
    complete = [v for v in _versions(spark, folder) if files.is_complete(spark, f"{folder}/version={v}")]
    return complete[-1] if complete else None


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    v = latest_version(spark, folder)
    return None if v is None else spark.read.parquet(f"{folder}/version={v}")


def upsert(
    spark: SparkSession,
    folder: str,
    updates: DataFrame,
    pick: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``updates`` into the current table at ``folder`` and return the new version.

    ``pick`` reduces any set of rows to one row per key (the latest fetch).
    """
    existing = read_current(spark, folder)
    merged = pick(updates if existing is None else existing.unionByName(updates.select(*existing.columns)))
    last = max(_versions(spark, folder), default=0)
    target = f"{folder}/version={last + 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_papers(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    return upsert(spark, folder, rows, current.current_papers)


def upsert_patents(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    return upsert(spark, folder, rows, current.current_patents)


def upsert_repositories(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    return upsert(spark, folder, rows, current.current_repositories)
