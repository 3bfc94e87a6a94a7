"""Reading the fact and target tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``.

    Column pruning and filters written as comparisons reach the Parquet scan through Catalyst,
    so callers select and filter as late as they like.
    """
    return spark.read.parquet(table_path(base, name))
