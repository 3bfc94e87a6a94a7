"""Current version of re-fetched records: one row per key, its latest fetch.

All three pickers are single hash aggregates (``max_by``) keyed by the record id. Partial
aggregation runs before the shuffle, so a key fetched very many times costs one row per map task,
not one task holding all its fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (rows equal there must be equal copies)."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_keys(df: DataFrame, key: str, version: str) -> DataFrame:
    """(key, greatest version) per key, from the two narrow columns only."""
    return df.groupBy(key).agg(F.max(version).alias("_current"))


def current_papers(papers: DataFrame) -> DataFrame:
    """One row per paper_id: its fetch with the greatest ingested_at, all columns."""
    return latest_by(papers, "paper_id", "ingested_at").select(*papers.columns)


def current_patents(patents: DataFrame) -> DataFrame:
    """One row per patent_id: its fetch with the greatest ingested_at, nested columns kept."""
    return latest_by(patents, "patent_id", "ingested_at").select(*patents.columns)


def current_repositories(repos: DataFrame) -> DataFrame:
    """One row per repo_id: the observation with the greatest snapshot_at, then greatest stars.

    Stars compare with null lowest. Tied observations agree except that description or language
    may be null in some; the non-null value wins when any tied row has one.
    """
    rank = F.struct("snapshot_at", "stars")
    fixed = [c for c in repos.columns if c not in ("repo_id", "description", "language")]
    return repos.groupBy("repo_id").agg(
        F.max_by(F.struct(*fixed), rank).alias("_row"),
        F.max_by("description", F.struct(rank, F.col("description").isNotNull())).alias("description"),
        F.max_by("language", F.struct(rank, F.col("language").isNotNull())).alias("language"),
    ).select("repo_id", *[F.col(f"_row.{c}").alias(c) for c in fixed], "description", "language").select(
        *repos.columns
    )


def repository_stars(repos: DataFrame) -> DataFrame:
    """Per repo_id: created time and current stars (latest snapshot, largest stars; null as 0)."""
    return repos.groupBy("repo_id").agg(
        F.max("created").alias("created"),
        F.coalesce(
            F.max_by("stars", F.struct("snapshot_at", "stars")), F.lit(0).cast("bigint")
        ).alias("stars"),
        F.max("snapshot_at").alias("snapshot_at"),
    )


def values_at(df: DataFrame, key: str, time: str, value: str, instants: dict[str, Column]) -> DataFrame:
    """As-of values: per ``key`` its latest non-null ``value`` before each instant, named as given.

    The largest value of those observed at the same time; null where there is none yet. All instants
    come from one aggregate, so no observation is joined with the instants.
    """
    seen = {name: F.when((F.col(time) < at) & F.col(value).isNotNull(), F.struct(time, value)) for name, at in instants.items()}
    return df.groupBy(key).agg(*[F.max(latest)[value].alias(name) for name, latest in seen.items()])
