"""Stored search-result pages and the hit count they show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.functions.text import parse_count, shown_count


def extract_counts(pages: DataFrame) -> DataFrame:
    """Per page: the text of the first result-count span as stored, and its value as BIGINT."""
    return pages.select(
        "page_id", "subfield_id", shown_count("html").alias("shown")
    ).withColumn("result_count", parse_count("shown"))


def latest_good_count(pages: DataFrame) -> DataFrame:
    """Per subfield: the count on its newest good page (status 200, a readable count).

    Newest = greatest fetched_at, ties by greater page_id. Pages are few per subfield, and the
    pick is an aggregate (max_by), so no single group gathers rows in one task.
    """
    counted = pages.select(
        "subfield_id", "page_id", "fetched_at", "status", parse_count(shown_count("html")).alias("n")
    ).where((F.col("status") == 200) & F.col("n").isNotNull())
    return counted.groupBy("subfield_id").agg(
        F.max_by("n", F.struct("fetched_at", "page_id")).alias("page_count")
    )


__all__ = ["extract_counts", "latest_good_count"]
