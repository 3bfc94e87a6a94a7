"""How many facts whole areas have in any span of years, each counted once though subfields overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.operators import match
from oppscore.operators.current import repository_stars
from oppscore.operators.metrics import in_years
from oppscore.operators.sketches import distinct_count, distinct_summary

SOURCES = ("papers", "patents", "repositories")


def yearly_summary(papers: DataFrame, patents: DataFrame, repos: DataFrame, targets: DataFrame, first: int, last: int) -> DataFrame:
    """Per area, source and year the summary that ``spans`` counts from.

    An area is all targets with one secondary term. Papers and patents count by the year in which
    their current version was published, repositories by the year they were created in.
    """
    areas = targets.select("subfield_id", F.col("secondary").alias("area"))
    of_papers = match.match_papers(papers, targets, where=in_years("published", first, last), keep=["published"])
    of_patents = match.match_current(
        patents, targets, key="patent_id", version="ingested_at", text=match.patent_text(), mode="and",
        keep=["published"], where=in_years("published", first, last),
    )
    created = repository_stars(repos).where(in_years("created", first, last)).select("repo_id", "created")
    of_repos = match.match_repositories(repos, targets).join(created, "repo_id")
    found = zip(SOURCES, ("paper_id", "patent_id", "repo_id"), ("published", "published", "created"), (of_papers, of_patents, of_repos), strict=True)
    facts = reduce(
        DataFrame.unionByName,
        [df.select("subfield_id", F.lit(source).alias("source"), F.year(time).alias("year"), F.col(key).alias("key")) for source, key, time, df in found],
    )
    return distinct_summary(facts.join(areas, "subfield_id"), ["area", "source", "year"], "key")


def spans(summary: DataFrame, targets: DataFrame, first: int, last: int) -> DataFrame:
    """papers, patents and repositories of each area in every span of years from ``first`` to ``last``.

    Exact up to ``EXACT_KEYS`` facts, and close above; 0 where nothing matched.
    """
    years = range(first, last + 1)
    every = F.array(*[F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a in years for b in years if a <= b])
    with_span = summary.select("*", F.inline(every)).where("year between first_year and last_year")
    counts = with_span.groupBy("area", "first_year", "last_year").pivot("source", list(SOURCES)).agg(distinct_count())
    areas = targets.select(F.col("secondary").alias("area")).distinct().select("area", F.inline(every))
    return areas.join(counts, ["area", "first_year", "last_year"], "left").fillna(0, list(SOURCES))
