"""Ranking matched papers by BM25: rare phrases weigh more, and long texts gain nothing by length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oppscore.functions.numeric import round_half_up
from oppscore.operators import match, terms
from oppscore.operators.rank import rank_within
from oppscore.session import materialize

#: How soon further occurrences stop counting, and how much of a text's length is held against it.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def word_count(text: Column) -> Column:
    """Words of a text, separated by runs of spaces, tabs and line breaks."""
    return F.regexp_count(text, F.lit(r"[^\x09-\x0D\x20]+"))


def bm25_rank(papers: DataFrame, targets: DataFrame) -> DataFrame:
    """Papers with both phrases of a target, by BM25 over the current versions of all papers.

    Columns: subfield_id, paper_id, score (six decimals) and rank within the target, equal scores by
    lower paper_id. Each paper is matched with the distinct phrases of all targets once, which gives
    the number of papers with each phrase as well as how often each paper has it.
    """
    sized = papers.withColumn("words", word_count(match.paper_text()))
    current = sized.groupBy("paper_id").agg(F.max_by("words", "ingested_at").alias("words"))
    papers_in_all, mean = current.agg(F.count(F.lit(1)), F.avg("words")).first()
    phrases = match.single_terms(targets)
    matched = match.match_current(
        sized, phrases, key="paper_id", version="ingested_at", text=match.paper_text(), mode="or", keep=["words"], counts=True
    )
    found = materialize(matched.select("paper_id", "words", F.col("subfield_id").alias("phrase"), F.col("n_core").alias("n")))
    with_phrase = found.groupBy("phrase").agg(F.count(F.lit(1)).alias("with"))
    named = targets.select("subfield_id", "core", "secondary")
    for term in ("core", "secondary"):
        named = named.join(with_phrase.select(F.col("phrase").alias(term), F.col("with").alias(f"with_{term}")), term)

    def part(term: str) -> Column:
        n, f = F.col(f"with_{term}"), F.col(f"n_{term}")
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / F.lit(mean)
        return F.log(1 + (papers_in_all - n + 0.5) / (n + 0.5)) * f * (SATURATION + 1) / (f + SATURATION * length)

    # Two phrases of one paper are a row each, and meet the targets that combine them.
    both = found.groupBy("paper_id", "words").agg(F.collect_list(F.struct("phrase", "n")).alias("phrases"))
    for term in ("core", "secondary"):
        both = both.select("*", F.inline("phrases").alias(term, f"n_{term}"))
    scored = both.join(named, ["core", "secondary"]).select(
        "subfield_id", "paper_id", round_half_up(part("core") + part("secondary"), 6).alias("score")
    )
    return rank_within(scored, ["subfield_id"], [F.desc("score"), F.asc("paper_id")]).select("subfield_id", "paper_id", "score", "rank")
