"""Facts that mention either term of a target, counted by term instead of by target.

Many targets share a term, and each of them has every fact that mentions it, so pairs of targets and
facts can outgrow both tables. Here a fact is found by the distinct *searches* it satisfies: one for
each term, with that term as both ``core`` and ``secondary``, and one for each two terms that a
target combines. A target's facts are then those of its core term and those of its secondary term,
less those of both, which were counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oppscore.operators import match
from oppscore.operators.rank import top_k


def roles(targets: DataFrame) -> DataFrame:
    """(subfield_id, core, secondary, role): a target's searches, for one term ('core', 'secondary') or 'both'."""

    def search(core: str, secondary: str, role: str) -> Column:
        return F.struct(F.col(core).alias("core"), F.col(secondary).alias("secondary"), F.lit(role).alias("role"))

    each = [search("core", "core", "core"), search("secondary", "secondary", "secondary"), search("core", "secondary", "both")]
    return targets.select("subfield_id", F.inline(F.array(*each)))


def searches(targets: DataFrame) -> DataFrame:
    """The distinct searches (core, secondary) of all targets."""
    return roles(targets).select("core", "secondary").distinct()


def terms_found(facts: DataFrame, targets: DataFrame, *, text: Column, mode: str, keep: list[str]) -> DataFrame:
    """(term, *keep) for every fact row and distinct term in it; ``mode`` as in ``match_pairs``."""
    found = match.match_pairs(facts, match.single_terms(targets), text=text, mode=mode, keep=keep)
    return found.withColumnRenamed("subfield_id", "term")


def by_search(found: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """One row per search and fact that satisfies it, from the terms found in the facts' rows.

    The two terms may stand in different rows of a fact. Other columns are the same in all of them.
    """
    others = [F.max(c).alias(c) for c in found.columns if c not in ("term", key)]
    facts = found.groupBy(key).agg(F.collect_set("term").alias("terms"), *others)
    combined = facts.select("*", F.explode("terms").alias("core")).select("*", F.explode("terms").alias("secondary"))
    return combined.drop("terms").join(searches(targets), ["core", "secondary"])


def questions_found(questions: DataFrame, targets: DataFrame, where: Column | None = None) -> DataFrame:
    """Questions by search: those with all words of a term, or of both."""
    found = terms_found(
        questions if where is None else questions.where(where), targets,
        text=match.question_text(), mode="or_words", keep=["question_id", "asked", "ingested_at"],
    )
    return by_search(found, targets, "question_id")


def repositories_found(repos: DataFrame, targets: DataFrame) -> DataFrame:
    """Repositories by search: those any of whose observations mentions a term, or both terms."""
    found = terms_found(repos, targets, text=match.repository_text(), mode="or", keep=["repo_id"])
    return by_search(found, targets, "repo_id")


def in_either(sums: DataFrame, targets: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Counts or sums per search as those of each target's facts, which mention either of its terms."""
    signed = [F.sum(F.when(F.col("role") == "both", -F.col(c)).otherwise(F.col(c))).alias(c) for c in columns]
    return roles(targets).join(sums, ["core", "secondary"]).groupBy("subfield_id", *(by or [])).agg(*signed)


def leading(
    found: DataFrame, targets: DataFrame, key: str, order: list[Column], k: int, by: list[str] | None = None, rank: str | None = None
) -> DataFrame:
    """The first ``k`` facts of each target by ``order``: they are among the first ``k`` of its two terms."""
    by = by or []
    of_term = top_k(found.where("core = secondary"), ["core", *by], order, k).drop("secondary")
    terms = roles(targets).where("role <> 'both'").select("subfield_id", "core")
    of_both = terms.join(of_term, "core").drop("core").dropDuplicates(["subfield_id", key])
    return top_k(of_both, ["subfield_id", *by], order, k, rank=rank)
