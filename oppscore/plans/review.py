"""Judge the opportunity map: by what came later, by what was known before, and fact by fact."""

from __future__ import annotations

from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.functions.numeric import growth
from oppscore.functions.time import in_years, ts_literal
from oppscore.operators import match, metrics, terms
from oppscore.operators.current import current_repositories, repository_stars
from oppscore.operators.rank import top_k
from oppscore.plans import run as run_plan
from oppscore.schemas import HIGH_NEED_LOW_RESEARCH
from oppscore.session import materialize
from oppscore.sources import targets as target_source

#: When a row of each table became known.
ARRIVAL = {
    "subfields": "added_at", "papers": "ingested_at", "patents": "ingested_at", "questions": "ingested_at", "repositories": "snapshot_at",
}


def opportunity_backtest(facts: run_plan.FactTables, years: list[int]) -> DataFrame:
    """How papers and patents grew in each quadrant of a past year's map in the year after it.

    One row per listed year and quadrant that holds a subfield: n_subfields, and papers and patents
    published in that year (``_before``) and the next (``_after``), summed over its subfields, with
    their growth. A fact that several subfields match counts for each of them.
    """
    targets = target_source.valid_targets(facts.subfields)
    places = materialize(run_plan.opportunity_history(facts, years).select("year", "subfield_id", "quadrant"))
    window = in_years("published", min(years), max(years) + 1)
    found = {
        "papers": match.match_papers(facts.papers, targets, where=window, keep=["published"]),
        "patents": match.match_current(
            facts.patents, targets, key="patent_id", version="ingested_at", text=match.patent_text(), mode="and",
            keep=["published"], where=window,
        ),
    }
    sums = {}
    for kind, matched in found.items():
        counts = matched.groupBy("subfield_id", F.year("published").alias("published")).agg(F.count(F.lit(1)).alias("n"))
        # A year's facts are those after the map of the year before, too.
        seen = counts.select("subfield_id", "n", F.posexplode(F.array("published", F.col("published") - 1)).alias("later", "year"))
        of = lambda later: F.sum(F.when(F.col("later") == later, F.col("n")))
        per_target = seen.groupBy("subfield_id", "year").agg(of(0).alias(f"{kind}_before"), of(1).alias(f"{kind}_after"))
        places = places.join(per_target, ["subfield_id", "year"], "left")
        sums |= {name: F.coalesce(F.sum(name), F.lit(0).cast("bigint")).alias(name) for name in (f"{kind}_before", f"{kind}_after")}
    out = places.groupBy("year", "quadrant").agg(F.count(F.lit(1)).alias("n_subfields"), *sums.values())
    return out.select(
        "year", "quadrant", "n_subfields",
        "papers_before", "papers_after", growth("papers_before", "papers_after").alias("paper_growth"),
        "patents_before", "patents_after", growth("patents_before", "patents_after").alias("patent_growth"),
    )


def known_before(facts: run_plan.FactTables, instant: str) -> run_plan.FactTables:
    """The rows of every table that had arrived before ``instant``."""
    tables = {f.name: getattr(facts, f.name) for f in fields(facts) if f.name in ARRIVAL}
    early = {name: df.where(F.col(ARRIVAL[name]) < ts_literal(instant)) for name, df in tables.items() if df is not None}
    return replace(facts, **early)


def map_as_known(spark: SparkSession, facts: run_plan.FactTables, root: str, known_at: str, as_of: str) -> DataFrame:
    """Each subfield of the map as of ``as_of`` beside its place on the map as it stood at ``known_at``.

    The earlier map uses only what had arrived by then; its columns (rg_then, quadrant_then) are null
    for subfields not yet listed, and so is ``changed``. Both runs are written below ``root``.
    """

    def places(name: str, tables: run_plan.FactTables, instant: str) -> DataFrame:
        scored = run_plan.opportunity_map_run(spark, tables, name, f"{root}/{name}", instant, resume=False)
        return scored.select("subfield_id", "name", F.col("rg").alias(f"rg_{name}"), F.col("quadrant").alias(f"quadrant_{name}"))

    then, now = places("then", known_before(facts, known_at), known_at), places("now", facts, as_of)
    changed = (F.col("quadrant_then") != F.col("quadrant_now")).alias("changed")
    return now.join(then.drop("name"), "subfield_id", "left").select(
        "subfield_id", "name", "rg_then", "quadrant_then", "rg_now", "quadrant_now", changed
    )


def opportunity_dossier(facts: run_plan.FactTables, scored: DataFrame, as_of: str, limit: int = metrics.TOP_K) -> DataFrame:
    """The leading facts behind each underserved subfield of ``scored``, the rows of a run.

    Up to ``limit`` of each kind, among those its metrics count: questions by score, repositories by
    stars, papers by relevance, patents by citations; null is lowest, and ties go to the lower id.
    Columns: subfield_id, name, rg, kind, rank, item_id, title, value.
    """
    zones = materialize(scored.where(F.col("quadrant") == HIGH_NEED_LOW_RESEARCH).select("subfield_id", "name", "rg"))
    # Only the underserved subfields are matched.
    targets = materialize(target_source.valid_targets(facts.subfields).join(zones.select("subfield_id"), "subfield_id", "left_semi"))

    asked = facts.questions.select("question_id", "title", "score").dropDuplicates(["question_id"])
    questions = metrics.market_questions(facts.questions, targets, as_of).select("core", "secondary", "question_id").join(asked, "question_id")
    created = repository_stars(facts.repositories).where(metrics.repo_window()).select("repo_id")
    current = current_repositories(facts.repositories).select("repo_id", "full_name", "stars").join(created, "repo_id", "left_semi")
    repositories = terms.repositories_found(facts.repositories, targets).join(current, "repo_id")
    papers = match.match_papers(facts.papers, targets, where=metrics.research_window(), keep=["title"], relevance=True)
    patents = match.match_current(
        facts.patents, targets, key="patent_id", version="ingested_at", text=match.patent_text(), mode="and",
        keep=["title", "cited_by"], where=metrics.patent_window(),
    )
    leading = None
    for kind, matched, key, title, value in (
        ("question", questions, "question_id", "title", "score"),
        ("repository", repositories, "repo_id", "full_name", "stars"),
        ("paper", papers, "paper_id", "title", "relevance"),
        ("patent", patents, "patent_id", "title", "cited_by"),
    ):
        order = [F.desc_nulls_last(value), F.asc(key)]
        if "subfield_id" in matched.columns:
            top = top_k(matched, ["subfield_id"], order, limit, rank="rank")
        else:
            top = terms.leading(matched, targets, key, order, limit, rank="rank")
        top = top.select(
            "subfield_id", F.lit(kind).alias("kind"), "rank", F.col(key).alias("item_id"), F.col(title).alias("title"), F.col(value).cast("bigint").alias("value")
        )
        leading = top if leading is None else leading.unionByName(top)
    return zones.join(leading, "subfield_id").select("subfield_id", "name", "rg", "kind", "rank", "item_id", "title", "value")
