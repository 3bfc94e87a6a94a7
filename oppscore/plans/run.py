"""The whole run: targets and fact tables to processed metrics, scores, map layout and quadrants.

Steps, each written to its own ``run_id=<id>`` folder below ``root`` and skipped on a restart when
its folder is complete (committed) and every earlier step was skipped too:

1. targets: valid ones go on; invalid ones are quarantined with their violations.
2. processed: the metric table (nulls kept) for the valid targets. A fact table that fails leaves
   its metrics missing and its error in the table ``source_errors``; the run goes on. Lost patent
   counts are taken from stored result pages, where these are given.
3. scored: zero-filled metrics scored as one run, with map layout and quadrant.
4. manifest: counts of targets, violations and rows.

A step that runs replaces its run folder as a whole, so a stopped run restarted any number of
times leaves exactly the rows of one uninterrupted run, and other runs' folders are untouched.
Each step reads the previous step's written output, which also cuts the lineage: a lost executor
recomputes from the last written table, not from the fact tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oppscore.functions.numeric import zero_fill
from oppscore.operators import merge, score
from oppscore.operators.metrics import DEFAULT_AS_OF
from oppscore.schemas import METRICS
from oppscore.session import materialize
from oppscore.sinks import files
from oppscore.sources import targets as target_source

SCORED_COLUMNS = [
    "run_id", "subfield_id", "name", "mds_z", "ri_z", "sil_z", "rg", "tg", "research_intensity",
    "y_log", "opportunity", "bubble_size", "gap_color", "quadrant",
]
STEPS = ("quarantine", "processed", "scored", "manifest")


HISTORY_COLUMNS = ["year", "subfield_id", "name", "mds_z", "ri_z", "sil_z", "rg", "tg", "quadrant", "rg_change"]


@dataclass
class FactTables:
    subfields: DataFrame
    papers: DataFrame | None
    patents: DataFrame | None
    questions: DataFrame | None
    repositories: DataFrame | None
    result_pages: DataFrame | None = None


def _filled(processed: DataFrame) -> DataFrame:
    return processed.withColumns({m: zero_fill(m) for m in METRICS})


def _score_one_run(processed: DataFrame, run_id: str) -> DataFrame:
    filled = _filled(processed).withColumn("run_id", F.lit(run_id))
    # One run holds every valid target, so it grows with the data: its size is measured, and above
    # what one task should hold the statistics are per-run aggregates instead of windows.
    return score.score(filled, ["run_id"], large_runs=None).select(*SCORED_COLUMNS)


def opportunity_history(facts: FactTables, years: list[int]) -> DataFrame:
    """The map of each year, all windows moved to it, and how each research gap changed.

    Every year is standardised by itself. ``rg_change`` compares with the next earlier year listed
    and is null in the first.
    """
    targets = target_source.valid_targets(facts.subfields)
    metrics = merge.metric_history(
        targets, facts.papers, facts.patents, facts.questions, facts.repositories, sorted(set(years))
    )
    scored = score.score(_filled(materialize(metrics)), ["year"], large_runs=None)
    earlier = F.lag("rg").over(Window.partitionBy("subfield_id").orderBy("year"))
    return scored.withColumn("rg_change", F.col("rg") - earlier).select(*HISTORY_COLUMNS)


def opportunity_map_run(
    spark: SparkSession,
    facts: FactTables,
    run_id: str,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    strict: bool = False,
    on_step=None,
    resume: bool = True,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Run (or resume) the whole job for ``run_id``; returns the scored rows of that run.

    ``strict`` fails the run when any target is invalid or any fact table fails. ``on_step(name)`` is called before a
    step does its work (for progress reporting). Without ``resume`` every step is redone.
    ``targets`` are the search definitions to score instead of every valid target.
    """
    folders = {step: files.run_folder(f"{root}/{step}", run_id) for step in STEPS}
    redo, written = not resume, {}

    def needed(step: str) -> bool:
        nonlocal redo
        if redo or not files.is_complete(spark, folders[step]):
            redo = True
            if on_step:
                on_step(step)
        return redo

    valid, invalid = target_source.quarantine_targets(facts.subfields)
    if strict:
        target_source.require_no_violations(target_source.validate_targets(facts.subfields))
    if needed("quarantine"):
        written["quarantine"] = files.write_run(invalid, f"{root}/quarantine", run_id)
    if needed("processed"):
        merged, errors = merge.metric_merge_of_working_sources(
            target_source.valid_targets(facts.subfields) if targets is None else targets,
            facts.papers,
            facts.patents,
            facts.questions,
            facts.repositories,
            as_of,
            facts.result_pages,
        )
        if strict and errors:
            raise ValueError(f"failed sources: {errors}")
        told = spark.createDataFrame(list(errors.items()), "source string, error string")
        files.write_run(told, f"{root}/source_errors", run_id)
        files.write_run(merged, f"{root}/processed", run_id)
    processed = spark.read.parquet(folders["processed"])
    if needed("scored"):
        written["scored"] = files.write_run(_score_one_run(processed, run_id), f"{root}/scored", run_id)
    scored = spark.read.parquet(folders["scored"])
    if needed("manifest"):

        def rows_of(step: str) -> int:
            """Counted while the step wrote them, or read if an earlier run of this job did."""
            return written[step] if step in written else spark.read.parquet(folders[step]).count()

        counts = {
            "n_targets": facts.subfields.count(),
            "n_invalid": rows_of("quarantine"),
            "n_violations": target_source.validate_targets(facts.subfields).count(),
            "n_rows": rows_of("scored"),
        }
        manifest = spark.createDataFrame(
            [(counts["n_targets"], counts["n_invalid"], counts["n_violations"], counts["n_rows"], as_of)],
            "n_targets bigint, n_invalid bigint, n_violations bigint, n_rows bigint, as_of string",
        )
        files.write_run(manifest, f"{root}/manifest", run_id)
    return scored.withColumn("run_id", F.lit(run_id)).select(*SCORED_COLUMNS)
