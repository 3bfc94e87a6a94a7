"""Named jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls; each composes the operators of the
library over the tables it reads. Jobs that write tables (runs, round trips, logs) write below the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.functions import numeric, text
from oppscore.functions.time import parse_utc_text, run_id_of
from oppscore.operators import current, match, merge, metrics, proposals, quality, reach, relevance, score, sketches
from oppscore.operators.rank import rank_within
from oppscore.plans import collect as collect_plan
from oppscore.plans import current_tables
from oppscore.plans import processing as processing_plan
from oppscore.plans import review
from oppscore.plans import run as run_plan
from oppscore.plans import scoring as scoring_plan
from oppscore.session import output_root
from oppscore.sinks import files
from oppscore.schemas import METRICS, RAW_METRIC_KEYS
from oppscore.sources import pages as page_source
from oppscore.sources import sheets as sheet_source
from oppscore.sources import signals as signal_source
from oppscore.sources import targets as target_source
from oppscore.sources.tables import read_table

RUN = ["run_id"]

# The run a whole job writes when none is named: the instant the default as-of time stands for.
DEFAULT_RUN_ID = "20260101_000000"


def job_root(spark: SparkSession, name: str, base: str) -> str:
    """Output folder of one job over one input folder (inputs never share outputs)."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark, name)}/{tag}"


def new_root(spark: SparkSession, name: str, base: str) -> str:
    """A folder of this call alone, so nothing an earlier call wrote is read back."""
    return f"{job_root(spark, name, base)}/{uuid.uuid4().hex}"


def fact_tables(spark: SparkSession, base: str) -> run_plan.FactTables:
    return run_plan.FactTables(
        subfields=read_table(spark, base, "subfields"),
        papers=read_table(spark, base, "papers"),
        patents=read_table(spark, base, "patents"),
        questions=read_table(spark, base, "questions"),
        repositories=read_table(spark, base, "repositories"),
    )


def readable_fact_tables(spark: SparkSession, base: str, lost: tuple[str, ...] = ()) -> run_plan.FactTables:
    """The fact tables with None for each ``lost`` or not to be opened; the targets must be there."""

    def opened(name: str) -> DataFrame | None:
        if name in lost:
            return None
        try:
            return read_table(spark, base, name)
        except PySparkException:
            return None

    facts = {name: opened(name) for name in ("papers", "patents", "questions", "repositories")}
    return run_plan.FactTables(subfields=read_table(spark, base, "subfields"), **facts)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _targets(spark: SparkSession, base: str) -> DataFrame:
    return target_source.valid_targets(_t(spark, base, "subfields"))


# ------------------------------------------------------------------ targets


def targets_load(spark: SparkSession, base: str) -> DataFrame:
    return target_source.load_targets(_t(spark, base, "subfields"))


def targets_validate(spark: SparkSession, base: str) -> DataFrame:
    return target_source.validate_targets(_t(spark, base, "subfields"))


def target_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return target_source.target_duplicates(_t(spark, base, "subfields"))


def slug(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "subfields").select("subfield_id", text.slug("name").alias("slug"))


# ------------------------------------------------------------------ current versions


def paper_current(spark: SparkSession, base: str) -> DataFrame:
    folder = job_root(spark, "paper_current", base)
    return current_tables.upsert_papers(spark, folder, _t(spark, base, "papers"))


def patent_current(spark: SparkSession, base: str) -> DataFrame:
    folder = job_root(spark, "patent_current", base)
    return current_tables.upsert_patents(spark, folder, _t(spark, base, "patents"))


def repo_current(spark: SparkSession, base: str) -> DataFrame:
    folder = job_root(spark, "repo_current", base)
    return current_tables.upsert_repositories(spark, folder, _t(spark, base, "repositories"))


# ------------------------------------------------------------------ matching


def match_and(spark: SparkSession, base: str) -> DataFrame:
    return match.match_papers(_t(spark, base, "papers"), _targets(spark, base), keep=[]).select(
        "subfield_id", "paper_id"
    )


def match_or_words(spark: SparkSession, base: str) -> DataFrame:
    return match.match_questions(_t(spark, base, "questions"), _targets(spark, base)).select(
        "subfield_id", "question_id"
    )


def match_or(spark: SparkSession, base: str) -> DataFrame:
    return match.match_repositories(_t(spark, base, "repositories"), _targets(spark, base))


def relevance_rank(spark: SparkSession, base: str) -> DataFrame:
    matched = match.match_papers(_t(spark, base, "papers"), _targets(spark, base), keep=[], relevance=True)
    ranked = rank_within(matched, ["subfield_id"], [F.desc("relevance"), F.asc("paper_id")], name="rank")
    return ranked.select("subfield_id", "paper_id", "relevance", "rank")


def bm25_rank(spark: SparkSession, base: str) -> DataFrame:
    return relevance.bm25_rank(_t(spark, base, "papers"), _targets(spark, base))


# ------------------------------------------------------------------ research area


def count_3yr(spark: SparkSession, base: str) -> DataFrame:
    targets = _targets(spark, base)
    matched = match.match_papers(_t(spark, base, "papers"), targets, where=metrics.research_window(), keep=["published"])
    return metrics.paper_counts(matched, targets).select("subfield_id", "paper_count")


def growth_yoy(spark: SparkSession, base: str) -> DataFrame:
    targets = _targets(spark, base)
    matched = match.match_papers(
        _t(spark, base, "papers"), targets, where=metrics.in_years("published", 2024, 2025), keep=["published"]
    )
    return metrics.paper_counts(matched, targets).select(
        "subfield_id", "count_2024", "count_2025", "paper_growth"
    )


def topk_mean(spark: SparkSession, base: str) -> DataFrame:
    targets = _targets(spark, base)
    matched = metrics.matched_research_papers(_t(spark, base, "papers"), targets)
    return metrics.citation_intensity(matched, targets).select("subfield_id", "n_top", "citation_intensity")


def research_signals(spark: SparkSession, base: str) -> DataFrame:
    return metrics.research_metrics(_t(spark, base, "papers"), _targets(spark, base))


# ------------------------------------------------------------------ patent area


def patent_count_3yr(spark: SparkSession, base: str) -> DataFrame:
    return metrics.patent_counts(_t(spark, base, "patents"), _targets(spark, base))


def corp_share(spark: SparkSession, base: str) -> DataFrame:
    return metrics.patent_metrics(_t(spark, base, "patents"), _targets(spark, base)).select(
        "subfield_id", "n_top", "corp_share"
    )


def npl_rate(spark: SparkSession, base: str) -> DataFrame:
    return metrics.patent_metrics(_t(spark, base, "patents"), _targets(spark, base)).select(
        "subfield_id", "npl_rate"
    )


def patent_signals(spark: SparkSession, base: str) -> DataFrame:
    return metrics.patent_metrics(_t(spark, base, "patents"), _targets(spark, base)).select(
        "subfield_id", "patent_count", "npl_rate", "corp_share"
    )


def _patent_row_facts(patents: DataFrame) -> DataFrame:
    """Per-fetch narrow facts about applicants and cited works, before picking current versions."""
    return patents.select(
        "patent_id",
        "ingested_at",
        *[value.alias(name) for name, value in metrics.applicant_profile().items()],
        F.coalesce(F.array_size("cited_works"), F.lit(0)).cast("bigint").alias("n_cited"),
        text.count_academic("cited_works").alias("n_academic"),
    )


def _current_patent_facts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    facts = _patent_row_facts(_t(spark, base, "patents")).select("patent_id", "ingested_at", *columns)
    return current.latest_by(facts, "patent_id", "ingested_at")


def classify(spark: SparkSession, base: str) -> DataFrame:
    return _current_patent_facts(spark, base, "applicant_class").select("patent_id", "applicant_class")


def assignee_profile(spark: SparkSession, base: str) -> DataFrame:
    columns = ["first_applicant", "applicant_class", "has_cited_works"]
    return _current_patent_facts(spark, base, *columns).select("patent_id", *columns)


def academic_citation(spark: SparkSession, base: str) -> DataFrame:
    return _current_patent_facts(spark, base, "n_cited", "n_academic").select(
        "patent_id", "n_cited", "n_academic", (F.col("n_academic") > 0).alias("cites_academic")
    )


# ------------------------------------------------------------------ market area


def rolling_volume(spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF) -> DataFrame:
    return _market_questions(spark, base, as_of).select("subfield_id", "so_vol")


def _market_questions(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    targets = _targets(spark, base)
    found = metrics.market_questions(_t(spark, base, "questions"), targets, as_of)
    return metrics.question_counts(found, targets, as_of)


def question_volume_calendar(spark: SparkSession, base: str) -> DataFrame:
    return metrics.calendar_question_volume(_t(spark, base, "questions"), _targets(spark, base))


def growth_half_year(spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF) -> DataFrame:
    return _market_questions(spark, base, as_of).select("subfield_id", "previous", "recent", "so_growth")


def need_trend(spark: SparkSession, base: str, first: str = "2024-01-01", last: str = "2026-01-01") -> DataFrame:
    return metrics.need_trend(_t(spark, base, "questions"), _targets(spark, base), first, last)


def _repo_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.repository_metrics(_t(spark, base, "repositories"), _targets(spark, base))


def repo_count_3yr(spark: SparkSession, base: str) -> DataFrame:
    return _repo_metrics(spark, base).select("subfield_id", "repo_count")


def topk_growth(spark: SparkSession, base: str) -> DataFrame:
    return _repo_metrics(spark, base).select("subfield_id", "mean_2024", "mean_2025", "star_growth")


def star_growth_same_repos(
    spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    return metrics.same_repository_growth(_t(spark, base, "repositories"), _targets(spark, base), as_of, days)


def market_signals(spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF) -> DataFrame:
    return metrics.market_metrics(
        _t(spark, base, "questions"), _t(spark, base, "repositories"), _targets(spark, base), as_of
    )


def growth_guard(spark: SparkSession, base: str) -> DataFrame:
    return metrics.tag_growth(_t(spark, base, "questions")).select("tag", "n_2024", "n_2025", "growth")


# ------------------------------------------------------------------ merged table


def metric_merge(spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF) -> DataFrame:
    return merge.metric_merge(
        _targets(spark, base),
        _t(spark, base, "papers"),
        _t(spark, base, "patents"),
        _t(spark, base, "questions"),
        _t(spark, base, "repositories"),
        as_of,
    )


def provenance_last(spark: SparkSession, base: str) -> DataFrame:
    return merge.provenance_last(
        _targets(spark, base),
        _t(spark, base, "papers"),
        _t(spark, base, "patents"),
        _t(spark, base, "questions"),
        _t(spark, base, "repositories"),
    )


def union_failures(spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF) -> DataFrame:
    return merge.union_failures(
        _t(spark, base, "subfields"),
        _t(spark, base, "papers"),
        _t(spark, base, "patents"),
        _t(spark, base, "questions"),
        _t(spark, base, "repositories"),
        as_of,
    )


def subfield_overlap(spark: SparkSession, base: str) -> DataFrame:
    return metrics.subfield_overlap(_t(spark, base, "papers"), _targets(spark, base))


def jurisdiction_share(spark: SparkSession, base: str) -> DataFrame:
    return metrics.jurisdiction_share(_t(spark, base, "patents"), _targets(spark, base))


def top_assignees(
    spark: SparkSession, base: str, limit: int = metrics.TOP_K, date_from: str = "2023-01-01", date_to: str = "2025-12-31"
) -> DataFrame:
    return metrics.top_assignees(_t(spark, base, "patents"), _targets(spark, base), limit, date_from, date_to)


def term_reach(spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF) -> DataFrame:
    f = fact_tables(spark, base)
    return metrics.term_reach(f.papers, f.patents, f.questions, f.repositories, _targets(spark, base), as_of)


def area_reach_approx(spark: SparkSession, base: str, first: int = 2019, last: int = 2025) -> DataFrame:
    """Facts of whole areas in any span of years, from a stored summary per area and year."""
    f, targets = fact_tables(spark, base), _targets(spark, base)
    path = new_root(spark, "area_reach", base)
    reach.yearly_summary(f.papers, f.patents, f.repositories, targets, first, last).write.parquet(path)
    return reach.spans(spark.read.parquet(path), targets, first, last)


def venue_concentration(spark: SparkSession, base: str) -> DataFrame:
    return metrics.venue_concentration(_t(spark, base, "papers"), _targets(spark, base))


def applicant_concentration(spark: SparkSession, base: str) -> DataFrame:
    return metrics.applicant_concentration(_t(spark, base, "patents"), _targets(spark, base))


def html_extract_count(spark: SparkSession, base: str) -> DataFrame:
    return page_source.extract_counts(_t(spark, base, "result_pages"))


def source_fallback(spark: SparkSession, base: str) -> DataFrame:
    subfields = _t(spark, base, "subfields")
    return merge.source_fallback(
        subfields,
        target_source.valid_targets(subfields),
        _t(spark, base, "patents"),
        _t(spark, base, "result_pages"),
    )


# ------------------------------------------------------------------ raw signals


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return signal_source.signals_to_row(_t(spark, base, "raw_signals"))


def signals_to_row(spark: SparkSession, base: str) -> DataFrame:
    return _rows(spark, base)


def raw_signals_load(spark: SparkSession, base: str) -> DataFrame:
    return signal_source.raw_signals_runs(_t(spark, base, "raw_signals"))


def missing_fields(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_fields(_rows(spark, base))


def metric_long(spark: SparkSession, base: str) -> DataFrame:
    long = quality.metric_long(_rows(spark, base))
    files.append(long, f"{job_root(spark, 'metric_log', base)}/long")
    return long


def zero_fill(spark: SparkSession, base: str) -> DataFrame:
    return quality.zero_filled(_rows(spark, base))


def run_manifest(spark: SparkSession, base: str) -> DataFrame:
    raw = _t(spark, base, "raw_signals")
    return quality.run_manifest(signal_source.signals_to_row(raw), raw)


def failure_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.failure_report(_t(spark, base, "raw_signals"))


def run_id_format(spark: SparkSession, base: str) -> DataFrame:
    raw = _t(spark, base, "raw_signals").select("generated_at").distinct()
    return raw.select("generated_at", run_id_of(parse_utc_text("generated_at")).alias("formatted"))


def _metric_cells(spark: SparkSession, base: str, tables: list[tuple[str, list[str]]]) -> DataFrame:
    cells = None
    for name, cols in tables:
        df = _t(spark, base, name)
        part = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("value"))
        cells = part if cells is None else cells.unionByName(part)
    return cells


def clean_numeric(spark: SparkSession, base: str) -> DataFrame:
    cells = _metric_cells(spark, base, [("raw_signals", RAW_METRIC_KEYS), ("metric_sheets", METRICS)])
    return cells.where(F.col("value").isNotNull()).distinct().select(
        "value", numeric.clean_numeric("value").alias("cleaned")
    )


def _sheet_values(spark: SparkSession, base: str) -> DataFrame:
    cells = _metric_cells(spark, base, [("metric_sheets", METRICS)])
    return cells.select(numeric.clean_numeric("value").alias("value")).distinct()


def format_thousands(spark: SparkSession, base: str) -> DataFrame:
    return _sheet_values(spark, base).select("value", numeric.format_thousands("value").alias("text"))


def format_numeric(spark: SparkSession, base: str) -> DataFrame:
    return _sheet_values(spark, base).select("value", numeric.format_numeric("value").alias("text"))


# ------------------------------------------------------------------ processed sheets and scoring


def _sheets(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "metric_sheets")


def processed_load(spark: SparkSession, base: str) -> DataFrame:
    return sheet_source.processed_load(_sheets(spark, base))


def latest_run(spark: SparkSession, base: str) -> DataFrame:
    return sheet_source.latest_run(_sheets(spark, base))


def schema_diff(spark: SparkSession, base: str) -> DataFrame:
    return quality.schema_diff(_sheets(spark, base).columns, spark)


def _big(loaded: DataFrame) -> bool:
    """Whether some run of the sheets is too large for the one-task window plan."""
    return score.has_large_runs(loaded, RUN)


def zscore(spark: SparkSession, base: str) -> DataFrame:
    loaded = processed_load(spark, base)
    zs = score.zscore(loaded, RUN, large_runs=_big(loaded))
    return zs.select("run_id", "subfield", *[f"{m}_z" for m in score.SCORED_METRICS])


def _gaps(spark: SparkSession, base: str, absent=frozenset()) -> tuple[DataFrame, bool]:
    loaded = sheet_source.processed_load(_sheets(spark, base), absent)
    big = _big(loaded)
    zs = score.zscore(loaded, RUN, absent, large_runs=big)
    return score.gap_scores(score.composites(zs, RUN, large_runs=big)), big


def composites(spark: SparkSession, base: str) -> DataFrame:
    loaded = processed_load(spark, base)
    big = _big(loaded)
    comp = score.composites(score.zscore(loaded, RUN, large_runs=big), RUN, large_runs=big)
    return comp.select("run_id", "subfield", "ri_raw", "sil_raw", "mds_raw", "ri_z", "sil_z", "mds_z")


def gap_scores(spark: SparkSession, base: str) -> DataFrame:
    return _gaps(spark, base)[0].select("run_id", "subfield", "mds_z", "ri_z", "sil_z", "rg", "tg")


def score_missing_column(spark: SparkSession, base: str, absent=("corp_share", "star_growth")) -> DataFrame:
    gaps = _gaps(spark, base, frozenset(absent))[0]
    return gaps.select("run_id", "subfield", "mds_z", "ri_z", "sil_z", "rg", "tg")


def minmax_opportunity(spark: SparkSession, base: str) -> DataFrame:
    gaps, big = _gaps(spark, base)
    return score.minmax_opportunity(gaps, RUN, big).select("run_id", "subfield", "tg", "opportunity")


def _layout(spark: SparkSession, base: str) -> tuple[DataFrame, bool]:
    gaps, big = _gaps(spark, base)
    return score.map_layout(score.minmax_opportunity(gaps, RUN, big), RUN, big), big


def map_layout(spark: SparkSession, base: str) -> DataFrame:
    return _layout(spark, base)[0].select(
        "run_id", "subfield", "need", "research_intensity", "y_log", "opportunity", "bubble_size", "gap_color"
    )


QUADRANT_COLUMNS = ["run_id", "subfield", "need", "y_log", "med_need", "med_y", "quadrant"]


def quadrant(spark: SparkSession, base: str) -> DataFrame:
    layout, big = _layout(spark, base)
    return score.quadrant(layout, RUN, large_runs=big).select(*QUADRANT_COLUMNS)


def quadrant_approx(spark: SparkSession, base: str) -> DataFrame:
    layout, big = _layout(spark, base)
    return score.quadrant(layout, RUN, approximate=True, large_runs=big).select(*QUADRANT_COLUMNS)


def guides_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Quadrant guides of all runs up to each month, from a stored summary per run."""
    path = new_root(spark, "run_guides", base)
    sketches.median_summary(map_layout(spark, base), ["run_id"], ["need", "y_log"]).write.parquet(path)
    months = spark.read.parquet(path).withColumn("month", F.left("run_id", F.lit(6)))
    return sketches.medians_to_date(months, "month", {"med_need": "need", "med_y": "y_log"})


def opportunity_zones(spark: SparkSession, base: str) -> DataFrame:
    layout, big = _layout(spark, base)
    quads = score.quadrant(layout, RUN, large_runs=big)
    return score.opportunity_zones(quads, RUN, large_runs=big).select(
        "run_id", "subfield", "need", "research_intensity", "rg", "zone_rank"
    )


def quadrant_stability(spark: SparkSession, base: str) -> DataFrame:
    loaded = processed_load(spark, base)
    placed = score.quadrant_stability(loaded, RUN, large_runs=_big(loaded))
    return placed.select("run_id", "subfield", "quadrant", "n_same", "changed_by")


def latest_known_map(spark: SparkSession, base: str) -> DataFrame:
    return scoring_plan.latest_known_map(_t(spark, base, "raw_signals"))


def paper_count_approx(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_paper_counts(_t(spark, base, "papers"), _targets(spark, base)).select(
        "subfield_id", "paper_count"
    )


# ------------------------------------------------------------------ whole jobs that write


def opportunity_map_run(
    spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, as_of: str = metrics.DEFAULT_AS_OF
) -> DataFrame:
    """The whole run, recomputed and written under ``run_id`` (its folders replaced as a whole)."""
    root = job_root(spark, "opportunity_map", base)
    return run_plan.opportunity_map_run(spark, readable_fact_tables(spark, base), run_id, root, as_of, resume=False)


def canonical_run(
    spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, as_of: str = metrics.DEFAULT_AS_OF
) -> DataFrame:
    """The whole run over entities: a target listed again under a new id weighs once in the scores."""
    facts = readable_fact_tables(spark, base)
    root = job_root(spark, "canonical_run", base)
    targets = target_source.entity_targets(facts.subfields)
    return run_plan.opportunity_map_run(spark, facts, run_id, root, as_of, resume=False, targets=targets)


def run_without_source(
    spark: SparkSession, base: str, lost: tuple[str, ...] = ("patents",), as_of: str = metrics.DEFAULT_AS_OF
) -> DataFrame:
    """The whole run while the ``lost`` fact tables cannot be read: metrics as written, and scores."""
    facts = readable_fact_tables(spark, base, lost)
    if "patents" in lost:
        facts.result_pages = _t(spark, base, "result_pages")
    root = new_root(spark, "run_without_source", base)
    scored = run_plan.opportunity_map_run(spark, facts, DEFAULT_RUN_ID, root, as_of, resume=False)
    scores = scored.select("subfield_id", "mds_z", "ri_z", "sil_z", "rg", "tg", "quadrant")
    processed = spark.read.parquet(files.run_folder(f"{root}/processed", DEFAULT_RUN_ID))
    return processed.select("subfield_id", "name", *METRICS).join(scores, "subfield_id")


def opportunity_history(spark: SparkSession, base: str, years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    return run_plan.opportunity_history(fact_tables(spark, base), list(years))


def opportunity_backtest(spark: SparkSession, base: str, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    return review.opportunity_backtest(fact_tables(spark, base), list(years))


def map_as_known(
    spark: SparkSession, base: str, known_at: str = "2025-10-01 00:00:00", as_of: str = metrics.DEFAULT_AS_OF
) -> DataFrame:
    return review.map_as_known(spark, fact_tables(spark, base), new_root(spark, "map_as_known", base), known_at, as_of)


def opportunity_dossier(
    spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF, limit: int = metrics.TOP_K
) -> DataFrame:
    """The leading facts behind each underserved subfield of a new run."""
    facts = fact_tables(spark, base)
    scored = run_plan.opportunity_map_run(spark, facts, DEFAULT_RUN_ID, new_root(spark, "dossier", base), as_of, resume=False)
    return review.opportunity_dossier(facts, scored, as_of, limit)


def new_targets(
    spark: SparkSession, base: str, as_of: str = metrics.DEFAULT_AS_OF, min_questions: int = 3
) -> DataFrame:
    questions, papers = _t(spark, base, "questions"), _t(spark, base, "papers")
    return proposals.new_targets(_targets(spark, base), questions, papers, as_of, min_questions)


def collect_signals(
    spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, as_of: str = metrics.DEFAULT_AS_OF
) -> DataFrame:
    f = fact_tables(spark, base)
    root = job_root(spark, "collect_signals", base)
    return collect_plan.collect_signals(
        f.subfields, f.papers, f.patents, f.questions, f.repositories, run_id, root, as_of
    )


def raw_signals_to_table(spark: SparkSession, base: str) -> DataFrame:
    root = job_root(spark, "raw_signals_to_table", base)
    return processing_plan.raw_signals_to_table(_t(spark, base, "raw_signals"), root)


def sheet_to_map(spark: SparkSession, base: str) -> DataFrame:
    return scoring_plan.sheet_to_map(spark, _sheets(spark, base), job_root(spark, "sheet_to_map", base))


def score_summary(spark: SparkSession, base: str) -> DataFrame:
    return scoring_plan.score_summary(_sheets(spark, base), job_root(spark, "score_summary", base))


def raw_signals_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    root = new_root(spark, "raw_signals_roundtrip", base)
    files.write_raw_signals(_t(spark, base, "raw_signals"), root)
    return files.read_raw_signals(spark, root)


def processed_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    root = new_root(spark, "processed_roundtrip", base)
    files.write_processed(_rows(spark, base), root)
    return files.read_processed(spark, root)


def per_entity_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    root = new_root(spark, "per_entity_roundtrip", base)
    files.write_per_entity(_rows(spark, base), root)
    return files.read_per_entity(spark, root)
