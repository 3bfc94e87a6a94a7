"""Each job against its reference SQL in DuckDB, on sf0.01 and on the odd tables."""

import pytest

import oracle
from oppscore import catalog
from oppscore.sql import facts as facts_sql
from oppscore.sql import sheets as sheets_sql

NAMES = [
    "targets_load", "targets_validate", "slug", "match_and", "match_or_words", "match_or", "relevance_rank",
    "count_3yr", "growth_yoy", "topk_mean", "research_signals", "patent_count_3yr", "corp_share", "npl_rate",
    "patent_signals", "classify", "assignee_profile", "academic_citation", "rolling_volume", "growth_half_year",
    "repo_count_3yr", "topk_growth", "market_signals", "growth_guard", "html_extract_count", "metric_merge",
    "signals_to_row", "missing_fields", "zero_fill", "metric_long", "raw_signals_load", "run_manifest",
    "failure_report", "run_id_format", "clean_numeric", "format_thousands", "processed_load", "latest_run",
    "schema_diff", "zscore", "composites", "gap_scores", "score_missing_column", "minmax_opportunity",
    "map_layout", "quadrant", "opportunity_zones", "score_summary", "sheet_to_map", "opportunity_map_run",
    "venue_concentration", "applicant_concentration", "union_failures",
    "paper_current", "patent_current", "repo_current", "question_volume_calendar",
    "target_duplicates", "raw_signals_to_table", "source_fallback", "provenance_last",
    "collect_signals", "jurisdiction_share", "top_assignees", "subfield_overlap", "term_reach",
    "star_growth_same_repos", "bm25_rank", "need_trend",
]

SQL_NAMES = {"metric_merge": "METRIC_MERGE_ROWS"}


def reference_sql(name: str) -> str:
    const = SQL_NAMES.get(name, name.upper())
    return getattr(facts_sql, const, None) or getattr(sheets_sql, const)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    base = f"{data_dir}/{tables}"
    rows = getattr(catalog, name)(spark, base).collect()
    spark_only, duck_only = oracle.diff(rows, oracle.duck_rows(base, reference_sql(name)))
    assert not spark_only and not duck_only, (spark_only[:3], duck_only[:3])
