"""Column names of the processed metric table, its display names and the scoring areas."""

from __future__ import annotations

# The ten metrics of the processed table, in their fixed order (internal snake_case names).
METRICS = [
    "paper_count",
    "citation_intensity",
    "paper_growth",
    "patent_count",
    "npl_rate",
    "corp_share",
    "so_vol",
    "so_growth",
    "repo_count",
    "star_growth",
]

# Keys of the same ten metrics in a raw signal record, in the same order as METRICS.
RAW_METRIC_KEYS = [
    "paper_count_3yr",
    "citation_intensity_avg",
    "paper_growth_rate_yoy",
    "patent_count_3yr",
    "npl_citation_rate",
    "corporate_patent_share",
    "so_question_volume",
    "so_question_growth",
    "github_repo_count_3y",
    "github_star_growth",
]

RAW_TO_METRIC = dict(zip(RAW_METRIC_KEYS, METRICS))

# Display (public) column names of the combined sheet: the key column, then the ten metrics.
PUBLIC_NAMES = {
    "subfield": "Subfield",
    "paper_count": "Paper Count (3yr)",
    "citation_intensity": "Citation Intensity (3yr avg)",
    "paper_growth": "Paper Growth Rate (YoY %)",
    "patent_count": "Patent Count (3yr)",
    "npl_rate": "NPL Citation Rate (3yr %)",
    "corp_share": "Corporate Patent Share (3yr %)",
    "so_vol": "SO Question Vol (12mo)",
    "so_growth": "SO Question Growth (12mo %)",
    "repo_count": "GitHub Repo Count (3Y)",
    "star_growth": "GitHub Star Growth (12mo %)",
}

# Scoring areas: research intensity (RI), science-industry linkage (SIL), market demand (MDS).
# patent_count belongs to no area and is not scored.
RI_METRICS = ["paper_count", "citation_intensity", "paper_growth"]
SIL_METRICS = ["npl_rate", "corp_share"]
MDS_METRICS = ["so_vol", "so_growth", "repo_count", "star_growth"]
SCORED_METRICS = RI_METRICS + SIL_METRICS + MDS_METRICS

# Expected columns of a processed sheet, for schema comparison.
PROCESSED_COLUMNS = ["subfield"] + METRICS

# Quadrant labels of the opportunity map.
HIGH_NEED_LOW_RESEARCH = "High Need / Low Research"
