"""Collection job: raw signal records of one run, built from the fact tables.

The records carry the metrics as text, the way a collector hands them over (counts and shares as
digits, other values as short decimals, 'N/A' for missing), with the search terms and the arrival time of
the newest fact behind them; the run's document set is written with its metadata record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oppscore.functions.numeric import count_text, plain_text
from oppscore.functions.text import strip_ws
from oppscore.operators import merge
from oppscore.operators.metrics import DEFAULT_AS_OF
from oppscore.schemas import METRICS, RAW_METRIC_KEYS
from oppscore.sinks import files
from oppscore.sources import targets as target_source

# Counts, and shares that are whole by construction: written as plain digits.
WHOLE_METRICS = {"paper_count", "patent_count", "so_vol", "repo_count", "npl_rate", "corp_share"}


def collect_signals(
    subfields: DataFrame,
    papers: DataFrame,
    patents: DataFrame,
    questions: DataFrame,
    repos: DataFrame,
    run_id: str,
    root: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """One raw signal per valid target; written as the run's document set when ``root`` is given."""
    targets = target_source.valid_targets(subfields)
    merged, fresh = merge.merge_with_provenance(targets, papers, patents, questions, repos, as_of)
    fresh = fresh.select("subfield_id", "last_at")
    terms = subfields.select(
        "subfield_id", strip_ws("core_term").alias("core"), strip_ws("secondary_term").alias("secondary")
    )
    texts = [
        (count_text(m) if m in WHOLE_METRICS else plain_text(m)).alias(k)
        for m, k in zip(METRICS, RAW_METRIC_KEYS)
    ]
    signals = (
        merged.join(terms, "subfield_id").join(fresh, "subfield_id", "left").select(
            F.lit(run_id).alias("run_id"),
            "subfield_id",
            F.col("name").alias("subfield_name"),
            "core",
            "secondary",
            *texts,
            "last_at",
        )
    )
    if root is not None:
        generated = F.date_format(F.to_timestamp_ntz(F.lit(run_id), F.lit("yyyyMMdd_HHmmss")), "yyyy-MM-dd'T'HH:mm:ss")
        document = signals.select(
            "run_id",
            generated.alias("generated_at"),
            "subfield_name",
            F.struct("core", "secondary").alias("search_terms"),
            *RAW_METRIC_KEYS,
            F.date_format("last_at", "yyyy-MM-dd'T'HH:mm:ss").alias("scrape_timestamp"),
            F.lit("facts").alias("source"),
            F.lit(None).cast("string").alias("error"),
        )
        files.write_raw_signals(document, root)
    return signals
