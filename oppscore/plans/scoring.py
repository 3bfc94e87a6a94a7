"""Scoring job: every run of processed sheets to scores, map coordinates and quadrants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.functions.numeric import zero_fill
from oppscore.operators import score
from oppscore.schemas import METRICS
from oppscore.sinks import files
from oppscore.sources.sheets import processed_load
from oppscore.sources.signals import latest_known, read_signal_lines, signals_to_row

RUN = ["run_id"]

MAP_COLUMNS = [
    "run_id", "subfield", "mds_z", "ri_z", "sil_z", "rg", "tg", "need", "research_intensity", "y_log",
    "opportunity", "bubble_size", "gap_color", "quadrant",
]


DAMAGED_COLUMNS = ["subfield", "mds_z", "ri_z", "sil_z", "rg", "tg", "quadrant"]


def sheet_to_map(spark: SparkSession, sheets: DataFrame, root: str | None = None) -> DataFrame:
    """Scored rows of every sheet row, each within its run.

    With ``root``: the scored table is written partitioned by run_id (replacing only the runs
    scored now) and each run's summary is appended to the score log; the rows returned are read
    back from the written table, so they are computed once.
    """
    scored = score.score(processed_load(sheets), RUN, large_runs=None).select(*MAP_COLUMNS)
    if root is None:
        return scored
    files.write_runs(scored, f"{root}/scored")
    written = spark.read.parquet(f"{root}/scored").select(*MAP_COLUMNS)
    runs = sheets.select("run_id").distinct()
    written = written.join(runs, "run_id", "left_semi")
    files.append(score.score_summary(written, RUN), f"{root}/score_log")
    return written


def saved_signals_to_map(
    spark: SparkSession, documents: str, root: str, sizes: score.BubbleSizes = score.BubbleSizes()
) -> DataFrame:
    """Scores of saved raw-signal documents, without collecting again.

    The documents below ``documents`` become one headed CSV sheet per run below ``root``, with the
    public column names, and only these sheets are scored. One row per signal, failed ones included.
    """
    return _score_signals(spark, files.read_raw_signals(spark, documents), root, sizes)


def _score_signals(spark: SparkSession, raw: DataFrame, root: str, sizes: score.BubbleSizes = score.BubbleSizes()) -> DataFrame:
    """Scores of raw signals by way of the sheets that a run leaves below ``root``."""
    files.write_processed(signals_to_row(raw), root)
    sheets = files.read_processed(spark, root).withColumns({m: zero_fill(m) for m in METRICS})
    return score.score(sheets, RUN, large_runs=None, sizes=sizes).select(
        *[c for c in MAP_COLUMNS if c != "need"]
    )


def damaged_signals_to_map(spark: SparkSession, saved: str, root: str) -> DataFrame:
    """Scores of saved signal lines (``read_signal_lines``), some of which may be damaged.

    One row per record. A broken one has ``broken`` set and no further values, and changes no score of
    its run. What is left of it stays in the table ``broken`` below ``root``, with its run and file.
    """
    read_signal_lines(spark, saved).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    broken = records.where("broken is not null")
    broken.select("run_id", "file", F.col("broken").alias("text")).write.parquet(f"{root}/broken")
    whole = records.where("broken is null")
    out = spark.read.parquet(f"{root}/broken").select("run_id", F.lit(True).alias("broken"))
    if not whole.isEmpty():
        scored = _score_signals(spark, whole, f"{root}/sheets").withColumn("broken", F.lit(False))
        out = out.unionByName(scored, allowMissingColumns=True)
    else:
        out = out.withColumns({c: F.lit(None).cast("string" if c in ("subfield", "quadrant") else "double") for c in DAMAGED_COLUMNS})
    return out.select("run_id", "broken", *DAMAGED_COLUMNS)


def latest_known_map(raw: DataFrame) -> DataFrame:
    """Scores from the latest known value of every metric; the metric columns keep their nulls."""
    known = latest_known(raw).select("subfield", F.struct(*METRICS).alias("known"), *[zero_fill(m).alias(m) for m in METRICS])
    scored = score.score(known.withColumn("run_id", F.lit("latest")), RUN, large_runs=None)
    return scored.select("subfield", "known.*", "mds_z", "ri_z", "sil_z", "rg", "tg", "quadrant")


def score_summary(sheets: DataFrame, root: str | None = None) -> DataFrame:
    """Per-run summary of the scored sheets, appended to the score log when ``root`` is given."""
    loaded = processed_load(sheets)
    big = score.has_large_runs(loaded, RUN)
    gaps = score.gap_scores(score.composites(score.zscore(loaded, RUN, large_runs=big), RUN, large_runs=big))
    summary = score.score_summary(gaps, RUN)
    if root is not None:
        files.append(summary, f"{root}/score_log")
    return summary
