"""Processed metric sheets (all-text tables as read from CSV) and their run selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.functions.numeric import clean_numeric, zero_fill
from oppscore.schemas import METRICS, PUBLIC_NAMES


def processed_load(sheets: DataFrame, absent: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    """Sheets as numbers for scoring: each metric cleaned, then null -> 0.0; repeats stay.

    Metrics named in ``absent`` (or not present in the sheet) are left out, so scoring can treat
    them as contributing zero standard scores.
    """
    present = [m for m in METRICS if m in sheets.columns and m not in absent]
    return sheets.select(
        "run_id", "subfield", *[zero_fill(clean_numeric(m)).alias(m) for m in present]
    )


def read_public_sheet(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """A headed CSV file with the public column names as a sheet that can be scored.

    All cells stay text. Columns the file lacks are left out, and others than the known are ignored.
    """
    sheet = spark.read.csv(path, header=True, multiLine=True, escape='"')
    known = [F.col(f"`{public}`").alias(name) for name, public in PUBLIC_NAMES.items() if public in sheet.columns]
    return sheet.select(F.lit(run_id).alias("run_id"), *known)


def latest_run(sheets: DataFrame) -> DataFrame:
    """Rows of the newest run: run ids are yyyyMMdd_HHmmss texts, so the greatest text is newest.

    The greatest id is a scalar subquery of the same plan; on a table partitioned by run_id the
    equality filter prunes every other run's files.
    """
    newest = sheets.select(F.max("run_id")).scalar()
    return sheets.where(F.col("run_id") == newest)
