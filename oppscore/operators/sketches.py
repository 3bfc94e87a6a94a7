"""Small summaries that are stored once and merged later: distinct counts and medians of any selection.

A summary is a row per group. Merging the rows of several groups answers for all of them together,
without reading the rows behind them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oppscore.session import materialize

#: Groups of up to this many distinct keys keep the keys themselves, so their counts are exact.
EXACT_KEYS = 100
#: Size of a distinct-count sketch, as a power of two: counts are within 1 % in two of three cases or more.
COUNT_SKETCH = 14
#: Size of a quantile sketch: ranks are off by about 0.2 % of the rows.
QUANTILE_SKETCH = 2_000


def distinct_summary(pairs: DataFrame, by: list[str], key: str) -> DataFrame:
    """Per group ``by`` what is needed to count its distinct ``key`` values: ``keys`` and ``sketch``.

    ``keys`` holds them all, or null where there are more than ``EXACT_KEYS``. Repeated pairs don't
    matter. No task gathers a large group: only its first few keys and its sketch are brought together.
    """
    pairs = materialize(pairs.select(*by, key))
    sketches = pairs.groupBy(*by).agg(F.hll_sketch_agg(key, COUNT_SKETCH).alias("sketch"))
    place = F.dense_rank().over(Window.partitionBy(*by).orderBy(key))
    first = pairs.withColumn("_place", place).where(F.col("_place") <= EXACT_KEYS + 1)
    keys = first.groupBy(*by).agg(F.collect_set(key).alias("keys"))
    return sketches.join(keys, by).withColumn("keys", F.when(F.size("keys") <= EXACT_KEYS, F.col("keys")))


def distinct_count() -> Column:
    """Aggregate of summary rows: how many distinct keys their groups have together."""
    complete = F.count("keys") == F.count(F.lit(1))
    exact = F.size(F.array_distinct(F.flatten(F.collect_list("keys")))).cast("bigint")
    return F.when(complete, exact).otherwise(F.hll_sketch_estimate(F.hll_union_agg("sketch")))


def median_summary(rows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Per group its number of rows, ``n_rows``, and a quantile sketch of each column under its name."""
    sketches = [F.kll_sketch_agg_double(c, QUANTILE_SKETCH).alias(c) for c in columns]
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *sketches)


def medians_to_date(summaries: DataFrame, time: str, columns: dict[str, str]) -> DataFrame:
    """For each value of ``time`` the medians over all groups up to then, and their ``n_rows``.

    ``columns`` maps the name of each median to its column. A median is a value of its column whose
    rank is near the middle. One row per time is merged in order, so the rows behind don't count.
    """
    merged = {c: F.kll_merge_agg_double(c, QUANTILE_SKETCH).alias(c) for c in columns.values()}
    times = summaries.groupBy(time).agg(F.sum("n_rows").alias("n_rows"), *merged.values())
    so_far = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    medians = [
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(c, QUANTILE_SKETCH).over(so_far), F.lit(0.5)).alias(name)
        for name, c in columns.items()
    ]
    return times.select(time, F.sum("n_rows").over(so_far).alias("n_rows"), *medians)
