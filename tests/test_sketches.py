"""Stored summaries: counts of areas in any span, and medians over all runs so far, within their bounds."""

import bisect

import pytest

import oracle
from oppscore import catalog
from oppscore.operators import sketches
from oppscore.sql import facts as facts_sql


def _close(value: int, exact: int) -> bool:
    return value == exact if exact <= 100 else abs(value - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_spans_of_areas_within_bounds(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    exact = {row[:3]: row[3:] for row in oracle.duck_rows(base, facts_sql.AREA_REACH)}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in catalog.area_reach_approx(spark, base).collect()}
    assert got.keys() == exact.keys() and max(max(counts) for counts in exact.values()) > 0
    for span, counts in exact.items():
        assert all(map(_close, got[span], counts)), (span, got[span], counts)


def test_distinct_counts_are_exact_when_small(spark):
    """Groups of one to 3,000 keys, each pair twice, and unions of groups that share keys."""
    sizes = [1, 2, 15, 99, 100, 101, 3000]
    pairs = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "g int, n int").selectExpr("g", "explode(sequence(1, n)) key")
    summary = sketches.distinct_summary(pairs.unionByName(pairs), ["g"], "key")
    got = {r.g: r.n for r in summary.groupBy("g").agg(sketches.distinct_count().alias("n")).collect()}
    assert all(_close(got[i], n) for i, n in enumerate(sizes))
    small = summary.where("g < 5").agg(sketches.distinct_count().alias("n")).first().n
    assert small == 100 and _close(summary.agg(sketches.distinct_count().alias("n")).first().n, 3000)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_guides_lie_near_the_middle_of_all_rows_so_far(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    rows = catalog.map_layout(spark, base).collect()
    got = {r.month: r for r in catalog.guides_to_date(spark, base).collect()}
    assert got.keys() == {r.run_id[:6] for r in rows}
    for month, guides in got.items():
        upto = [r for r in rows if r.run_id[:6] <= month]
        assert guides.n_rows == len(upto)
        for value, column in ((guides.med_need, "need"), (guides.med_y, "y_log")):
            values = sorted(r[column] for r in upto)
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            middle, slack = (len(values) + 1) / 2, max(1, 0.01 * len(values))
            assert low <= high and low - slack <= middle <= high + slack
