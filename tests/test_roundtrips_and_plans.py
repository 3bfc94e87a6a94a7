"""Round trips through the written outputs, approximate counts, and plan shape checks."""

import pytest
from pyspark.sql import functions as F

import oracle
from oppscore import catalog
from oppscore.schemas import METRICS
from oppscore.sources.tables import read_table


def test_raw_signals_roundtrip(spark, sf001):
    back = catalog.raw_signals_roundtrip(spark, sf001)
    raw = read_table(spark, sf001, "raw_signals")
    counts = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("subfield_count"))
    expected = raw.join(counts, "run_id").select(*back.columns)
    a, b = oracle.diff(back.collect(), [tuple(r) for r in expected.collect()])
    assert not a and not b


@pytest.mark.parametrize("name", ["processed_roundtrip", "per_entity_roundtrip"])
def test_processed_roundtrips(spark, sf001, name):
    back = getattr(catalog, name)(spark, sf001)
    rows = catalog.signals_to_row(spark, sf001)
    cols = ["run_id", "subfield", *METRICS]
    a, b = oracle.diff(back.select(*cols).collect(), [tuple(r) for r in rows.select(*cols).collect()])
    assert not a and not b
    if name == "per_entity_roundtrip":
        assert back.where(F.col("slug") != F.translate("subfield", " /", "__")).count() == 0


def test_paper_count_approx_within_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in catalog.count_3yr(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in catalog.paper_count_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v and (v != 0 or approx[k] == 0)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_single_partition_exchange(spark, sf001):
    plan = _plan(catalog.sheet_to_map(spark, sf001))
    assert "SinglePartition" not in plan
    plan = _plan(catalog.quadrant(spark, sf001))
    assert "SinglePartition" not in plan and plan.count("Exchange") <= 2


def test_topk_uses_group_limit_and_no_python(spark, sf001):
    from oppscore.operators import metrics
    from oppscore.sources import targets

    t = targets.valid_targets(read_table(spark, sf001, "subfields"))
    matched = metrics.matched_research_papers(read_table(spark, sf001, "papers"), t)
    df = metrics.citation_intensity(matched, t)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_date_windows_reach_the_scan(spark, sf001):
    from oppscore.operators import metrics

    papers = read_table(spark, sf001, "papers").where(metrics.research_window())
    plan = papers._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "published" in plan.split("PushedFilters")[1][:300]


def test_properties_of_scores(spark, sf001):
    rows = catalog.sheet_to_map(spark, sf001).collect()
    for r in rows:
        assert abs((r.rg + r.tg) - (r.mds_z - r.sil_z)) < 1e-9
        assert 0.1 - 1e-12 <= r.opportunity <= 1.1 + 1e-12
        assert 250 - 1e-9 <= r.bubble_size <= 2200 + 1e-9
        assert 0.0 <= r.gap_color <= 1.0


def test_zscore_is_scale_free(spark, sf001):
    sheets = read_table(spark, sf001, "metric_sheets")
    from oppscore.operators import score
    from oppscore.sources.sheets import processed_load

    base = processed_load(sheets)
    scaled = base.withColumn("so_vol", F.col("so_vol") * 7.5)
    a = score.zscore(base, ["run_id"]).select("so_vol_z").collect()
    b = score.zscore(scaled, ["run_id"]).select("so_vol_z").collect()
    assert [round(x[0], 9) for x in a] == [round(x[0], 9) for x in b]
