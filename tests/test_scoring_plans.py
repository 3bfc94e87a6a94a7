"""The large-run scoring plan (aggregates joined back) equals the window plan, medians included."""

import math

import pytest
from pyspark.sql import functions as F

from oppscore import catalog
from oppscore.operators import score
from oppscore.sources import sheets as sheet_source


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


COLS = ["run_id", "subfield", "mds_z", "ri_z", "sil_z", "rg", "tg", "opportunity", "bubble_size",
        "gap_color", "med_need", "med_y", "quadrant"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_large_run_plan_equals_window_plan(spark, data_dir, tables):
    sheets = sheet_source.processed_load(spark.read.parquet(f"{data_dir}/{tables}/metric_sheets.parquet"))
    windowed = score.score(sheets, ["run_id"])
    aggregated = score.score(sheets, ["run_id"], large_runs=True)
    assert _rows(aggregated, COLS) == _rows(windowed, COLS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_large_run_zones_equal_window_zones(spark, data_dir, tables):
    sheets = sheet_source.processed_load(spark.read.parquet(f"{data_dir}/{tables}/metric_sheets.parquet"))
    quads = score.score(sheets, ["run_id"])
    cols = ["run_id", "subfield", "rg", "zone_rank"]
    big = score.opportunity_zones(quads, ["run_id"], large_runs=True)
    assert _rows(big, cols) == _rows(score.opportunity_zones(quads, ["run_id"]), cols)
    assert big.count() > 0


def test_plan_choice_measures_the_largest_run(spark, data_dir):
    sheets = sheet_source.processed_load(spark.read.parquet(f"{data_dir}/odd/metric_sheets.parquet"))
    assert not score.has_large_runs(sheets, ["run_id"])
    assert score.has_large_runs(sheets, ["run_id"], limit=1)


def test_exact_medians_odd_even_ties_and_nulls(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0),       # even: 2.5
            ("b", 5.0), ("b", 5.0), ("b", 1.0),                    # ties: 5.0
            ("c", None), ("c", 7.0),                                # null ignored: 7.0
            ("d", -1.5)]                                           # one row
    df = spark.createDataFrame(rows, "run string, x double")
    got = {r["run"]: r["m"] for r in score.exact_medians(df, ["run"], {"m": "x"}).collect()}
    want = {r["run"]: r["m"] for r in df.groupBy("run").agg(F.median("x").alias("m")).collect()}
    assert got == want == {"a": 2.5, "b": 5.0, "c": 7.0, "d": -1.5}


def test_whole_run_plan_has_no_single_partition_exchange(spark, monkeypatch, data_dir):
    df = catalog.opportunity_map_run(spark, f"{data_dir}/sf0.01")
    assert df.count() > 0
    processed = spark.read.parquet(
        f"{catalog.job_root(spark, 'opportunity_map', data_dir + '/sf0.01')}/processed"
    )
    from oppscore.plans.run import _score_one_run

    monkeypatch.setattr(score, "MAX_WINDOW_RUN_ROWS", 0)
    plan = _score_one_run(processed, "r").select("quadrant")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    # The only windows left run over per-partition segment counts of the median ranking.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("_pid" in line for line in windows)
    assert all(not math.isnan(r["opportunity"]) for r in df.select("opportunity").collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quadrant_approx_within_rank_bound(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    approx = catalog.quadrant_approx(spark, base).collect()
    exact = catalog.quadrant(spark, base).collect()
    runs = {}
    for r in exact:
        runs.setdefault(r.run_id, []).append(r)
    for run_id, rows in runs.items():
        n = len(rows)
        mine = [r for r in approx if r.run_id == run_id]
        for col, med in (("need", "med_need"), ("y_log", "med_y")):
            values = sorted(getattr(r, col) for r in rows)
            m = getattr(mine[0], med)
            ranks = [i + 1 for i, v in enumerate(values) if v == m]
            assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= max(1, 0.01 * n)
        lo_hi = {}
        for col, med in (("need", "med_need"), ("y_log", "med_y")):
            a, e = getattr(mine[0], med), getattr(rows[0], med)
            lo_hi[col] = (min(a, e), max(a, e))
        by_key = {}
        for r in rows:
            by_key.setdefault((r.subfield, r.need, r.y_log), []).append(r.quadrant)
        for r in mine:
            if r.quadrant not in by_key[(r.subfield, r.need, r.y_log)]:
                near = any(lo_hi[c][0] <= getattr(r, c) <= lo_hi[c][1] for c in ("need", "y_log"))
                assert near
