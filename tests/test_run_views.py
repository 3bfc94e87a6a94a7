"""Views built on the whole run and on the scoring: what must hold between them and the plain jobs."""

import pytest

import oracle
from oppscore import catalog
from oppscore.operators import score
from oppscore.schemas import MDS_METRICS, RI_METRICS
from oppscore.sources import sheets, targets

# All names, terms and signals here are made up for the tests.


@pytest.fixture(scope="module")
def scored(spark, odd):
    return catalog.opportunity_map_run(spark, odd).collect()


def test_last_year_of_the_history_is_the_plain_run(spark, odd, scored):
    history = catalog.opportunity_history(spark, odd).collect()
    columns = ["subfield_id", "name", "mds_z", "ri_z", "sil_z", "rg", "tg", "quadrant"]
    pick = lambda rows: oracle.normalise([tuple(r[c] for c in columns) for r in rows])
    assert pick([r for r in history if r.year == 2025]) == pick(scored)
    gaps = {(r.year, r.subfield_id): r.rg for r in history}
    for r in history:
        before = gaps.get((r.year - 1, r.subfield_id))
        assert r.rg_change is None if before is None else r.rg_change == pytest.approx(r.rg - before)


def test_entities_take_the_first_id_and_the_first_valid_terms(spark):
    listed = [(3, " solid CELL\t", "b", "c"), (1, "Solid Cell", None, "x"), (4, "Solid Cell", "d", "e"), (5, "Other", " ", "y")]
    table = spark.createDataFrame(listed, "subfield_id long, name string, core_term string, secondary_term string")
    assert [tuple(r) for r in targets.entity_targets(table).collect()] == [(1, "Solid Cell", "b", "c")]


def test_entities_of_the_run(spark, odd, scored):
    rows = catalog.canonical_run(spark, odd).collect()
    names = [r.name.strip().upper() for r in rows]
    assert len(set(names)) == len(names) and set(names) == {r.name.strip().upper() for r in scored}


def test_run_without_patents_takes_counts_from_pages(spark, odd):
    rows = catalog.run_without_source(spark, odd).collect()
    assert rows and all(r.npl_rate is None and r.corp_share is None and r.sil_z == 0 and r.tg == r.ri_z for r in rows)
    assert any(r.patent_count is not None for r in rows)


@pytest.mark.parametrize("large_runs", [False, True])
def test_stability_equals_one_scoring_per_metric(spark, odd, large_runs):
    run = catalog.latest_run(spark, odd).dropDuplicates(["subfield"])
    got = score.quadrant_stability(sheets.processed_load(run), ["run_id"], large_runs=large_runs).collect()
    places = lambda absent: {
        r.subfield: r.quadrant for r in score.score(sheets.processed_load(run, absent), ["run_id"], absent).collect()
    }
    base, without = places(frozenset()), {m: places(frozenset({m})) for m in RI_METRICS + MDS_METRICS}
    expected = {s: (q, ",".join(m for m, other in without.items() if other[s] != q)) for s, q in base.items()}
    assert {r.subfield: (r.quadrant, r.changed_by) for r in got} == expected
    assert all(r.n_same == 7 - len([m for m in r.changed_by.split(",") if m]) for r in got)
