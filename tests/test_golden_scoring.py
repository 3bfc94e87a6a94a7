"""The five-row golden scoring case: commas, N/A, a constant column, negative growth."""

import pytest
from pyspark.sql import functions as F

from oppscore.operators import score
from oppscore.schemas import METRICS
from oppscore.sources.sheets import processed_load

# Made-up processed sheet, written as text the way a spreadsheet hands it over.
SHEET = [
    ("Alpha", "102,000", "45.5", "12.5", "1,200", "70", "60", "900", "5.0", "3,400", "20"),
    ("Beta", "8000", "12.25", "-4.0", "300", "20", "60", "0", "0.0", "120", "-10"),
    ("Gamma", "N/A", "N/A", "N/A", "N/A", "N/A", "60", "150", "100.0", "900", "100"),
    ("Delta", "2500", "30", "50", "80", "90", "60", "4,000", "-25", "15,000", "5"),
    ("Epsilon", "400", "3", "0", "5", "0", "60", "20", "0", "10", "0"),
]

EXPECTED = {
    # entity: ri_raw, sil_raw, mds_raw, ri_z, sil_z, mds_z, rg, tg
    "Alpha": (3.623486, 0.913926, -0.489634, 1.510567, 0.913926, -0.215211, -1.725777, 0.596641),
    "Beta": (-1.496299, -0.430083, -2.525827, -0.623780, -0.430083, -1.110186, -0.486406, -0.193698),
    "Gamma": (-2.208117, -0.967686, 2.790225, -0.920525, -0.967686, 1.226398, 2.146923, 0.047161),
    "Delta": (2.104758, 1.451529, 2.505420, 0.877436, 1.451529, 1.101217, 0.223781, -0.574093),
    "Epsilon": (-2.023828, -0.967686, -2.280184, -0.843698, -0.967686, -1.002218, -0.158520, 0.123988),
}

LAYOUT = {
    # entity: research_intensity, opportunity, y_log, bubble_size, gap_color, quadrant
    "Alpha": (452.929733, 1.100000, 2.656989, 2200.000000, 0.000000, "Low Need / High Research"),
    "Beta": (53.591461, 0.424920, 1.737125, 637.070000, 0.320028, "Low Need / Low Research"),
    "Gamma": (39.831000, 0.630654, 1.610990, 1007.375930, 1.000000, "High Need / Low Research"),
    "Delta": (240.472639, 0.100000, 2.382868, 283.087736, 0.503411, "High Need / High Research"),
    "Epsilon": (43.011708, 0.696276, 1.643568, 1146.181293, 0.404694, "Low Need / Low Research"),
}


@pytest.fixture(scope="module")
def scored(spark):
    sheet = spark.createDataFrame(SHEET, ["subfield", *METRICS]).withColumn("run_id", F.lit("r1"))
    rows = score.score(processed_load(sheet), ["run_id"]).collect()
    return {r["subfield"]: r for r in rows}


def test_scores(scored):
    for name, exp in EXPECTED.items():
        r = scored[name]
        got = (r.ri_raw, r.sil_raw, r.mds_raw, r.ri_z, r.sil_z, r.mds_z, r.rg, r.tg)
        assert got == pytest.approx(exp, abs=1e-6), name
        assert r.corp_share_z == 0.0


def test_layout_and_quadrants(scored):
    for name, exp in LAYOUT.items():
        r = scored[name]
        got = (r.research_intensity, r.opportunity, r.y_log, r.bubble_size, r.gap_color)
        assert got == pytest.approx(exp[:5], abs=1e-5), name
        assert r.quadrant == exp[5], name


def test_zones(spark, scored):
    sheet = spark.createDataFrame(SHEET, ["subfield", *METRICS]).withColumn("run_id", F.lit("r1"))
    quads = score.score(processed_load(sheet), ["run_id"])
    zones = score.opportunity_zones(quads, ["run_id"]).collect()
    assert [(z.subfield, z.zone_rank) for z in zones] == [("Gamma", 1)]
