"""Rules with expected values worked out by hand or with exact fractions."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from oppscore import catalog
from oppscore.functions.numeric import format_thousands, growth
from oppscore.operators.score import SCORED_METRICS, composites, zscore


def test_growth_rounds_exact_halves_away_from_zero(spark):
    pairs = spark.range(1, 401).select(F.col("id").alias("p")).join(spark.range(0, 401).select(F.col("id").alias("q")))
    got = {(r.p, r.q): r.g for r in pairs.select("p", "q", growth("p", "q").alias("g")).collect()}

    def expected(p: int, q: int) -> float:
        exact = Fraction((q - p) * 100, p)
        scaled = (Decimal(abs(exact.numerator) * 100) / Decimal(exact.denominator)).quantize(Decimal(1), ROUND_HALF_UP)
        return float(scaled / 100) * (-1 if exact < 0 else 1)

    assert got[160, 63] == -60.63 and got[160, 183] == 14.38
    assert not {k: (v, expected(*k)) for k, v in got.items() if v != expected(*k)}


def test_large_whole_values_keep_their_digits(spark):
    values = spark.createDataFrame([(float(2**60),), (1e22,), (1234567.0,)], "x double")
    assert [r.t for r in values.select(format_thousands("x").alias("t")).collect()] == [f"{2**60:,}", f"{10**22:,}", "1,234,567"]


def test_metrics_that_cancel_out_score_zero(spark):
    # Corporate share is the complement of the literature rate, so their standard scores cancel.
    rows = [("r", *[float((i * 7) % 11)] * len(SCORED_METRICS)) for i in range(12)]
    df = spark.createDataFrame(rows, ", ".join(["run_id string", *(f"{m} double" for m in SCORED_METRICS)]))
    df = df.withColumn("corp_share", F.lit(10.1) - F.col("npl_rate") * 0.3)
    for large in (False, True):
        scored = composites(zscore(df, ["run_id"], large_runs=large), ["run_id"], large_runs=large)
        linkage = scored.select((F.col("npl_rate_z") + F.col("corp_share_z")).alias("s"), "sil_z").collect()
        assert all(abs(r.s) < 1e-12 and r.sil_z == 0.0 for r in linkage)


def test_round_trips_return_only_their_input(spark, data_dir, tmp_path):
    whole = spark.read.parquet(f"{data_dir}/sf0.001/raw_signals.parquet")
    for size in (30, 7):
        whole.orderBy("run_id", "subfield_name").limit(size).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/raw_signals.parquet")
        for job in (catalog.raw_signals_roundtrip, catalog.processed_roundtrip, catalog.per_entity_roundtrip):
            assert job(spark, str(tmp_path)).count() == size
