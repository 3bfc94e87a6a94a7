"""Saved signals of which some are cut off: the others are mapped as if these had never been there."""

from pyspark.sql import functions as F

import oracle
from oppscore.plans import scoring
from oppscore.sinks import files
from oppscore.sources.tables import read_table


def test_broken_lines_are_reported_and_change_no_score(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_signals")
    runs = [r[0] for r in raw.select("run_id").distinct().orderBy("run_id").collect()]
    # The first run loses every record, the others those with an error.
    line = F.to_json(F.struct(*[c for c in raw.columns if c != "run_id"]))
    cut = (F.col("run_id") == runs[0]) | F.col("error").isNotNull()
    saved = raw.select("run_id", F.when(cut, F.left(line, F.floor(F.length(line) / 2).cast("int"))).otherwise(line).alias("value"), cut.alias("cut"))
    saved.select("run_id", "value").write.partitionBy("run_id").text(str(tmp_path / "saved"))
    got = scoring.damaged_signals_to_map(spark, str(tmp_path / "saved"), str(tmp_path / "job"))
    lost = saved.where("cut").select("run_id", "value")
    assert sorted(map(tuple, got.where("broken").collect())) == sorted((r.run_id, True, *[None] * 7) for r in lost.collect())
    kept = spark.read.parquet(str(tmp_path / "job" / "broken")).collect()
    assert sorted((r.run_id, r.text) for r in kept) == sorted(map(tuple, lost.collect()))
    assert all(f"run_id={r.run_id}/" in r.file for r in kept)
    files.write_raw_signals(raw.where(~cut), str(tmp_path / "whole"))
    expected = scoring.saved_signals_to_map(spark, str(tmp_path / "whole"), str(tmp_path / "sheets")).select("run_id", *scoring.DAMAGED_COLUMNS)
    whole = got.where("not broken").drop("broken")
    assert whole.count() > 0 and oracle.normalise(whole.collect()) == oracle.normalise(expected.collect())


def test_only_broken_lines(spark, tmp_path):
    spark.createDataFrame([("r", '{"subfield')], "run_id string, value string").write.partitionBy("run_id").text(str(tmp_path / "saved"))
    got = scoring.damaged_signals_to_map(spark, str(tmp_path / "saved"), str(tmp_path / "job"))
    assert [tuple(r) for r in got.collect()] == [("r", True, *[None] * 7)]


def test_empty_names_survive_sheets(spark, tmp_path):
    names = ["", " ", "N/A", "a/b", '"', "null"]
    rows = spark.createDataFrame([("r", name, 1.5) for name in names], "run_id string, subfield string, paper_count double")
    rows = rows.withColumns({m: F.lit(None).cast("double") for m in scoring.METRICS if m != "paper_count"})
    files.write_processed(rows, str(tmp_path / "sheets"))
    files.write_per_entity(rows, str(tmp_path / "entities"))
    assert {r.subfield for r in files.read_processed(spark, str(tmp_path / "sheets")).collect()} == set(names)
    back = files.read_per_entity(spark, str(tmp_path / "entities")).collect()
    assert {(r.subfield, r.slug) for r in back} == {(n, n.replace("/", "_").replace(" ", "_")) for n in names}
