"""What the whole jobs write: the run's processed, scored and manifest tables, and the collection's documents."""

import pytest
from pyspark.sql import functions as F

from oppscore import catalog
from oppscore.schemas import METRICS
from oppscore.sinks import files
from oppscore.sources import targets as target_source


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_run_writes_processed_scored_and_manifest(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    scored = catalog.opportunity_map_run(spark, base, run_id="20260102_000000")
    rows = scored.count()
    root = catalog.job_root(spark, "opportunity_map", base)

    def folder(step):
        return files.run_folder(f"{root}/{step}", "20260102_000000")

    processed = spark.read.parquet(folder("processed"))
    merged = catalog.metric_merge(spark, base)
    assert sorted(map(tuple, processed.collect())) == sorted(map(tuple, merged.collect()))
    assert processed.where(F.col("corp_share").isNull()).count() == merged.where(F.col("corp_share").isNull()).count()

    subfields = spark.read.parquet(f"{base}/subfields.parquet")
    manifest = spark.read.parquet(folder("manifest")).first()
    invalid = target_source.quarantine_targets(subfields)[1].count()
    assert manifest["n_targets"] == subfields.count()
    assert manifest["n_invalid"] == invalid > 0
    assert manifest["n_violations"] == target_source.validate_targets(subfields).count()
    assert manifest["n_rows"] == rows == subfields.count() - invalid
    assert spark.read.parquet(folder("quarantine")).count() == invalid


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_collection_writes_its_document_set(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    signals = catalog.collect_signals(spark, base, run_id="20260103_000000")
    n = signals.count()
    back = files.read_raw_signals(spark, catalog.job_root(spark, "collect_signals", base)).where(
        F.col("run_id") == "20260103_000000"
    )
    assert back.count() == n > 0
    assert {r["subfield_count"] for r in back.select("subfield_count").collect()} == {n}
    assert {r["generated_at"] for r in back.select("generated_at").distinct().collect()} == {"2026-01-03T00:00:00"}
    got = sorted((r["subfield_name"], r["paper_count_3yr"]) for r in back.collect())
    assert got == sorted((r["subfield_name"], r["paper_count_3yr"]) for r in signals.collect())


def test_processing_writes_sheet_folders_and_log(spark, data_dir):
    from oppscore.schemas import METRICS, PUBLIC_NAMES

    base = f"{data_dir}/odd"
    rows = catalog.raw_signals_to_table(spark, base)
    n = rows.count()
    root = catalog.job_root(spark, "raw_signals_to_table", base)
    runs = [r["run_id"] for r in rows.select("run_id").distinct().collect()]

    sheet = spark.read.option("header", "true").csv(files.run_folder(f"{root}/combined", runs[0]))
    assert sheet.columns == [PUBLIC_NAMES["subfield"], *[PUBLIC_NAMES[m] for m in METRICS]]
    assert spark.read.option("header", "true").csv(f"{root}/combined").count() == n

    per_subfield = spark.read.option("header", "true").csv(f"{root}/per_subfield")
    slugs = rows.select("run_id", F.translate("subfield", " /", "__").alias("slug")).distinct().count()
    assert per_subfield.select("run_id", "slug").distinct().count() == slugs
    assert per_subfield.count() == n

    long_log = spark.read.parquet(f"{root}/metric_log/long")
    assert long_log.count() >= 10 * n and "logged_at" in long_log.columns
    assert spark.read.parquet(f"{root}/metric_log/missing").count() >= n


def test_sheet_scoring_writes_runs_and_score_log(spark, data_dir):
    base = f"{data_dir}/odd"
    scored = catalog.sheet_to_map(spark, base)
    n = scored.count()
    root = catalog.job_root(spark, "sheet_to_map", base)
    written = spark.read.parquet(f"{root}/scored")
    runs = spark.read.parquet(f"{base}/metric_sheets.parquet").select("run_id").distinct().count()
    assert written.select("run_id").distinct().count() == runs
    assert written.count() == n == spark.read.parquet(f"{base}/metric_sheets.parquet").count()
    log = spark.read.parquet(f"{root}/score_log")
    assert log.select("run_id").distinct().count() == runs and "logged_at" in log.columns


def test_subfield_files_do_not_multiply_with_runs(spark, tmp_path):
    """Five runs of three subfields leave three folders, and a run written again replaces only its own rows."""
    runs = spark.range(15).select(F.format_string("r%d", F.col("id") % 5).alias("run_id"), F.format_string("a/ %d", F.floor(F.col("id") / 5)).alias("subfield"))
    rows = lambda value: runs.withColumns({m: F.lit(value) for m in METRICS})
    root = str(tmp_path / "subfields")
    files.write_per_subfield(rows(1.0), root)
    files.write_per_subfield(rows(2.0).where("run_id = 'r3'"), root)
    assert sorted(files.partitions(spark, root, "slug")) == ["a__0", "a__1", "a__2"]
    written = spark.read.csv(root, header=True).groupBy("run_id", "so_vol").count().collect()
    assert sorted(map(tuple, written)) == [(f"r{i}", "2.0" if i == 3 else "1.0", 3) for i in range(5)]


def test_run_metadata_lies_with_its_signals(spark, tmp_path, odd):
    raw = spark.read.parquet(f"{odd}/raw_signals.parquet")
    files.write_raw_signals(raw, str(tmp_path))
    assert [p.name for p in tmp_path.iterdir() if p.is_dir()] == ["signals"]
    assert files.read_raw_signals(spark, str(tmp_path)).count() == raw.count()
