"""Input documents in their own shapes, runs with a failing source, and hand-worked metric rows."""

import json

from pyspark.sql import functions as F

from oppscore import catalog
from oppscore.operators import metrics, rank, score
from oppscore.sources import sheets, targets

# All names, papers, patents and signals here are made up for the tests.


def test_targets_document(spark, tmp_path):
    path = tmp_path / "targets.json"
    path.write_text(json.dumps({"subfields": [{"name": "A", "core_term": " Solid Cell ", "secondary_term": "storage"}, {"name": "B", "core_term": "x"}]}, indent=1))
    read = targets.read_targets_document(spark, str(path))
    assert [tuple(r) for r in targets.valid_targets(read).collect()] == [(1, "A", "solid cell", "storage")]
    assert [tuple(r) for r in targets.validate_targets(read).collect()] == [(2, "secondary_term", "missing")]


def test_public_sheet_can_be_scored(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text('Subfield,Paper Count (3yr),SO Question Vol (12mo),Note\nA,"102,000",5,x\nB,N/A,9,y\n')
    scored = score.score(sheets.processed_load(sheets.read_public_sheet(spark, str(path), "r")), ["run_id"])
    assert {(r.subfield, r.paper_count, r.ri_z, r.mds_z) for r in scored.collect()} == {("A", 102000.0, 1.0, -1.0), ("B", 0.0, -1.0, 1.0)}


def test_run_goes_on_without_a_source(spark, data_dir, tmp_path):
    for name in ("subfields", "papers", "questions", "repositories"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert catalog.opportunity_map_run(spark, str(tmp_path)).count() > 0
    root = catalog.job_root(spark, "opportunity_map", str(tmp_path))
    processed = spark.read.parquet(f"{root}/processed")
    assert processed.where("patent_count is not null or npl_rate is not null or paper_count is null").count() == 0
    assert [(r.source, r.error) for r in spark.read.parquet(f"{root}/source_errors").collect()] == [("patents", "cannot be read")]


def test_places_of_values_that_most_rows_share(spark):
    df = spark.range(1000).select(F.lit("g").alias("g"), F.greatest(F.col("id") - 600, F.lit(0)).alias("v"))
    got = {r.v: (r.n, r.before) for r in rank.value_places(df, ["g"], "v").collect()}
    assert got == {0: (601, 0)} | {v: (1, 600 + v) for v in range(1, 400)}
    down = {r.v: r.before for r in rank.value_places(df, ["g"], "v", descending=True).collect()}
    assert down == {v: 399 - v for v in range(400)}


def test_hand_worked_paper_and_patent_rows(spark):
    wanted = spark.createDataFrame([(1, "A", "solid cell", "storage"), (2, "B", "none", "none")], "subfield_id long, name string, core string, secondary string")
    papers = spark.createDataFrame(
        [
            (1, "Solid cell storage", "solid cell", "2024-05-01", 10, "2024-06-01"),
            (1, "Solid cell storage", "solid cell", "2024-05-01", 30, "2024-07-01"),
            (2, "SOLID CELL", "for storage", "2025-01-01", None, "2025-02-01"),
            (3, "Solid-cell storage", None, "2025-01-01", 99, "2025-02-01"),
            (4, "Solid cell storage", None, "2022-12-31", 99, "2025-02-01"),
        ],
        "paper_id long, title string, abstract string, published string, citation_count long, ingested_at string",
    )
    papers = papers.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("published", "ingested_at")})
    got = {tuple(r) for r in metrics.research_metrics(papers, wanted).collect()}
    assert got == {(1, 2, 15.0, 0.0), (2, 0, 0.0, 0.0)}
    work = "struct(cast(null as string) as doi, '{}' as journal, cast(null as string) as pmid, cast(null as string) as raw)"
    patents = papers.withColumnRenamed("paper_id", "patent_id").withColumnRenamed("citation_count", "cited_by")
    patents = patents.withColumn("applicants", F.expr("if(patent_id = 1, array('Toshiba Corp'), array('John Smith'))"))
    patents = patents.withColumn("cited_works", F.expr(f"if(patent_id = 1, array({work.format('Nature')}), array({work.format('')}))"))
    got = {tuple(r) for r in metrics.patent_metrics(patents, wanted).collect()}
    assert got == {(1, 2, 2, 10.0, 10.0), (2, 0, 0, 0.0, None)}
    assert {tuple(r) for r in metrics.patent_counts(patents, wanted).collect()} == {(1, 2), (2, 0)}
