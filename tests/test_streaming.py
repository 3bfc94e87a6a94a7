"""The streaming question count equals the batch count, for both matching plans and a resume."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oppscore.operators import match
from oppscore.session import work_dir
from oppscore.sources import targets as target_source
from oppscore.streaming.question_volume import run_question_volume


@pytest.mark.parametrize("plan_threshold", [10**9, 0])
def test_stream_with_resume_equals_batch(spark, monkeypatch, data_dir, plan_threshold):
    import uuid

    monkeypatch.setattr(match, "NESTED_LOOP_MAX_TARGETS", plan_threshold)
    base = f"{data_dir}/odd"
    questions = spark.read.parquet(f"{base}/questions.parquet")
    targets = target_source.valid_targets(spark.read.parquet(f"{base}/subfields.parquet"))
    root = f"{work_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    cut = questions.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early = questions.where(F.col("ingested_at") <= F.lit(cut))
    late = questions.where(F.col("ingested_at") > F.lit(cut))
    early.repartition(3).write.parquet(f"{root}/src")
    run_question_volume(spark, f"{root}/src", targets, f"{root}/ckpt", f"{root}/out", files_per_trigger=2)
    late.repartition(3).write.mode("append").parquet(f"{root}/src")
    streamed = run_question_volume(spark, f"{root}/src", targets, f"{root}/ckpt", f"{root}/out", files_per_trigger=2)

    batch = (
        match.match_questions(questions, targets)
        .groupBy("subfield_id", F.to_date(F.date_trunc("month", "asked")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )
    got = Counter(tuple(r) for r in streamed.collect())
    assert got == Counter(tuple(r) for r in batch.collect()) and got


def test_files_delivered_out_of_order_all_count(spark, data_dir):
    import uuid

    questions = spark.read.parquet(f"{data_dir}/odd/questions.parquet")
    targets = target_source.valid_targets(spark.read.parquet(f"{data_dir}/odd/subfields.parquet"))
    root = f"{work_dir(spark)}/test-late-{uuid.uuid4().hex[:8]}"
    cut = questions.agg(F.percentile_approx("ingested_at", [0.33, 0.66])).first()[0]
    parts = [F.col("ingested_at") > F.lit(cut[1]), F.col("ingested_at") <= F.lit(cut[0]), F.col("ingested_at").between(F.lit(cut[0]), F.lit(cut[1]))]
    for part in parts:
        questions.where(part).coalesce(1).write.mode("append").parquet(f"{root}/src")
        streamed = run_question_volume(spark, f"{root}/src", targets, f"{root}/ckpt", f"{root}/out", files_per_trigger=1)
    pairs = match.match_questions(questions, targets)
    assert streamed.agg(F.sum("n_questions")).first()[0] == pairs.select("subfield_id", "question_id").distinct().count() > 0
