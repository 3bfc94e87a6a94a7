"""Targets that share a term share what is found by it, and still count their own facts."""

import uuid

from pyspark.sql import functions as F

from oppscore.operators import match, metrics, relevance, terms
from oppscore.session import work_dir
from oppscore.sinks import files
from oppscore.streaming.question_volume import run_question_volume

N = 40


def _targets(spark):
    return spark.range(N).select(
        F.col("id").alias("subfield_id"), F.lit("any").alias("name"),
        F.format_string("<%d>", "id").alias("core"), F.lit("water").alias("secondary"),
    )


def _questions(spark):
    """Question i mentions the core term of target i, and every other one the shared term; made up for the test."""
    at = F.lit("2025-11-05 10:00:00").cast("timestamp_ntz")
    title = F.format_string("<%d> %s", "id", F.when(F.col("id") % 2 == 0, "water").otherwise("-"))
    return spark.range(N).select(
        F.col("id").alias("question_id"), title.alias("title"), F.lit("").alias("body"), F.array().cast("array<string>").alias("tags"),
        at.alias("asked"), F.lit(1).cast("bigint").alias("score"), F.lit(0).cast("bigint").alias("answer_count"), at.alias("ingested_at"),
    )


def test_stream_keeps_a_shared_term_once(spark):
    targets, root = _targets(spark), f"{work_dir(spark)}/test-terms-{uuid.uuid4().hex[:8]}"
    _questions(spark).coalesce(1).write.parquet(f"{root}/src")
    counts = run_question_volume(spark, f"{root}/src", targets, f"{root}/ckpt", f"{root}/out").collect()
    assert {r.subfield_id: r.n_questions for r in counts} == {i: N // 2 + i % 2 for i in range(N)}
    log = spark.read.parquet(f"{root}/out")
    assert log.where("core = 'water' and secondary = 'water'").count() == 1


def test_shared_terms_do_not_multiply_questions(spark):
    targets, questions = _targets(spark), _questions(spark)
    # One row per core term, one per mention of the shared term, and one per question with both.
    found = metrics.market_questions(questions, targets)
    assert found.count() == N + N // 2 + N // 2 < match.match_questions(questions, targets).count()
    volume = {r.subfield_id: r.so_vol for r in metrics.question_counts(found, targets).collect()}
    assert volume == {i: N // 2 + i % 2 for i in range(N)}


def test_repositories_with_terms_in_different_observations(spark):
    rows = [(1, "<3>", None), (1, "water", None), (2, "water", "<3>")]
    repos = spark.createDataFrame(rows, "repo_id bigint, full_name string, description string")
    both = terms.repositories_found(repos, _targets(spark)).where("core = '<3>' and secondary = 'water'")
    assert sorted(r.repo_id for r in both.collect()) == [1, 2]


def test_papers_are_ranked_without_pairs_of_one_phrase(spark):
    papers = _questions(spark).select(F.col("question_id").alias("paper_id"), "title", F.lit(None).cast("string").alias("abstract"), "ingested_at")
    ranked = relevance.bm25_rank(papers, _targets(spark)).collect()
    assert sorted((r.subfield_id, r.paper_id, r.rank) for r in ranked) == [(i, i, 1) for i in range(0, N, 2)]


def test_many_small_folders_are_written_by_several_tasks(spark):
    root = f"{work_dir(spark)}/test-folders-{uuid.uuid4().hex[:8]}"
    rows = spark.range(N).select(F.lit("r").alias("run_id"), F.col("id").cast("string").alias("slug"), "id")
    files.write_runs(rows, root, extra=["slug"])
    written = spark.read.parquet(root).select("id", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"))
    assert written.count() == N and written.select("task").distinct().count() > 1


def test_papers_of_many_targets_are_found_by_distinct_phrases(spark, monkeypatch):
    """300 targets combine 40 phrases, so 40 are looked for; paper i, made up for the test, has those of target i."""
    core, secondary = F.format_string("<%d>", F.col("id") % 30), F.format_string("[%d]", F.floor(F.col("id") / 30))
    targets = spark.range(300).select(F.col("id").alias("subfield_id"), core.alias("core"), secondary.alias("secondary"))
    papers = spark.range(300).select(
        F.col("id").alias("paper_id"), F.concat_ws(" ", core, core, secondary).alias("title"),
        F.lit(None).cast("string").alias("abstract"), F.lit("2025-11-05 10:00:00").cast("timestamp_ntz").alias("ingested_at"),
    )
    looked_for, pairs = [], match.match_pairs
    monkeypatch.setattr(match, "match_pairs", lambda facts, phrases, **how: looked_for.append(phrases.count()) or pairs(facts, phrases, **how))
    found = match.match_papers(papers, targets, keep=["ingested_at"], relevance=True).collect()
    assert sorted((r.subfield_id, r.paper_id, r.relevance) for r in found) == [(i, i, 3) for i in range(300)]
    assert looked_for == [40]
