"""Held-out accuracy of the classifiers and recall of the neighbour search."""

import numpy as np
from oppscore.llm import catalog, neighbours, quality, toxicity
from pyspark.sql import functions as F


def test_block_index_equals_brute_force():
    rng = np.random.default_rng(4)
    dense = rng.random((500, 30)) * (rng.random((500, 30)) < 0.1)
    dense[100:130] = dense[7]
    rows, terms = np.nonzero(dense)
    index = toxicity.ExampleIndex(500, 30, rows, terms, dense[rows, terms])
    for query in dense[:60]:
        on = np.flatnonzero(query)
        scores = dense @ query
        near, sims = index.nearest(on, query[on], 10)
        expected = [i for i in np.lexsort((np.arange(500), -scores.round(12)))[:10] if scores[i] > 0]
        assert near.tolist() == expected and np.allclose(sims, scores[near])


def test_quality_on_held_out_labels(spark, data_dir, odd_docs):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = catalog.quality_scores(spark, base).join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg("predicted").alias("p")).collect()
    share = {r.quality: r.p for r in rows}
    assert share[1] > 0.95 and share[0] < 0.05
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert quality.score(odd_docs, quality.learn(docs, labels.where("quality = 1"))).where("score between 0 and 1").count() == odd_docs.count()


def test_models_without_examples(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(0).alias("toxic"), F.lit(1).alias("quality"))
    scores = lambda model, kind: {round(r.score, 3) for r in kind.score(odd_docs, model).collect()}
    assert scores(toxicity.learn(odd_docs, labels), toxicity) == {0.0}
    assert scores(toxicity.learn(odd_docs, labels.withColumn("toxic", F.lit(1))), toxicity) == {1.0}
    assert scores(quality.learn(odd_docs, labels.where("false")), quality) == {0.5}
    assert toxicity.score(no_docs, toxicity.learn(no_docs, labels.where("false"))).count() == 0
    assert quality.score(no_docs, quality.learn(no_docs, labels)).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[40:80] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (5, x[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, turns=3).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = x.astype(float) @ x[q].astype(float)
        expected = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:10]
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in found] == list(range(1, 11)) and all(abs(s - scores[v]) < 1e-9 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(expected))
    assert hits >= 0.9 * 300 and len(got) == 300
    assert neighbours.nearest(vectors.where("false"), vectors.where("false"), turns=1).count() == 0


def recall(spark, x: np.ndarray, k: int = 20) -> float:
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=k).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    hits, asked = 0, range(0, len(x), 20)
    for q in asked:
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        hits += sum((q, i) in found for i in np.argsort(-scores)[:k].tolist())
    return hits / (k * len(asked))


def test_neighbours_in_tight_groups_and_beside_a_very_long_vector(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    groups = unit(np.repeat(rng.normal(size=(400, 32)), 50, axis=0) + 0.05 * rng.normal(size=(20_000, 32)))
    assert recall(spark, groups[rng.permutation(len(groups))]) >= 0.9
    plain = unit(rng.normal(size=(4_000, 32)))
    plain[17] *= 100_000
    assert recall(spark, plain) >= 0.9
