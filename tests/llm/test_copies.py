"""Exact and near copies against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from oppscore.llm import exact_dedup, jaccard
from oppscore.llm.components import components
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F


def test_equal_texts_share_a_keeper_even_when_keys_collide(spark, odd_docs, no_docs):
    for bits in (64, 2):
        got = {r.doc_id: r for r in exact_dedup.exact_groups(odd_docs, capacity=2, key_bits=bits).collect()}
        texts = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in odd_docs.collect()}
        for i, text in texts.items():
            same = [j for j, other in texts.items() if other == text]
            assert got[i].keep_id == min(same) and got[i].kept == (i == min(same))
        assert got[5].group_size == 2 and got[10].group_size == 2
    assert exact_dedup.exact_groups(no_docs).count() == 0
    assert exact_dedup.drop_copies(odd_docs).columns == odd_docs.columns


def test_buckets_split_and_chains_hold_each_text_once(spark):
    texts = [f"text {i % 300}" for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    buckets, cells, doublings = exact_dedup.build_index(docs, capacity=20)
    rows = buckets.collect()
    assert sorted(h for r in rows for h in r.chain) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in set(texts))
    sizes = Counter((r.depth, r.bucket) for r in rows)
    assert max(sizes.values()) <= 20 and len({depth for depth, _ in sizes}) > 1
    # Each cell of the directory leads to the bucket that its keys lie in.
    home = {r.cell: (r.depth, r.bucket) for r in cells.collect()}
    assert all(home[(r.key % 2**64) >> (64 - doublings)] == (r.depth, r.bucket) for r in rows)
    shared, _, _ = exact_dedup.build_index(docs, capacity=20, key_bits=3)
    assert sum(len(r.chain) for r in shared.collect()) == 300 and shared.count() == 8


def test_only_copies_are_dropped(spark):
    rows = [(1, "same"), (5, "same"), (5, "only here"), (7, "only  here"), (None, "same"), (None, "alone"), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1))
    left = {(r.doc_id, r.text) for r in exact_dedup.drop_copies(docs).collect()}
    assert left == {(1, "same"), (5, "only here"), (None, "alone"), (9, None)}


def brute_groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    passage = [f"p{i}" for i in range(55)]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 200)) + passage * (base % 3 == 0)
        for copy in range(8):
            edited = list(words)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts[100 + 10 * base + copy] = " ".join(edited)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_groups(docs, 4, 85).collect()}
    assert got == brute_groups(texts, 4, 85)
    assert jaccard.near_groups(no_docs).count() == 0
    assert jaccard.near_groups(odd_docs).count() == odd_docs.count()


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.integers(1, 6, (400, 1)), (400, jaccard.GROUPS)).astype(np.int32)
    points[200:] = np.maximum(points[:200] + rng.integers(-1, 2, (200, jaccard.GROUPS)) * (rng.random((200, jaccard.GROUPS)) < 0.1), 0)
    sizes, rule = points.sum(axis=1), jaccard.Rule(4, 85)
    shared = np.minimum(points[:, None], points[None]).sum(axis=2)
    good = rule.enough(shared, sizes[:, None] + sizes[None])
    for second in (np.zeros(400, bool), np.arange(400) >= 200):
        expected = {(i, j) for i, j in zip(*np.nonzero(np.triu(good, 1)), strict=True) if not second.any() or second[i] != second[j]}
        found = jaccard.tree_pairs(points, sizes, second, np.arange(400), rule)
        assert {tuple(sorted(p)) for p in found.tolist()} == expected and expected


def test_closer_points_keep_every_link():
    """Sets around the sizes at which points change, pairs of each degree of overlap."""
    rng, rule, sets = np.random.default_rng(2), jaccard.Rule(4, 85), []
    for size in (200, 260, 1_010, 1_100, 30_000):
        base = rng.integers(0, 1 << 62, size, dtype=np.uint64)
        for kept in (1.0, 0.97, 0.93, 0.9, 0.5):
            other = rng.integers(0, 1 << 62, size - int(kept * size), dtype=np.uint64)
            sets.append(np.unique(np.concatenate([base[: int(kept * size)], other])))
    pairs = np.array([(i, j) for i in range(len(sets)) for j in range(i)])
    sizes, fine = np.array(list(map(len, sets))), pa.chunked_array([[jaccard.closer_point(s) for s in sets]], pa.binary())
    found = set(map(tuple, jaccard.closer_pairs(pairs, sizes, fine, rule).tolist()))
    linked = {(i, j) for i, j in pairs.tolist() if rule.enough(len(np.intersect1d(sets[i], sets[j])), sizes[i] + sizes[j])}
    assert linked and linked <= found and len(found) < len(pairs) / 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 85)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 85: 80, 90: 80}


def test_cells_with_the_same_members_are_one(spark):
    members = {1: (1, 2, 3), 2: (1, 2, 3), 3: (1, 2), 4: (2, 3), 5: (2, 3), 6: (3,), 7: (1, 3, 3)}
    rows = spark.createDataFrame([(doc, 10 * doc, cell) for cell, docs in members.items() for doc in docs], "doc long, n_shingles long, cell long")
    found = {}
    for r in jaccard.shared_cells(rows).collect():
        found.setdefault((r.cell, r.leader.doc, r.leader.n_shingles), []).append((r.doc, r.n_shingles))
    assert sorted((leader, n, sorted(docs)) for (_, leader, n), docs in found.items()) == [
        (1, 10, [(1, 10), (2, 20)]), (1, 10, [(1, 10), (2, 20), (3, 30)]), (1, 10, [(1, 10), (3, 30)]), (2, 20, [(2, 20), (3, 30)]),
    ]


def test_marks_tell_the_documents_they_were_made_of(spark):
    docs = spark.range(-500, 3_000).withColumnRenamed("id", "doc")
    some = docs.where("doc % 7 = 0")
    marked = jaccard.marks(some)
    mark = {r.doc: r.mark for r in docs.select("doc", jaccard.mark_of(F.col("doc")).alias("mark")).collect()}
    told = {doc for doc, at in mark.items() if marked[at >> 3] >> (at & 7) & 1}
    wanted = {r.doc for r in some.collect()}
    assert wanted <= told and len(told) < len(wanted) + 10
    assert not jaccard.marks(docs.where("false")).any()


def test_no_text_is_shuffled_to_compare_pairs(spark):
    """Texts are read where they lie, also once the documents to compare are too many to broadcast."""
    words = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit(words), F.lit(" x"), "id").alias("text"))
    plans, written = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return written(self, path, *args, **kwargs)

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", noted)
            groups = {r.component_id for r in jaccard.near_groups(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert groups == {0}
    again = [plan for plan in plans if "shingles#" in plan and "text#" in plan]
    assert again and not any("Join" in plan for plan in again)
