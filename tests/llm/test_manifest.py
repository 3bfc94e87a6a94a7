"""The dataset manifest against a plain recursive definition."""

import hashlib

from oppscore.llm import catalog, merkle
from pyspark.sql import functions as F


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree, and the siblings above each leaf."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
    top, above = climb([sha(*run) for run in runs])
    steps = [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]
    return top, [[step, *above[i // 3]] for i, step in enumerate(steps)]


def brute(rows: list[dict]) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["leaf"])):
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([r["leaf"] for r in groups[name]]) for name in names]
    root, above = climb([top for top, _ in trees])
    return {
        (row["doc_id"], row["leaf"]): (top, root, proof + above[g])
        for g, (top, proofs) in enumerate(trees)
        for row, proof in zip(groups[names[g]], proofs, strict=True)
    }


def leaf(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def test_roots_and_proofs_equal_the_definition(spark, odd_docs, no_docs, monkeypatch):
    """One group of a third of all rows, single-row groups, a null and an empty name, and repeated rows."""
    docs = odd_docs.unionByName(spark.range(100, 5000).select(F.col("id").alias("doc_id"), F.lit("x\ny").alias("text")), allowMissingColumns=True)
    source = F.expr("case when doc_id % 3 = 0 then 'big' when doc_id = 1 then '' when doc_id < 7 then null when doc_id = 7 then 'é' else 's' || doc_id % 37 end")
    docs = docs.withColumns({"source": source, "lang": F.expr("nullif('l' || doc_id % 2, 'l1')"), "n_chars": F.length("text"), "root": F.lit(1)})
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = [row.asDict() for row in docs.collect()]
    for row in rows:
        row["leaf"] = leaf(row)
    expected = brute(rows)
    got = catalog.manifest_proofs(docs.withColumn("received_text", received)).collect()
    assert len(got) == len(rows)
    texts = {row["doc_id"]: row["text"] for row in rows}
    for row in got:
        subroot, root, proof = expected[row.doc_id, row.leaf]
        assert (row.subroot, row.root, row.proof_sha256) == (subroot, root, sha(*(a + b for a, b in proof)))
        assert row.verified == (row.doc_id % 2 == 1 or "\n" not in (texts[row.doc_id] or "")) == (row.folded_root == root)
    empty = no_docs.withColumns({c: F.lit(None).cast("string") for c in ("source", "lang", "n_chars", "received_text")})
    assert catalog.manifest_proofs(empty).count() == 0


def test_one_row_is_its_own_root(spark):
    rows = spark.createDataFrame([("a", 1, "d")], "g string, at int, digest string")
    assert merkle.manifest(rows, "digest", "g", "at").collect() == [("a", 1, "d", "d", "d", [])]
