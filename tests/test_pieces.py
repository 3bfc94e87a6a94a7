"""Short pieces found in columns of texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oppscore.functions import pieces
from oppscore.operators import match


@pytest.mark.parametrize("size", [7, pieces.SLICE_BYTES])
def test_pieces_are_those_a_substring_test_finds(monkeypatch, size):
    monkeypatch.setattr(pieces, "SLICE_BYTES", size)
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abé語😀 ", k=n))
    for _ in range(100):
        wanted = sorted({text(rng.randint(1, 4)) for _ in range(12)})
        texts = [None, *[text(rng.randint(0, 9)) for _ in range(12)]]
        found = pieces.PieceFinder(wanted).find(pa.array(texts, pa.string())).to_pylist()
        assert [sorted(f) for f in found] == [[p for p in wanted if p in (t or "")] for t in texts]
    assert pieces.PieceFinder([]).find(pa.array(["a", None])).to_pylist() == [[], []]


def test_texts_are_searched_for_the_keys_of_targets_only(spark, monkeypatch):
    """Listing every piece of every text took most of the time of matching."""
    monkeypatch.setattr(match, "NESTED_LOOP_MAX_TARGETS", 0)
    facts = spark.createDataFrame([(1, "modular polymer"), (2, "soil")], "id bigint, title string")
    targets = spark.createDataFrame([(1, "modular", "polymer")], "subfield_id bigint, core string, secondary string")
    pairs = match.match_pairs(facts, targets, text=F.col("title"), mode="and", keep=["id"])
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and plan.count("ArrowEvalPython") == 1
    assert [tuple(row) for row in pairs.collect()] == [(1, 1)]
