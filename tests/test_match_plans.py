"""The gram-index plan of phrase matching returns exactly the nested-loop pairs.

Both plans run over the same rows: the sf0.01 tables, the odd tables, and small hand-built rows
with short phrases (no key piece), non-ASCII text, hyphens, doubled and non-breaking spaces,
repeated rows and a phrase that appears twice in one row.
"""

import random
from collections import Counter

import pytest

from oppscore.operators import match
from oppscore.sources import targets as target_source


def _pairs(spark, monkeypatch, facts, targets, mode, keep, plan):
    if plan == "loop":
        monkeypatch.setattr(match, "NESTED_LOOP_MAX_TARGETS", 10**9)
    elif plan == "index":
        monkeypatch.setattr(match, "NESTED_LOOP_MAX_TARGETS", 0)
    else:
        monkeypatch.setattr(match, "NESTED_LOOP_MAX_TARGETS", 0)
        monkeypatch.setattr(match, "MAX_BROADCAST_KEYS", 0)
    text = match.fact_text(*facts.columns[1:3])
    rows = match.match_pairs(facts, targets, text=text, mode=mode, keep=keep, relevance=True).collect()
    return Counter(tuple(r) for r in rows)


FACTS = [
    (1, "Modular polymer for soil health", "Soil health and modular polymer, modular polymer again."),
    (1, "Modular polymer for soil health", "Soil health and modular polymer, modular polymer again."),
    (2, "Modular-polymer study", "soil  health with a doubled space"),
    (3, "modular polymer", "soil health with a non-breaking space"),
    (4, "AI in Soil", "ai ml soil health of the régime côtière"),
    (5, "Nothing here", None),
    (6, "RÉGIME CÔTIÈRE", "ml"),
    (7, "x", "y"),
]
TARGETS = [
    (1, "Modular Polymer", "soil health"),
    (2, "ai", "ml"),
    (3, "régime côtière", "soil"),
    (4, "health modular", "polymer soil"),
    (5, "  SOIL HEALTH\t", "modular polymer"),
    (6, "zzzz", "qqqq"),
]


@pytest.fixture(scope="module")
def built(spark):
    facts = spark.createDataFrame(FACTS, "id bigint, title string, body string")
    subfields = spark.createDataFrame(
        [(i, f"n{i}", c, s) for i, c, s in TARGETS], "subfield_id bigint, name string, core_term string, secondary_term string"
    )
    return facts, target_source.valid_targets(subfields)


@pytest.mark.parametrize("mode", match.MODES)
@pytest.mark.parametrize("plan", ["index", "shuffle"])
def test_built_rows_same_pairs(spark, monkeypatch, built, mode, plan):
    facts, targets = built
    expected = _pairs(spark, monkeypatch, facts, targets, mode, ["id"], "loop")
    assert _pairs(spark, monkeypatch, facts, targets, mode, ["id"], plan) == expected
    assert expected  # the rows do match something in every mode


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "table,mode,cols",
    [
        ("papers", "and", ["paper_id", "title", "abstract"]),
        ("questions", "or_words", ["question_id", "title", "body"]),
        ("repositories", "or", ["repo_id", "full_name", "description"]),
    ],
)
def test_tables_same_pairs(spark, monkeypatch, data_dir, tables, table, mode, cols):
    base = f"{data_dir}/{tables}"
    facts = spark.read.parquet(f"{base}/{table}.parquet").select(*cols)
    targets = target_source.valid_targets(spark.read.parquet(f"{base}/subfields.parquet"))
    expected = _pairs(spark, monkeypatch, facts, targets, mode, [cols[0]], "loop")
    assert _pairs(spark, monkeypatch, facts, targets, mode, [cols[0]], "index") == expected
    assert sum(expected.values()) > 0


@pytest.mark.parametrize("mode", match.MODES)
def test_index_plan_has_no_nested_loop(spark, monkeypatch, built, mode):
    """Terms of two letters are among the targets, and not even they meet every row."""
    monkeypatch.setattr(match, "NESTED_LOOP_MAX_TARGETS", 0)
    facts, targets = built
    df = match.match_pairs(facts, targets, text=match.fact_text("title", "body"), mode=mode, keep=["id"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("mode", match.MODES)
@pytest.mark.parametrize("plan", ["index", "shuffle"])
def test_short_terms_same_pairs(spark, monkeypatch, mode, plan):
    """Terms of one to five characters, alone and as words, with letters beyond one byte or unit."""
    rng = random.Random(8)
    letters = "abé😀 "
    text = lambda n: "".join(rng.choices(letters, k=n))
    facts = spark.createDataFrame([(i, text(i % 12), text(i % 7)) for i in range(120)], "id bigint, title string, body string")
    terms = [(i, "n", text(1 + i % 5), text(1 + i // 5 % 5)) for i in range(75)]
    subfields = spark.createDataFrame(terms, "subfield_id bigint, name string, core_term string, secondary_term string")
    targets = target_source.valid_targets(subfields)
    expected = _pairs(spark, monkeypatch, facts, targets, mode, ["id"], "loop")
    assert _pairs(spark, monkeypatch, facts, targets, mode, ["id"], plan) == expected and expected
