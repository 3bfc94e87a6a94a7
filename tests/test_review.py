"""Views that judge the map, and proposed targets, against plain definitions over the jobs they build on."""

import itertools
import re
from collections import Counter

import pytest
from oppscore import catalog
from oppscore.operators import proposals


@pytest.fixture(scope="module")
def scored(spark, odd):
    return {r.subfield_id: r for r in catalog.opportunity_map_run(spark, odd).collect()}


def test_backtest_sums_the_matches_of_each_quadrant(spark, odd):
    got = catalog.opportunity_backtest(spark, odd).collect()
    place = {(r.year, r.subfield_id): r.quadrant for r in catalog.opportunity_history(spark, odd, (2023, 2024)).collect()}
    published = {r.paper_id: r.published.year for r in catalog.paper_current(spark, odd).collect()}
    expected = Counter()
    for r in catalog.match_and(spark, odd).collect():
        for year in (2023, 2024):
            if 0 <= (later := published[r.paper_id] - year) <= 1:
                expected[year, place[year, r.subfield_id], later] += 1
    assert {(r.year, r.quadrant): r.n_subfields for r in got} == Counter((year, q) for (year, _), q in place.items())
    for r in got:
        assert (r.papers_before, r.papers_after) == tuple(expected[r.year, r.quadrant, later] for later in (0, 1))
    assert sum(r.papers_before for r in got) > 0


def test_map_as_known(spark, odd, scored):
    rows = catalog.map_as_known(spark, odd).collect()
    assert {r.subfield_id: (r.rg_now, r.quadrant_now) for r in rows} == {i: (r.rg, r.quadrant) for i, r in scored.items()}
    added = {r.subfield_id: str(r.added_at) for r in spark.read.parquet(f"{odd}/subfields.parquet").collect()}
    assert all((r.quadrant_then is None) == (added[r.subfield_id] >= "2025-10-01") for r in rows)
    assert all(r.changed == (None if r.quadrant_then is None else r.quadrant_then != r.quadrant_now) for r in rows)
    same = catalog.map_as_known(spark, odd, known_at="2100-01-01 00:00:00", as_of="2100-01-01 00:00:00").collect()
    assert same and not any(r.changed for r in same)


def test_dossier_has_the_leading_facts(spark, odd, scored):
    rows = catalog.opportunity_dossier(spark, odd, limit=3).collect()
    zones = {i for i, r in scored.items() if r.quadrant == "High Need / Low Research"}
    assert rows and {r.subfield_id for r in rows} <= zones
    window = {r.paper_id: r.title for r in catalog.paper_current(spark, odd).collect() if 2023 <= r.published.year <= 2025}
    ranked = sorted((r.subfield_id, -r.relevance, r.paper_id) for r in catalog.relevance_rank(spark, odd).collect() if r.paper_id in window and r.subfield_id in zones)
    top = [x for _, group in itertools.groupby(ranked, key=lambda x: x[0]) for x in list(group)[:3]]
    assert sorted((r.subfield_id, -r.value, r.item_id) for r in rows if r.kind == "paper") == top
    assert all(window[r.item_id] == r.title for r in rows if r.kind == "paper")
    volume = {r.subfield_id: r.so_vol for r in catalog.rolling_volume(spark, odd).collect()}
    repos = {r.subfield_id: r.repo_count for r in catalog.repo_count_3yr(spark, odd).collect()}
    n = Counter((r.kind, r.subfield_id) for r in rows)
    assert all(n["question", i] == min(3, volume[i]) and n["repository", i] == min(3, repos[i]) for i in zones)


def test_tags_are_mentioned_as_whole_words(spark):
    texts = ["use c++ now", "c++11", "node js", "nodejs", "a.b", "axb", "über c", "# here", ""]
    tags = ["c++", "c", "node js", "a.b", "b", "über", "ber", "#", "js"]
    docs = spark.createDataFrame(list(enumerate(texts)), "paper_id long, text string")
    got = {(r.paper_id, r.tag) for r in proposals.mentioned_tags(docs, spark.createDataFrame([(t,) for t in tags], "tag string")).collect()}
    assert got == {(i, t) for i, text in enumerate(texts) for t in tags if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", text)}


def test_proposed_targets(spark, odd, sf001):
    for base in (odd, sf001):
        got = {(r.tag_a, r.tag_b): (r.n_questions, r.n_papers) for r in catalog.new_targets(spark, base).collect()}
        plain = lambda text: text.lower().replace("-", " ")
        listed = {frozenset((plain(r.core), plain(r.secondary))) for r in catalog.targets_load(spark, base).collect() if r.core and r.secondary}
        recent = spark.read.parquet(f"{base}/questions.parquet").where("asked >= '2025-01-01' and asked < '2026-01-01'")
        asked = Counter()
        for r in recent.dropDuplicates(["question_id"]).collect():
            tags = sorted({plain(t).strip() for t in r.tags or [] if t} - {""})
            asked.update(itertools.combinations(tags, 2))
        expected = {p: n for p, n in asked.items() if n >= 3 and frozenset(p) not in listed}
        assert {p: n for p, (n, _) in got.items()} == expected
        papers = [plain(f"{r.title} {r.abstract or ''}") for r in catalog.paper_current(spark, base).collect() if 2023 <= r.published.year <= 2025]
        of = {t: {i for i, p in enumerate(papers) if t in p and re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", p)} for t in set(itertools.chain(*expected))}
        assert all(n == len(of[a] & of[b]) for (a, b), (_, n) in got.items())
