"""Star growth of repositories, by year and between two dates."""

from fractions import Fraction
from math import floor

from oppscore.operators import metrics


def _repos(spark, rows):
    return spark.createDataFrame(
        [(i, f"owner/{name}", None, created, stars, at) for i, name, created, stars, at in rows],
        "repo_id bigint, full_name string, description string, created string, stars bigint, snapshot_at string",
    ).selectExpr("repo_id", "full_name", "description", "cast(created as timestamp_ntz) created", "stars", "cast(snapshot_at as timestamp_ntz) snapshot_at")


def _targets(spark, names):
    return spark.createDataFrame([(i, n, n, "no such term") for i, n in enumerate(names)], "subfield_id bigint, name string, core string, secondary string")


def test_growth_of_means_rounds_exact_halves_up(spark):
    """Means over up to ten repositories, as fractions: -60.625 % is -60.63."""
    cases = [([64], [25, 25, 25, 25, 26]), ([3, 4], [5, 9, 2]), ([8] * 7, [9] * 9 + [10]), ([], [1]), ([5], []), ([0], [0])]
    rows = []
    for case, years in enumerate(cases):
        for year, stars in zip((2024, 2025), years, strict=True):
            rows += [(len(rows) + i, f"<{case}>", f"{year}-05-01", s, "2025-12-01") for i, s in enumerate(stars)]
    targets = _targets(spark, [f"<{i}>" for i in range(len(cases))])
    got = {r.subfield_id: r.star_growth for r in metrics.repository_metrics(_repos(spark, rows), targets).collect()}
    for case, years in enumerate(cases):
        before, last = (Fraction(sum(s), max(len(s), 1)) for s in years)
        if before == 0:
            expected = 0 if last == 0 else 100
        else:
            exact = (last - before) / before * 10_000
            expected = (1 if exact > 0 else -1) * floor(abs(exact) + Fraction(1, 2)) / 100
        assert got[case] == expected


def test_same_repositories_are_compared(spark):
    """Gaps, ties, nulls, an observation on the instant itself, and repositories that came later."""
    rows = [
        (1, "soil", "2020-01-01", 10, "2025-01-01"), (1, "soil", "2020-01-01", 30, "2025-06-01"),
        (1, "soil", "2020-01-01", 25, "2025-06-01"), (1, "soil", "2020-01-01", None, "2025-12-01"),
        (2, "soil", "2020-01-01", 7, "2025-02-01"),  # not seen since
        (3, "soil", "2025-09-01", 900, "2025-10-01"),  # new
        (4, "soil", "2020-01-01", 5, "2025-07-05"), (4, "soil", "2020-01-01", 6, "2025-07-06"),
        (5, "other", "2020-01-01", 5, "2025-01-01"),
    ]
    out = metrics.same_repository_growth(_repos(spark, rows + rows[:3]), _targets(spark, ["soil", "none"]), "2026-01-01 00:00:00", 179)
    got = {r.subfield_id: tuple(r)[1:] for r in out.collect()}
    # 179 days before is 2025-07-06, so the second observation of repository 4 is too late.
    assert got == {0: (3, 30 + 7 + 5, 30 + 7 + 6, 2.38), 1: (0, 0, 0, 0.0)}
