"""Per-target metrics from matched facts: windowed counts, growth, top-k means and shares.

Each area is computed in as few passes as it allows: the counts of several windows are
``count_if`` columns of one aggregate, and the top-10 patents feed both patent shares. Every
metric table has one row per valid target; a target without matches gets the "no rows" value of
its metric (zero, or null where a share has no candidates), never a silently dropped row.

``year`` is the last of the three calendar years a metric looks at; growth compares it with the
year before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oppscore.functions.numeric import growth, round_half_up
from oppscore.functions.text import cites_academic, classify_applicant, first_applicant, strip_ws
from oppscore.functions.time import days_before, in_range, in_years, ts_literal
from oppscore.operators import match, terms
from oppscore.operators.current import repository_stars, values_at
from oppscore.operators.rank import top_k
from oppscore.operators.sketches import distinct_count, distinct_summary
from oppscore.session import materialize

LAST_YEAR = 2025
WINDOW_YEARS = 3
TOP_K = 10
SHARE_SCALE = 10.0  # shares count hits among the top ten, times ten (3 of 3 gives 30)


def _per_target(targets: DataFrame, metrics: DataFrame, zeros: dict[str, object]) -> DataFrame:
    """Left-join per-target metrics onto the target ids; absent targets get ``zeros``."""
    joined = targets.select("subfield_id").join(metrics, "subfield_id", "left")
    return joined.fillna({k: v for k, v in zeros.items()}) if zeros else joined


def _bigint0() -> Column:
    return F.lit(0).cast("bigint")


# ---------------------------------------------------------------- research area (papers)


def research_window(year: int = LAST_YEAR) -> Column:
    """Published in the three calendar years up to ``year``: every paper the research metrics look at."""
    return in_years("published", year - WINDOW_YEARS + 1, year)


def matched_research_papers(papers: DataFrame, targets: DataFrame) -> DataFrame:
    """Current-version matches in the research window, with relevance for the top-k."""
    return match.match_papers(papers, targets, where=research_window(), relevance=True)


def paper_counts(matched: DataFrame, targets: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """paper_count of three years, count_<year> of the last two and paper_growth in one aggregate."""
    before, last = f"count_{year - 1}", f"count_{year}"
    counts = matched.groupBy("subfield_id").agg(
        F.count_if(research_window(year)).alias("paper_count"),
        F.count_if(in_years("published", year - 1, year - 1)).alias(before),
        F.count_if(in_years("published", year, year)).alias(last),
    )
    out = _per_target(targets, counts, {"paper_count": 0, before: 0, last: 0})
    return out.withColumn("paper_growth", growth(before, last))


def citation_intensity(matched: DataFrame, targets: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Mean citations (null as 0) of each target's ten most relevant papers of the three years.

    Ties in relevance go to the lower paper_id. Divided by the number taken, rounded to two
    decimals; 0.0 and n_top 0 when there are no candidates.
    """
    cands = matched.where(research_window(year))
    top = top_k(cands, ["subfield_id"], [F.desc("relevance"), F.asc("paper_id")], TOP_K)
    agg = top.groupBy("subfield_id").agg(
        F.count(F.lit(1)).alias("n_top"),
        round_half_up(F.avg(F.coalesce(F.col("citation_count"), _bigint0()))).alias("citation_intensity"),
    )
    return _per_target(targets, agg, {"n_top": 0, "citation_intensity": 0.0})


def research_metrics(papers: DataFrame, targets: DataFrame) -> DataFrame:
    """Research area per target: paper_count, citation_intensity, paper_growth."""
    return research_metrics_from(materialize(matched_research_papers(papers, targets)), targets)


def research_metrics_from(matched: DataFrame, targets: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Research metrics from current-version paper matches carrying relevance."""
    counts = paper_counts(matched, targets, year)
    top = citation_intensity(matched, targets, year)
    return counts.join(top, "subfield_id").select(
        "subfield_id", "paper_count", "citation_intensity", "paper_growth"
    )


def subfield_overlap(papers: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs of targets that share counted papers, with the shared part of all their papers.

    Columns: subfield_a < subfield_b, n_common, n_either and overlap = n_common / n_either. Papers
    found by the same set of targets are counted first, so pairs are made per distinct set, not per
    paper.
    """
    matched = match.match_papers(papers, targets, where=research_window(), keep=["published"])
    finders = matched.groupBy("paper_id").agg(F.sort_array(F.collect_set("subfield_id")).alias("finders"))
    sets = materialize(finders.groupBy("finders").agg(F.count(F.lit(1)).alias("n")))
    counts = sets.select(F.explode("finders").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("n"))
    first = sets.select("finders", "n", F.explode("finders").alias("subfield_a"))
    pairs = first.select("subfield_a", F.explode("finders").alias("subfield_b"), "n").where("subfield_a < subfield_b")
    common = pairs.groupBy("subfield_a", "subfield_b").agg(F.sum("n").alias("n_common"))
    both = common.join(counts.select(F.col("id").alias("subfield_a"), F.col("n").alias("_a")), "subfield_a").join(
        counts.select(F.col("id").alias("subfield_b"), F.col("n").alias("_b")), "subfield_b"
    )
    either = (F.col("_a") + F.col("_b") - F.col("n_common")).alias("n_either")
    return both.select("subfield_a", "subfield_b", "n_common", either).withColumn(
        "overlap", F.col("n_common") / F.col("n_either")
    )


# ---------------------------------------------------------------- patent area


def patent_window(year: int = LAST_YEAR) -> Column:
    """Published in the three calendar years up to ``year``, last day included at any time of day."""
    return in_years("published", year - WINDOW_YEARS + 1, year)


def patent_flags(patents: DataFrame) -> DataFrame:
    """Patents with the two per-patent flags the shares need, computed before matching."""
    return patents.withColumn(
        "is_company", classify_applicant(first_applicant("applicants")) == "company"
    ).withColumn("cites_academic", cites_academic("cited_works"))


def matched_patents(patents: DataFrame, targets: DataFrame, where: Column | None = None) -> DataFrame:
    """Current-version patents mentioning both phrases; one row per (target, patent)."""
    return match.match_current(
        patent_flags(patents),
        targets,
        key="patent_id",
        version="ingested_at",
        text=match.patent_text(),
        mode="and",
        keep=["published", "cited_by", "is_company", "cites_academic"],
        where=where,
    )


def patent_counts(patents: DataFrame, targets: DataFrame) -> DataFrame:
    """patent_count alone, which needs neither applicants nor cited works."""
    matched = match.match_current(
        patents,
        targets,
        key="patent_id",
        version="ingested_at",
        text=match.patent_text(),
        mode="and",
        keep=[],
        where=patent_window(),
    )
    counts = matched.groupBy("subfield_id").agg(F.count(F.lit(1)).alias("patent_count"))
    return _per_target(targets, counts, {"patent_count": 0})


def patent_metrics(patents: DataFrame, targets: DataFrame) -> DataFrame:
    """patent_count, n_top, npl_rate and corp_share from the same top ten patents.

    Candidates are the counted patents; the top ten are taken by cited_by (null lowest), ties by
    lower patent_id. corp_share is null without candidates; npl_rate is 0.0 then.
    """
    return patent_metrics_from(materialize(matched_patents(patents, targets, where=patent_window())), targets)


def patent_metrics_from(matched: DataFrame, targets: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """patent_count, n_top, npl_rate, corp_share from current-version matches (any date)."""
    matched = matched.where(patent_window(year))
    counts = matched.groupBy("subfield_id").agg(F.count(F.lit(1)).alias("patent_count"))
    top = top_k(matched, ["subfield_id"], [F.desc_nulls_last("cited_by"), F.asc("patent_id")], TOP_K)
    shares = top.groupBy("subfield_id").agg(
        F.count(F.lit(1)).alias("n_top"),
        (F.count_if("cites_academic") * F.lit(SHARE_SCALE)).alias("npl_rate"),
        (F.count_if("is_company") * F.lit(SHARE_SCALE)).alias("corp_share"),
    )
    out = _per_target(targets, counts.join(shares, "subfield_id", "full"), {})
    return out.select(
        "subfield_id",
        F.coalesce("patent_count", _bigint0()).alias("patent_count"),
        F.coalesce("n_top", _bigint0()).alias("n_top"),
        F.coalesce("npl_rate", F.lit(0.0)).alias("npl_rate"),
        F.col("corp_share").cast("double").alias("corp_share"),
    )


def applicant_profile() -> dict[str, Column]:
    """Per patent: first applicant ('Unknown' if none), its class and whether any cited work is listed."""
    first = first_applicant("applicants")
    return {
        "first_applicant": F.coalesce(first, F.lit("Unknown")),
        "applicant_class": classify_applicant(first),
        "has_cited_works": F.coalesce(F.array_size("cited_works") > 0, F.lit(False)),
    }


def top_assignees(
    patents: DataFrame,
    targets: DataFrame,
    limit: int = TOP_K,
    date_from: str = "2023-01-01",
    date_to: str = "2025-12-31",
) -> DataFrame:
    """Leading patents of each target by citations, with who holds them.

    Candidates are current versions with both phrases, published between the two days, both
    included. ``rank`` orders them by cited_by (null lowest), ties by lower patent_id.
    """
    profile = applicant_profile()
    matched = match.match_current(
        patents.withColumns(profile),
        targets,
        key="patent_id",
        version="ingested_at",
        text=match.patent_text(),
        mode="and",
        keep=["cited_by", *profile],
        where=in_range("published", ts_literal(date_from), ts_literal(date_to) + F.make_dt_interval(F.lit(1))),
    )
    order = [F.desc_nulls_last("cited_by"), F.asc("patent_id")]
    return top_k(matched, ["subfield_id"], order, limit, rank="rank").select("subfield_id", "rank", "patent_id", *profile)


def jurisdiction_share(patents: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and jurisdiction (as stored): counted patents and their percentage of all counted."""
    matched = match.match_current(
        patents,
        targets,
        key="patent_id",
        version="ingested_at",
        text=match.patent_text(),
        mode="and",
        keep=["jurisdiction"],
        where=patent_window(),
    )
    counts = matched.groupBy("subfield_id", "jurisdiction").agg(F.count(F.lit(1)).alias("n_patents"))
    total = F.sum("n_patents").over(Window.partitionBy("subfield_id"))
    return counts.withColumn("share", F.col("n_patents") * F.lit(100.0) / total)


# ---------------------------------------------------------------- market area

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _as_of(as_of: str | Column) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of


def question_counts(found: DataFrame, targets: DataFrame, as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """so_vol (365 days before as_of) and question growth (last 180 days vs the 180 before).

    ``found`` holds the questions of each search. All windows are half-open and adjacent, so no question counts in both halves.
    """
    t = _as_of(as_of)
    agg = found.groupBy("core", "secondary").agg(
        F.count_if(in_range("asked", days_before(t, 365), t)).alias("so_vol"),
        F.count_if(in_range("asked", days_before(t, 360), days_before(t, 180))).alias("previous"),
        F.count_if(in_range("asked", days_before(t, 180), t)).alias("recent"),
    )
    counts = terms.in_either(agg, targets, ["so_vol", "previous", "recent"])
    out = _per_target(targets, counts, {"so_vol": 0, "previous": 0, "recent": 0})
    return out.withColumn("so_growth", growth("previous", "recent"))


def need_trend(questions: DataFrame, targets: DataFrame, first: str, last: str) -> DataFrame:
    """so_vol and so_growth of each target at the start of every month from ``first`` to ``last``.

    Questions are matched and counted by day once; the windows of all months are sums over ranges of
    these days. Columns: subfield_id, as_of, so_vol, so_growth, as ``question_counts`` gives them.
    """
    day = lambda t: F.datediff(F.col(t).cast("date"), F.lit("1970-01-01").cast("date"))
    instants = terms.searches(targets).select(
        "core", "secondary", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 day"))).alias("as_of")
    ).where(F.dayofmonth("as_of") == 1)
    window = in_range("asked", days_before(ts_literal(first), 365), ts_literal(last))
    found = terms.questions_found(questions, targets, where=window)
    asked = found.groupBy("core", "secondary", day("asked").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = asked.unionByName(instants.select("core", "secondary", day("as_of").alias("day"), "as_of"), allowMissingColumns=True)
    by_day = Window.partitionBy("core", "secondary").orderBy("day")
    before = lambda most, least: F.coalesce(F.sum("n").over(by_day.rangeBetween(-most, -least)), _bigint0())
    sums = days.withColumns({"so_vol": before(365, 1), "_previous": before(360, 181), "_recent": before(180, 1)})
    counts = terms.in_either(sums.where("as_of is not null"), targets, ["so_vol", "_previous", "_recent"], by=["as_of"])
    return counts.select(
        "subfield_id", F.col("as_of").cast("timestamp_ntz").alias("as_of"), "so_vol", growth("_previous", "_recent").alias("so_growth")
    )


def question_window(as_of: str | Column = DEFAULT_AS_OF) -> Column:
    """Asked in the 365 days before as_of: every question the market metrics look at."""
    t = _as_of(as_of)
    return in_range("asked", days_before(t, 365), t)


def market_questions(questions: DataFrame, targets: DataFrame, as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """The questions of each search that the market metrics look at."""
    return terms.questions_found(questions, targets, where=question_window(as_of))


def repo_window(year: int = LAST_YEAR) -> Column:
    """Created in the three calendar years up to ``year``."""
    return in_years("created", year - WINDOW_YEARS + 1, year)


def repositories_with_stars(repos: DataFrame, targets: DataFrame) -> DataFrame:
    """The repositories of each search with their created time and current stars."""
    return terms.repositories_found(repos, targets).join(repository_stars(repos), "repo_id")


def repo_metrics(found: DataFrame, targets: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """repo_count (created in three years) and star growth of the top ten by stars of the last two.

    ``found`` holds the repositories of each search.
    """
    before, last = f"mean_{year - 1}", f"mean_{year}"
    counts = terms.in_either(
        found.groupBy("core", "secondary").agg(F.count_if(repo_window(year)).alias("repo_count")), targets, ["repo_count"]
    )
    yearly = found.where(in_years("created", year - 1, year)).withColumn("year", F.year("created"))
    top = terms.leading(yearly, targets, "repo_id", [F.desc("stars"), F.asc("repo_id")], TOP_K, by=["year"])
    of = {before: F.when(F.col("year") == year - 1, F.col("stars")), last: F.when(F.col("year") == year, F.col("stars"))}
    sums = top.groupBy("subfield_id").agg(
        *[F.sum(stars).alias(f"_sum_{name}") for name, stars in of.items()],
        *[F.count(stars).alias(f"_n_{name}") for name, stars in of.items()],
    )
    out = _per_target(targets, counts.join(sums, "subfield_id", "full"), {})
    out = out.fillna(0, [c for c in out.columns if c != "subfield_id"])
    n = {name: F.greatest(F.col(f"_n_{name}"), F.lit(1)) for name in of}
    # Both means times both numbers are whole, so growth is rounded from one exact division.
    star_growth = growth(F.col(f"_sum_{before}") * n[last], F.col(f"_sum_{last}") * n[before])
    means = [(F.col(f"_sum_{name}") / n[name]).alias(name) for name in of]
    return out.select("subfield_id", "repo_count", *means, star_growth.alias("star_growth"))


def same_repository_growth(
    repos: DataFrame, targets: DataFrame, as_of: str | Column = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Star growth of the repositories that had stars both ``days`` before ``as_of`` and then.

    New repositories thus don't pass for rising interest. Columns: subfield_id, n_repos, their
    stars_before and stars_now in all, and star_growth between the two sums; zeros when no matched
    repository had stars at both times.
    """
    now = _as_of(as_of)
    stars = values_at(repos, "repo_id", "snapshot_at", "stars", {"before": days_before(now, days), "now": now})
    known = stars.where(F.col("before").isNotNull() & F.col("now").isNotNull())
    sums = terms.repositories_found(repos, targets).join(known, "repo_id").groupBy("core", "secondary").agg(
        F.count(F.lit(1)).alias("n_repos"), F.sum("before").alias("stars_before"), F.sum("now").alias("stars_now")
    )
    of_targets = terms.in_either(sums, targets, ["n_repos", "stars_before", "stars_now"])
    out = _per_target(targets, of_targets, {"n_repos": 0, "stars_before": 0, "stars_now": 0})
    return out.withColumn("star_growth", growth("stars_before", "stars_now"))


def repository_metrics(repos: DataFrame, targets: DataFrame) -> DataFrame:
    """``repo_metrics`` of the fact table.

    Observations of one repository may disagree on its created time, and any of them may mention a
    phrase. So the repositories created in the window are found first, from narrow columns, and all
    observations of these are matched, but none of others.
    """
    created = materialize(repository_stars(repos).where(repo_window()))
    found = terms.repositories_found(repos.join(created.select("repo_id"), "repo_id", "left_semi"), targets)
    return repo_metrics(materialize(found.join(created, "repo_id")), targets)


def market_metrics(
    questions: DataFrame, repos: DataFrame, targets: DataFrame, as_of: str | Column = DEFAULT_AS_OF
) -> DataFrame:
    """Market area per target: so_vol, so_growth, repo_count, star_growth."""
    q = question_counts(market_questions(questions, targets, as_of), targets, as_of)
    r = repository_metrics(repos, targets)
    return q.join(r, "subfield_id").select("subfield_id", "so_vol", "so_growth", "repo_count", "star_growth")


# ---------------------------------------------------------------- reach of single terms


def term_reach(
    papers: DataFrame,
    patents: DataFrame,
    questions: DataFrame,
    repos: DataFrame,
    targets: DataFrame,
    as_of: str | Column = DEFAULT_AS_OF,
) -> DataFrame:
    """Facts that each term of a target finds alone and together, per source.

    Columns: subfield_id, source, n_core, n_secondary, n_both and n_matched, the source's count in
    the metric table: both terms for papers and patents, either for questions and repositories. Any
    observation of a repository may mention a term. One match per source finds all terms.
    """

    def versions(facts: DataFrame, key: str, text: Column, window: Column) -> DataFrame:
        found = match.match_current(
            facts, match.single_terms(targets), key=key, version="ingested_at", text=text, mode="or", keep=[], where=window
        )
        return terms.by_search(found.select(F.col("subfield_id").alias("term"), key), targets, key)

    created = repository_stars(repos).where(repo_window()).select("repo_id")
    found = {
        "papers": versions(papers, "paper_id", match.paper_text(), research_window()),
        "patents": versions(patents, "patent_id", match.patent_text(), patent_window()),
        "questions": market_questions(questions, targets, as_of),
        "repositories": terms.repositories_found(repos, targets).join(created, "repo_id", "left_semi"),
    }
    parts = [
        df.groupBy("core", "secondary").agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(source))
        for source, df in found.items()
    ]
    of = lambda role: F.coalesce(F.sum(F.when(F.col("role") == role, F.col("n"))), _bigint0())
    counts = terms.roles(targets).join(reduce(DataFrame.unionByName, parts), ["core", "secondary"]).groupBy("subfield_id", "source").agg(
        of("core").alias("n_core"), of("secondary").alias("n_secondary"), of("both").alias("n_both")
    )
    every = targets.select("subfield_id", F.explode(F.array(*[F.lit(s) for s in found])).alias("source"))
    out = every.join(counts, ["subfield_id", "source"], "left").fillna(0)
    needs_both = F.col("source").isin("papers", "patents")
    matched = F.when(needs_both, F.col("n_both")).otherwise(F.col("n_core") + F.col("n_secondary") - F.col("n_both"))
    return out.select("subfield_id", "source", "n_core", "n_secondary", "n_both", matched.alias("n_matched"))


# ---------------------------------------------------------------- tags


def tag_growth(questions: DataFrame, first: int = 2024, second: int = 2025) -> DataFrame:
    """Per tag (trimmed, lower-cased, non-empty): distinct questions asked in each year, growth."""
    tags = questions.select(
        "question_id", "asked", F.explode(F.col("tags")).alias("tag")
    ).select("question_id", "asked", F.lower(strip_ws(F.col("tag"))).alias("tag"))
    tags = tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    # Copies of a question share every column, so one row per (tag, question) is enough.
    per_question = tags.groupBy("tag", "question_id").agg(F.max("asked").alias("asked"))
    counts = per_question.groupBy("tag").agg(
        F.count_if(in_years("asked", first, first)).alias(f"n_{first}"),
        F.count_if(in_years("asked", second, second)).alias(f"n_{second}"),
    )
    return counts.withColumn("growth", growth(f"n_{first}", f"n_{second}"))


# ---------------------------------------------------------------- approximate counts


def approx_paper_counts(papers: DataFrame, targets: DataFrame) -> DataFrame:
    """paper_count (2023-2025) per target from distinct-count sketches of matched paper ids.

    Repeated fetches of a paper never inflate a count, so no pair is shuffled to drop copies. Small
    counts are exact, and a target without a match gets 0.
    """
    latest = match.current_keys(papers, "paper_id", "ingested_at")
    pairs = match.match_pairs(
        papers.where(research_window()), targets, text=match.paper_text(), mode="and",
        keep=["paper_id", "ingested_at"],
    )
    current_pairs = pairs.join(
        latest.withColumnRenamed("paper_id", "_k"),
        (F.col("paper_id") == F.col("_k")) & (F.col("ingested_at") >= F.col("_current")),
    )
    counts = distinct_summary(current_pairs, ["subfield_id"], "paper_id").groupBy("subfield_id").agg(distinct_count().alias("paper_count"))
    return _per_target(targets, counts, {"paper_count": 0})


# ---------------------------------------------------------------- concentration


def _concentration(matched: DataFrame, targets: DataFrame, col: str, count_name: str, top_name: str) -> DataFrame:
    """Per target: matched rows with a value in ``col``, its most frequent value and that value's share.

    Ties on frequency go to the smaller value. The share is a percentage rounded to two decimals,
    null (with the top value) when no matched row has a value. Counting is one partial aggregate
    per (target, value), so a very frequent target or value never gathers in one task.
    """
    per_value = matched.where(F.col(col).isNotNull()).groupBy("subfield_id", col).agg(
        F.count(F.lit(1)).alias("_n")
    )
    agg = per_value.groupBy("subfield_id").agg(
        F.sum("_n").alias(count_name),
        F.min_by(col, F.struct(F.negative("_n"), F.col(col))).alias(top_name),
        F.max("_n").alias("_top"),
    )
    out = targets.select("subfield_id").join(agg, "subfield_id", "left")
    n = F.coalesce(F.col(count_name), F.lit(0).cast("bigint"))
    share = F.when(n > 0, round_half_up(F.col("_top") * F.lit(100.0) / n))
    return out.select("subfield_id", n.alias(count_name), top_name, share.alias("top_share"))


def venue_concentration(papers: DataFrame, targets: DataFrame) -> DataFrame:
    """How much of each target's 2023-2025 research sits in its single largest venue.

    Candidates are the current versions of matched papers (both phrases) published 2023-2025
    whose venue is non-blank; venues compare as stored. Columns: subfield_id, n_papers,
    top_venue, top_share (percent of n_papers in top_venue).
    """
    matched = match.match_papers(papers, targets, where=research_window(), keep=["published", "venue"])
    named = matched.withColumn("venue", F.when(strip_ws("venue") != "", F.col("venue")))
    return _concentration(named, targets, "venue", "n_papers", "top_venue")


def applicant_concentration(patents: DataFrame, targets: DataFrame) -> DataFrame:
    """How much of each target's 2023-2025 patenting is led by its most frequent first applicant.

    Candidates are the patents counted by the patent count (current version, both phrases,
    published 2023-01-01..2025-12-31) with a non-blank first applicant; applicant names compare
    trimmed and lower-cased, so odd case and padding do not split one firm. Columns:
    subfield_id, n_patents, top_applicant, top_share (percent of n_patents).
    """
    lead = F.lower(strip_ws(first_applicant("applicants")))
    matched = match.match_current(
        patents.withColumn("lead", F.when(lead != "", lead)),
        targets,
        key="patent_id",
        version="ingested_at",
        text=match.patent_text(),
        mode="and",
        keep=["published", "lead"],
        where=patent_window(),
    )
    return _concentration(matched, targets, "lead", "n_patents", "top_applicant")


# ---------------------------------------------------------------- calendar question volume

CALENDAR_WINDOW = (2023, 2025)


def calendar_question_volume(questions: DataFrame, targets: DataFrame) -> DataFrame:
    """Question volume per target over the calendar years 2023-2025.

    The written specification of the question-volume metric names these three calendar years,
    while the collector counts the 365 days before the run; this view gives the calendar count
    beside it. so_vol_3yr = distinct matched questions (all words of the core or of the secondary
    term) asked on or after 2023-01-01 and before 2026-01-01; 0 when none.
    """
    found = terms.questions_found(questions, targets, where=in_years("asked", *CALENDAR_WINDOW))
    counts = found.groupBy("core", "secondary").agg(F.count(F.lit(1)).alias("so_vol_3yr"))
    return _per_target(targets, terms.in_either(counts, targets, ["so_vol_3yr"]), {"so_vol_3yr": 0})
