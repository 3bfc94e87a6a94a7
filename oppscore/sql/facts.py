"""Reference SQL for the jobs over targets and fact tables (DuckDB dialect)."""

from __future__ import annotations

from oppscore.sql import (
    WS,
    APPLICANT_CLASS,
    ACADEMIC,
    CURRENT_PAPERS,
    CURRENT_PATENTS,
    PAPER_MATCH,
    PATENT_MATCH,
    QUESTION_MATCH,
    REPO_MATCH,
    VALID_TARGETS,
    growth,
    r2,
    strip,
    with_,
)

TARGETS_LOAD = with_(VALID_TARGETS) + f"""
SELECT subfield_id, {strip('s.name')} AS name, t.core, t.secondary,
       coalesce(t.core <> '' AND t.secondary <> '', false) AS valid
FROM subfields s JOIN targets t USING (subfield_id)"""

TARGETS_VALIDATE = f"""
SELECT subfield_id, field, problem FROM (
  SELECT subfield_id, 'name' AS field,
         CASE WHEN name IS NULL THEN 'missing' WHEN {strip('name')} = '' THEN 'blank' END AS problem FROM subfields
  UNION ALL
  SELECT subfield_id, 'core_term',
         CASE WHEN core_term IS NULL THEN 'missing' WHEN {strip('core_term')} = '' THEN 'blank' END FROM subfields
  UNION ALL
  SELECT subfield_id, 'secondary_term',
         CASE WHEN secondary_term IS NULL THEN 'missing' WHEN {strip('secondary_term')} = '' THEN 'blank' END
  FROM subfields)
WHERE problem IS NOT NULL"""

SLUG = "SELECT subfield_id, translate(name, ' /', '__') AS slug FROM subfields"

MATCH_AND = with_(VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH) + """
SELECT DISTINCT subfield_id, paper_id FROM pm"""

MATCH_OR_WORDS = with_(VALID_TARGETS, QUESTION_MATCH) + """
SELECT DISTINCT subfield_id, question_id FROM qm"""

MATCH_OR = with_(VALID_TARGETS, REPO_MATCH) + """
SELECT subfield_id, repo_id FROM rm"""

RELEVANCE_RANK = with_(VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH) + """
SELECT subfield_id, paper_id, relevance::BIGINT AS relevance,
       row_number() OVER (PARTITION BY subfield_id ORDER BY relevance DESC, paper_id)::BIGINT AS rank
FROM pm"""

_RESEARCH_CTES = (
    """
counts AS (
  SELECT vt.subfield_id,
         count(pm.paper_id) FILTER (WHERE pm.published >= TIMESTAMP '2023-01-01' AND pm.published < TIMESTAMP '2026-01-01') AS paper_count,
         count(pm.paper_id) FILTER (WHERE pm.published >= TIMESTAMP '2024-01-01' AND pm.published < TIMESTAMP '2025-01-01') AS count_2024,
         count(pm.paper_id) FILTER (WHERE pm.published >= TIMESTAMP '2025-01-01' AND pm.published < TIMESTAMP '2026-01-01') AS count_2025
  FROM vt LEFT JOIN pm USING (subfield_id) GROUP BY vt.subfield_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subfield_id ORDER BY relevance DESC, paper_id) AS rn
  FROM pm WHERE published >= TIMESTAMP '2023-01-01' AND published < TIMESTAMP '2026-01-01'),
top AS (
  SELECT subfield_id, count(*) AS n_top, avg(coalesce(citation_count, 0)) AS mean_citations
  FROM ranked WHERE rn <= 10 GROUP BY subfield_id),
research AS (
  SELECT c.subfield_id, c.paper_count, c.count_2024, c.count_2025,
         """ + growth("c.count_2024", "c.count_2025") + """ AS paper_growth,
         coalesce(t.n_top, 0) AS n_top,
         coalesce(""" + r2("t.mean_citations") + """, 0.0E0) AS citation_intensity
  FROM counts c LEFT JOIN top t USING (subfield_id))"""
)

_RESEARCH = with_(VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH, _RESEARCH_CTES)

COUNT_3YR = _RESEARCH + "\nSELECT subfield_id, paper_count::BIGINT AS paper_count FROM research"
GROWTH_YOY = _RESEARCH + """
SELECT subfield_id, count_2024::BIGINT AS count_2024, count_2025::BIGINT AS count_2025, paper_growth FROM research"""
TOPK_MEAN = _RESEARCH + "\nSELECT subfield_id, n_top::BIGINT AS n_top, citation_intensity FROM research"
RESEARCH_SIGNALS = _RESEARCH + """
SELECT subfield_id, paper_count::BIGINT AS paper_count, citation_intensity, paper_growth FROM research"""

_PATENT_CTES = (
    """
cand AS (SELECT * FROM ptm WHERE published >= TIMESTAMP '2023-01-01' AND published < TIMESTAMP '2026-01-01'),
pranked AS (SELECT *, row_number() OVER (PARTITION BY subfield_id ORDER BY cited_by DESC NULLS LAST, patent_id) AS rn FROM cand),
pat AS (
  SELECT vt.subfield_id,
         (SELECT count(*) FROM cand c WHERE c.subfield_id = vt.subfield_id) AS patent_count,
         (SELECT count(*) FROM pranked r WHERE r.subfield_id = vt.subfield_id AND rn <= 10) AS n_top,
         10.0E0 * (SELECT count(*) FROM pranked r WHERE r.subfield_id = vt.subfield_id AND rn <= 10 AND cites_academic) AS npl_rate,
         CASE WHEN (SELECT count(*) FROM cand c WHERE c.subfield_id = vt.subfield_id) = 0 THEN NULL
              ELSE 10.0E0 * (SELECT count(*) FROM pranked r WHERE r.subfield_id = vt.subfield_id AND rn <= 10 AND is_company) END AS corp_share
  FROM vt)"""
)

_PATENTS = with_(VALID_TARGETS, CURRENT_PATENTS, PATENT_MATCH, _PATENT_CTES)

PATENT_COUNT_3YR = _PATENTS + "\nSELECT subfield_id, patent_count::BIGINT AS patent_count FROM pat"
CORP_SHARE = _PATENTS + "\nSELECT subfield_id, n_top::BIGINT AS n_top, corp_share FROM pat"
NPL_RATE = _PATENTS + "\nSELECT subfield_id, npl_rate FROM pat"
PATENT_SIGNALS = _PATENTS + "\nSELECT subfield_id, patent_count::BIGINT AS patent_count, npl_rate, corp_share FROM pat"

_CURRENT_PATENT_FACTS = with_(CURRENT_PATENTS) + f"""
SELECT patent_id,
       coalesce(CASE WHEN applicants IS NULL OR len(applicants) = 0 THEN NULL ELSE applicants[1] END, 'Unknown') AS first_applicant,
       {APPLICANT_CLASS} AS applicant_class,
       coalesce(len(cited_works) > 0, false) AS has_cited_works,
       coalesce(len(cited_works), 0)::BIGINT AS n_cited,
       coalesce(len(list_filter(cited_works, lambda w: {ACADEMIC})), 0)::BIGINT AS n_academic
FROM cur_patents"""

CLASSIFY = f"SELECT patent_id, applicant_class FROM ({_CURRENT_PATENT_FACTS})"
ASSIGNEE_PROFILE = f"SELECT patent_id, first_applicant, applicant_class, has_cited_works FROM ({_CURRENT_PATENT_FACTS})"
ACADEMIC_CITATION = (
    f"SELECT patent_id, n_cited, n_academic, n_academic > 0 AS cites_academic FROM ({_CURRENT_PATENT_FACTS})"
)

_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

_REPO_CTES = """
rj AS (SELECT rm.subfield_id, r.* FROM rm JOIN repo_now r USING (repo_id)),
yearly AS (
  SELECT *, year(created) AS y,
         row_number() OVER (PARTITION BY subfield_id, year(created) ORDER BY stars DESC, repo_id) AS rn
  FROM rj WHERE year(created) IN (2024, 2025)),
rc AS (
  SELECT vt.subfield_id,
    (SELECT count(*) FROM rj WHERE rj.subfield_id = vt.subfield_id
       AND created >= TIMESTAMP '2023-01-01' AND created < TIMESTAMP '2026-01-01') AS repo_count,
    coalesce((SELECT avg(stars) FROM yearly WHERE yearly.subfield_id = vt.subfield_id AND y = 2024 AND rn <= 10), 0.0E0) AS mean_2024,
    coalesce((SELECT avg(stars) FROM yearly WHERE yearly.subfield_id = vt.subfield_id AND y = 2025 AND rn <= 10), 0.0E0) AS mean_2025
  FROM vt)"""

_QUESTION_CTES = f"""
qc AS (
  SELECT vt.subfield_id,
    count(DISTINCT qm.question_id) FILTER (WHERE asked >= {_AS_OF} - INTERVAL 365 DAY AND asked < {_AS_OF}) AS so_vol,
    count(DISTINCT qm.question_id) FILTER (WHERE asked >= {_AS_OF} - INTERVAL 360 DAY AND asked < {_AS_OF} - INTERVAL 180 DAY) AS previous,
    count(DISTINCT qm.question_id) FILTER (WHERE asked >= {_AS_OF} - INTERVAL 180 DAY AND asked < {_AS_OF}) AS recent
  FROM vt LEFT JOIN qm USING (subfield_id) GROUP BY vt.subfield_id)"""

_QUESTIONS = with_(VALID_TARGETS, QUESTION_MATCH, _QUESTION_CTES)

ROLLING_VOLUME = _QUESTIONS + "\nSELECT subfield_id, so_vol::BIGINT AS so_vol FROM qc"
GROWTH_HALF_YEAR = _QUESTIONS + f"""
SELECT subfield_id, previous::BIGINT AS previous, recent::BIGINT AS recent, {growth('previous', 'recent')} AS so_growth FROM qc"""

_REPOS = with_(VALID_TARGETS, REPO_MATCH, _REPO_CTES)

REPO_COUNT_3YR = _REPOS + "\nSELECT subfield_id, repo_count::BIGINT AS repo_count FROM rc"
TOPK_GROWTH = _REPOS + f"""
SELECT subfield_id, mean_2024::DOUBLE AS mean_2024, mean_2025::DOUBLE AS mean_2025, {growth('mean_2024', 'mean_2025')} AS star_growth FROM rc"""

STAR_GROWTH_SAME_REPOS = with_(VALID_TARGETS, REPO_MATCH) + f""",
seen AS (
  SELECT repo_id,
         arg_max(stars, (snapshot_at, stars)) FILTER (WHERE snapshot_at < {_AS_OF} - INTERVAL 180 DAY) AS s0,
         arg_max(stars, (snapshot_at, stars)) FILTER (WHERE snapshot_at < {_AS_OF}) AS s1
  FROM repositories WHERE stars IS NOT NULL GROUP BY repo_id),
sums AS (
  SELECT vt.subfield_id, count(seen.repo_id) AS n_repos, coalesce(sum(s0), 0)::BIGINT AS stars_before,
         coalesce(sum(s1), 0)::BIGINT AS stars_now
  FROM vt LEFT JOIN rm USING (subfield_id) LEFT JOIN seen ON seen.repo_id = rm.repo_id AND s0 IS NOT NULL AND s1 IS NOT NULL
  GROUP BY vt.subfield_id)
SELECT *, {growth('stars_before', 'stars_now')} AS star_growth FROM sums"""

#: Exact counts for the approximate ones of whole areas.
AREA_REACH = with_(VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH, CURRENT_PATENTS, PATENT_MATCH, REPO_MATCH) + """,
years AS (SELECT unnest(range(2019, 2026))::INT AS y),
found AS (
  SELECT subfield_id, 'papers' AS source, paper_id AS id, year(published) AS y FROM pm UNION ALL
  SELECT subfield_id, 'patents', patent_id, year(published) FROM ptm UNION ALL
  SELECT subfield_id, 'repositories', repo_id, year(created) FROM rm JOIN repo_now USING (repo_id))
SELECT vt.secondary, a.y AS first_year, b.y AS last_year,
       count(DISTINCT id) FILTER (WHERE source = 'papers'), count(DISTINCT id) FILTER (WHERE source = 'patents'),
       count(DISTINCT id) FILTER (WHERE source = 'repositories')
FROM vt CROSS JOIN years a JOIN years b ON a.y <= b.y
LEFT JOIN found f ON f.subfield_id = vt.subfield_id AND f.y BETWEEN a.y AND b.y
GROUP BY ALL"""

BM25_RANK = with_(VALID_TARGETS, CURRENT_PAPERS) + """,
corpus AS (
  SELECT paper_id, txt, len(list_filter(regexp_split_to_array(txt, '[\\x09-\\x0D\\x20]+'), lambda w: w <> '')) AS words FROM cur_papers),
whole AS (SELECT count(*) AS n, avg(words) AS mean FROM corpus),
phrases AS (
  SELECT subfield_id, 'core' AS term, core AS phrase FROM vt UNION ALL SELECT subfield_id, 'secondary', secondary FROM vt),
held AS (
  SELECT p.subfield_id, p.term, c.paper_id, c.words, (length(c.txt) - length(replace(c.txt, p.phrase, ''))) // length(p.phrase) AS f,
         count(*) OVER (PARTITION BY p.subfield_id, p.term) AS n
  FROM phrases p JOIN corpus c ON contains(c.txt, p.phrase)),
scored AS (
  SELECT subfield_id, paper_id,
         round(sum(ln(1 + (w.n - h.n + 0.5) / (h.n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * words / w.mean))), 6) AS score
  FROM held h, whole w GROUP BY subfield_id, paper_id HAVING count(*) = 2)
SELECT *, row_number() OVER (PARTITION BY subfield_id ORDER BY score DESC, paper_id)::BIGINT AS rank FROM scored"""

NEED_TREND = with_(VALID_TARGETS, QUESTION_MATCH) + f""",
months AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS as_of),
found AS (SELECT DISTINCT subfield_id, question_id, asked FROM qm),
volumes AS (
  SELECT vt.subfield_id, m.as_of,
         count(*) FILTER (WHERE asked >= m.as_of - INTERVAL 365 DAY AND asked < m.as_of)::BIGINT AS so_vol,
         count(*) FILTER (WHERE asked >= m.as_of - INTERVAL 360 DAY AND asked < m.as_of - INTERVAL 180 DAY) AS previous,
         count(*) FILTER (WHERE asked >= m.as_of - INTERVAL 180 DAY AND asked < m.as_of) AS recent
  FROM vt CROSS JOIN months m LEFT JOIN found USING (subfield_id) GROUP BY vt.subfield_id, m.as_of)
SELECT subfield_id, as_of, so_vol, {growth('previous', 'recent')} AS so_growth FROM volumes"""

GROWTH_GUARD = f"""
WITH tq AS (
  SELECT DISTINCT lower({strip('t')}) AS tag, question_id, asked
  FROM (SELECT question_id, asked, unnest(tags) AS t FROM questions)),
tc AS (
  SELECT tag,
    count(DISTINCT question_id) FILTER (WHERE year(asked) = 2024) AS n_2024,
    count(DISTINCT question_id) FILTER (WHERE year(asked) = 2025) AS n_2025
  FROM tq WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag)
SELECT tag, n_2024::BIGINT AS n_2024, n_2025::BIGINT AS n_2025, {growth('n_2024', 'n_2025')} AS growth FROM tc"""

HTML_EXTRACT_COUNT = """
WITH s AS (
  SELECT page_id, subfield_id,
         CASE WHEN regexp_matches(html, '(?s)<span class="result-count">(.*?)</span>')
              THEN regexp_extract(html, '(?s)<span class="result-count">(.*?)</span>', 1) END AS shown
  FROM result_pages)
SELECT page_id, subfield_id, shown,
       CASE WHEN regexp_matches(regexp_replace(replace(shown, ',', ''), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '^[0-9]+$')
            THEN TRY_CAST(regexp_replace(replace(shown, ',', ''), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS BIGINT) END AS result_count
FROM s"""

MARKET_SIGNALS = with_(VALID_TARGETS, QUESTION_MATCH, REPO_MATCH, _QUESTION_CTES, _REPO_CTES) + f"""
SELECT qc.subfield_id, so_vol::BIGINT AS so_vol, {growth('previous', 'recent')} AS so_growth,
       repo_count::BIGINT AS repo_count, {growth('mean_2024', 'mean_2025')} AS star_growth
FROM qc JOIN rc USING (subfield_id)"""

QUESTION_VOLUME_STREAM = with_(VALID_TARGETS, QUESTION_MATCH) + """
SELECT subfield_id, date_trunc('month', asked)::DATE AS month, count(DISTINCT question_id) AS n_questions
FROM qm GROUP BY ALL"""

METRIC_MERGE = with_(
    VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH, _RESEARCH_CTES, CURRENT_PATENTS, PATENT_MATCH, _PATENT_CTES,
    QUESTION_MATCH, REPO_MATCH, _QUESTION_CTES, _REPO_CTES,
    f"""
merged AS (
  SELECT vt.subfield_id, vt.name,
         research.paper_count::DOUBLE AS paper_count, research.citation_intensity::DOUBLE AS citation_intensity,
         research.paper_growth::DOUBLE AS paper_growth, pat.patent_count::DOUBLE AS patent_count,
         pat.npl_rate::DOUBLE AS npl_rate, pat.corp_share::DOUBLE AS corp_share, qc.so_vol::DOUBLE AS so_vol,
         ({growth('qc.previous', 'qc.recent')})::DOUBLE AS so_growth, rc.repo_count::DOUBLE AS repo_count,
         ({growth('rc.mean_2024', 'rc.mean_2025')})::DOUBLE AS star_growth
  FROM vt JOIN research USING (subfield_id) JOIN pat USING (subfield_id) JOIN qc USING (subfield_id)
          JOIN rc USING (subfield_id))""",
)

METRIC_MERGE_ROWS = METRIC_MERGE + "\nSELECT * FROM merged"


# Share of each subfield's matched 2023-2025 papers in its largest non-blank venue.
VENUE_CONCENTRATION = with_(VALID_TARGETS) + f""",
cur AS (
  SELECT DISTINCT p.paper_id, p.published, p.venue, lower(p.title || ' ' || coalesce(p.abstract, '')) AS txt
  FROM papers p
  JOIN (SELECT paper_id, max(ingested_at) AS m FROM papers GROUP BY paper_id) k
    ON p.paper_id = k.paper_id AND p.ingested_at = k.m),
m AS (
  SELECT DISTINCT vt.subfield_id, c.paper_id, c.venue AS v
  FROM cur c, vt
  WHERE contains(c.txt, vt.core) AND contains(c.txt, vt.secondary)
    AND c.published >= TIMESTAMP '2023-01-01' AND c.published < TIMESTAMP '2026-01-01'
    AND c.venue IS NOT NULL AND {strip('c.venue')} <> ''),
pv AS (SELECT subfield_id, v, count(*) AS n FROM m GROUP BY subfield_id, v),
agg AS (SELECT subfield_id, sum(n) AS total, arg_min(v, (-n, v)) AS top_v, max(n) AS top_n FROM pv GROUP BY subfield_id)
SELECT vt.subfield_id, coalesce(agg.total, 0)::BIGINT AS n_papers, agg.top_v AS top_venue,
       CASE WHEN agg.total > 0 THEN {r2('agg.top_n * 100.0E0 / agg.total')} END AS top_share
FROM vt LEFT JOIN agg USING (subfield_id)"""

# Share of each subfield's counted patents led by its most frequent first applicant (trimmed, lower-cased).
APPLICANT_CONCENTRATION = with_(VALID_TARGETS, CURRENT_PATENTS) + f""",
m AS (
  SELECT DISTINCT vt.subfield_id, c.patent_id, lower({strip('c.applicants[1]')}) AS v
  FROM cur_patents c, vt
  WHERE contains(c.txt, vt.core) AND contains(c.txt, vt.secondary)
    AND c.published >= TIMESTAMP '2023-01-01' AND c.published < TIMESTAMP '2026-01-01'),
pv AS (SELECT subfield_id, v, count(*) AS n FROM m WHERE v IS NOT NULL AND v <> '' GROUP BY subfield_id, v),
agg AS (SELECT subfield_id, sum(n) AS total, arg_min(v, (-n, v)) AS top_v, max(n) AS top_n FROM pv GROUP BY subfield_id)
SELECT vt.subfield_id, coalesce(agg.total, 0)::BIGINT AS n_patents, agg.top_v AS top_applicant,
       CASE WHEN agg.total > 0 THEN {r2('agg.top_n * 100.0E0 / agg.total')} END AS top_share
FROM vt LEFT JOIN agg USING (subfield_id)"""

# The metric table with invalid targets appended: metrics missing, error naming the violations.
UNION_FAILURES = METRIC_MERGE + f""",
viol AS ({TARGETS_VALIDATE}),
vagg AS (
  SELECT subfield_id, string_agg(field || ':' || problem, ',' ORDER BY field || ':' || problem) AS v
  FROM viol GROUP BY subfield_id),
bad AS (SELECT subfield_id FROM targets WHERE NOT coalesce(core <> '' AND secondary <> '', false))
SELECT subfield_id, name, paper_count, citation_intensity, paper_growth, patent_count, npl_rate, corp_share,
       so_vol, so_growth, repo_count, star_growth, NULL::VARCHAR AS error
FROM merged
UNION ALL
SELECT b.subfield_id, s.name, {', '.join(['NULL::DOUBLE'] * 10)}, 'invalid target: ' || coalesce(vagg.v, '')
FROM bad b JOIN subfields s USING (subfield_id) LEFT JOIN vagg USING (subfield_id)"""

# Current versions: the fetch with the greatest ingested_at per record (equal fetches are copies).
PAPER_CURRENT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY ingested_at DESC) AS rn FROM papers)
WHERE rn = 1"""

PATENT_CURRENT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY ingested_at DESC) AS rn FROM patents)
WHERE rn = 1"""

# Latest observation per repository: greatest snapshot_at, then greatest stars (null lowest); a
# description or language that is null in one tied observation is taken from another.
REPO_CURRENT = """
SELECT repo_id, first(full_name) AS full_name, max(description) AS description, first(topics) AS topics,
       first(created) AS created, first(stars) AS stars, max(language) AS language,
       first(snapshot_at) AS snapshot_at
FROM (SELECT *, rank() OVER (PARTITION BY repo_id ORDER BY snapshot_at DESC, stars DESC NULLS LAST) AS rk
      FROM repositories)
WHERE rk = 1 GROUP BY repo_id"""

# Matched questions per subfield asked in the calendar years 2023-2025.
QUESTION_VOLUME_CALENDAR = with_(VALID_TARGETS, QUESTION_MATCH) + """
SELECT vt.subfield_id,
       count(DISTINCT qm.question_id) FILTER (
         WHERE qm.asked >= TIMESTAMP '2023-01-01' AND qm.asked < TIMESTAMP '2026-01-01')::BIGINT AS so_vol_3yr
FROM vt LEFT JOIN qm USING (subfield_id) GROUP BY vt.subfield_id"""

# Canonical id of each subfield: the smallest id whose name is equal after trimming and case folding.
TARGET_DUPLICATES = f"""
SELECT subfield_id, canonical_id, canonical_id <> subfield_id AS is_duplicate FROM (
  SELECT subfield_id, min(subfield_id) OVER (PARTITION BY lower({strip('name')})) AS canonical_id
  FROM subfields)"""

# Patent count per subfield from the facts for valid targets, else the newest good page's count.
SOURCE_FALLBACK = _PATENTS + f""",
ex AS ({HTML_EXTRACT_COUNT}),
good AS (
  SELECT p.subfield_id, arg_max(ex.result_count, (p.fetched_at, p.page_id)) AS page_count
  FROM result_pages p JOIN ex USING (page_id)
  WHERE p.status = 200 AND ex.result_count IS NOT NULL GROUP BY p.subfield_id)
SELECT s.subfield_id, coalesce(pat.patent_count::BIGINT, good.page_count) AS patent_count,
       CASE WHEN pat.patent_count IS NOT NULL THEN 'facts' WHEN good.page_count IS NOT NULL THEN 'page' END AS source
FROM subfields s LEFT JOIN pat USING (subfield_id) LEFT JOIN good USING (subfield_id)"""

# Latest arrival per source area of the facts matched to each valid subfield (any date).
PROVENANCE_LAST = with_(VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH, CURRENT_PATENTS, PATENT_MATCH, QUESTION_MATCH, REPO_MATCH) + """,
a AS (
  SELECT vt.subfield_id,
         (SELECT max(ingested_at) FROM pm WHERE pm.subfield_id = vt.subfield_id) AS papers_at,
         (SELECT max(ingested_at) FROM ptm WHERE ptm.subfield_id = vt.subfield_id) AS patents_at,
         (SELECT max(ingested_at) FROM qm WHERE qm.subfield_id = vt.subfield_id) AS questions_at,
         (SELECT max(r.snapshot_at) FROM rm JOIN repositories r USING (repo_id) WHERE rm.subfield_id = vt.subfield_id) AS repos_at
  FROM vt)
SELECT subfield_id, papers_at, patents_at, questions_at, repos_at,
       greatest(papers_at, patents_at, questions_at, repos_at) AS last_at
FROM a"""


def _collected_text(metric: str) -> str:
    """A metric as the collector writes it: counts and shares as digits, others as their shortest text."""
    from oppscore.plans.collect import WHOLE_METRICS

    if metric in WHOLE_METRICS:
        return f"CASE WHEN m.{metric} IS NULL THEN 'N/A' ELSE (m.{metric}::BIGINT)::VARCHAR END"
    return f"CASE WHEN m.{metric} IS NULL THEN 'N/A' ELSE m.{metric}::VARCHAR END"


def _collect_signals_sql(run_id: str = "20260101_000000") -> str:
    from oppscore.schemas import METRICS, RAW_METRIC_KEYS

    texts = ",\n       ".join(f"{_collected_text(m)} AS {k}" for m, k in zip(METRICS, RAW_METRIC_KEYS))
    return METRIC_MERGE + f""",
prov AS (
  SELECT vt.subfield_id, greatest(
    (SELECT max(ingested_at) FROM pm WHERE pm.subfield_id = vt.subfield_id),
    (SELECT max(ingested_at) FROM ptm WHERE ptm.subfield_id = vt.subfield_id),
    (SELECT max(ingested_at) FROM qm WHERE qm.subfield_id = vt.subfield_id),
    (SELECT max(r.snapshot_at) FROM rm JOIN repositories r USING (repo_id) WHERE rm.subfield_id = vt.subfield_id)) AS last_at
  FROM vt)
SELECT '{run_id}' AS run_id, m.subfield_id, m.name AS subfield_name,
       {strip('s.core_term')} AS core, {strip('s.secondary_term')} AS secondary,
       {texts},
       prov.last_at
FROM merged m JOIN subfields s USING (subfield_id) JOIN prov USING (subfield_id)"""


# Raw signal records of one collection run built from the fact tables.
COLLECT_SIGNALS = _collect_signals_sql()


_COUNTED_PATENTS = with_(VALID_TARGETS, CURRENT_PATENTS) + """,
counted AS (
  SELECT vt.subfield_id, c.* FROM cur_patents c, vt
  WHERE contains(c.txt, vt.core) AND contains(c.txt, vt.secondary)
    AND c.published >= TIMESTAMP '2023-01-01' AND c.published < TIMESTAMP '2026-01-01')"""

# Counted patents of each subfield by jurisdiction.
JURISDICTION_SHARE = _COUNTED_PATENTS + """,
filed AS (
  SELECT DISTINCT k.subfield_id, p.patent_id, p.jurisdiction
  FROM counted k JOIN patents p ON p.patent_id = k.patent_id AND p.ingested_at = k.ingested_at)
SELECT subfield_id, jurisdiction, count(*) AS n_patents,
       100.0E0 * count(*) / sum(count(*)) OVER (PARTITION BY subfield_id) AS share
FROM filed GROUP BY subfield_id, jurisdiction"""

# The ten most cited patents of each subfield with their first applicant.
TOP_ASSIGNEES = _COUNTED_PATENTS + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subfield_id ORDER BY cited_by DESC NULLS LAST, patent_id) AS rank FROM counted)
SELECT r.subfield_id, r.rank, r.patent_id, p.first_applicant, p.applicant_class, p.has_cited_works
FROM ranked r JOIN ({ASSIGNEE_PROFILE}) p USING (patent_id) WHERE r.rank <= 10"""

_COUNTED_PAPERS = """,
counted AS (SELECT subfield_id, paper_id FROM pm
  WHERE published >= TIMESTAMP '2023-01-01' AND published < TIMESTAMP '2026-01-01')"""

# Pairs of subfields with common papers.
SUBFIELD_OVERLAP = with_(VALID_TARGETS, CURRENT_PAPERS, PAPER_MATCH) + _COUNTED_PAPERS + """,
sizes AS (SELECT subfield_id, count(*) AS n FROM counted GROUP BY subfield_id),
common AS (
  SELECT a.subfield_id AS subfield_a, b.subfield_id AS subfield_b, count(*) AS n_common
  FROM counted a JOIN counted b ON a.paper_id = b.paper_id AND a.subfield_id < b.subfield_id GROUP BY ALL)
SELECT subfield_a, subfield_b, n_common, a.n + b.n - n_common AS n_either,
       n_common::DOUBLE / (a.n + b.n - n_common) AS overlap
FROM common JOIN sizes a ON a.subfield_id = subfield_a JOIN sizes b ON b.subfield_id = subfield_b"""


def _term_reach_sql() -> str:
    phrase = "contains(f.txt, vt.{term})"
    words = "list_bool_and(list_transform(string_split_regex(vt.{term}, '" + WS + "+'), lambda w: contains(f.txt, w)))"
    calendar = "{} >= TIMESTAMP '2023-01-01' AND {} < TIMESTAMP '2026-01-01'"
    asked = f"asked >= {_AS_OF} - INTERVAL 365 DAY AND asked < {_AS_OF}"
    question = f"(SELECT question_id AS id, lower(title || ' ' || coalesce(body, '')) AS txt FROM questions WHERE {asked})"
    repo = f"""(SELECT repo_id AS id, lower(full_name || ' ' || coalesce(description, '')) AS txt FROM repositories
      WHERE repo_id IN (SELECT repo_id FROM repo_now WHERE {calendar.format('created', 'created')}))"""
    dated = "(SELECT {}_id AS id, txt FROM cur_{}s WHERE " + calendar.format("published", "published") + ")"
    sources = {
        "papers": (dated.format("paper", "paper"), phrase, "c AND s"),
        "patents": (dated.format("patent", "patent"), phrase, "c AND s"),
        "questions": (question, words, "c OR s"),
        "repositories": (repo, phrase, "c OR s"),
    }
    parts = [
        f"""SELECT subfield_id, '{name}' AS source, count(*) FILTER (c) AS n_core, count(*) FILTER (s) AS n_secondary,
  count(*) FILTER (c AND s) AS n_both, count(*) FILTER ({counted}) AS n_matched
FROM (SELECT vt.subfield_id, f.id, coalesce(bool_or({test.format(term='core')}), false) AS c,
        coalesce(bool_or({test.format(term='secondary')}), false) AS s
      FROM vt LEFT JOIN {facts} f ON true GROUP BY ALL) GROUP BY subfield_id"""
        for name, (facts, test, counted) in sources.items()
    ]
    return with_(VALID_TARGETS, CURRENT_PAPERS, CURRENT_PATENTS, REPO_MATCH) + "\n" + "\nUNION ALL\n".join(parts)


# Facts that each term of a subfield finds alone and together.
TERM_REACH = _term_reach_sql()
