"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named as the tables.

The tests run each statement in DuckDB over the same Parquet tables and compare it with the
Spark job of the same name. Shared pieces (valid targets, current versions, match predicates) are
written once below and composed into each statement.
"""

from __future__ import annotations

WS = r"[ \t\n\r\f\v]"

_STRIP = "regexp_replace({x}, '^" + WS + "+|" + WS + "+$', '', 'g')"


def strip(x: str) -> str:
    return _STRIP.format(x=x)


# Valid targets with trimmed, lower-cased search phrases.
VALID_TARGETS = f"""
targets AS (
  SELECT subfield_id, name, lower({strip('core_term')}) AS core, lower({strip('secondary_term')}) AS secondary
  FROM subfields),
vt AS (
  SELECT * FROM targets
  WHERE core IS NOT NULL AND core <> '' AND secondary IS NOT NULL AND secondary <> '')"""

CURRENT_PAPERS = """
cur_papers AS (
  SELECT DISTINCT p.paper_id, p.published, p.citation_count, p.ingested_at,
         lower(p.title || ' ' || coalesce(p.abstract, '')) AS txt
  FROM papers p
  JOIN (SELECT paper_id, max(ingested_at) AS m FROM papers GROUP BY paper_id) k
    ON p.paper_id = k.paper_id AND p.ingested_at = k.m)"""

PAPER_MATCH = """
pm AS (
  SELECT vt.subfield_id, c.paper_id, c.published, c.citation_count, c.ingested_at,
         (length(c.txt) - length(replace(c.txt, vt.core, ''))) // length(vt.core)
       + (length(c.txt) - length(replace(c.txt, vt.secondary, ''))) // length(vt.secondary) AS relevance
  FROM cur_papers c, vt
  WHERE contains(c.txt, vt.core) AND contains(c.txt, vt.secondary))"""

CURRENT_PATENTS = """
cur_patents AS (
  SELECT DISTINCT p.patent_id, p.published, p.cited_by, p.ingested_at, p.applicants, p.cited_works,
         lower(p.title || ' ' || coalesce(p.abstract, '')) AS txt
  FROM patents p
  JOIN (SELECT patent_id, max(ingested_at) AS m FROM patents GROUP BY patent_id) k
    ON p.patent_id = k.patent_id AND p.ingested_at = k.m)"""

# Class of the first applicant by ordered substring lists.
APPLICANT_CLASS = """
CASE
  WHEN applicants IS NULL OR len(applicants) = 0 OR applicants[1] IS NULL OR applicants[1] = '' THEN 'unknown'
  WHEN list_bool_or(list_transform(['inc','ltd','llc','corp','corporation','company','gmbh','co.','co '],
       lambda w: contains(lower(applicants[1]), w))) THEN 'company'
  WHEN list_bool_or(list_transform(['university','college','institute of technology','school'],
       lambda w: contains(lower(applicants[1]), w))) THEN 'university'
  WHEN list_bool_or(list_transform(['government','agency','department','national','institute'],
       lambda w: contains(lower(applicants[1]), w))) THEN 'government'
  ELSE 'unknown' END"""

ACADEMIC = """(coalesce(w.doi <> '', false) OR coalesce(w.journal <> '', false) OR coalesce(w.pmid <> '', false)
  OR coalesce(contains(lower(w.raw), 'doi') OR contains(lower(w.raw), 'journal'), false))"""

PATENT_MATCH = f"""
ptm AS (
  SELECT vt.subfield_id, c.patent_id, c.published, c.cited_by, c.ingested_at,
         ({APPLICANT_CLASS.replace('applicants', 'c.applicants')}) = 'company' AS is_company,
         coalesce(list_bool_or(list_transform(c.cited_works, lambda w: {ACADEMIC})), false) AS cites_academic
  FROM cur_patents c, vt
  WHERE contains(c.txt, vt.core) AND contains(c.txt, vt.secondary))"""

QUESTION_MATCH = f"""
qm AS (
  SELECT DISTINCT vt.subfield_id, q.question_id, q.asked, q.ingested_at
  FROM (SELECT *, lower(title || ' ' || coalesce(body, '')) AS txt FROM questions) q, vt
  WHERE list_bool_and(list_transform(string_split_regex(vt.core, '{WS}+'), lambda w: contains(q.txt, w)))
     OR list_bool_and(list_transform(string_split_regex(vt.secondary, '{WS}+'), lambda w: contains(q.txt, w))))"""

REPO_MATCH = """
rm_obs AS (
  SELECT vt.subfield_id, r.repo_id, r.snapshot_at
  FROM (SELECT *, lower(full_name || ' ' || coalesce(description, '')) AS txt FROM repositories) r, vt
  WHERE contains(r.txt, vt.core) OR contains(r.txt, vt.secondary)),
rm AS (SELECT DISTINCT subfield_id, repo_id FROM rm_obs),
repo_now AS (
  SELECT repo_id, max(created) AS created,
         arg_max(coalesce(stars, 0), (snapshot_at, coalesce(stars, -1))) AS stars
  FROM repositories GROUP BY repo_id)"""


def growth(prev: str, cur: str) -> str:
    return (
        f"CASE WHEN {prev} = 0 THEN CASE WHEN {cur} = 0 THEN 0.0E0 ELSE 100.0E0 END "
        f"ELSE round(((({cur}) - ({prev}))::DOUBLE * 100 / ({prev}))::DECIMAL(38,10), 2)::DOUBLE END"
    )


def r2(x: str) -> str:
    return f"round(({x})::DECIMAL(38,10), 2)::DOUBLE"


def with_(*parts: str) -> str:
    return "WITH " + ",".join(parts)
