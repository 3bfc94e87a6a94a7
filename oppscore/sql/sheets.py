"""Reference SQL for the jobs over raw signals and processed sheets (DuckDB dialect)."""

from __future__ import annotations

from oppscore.schemas import METRICS, RAW_METRIC_KEYS, RI_METRICS, SCORED_METRICS, SIL_METRICS, MDS_METRICS
from oppscore.sql import strip

SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean(x: str) -> str:
    s = strip(f"replace({x}, ',', '')")
    return f"CASE WHEN regexp_matches({s}, '{SHAPE}') THEN TRY_CAST({s} AS DOUBLE) END"


_ROWS_SELECT = ",\n  ".join(f"{clean(k)} AS {m}" for k, m in zip(RAW_METRIC_KEYS, METRICS))

SIGNAL_ROWS = f"""
rows AS (
  SELECT run_id, coalesce(subfield_name, 'Unknown') AS subfield,
         search_terms.core AS core, search_terms.secondary AS secondary,
  {_ROWS_SELECT},
         coalesce(error IS NOT NULL AND {strip('error')} <> '', false) AS failed
  FROM raw_signals)"""

SIGNALS_TO_ROW = f"WITH {SIGNAL_ROWS}\nSELECT * FROM rows"

_MISSING = "concat_ws(',', " + ", ".join(f"CASE WHEN {m} IS NULL THEN '{m}' END" for m in METRICS) + ")"
_N_MISSING = " + ".join(f"({m} IS NULL)::BIGINT" for m in METRICS)

MISSING_FIELDS = f"WITH {SIGNAL_ROWS}\nSELECT run_id, subfield, {_MISSING} AS missing, ({_N_MISSING}) AS n_missing FROM rows"

ZERO_FILL = f"""WITH {SIGNAL_ROWS}
SELECT run_id, subfield, {", ".join(f"coalesce({m}, 0.0E0) AS {m}" for m in METRICS)}, {_MISSING} AS missing FROM rows"""

METRIC_LONG = f"""WITH {SIGNAL_ROWS},
narrow AS (SELECT run_id, subfield, {", ".join(METRICS)} FROM rows)
SELECT run_id, subfield, metric, value, value IS NULL AS is_missing
FROM narrow UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRICS)}))"""

RAW_SIGNALS_LOAD = f"""
SELECT run_id, min(generated_at) AS generated_at, count(*) AS subfield_count,
       count(*) FILTER (WHERE error IS NOT NULL AND {strip('error')} <> '') AS n_failed
FROM raw_signals GROUP BY run_id"""

RUN_MANIFEST = f"""WITH {SIGNAL_ROWS}
SELECT r.run_id, count(*) AS n_signals, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE ({_N_MISSING}) > 0) AS n_incomplete,
       (SELECT count(DISTINCT subfield_name) FROM raw_signals s WHERE s.run_id = r.run_id) AS n_subfields
FROM rows r GROUP BY r.run_id"""

_PRESENT = " + ".join(f"(({clean(k)}) IS NOT NULL)::BIGINT" for k in RAW_METRIC_KEYS)

FAILURE_REPORT = f"""
SELECT run_id, coalesce(subfield_name, 'Unknown') AS subfield, {strip('error')} AS error, ({_PRESENT}) AS n_present
FROM raw_signals WHERE error IS NOT NULL AND {strip('error')} <> ''"""

RUN_ID_FORMAT = """
SELECT DISTINCT generated_at, strftime(CAST(generated_at AS TIMESTAMP), '%Y%m%d_%H%M%S') AS formatted FROM raw_signals"""

_CELLS = " UNION ALL ".join(
    [f"SELECT {k} AS value FROM raw_signals" for k in RAW_METRIC_KEYS]
    + [f"SELECT {m} AS value FROM metric_sheets" for m in METRICS]
)

CLEAN_NUMERIC = f"SELECT DISTINCT value, {clean('value')} AS cleaned FROM ({_CELLS}) WHERE value IS NOT NULL"

_SHEET_VALUES = "SELECT DISTINCT " + clean("value") + " AS value FROM (" + " UNION ALL ".join(
    f"SELECT {m} AS value FROM metric_sheets" for m in METRICS
) + ")"

FORMAT_THOUSANDS = f"""
SELECT value, CASE WHEN value IS NULL THEN 'N/A'
                   WHEN value >= 1000 AND value = floor(value) THEN format('{{:,}}', value::HUGEINT)
                   ELSE value::VARCHAR END AS text
FROM ({_SHEET_VALUES})"""



def _thousands(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 'N/A' "
        f"WHEN {x} >= 1000 AND {x} = floor({x}) THEN format('{{:,}}', {x}::HUGEINT) ELSE {x}::VARCHAR END"
    )


# Display rows of every raw signal: the cleaned metrics written as on the combined sheet.
RAW_SIGNALS_TO_TABLE = f"WITH {SIGNAL_ROWS}\nSELECT run_id, subfield, " + ", ".join(
    f"{_thousands(m)} AS {m}" for m in METRICS
) + " FROM rows"

PROCESSED_LOAD = "SELECT run_id, subfield, " + ", ".join(
    f"coalesce({clean(m)}, 0.0E0) AS {m}" for m in METRICS
) + " FROM metric_sheets"

LATEST_RUN = "SELECT * FROM metric_sheets WHERE run_id = (SELECT max(run_id) FROM metric_sheets)"

SCHEMA_DIFF = "SELECT 'run_id' AS column_name, 'extra' AS problem"


def _z(col: str, out: str) -> str:
    return (
        f"CASE WHEN coalesce(stddev_pop({col}) OVER w, 0) = 0 THEN 0.0E0 "
        f"ELSE ({col} - avg({col}) OVER w) / stddev_pop({col}) OVER w END AS {out}"
    )


def _scored(absent: tuple[str, ...] = (), loaded_sql: str = PROCESSED_LOAD) -> str:
    zs = ",\n    ".join(
        ("0.0E0 AS " + f"{m}_z") if m in absent else _z(m, f"{m}_z") for m in SCORED_METRICS
    )
    ri = " + ".join(f"{m}_z" for m in RI_METRICS)
    sil = " + ".join(f"{m}_z" for m in SIL_METRICS)
    mds = " + ".join(f"{m}_z" for m in MDS_METRICS)
    return f"""
loaded AS ({loaded_sql}),
z AS (SELECT *,
    {zs}
  FROM loaded WINDOW w AS (PARTITION BY run_id)),
comp AS (SELECT *, {ri} AS ri_raw, {sil} AS sil_raw, {mds} AS mds_raw FROM z),
comp_z AS (SELECT *, {_z('ri_raw', 'ri_z')}, {_z('sil_raw', 'sil_z')}, {_z('mds_raw', 'mds_z')}
  FROM comp WINDOW w AS (PARTITION BY run_id)),
gaps AS (SELECT *, mds_z - ri_z AS rg, ri_z - sil_z AS tg FROM comp_z),
opp AS (SELECT *, CASE WHEN max(tg) OVER w = min(tg) OVER w THEN 1.0E0
                       ELSE (tg - min(tg) OVER w) / (max(tg) OVER w - min(tg) OVER w) + 0.1E0 END AS opportunity
  FROM gaps WINDOW w AS (PARTITION BY run_id)),
layout AS (SELECT *, mds_z AS need, exp(ri_z) * 100 AS research_intensity,
       log10(exp(ri_z) * 100 + 1) AS y_log,
       250 + pow(opportunity / max(opportunity) OVER w, 1.7E0) * 1950 AS bubble_size,
       CASE WHEN max(rg) OVER w = min(rg) OVER w THEN 0.0E0
            ELSE (rg - min(rg) OVER w) / (max(rg) OVER w - min(rg) OVER w) END AS gap_color
  FROM opp WINDOW w AS (PARTITION BY run_id)),
quad AS (SELECT *, median(need) OVER w AS med_need, median(y_log) OVER w AS med_y FROM layout WINDOW w AS (PARTITION BY run_id)),
quads AS (SELECT *, (CASE WHEN need > med_need THEN 'High Need' ELSE 'Low Need' END) || ' / ' ||
                    (CASE WHEN y_log > med_y THEN 'High Research' ELSE 'Low Research' END) AS quadrant FROM quad)"""


_SCORED = "WITH " + _scored()

ZSCORE = _SCORED + "\nSELECT run_id, subfield, " + ", ".join(f"{m}_z" for m in SCORED_METRICS) + " FROM z"
COMPOSITES = _SCORED + "\nSELECT run_id, subfield, ri_raw, sil_raw, mds_raw, ri_z, sil_z, mds_z FROM comp_z"
GAP_SCORES = _SCORED + "\nSELECT run_id, subfield, mds_z, ri_z, sil_z, rg, tg FROM gaps"
SCORE_MISSING_COLUMN = "WITH " + _scored(("corp_share", "star_growth")) + (
    "\nSELECT run_id, subfield, mds_z, ri_z, sil_z, rg, tg FROM gaps"
)
MINMAX_OPPORTUNITY = _SCORED + "\nSELECT run_id, subfield, tg, opportunity FROM opp"
MAP_LAYOUT = _SCORED + (
    "\nSELECT run_id, subfield, need, research_intensity, y_log, opportunity, bubble_size, gap_color FROM layout"
)
QUADRANT = _SCORED + "\nSELECT run_id, subfield, need, y_log, med_need, med_y, quadrant FROM quads"
OPPORTUNITY_ZONES = _SCORED + """
SELECT run_id, subfield, need, research_intensity, rg,
       rank() OVER (PARTITION BY run_id ORDER BY rg DESC)::BIGINT AS zone_rank
FROM quads WHERE quadrant = 'High Need / Low Research'"""
SCORE_SUMMARY = _SCORED + """
SELECT run_id, count(*) AS n_rows, min(rg) AS rg_min, max(rg) AS rg_max, min(tg) AS tg_min, max(tg) AS tg_max,
       list(subfield ORDER BY rg DESC, subfield ASC NULLS LAST)[1] AS top_subfield
FROM gaps GROUP BY run_id"""
SHEET_TO_MAP = _SCORED + """
SELECT run_id, subfield, mds_z, ri_z, sil_z, rg, tg, need, research_intensity, y_log, opportunity, bubble_size,
       gap_color, quadrant FROM quads"""


def opportunity_map_sql(run_id: str = "20260101_000000") -> str:
    """The whole run: metric table rows zero-filled, scored together as one run."""
    from oppscore.sql.facts import METRIC_MERGE

    loaded = f"SELECT '{run_id}' AS run_id, subfield_id, name, name AS subfield, " + ", ".join(
        f"coalesce({m}, 0.0E0) AS {m}" for m in METRICS
    ) + " FROM merged"
    return METRIC_MERGE + "," + _scored(loaded_sql=loaded) + """
SELECT run_id, subfield_id, name, mds_z, ri_z, sil_z, rg, tg, research_intensity, y_log, opportunity,
       bubble_size, gap_color, quadrant FROM quads"""


OPPORTUNITY_MAP_RUN = opportunity_map_sql()
