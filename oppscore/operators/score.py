"""Scoring: standard scores per run, area composites, gaps, opportunity and map layout.

All statistics are per run (``by``). Two plans compute them:

* ``large_runs=False`` (many small runs, e.g. processed sheets of a few dozen rows each): every
  statistic is a window over the run's partition. The rows are shuffled by run once, and all
  dependent steps (base z, composite z, min/max, medians) run in that stage without another
  exchange; runs spread over tasks.
* ``large_runs=True`` (a run that grows with the data, e.g. every target of one whole run): each
  step is an aggregate, partial before its shuffle, joined back on the run key, and the
  intermediate table is checkpointed between steps so no step recomputes the ones before it. Exact
  medians come from a distributed ranking of the values; no run is gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oppscore.schemas import (
    HIGH_NEED_LOW_RESEARCH,
    MDS_METRICS,
    RI_METRICS,
    SCORED_METRICS,
    SIL_METRICS,
)
from oppscore.operators.rank import value_places
from oppscore.session import materialize

# Opportunity is min-max scaled into OPP_FLOOR .. OPP_FLOOR + 1.
OPP_FLOOR = 0.1
CONSTANT_OPPORTUNITY = 1.0


def _with_stats(df: DataFrame, by: list[str], aggs: dict[str, Column], large_runs: bool = False) -> DataFrame:
    """Attach per-run statistics to every row (windows, or aggregates joined on the run key)."""
    if large_runs:
        base = materialize(df)
        return base.join(base.groupBy(*by).agg(*[a.alias(n) for n, a in aggs.items()]), by, "inner")
    w = Window.partitionBy(*by)
    return df.select("*", *[a.over(w).alias(n) for n, a in aggs.items()])


def exact_medians(df: DataFrame, by: list[str], cols: dict[str, str]) -> DataFrame:
    """Per run, the exact median of each column (``cols`` maps output name to column).

    The distinct values of a run are placed by a range-partitioned sort, so a large run spreads over
    many tasks; the median is the mean of the values at positions floor((n+1)/2) and ceil((n+1)/2).
    """
    out = None
    for name, c in cols.items():
        vals = df.select(*by, F.col(c).alias("_v")).where(F.col("_v").isNotNull())
        places = value_places(vals, by, "_v")
        total = places.groupBy(*by).agg(F.sum("n").alias("_total"))
        holds = lambda at: (F.col("before") < at) & (at <= F.col("before") + F.col("n"))
        low, high = F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2)
        middle = places.join(total, by).where(holds(low) | holds(high))
        med = middle.groupBy(*by).agg(F.avg("_v").alias(name))
        out = med if out is None else out.join(med, by, "full")
    return out


#: Spread below which sums and differences of standard scores are rounding residue, not signal.
RESIDUE = 1e-12


def standardise(
    df: DataFrame, cols: list[str], by: list[str], suffix: str = "_z", large_runs: bool = False, residue: float = 0.0
) -> DataFrame:
    """z = (x - mean) / population std within the run; 0.0 for every row when the std is no more
    than ``residue``."""
    aggs = {}
    for c in cols:
        aggs[f"_mean_{c}"] = F.avg(c)
        aggs[f"_std_{c}"] = F.stddev_pop(c)
    out = _with_stats(df, by, aggs, large_runs)
    for c in cols:
        std = F.col(f"_std_{c}")
        z = F.when(F.coalesce(std, F.lit(0.0)) <= residue, F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"_mean_{c}")) / std
        )
        out = out.withColumn(f"{c}{suffix}", z)
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_std_{c}" for c in cols])


def zscore(
    df: DataFrame, by: list[str], absent: frozenset[str] | set[str] = frozenset(), large_runs: bool = False
) -> DataFrame:
    """Standard scores of the nine scored metrics; a metric absent from the input scores 0.0."""
    present = [m for m in SCORED_METRICS if m in df.columns and m not in absent]
    out = standardise(df, present, by, large_runs=large_runs)
    for m in SCORED_METRICS:
        if m not in present:
            out = out.withColumn(f"{m}_z", F.lit(0.0))
    return out


def _sum(cols: list[str]) -> Column:
    return reduce(add, [F.col(f"{c}_z") for c in cols])


def composites(zs: DataFrame, by: list[str], large_runs: bool = False) -> DataFrame:
    """Area sums of the standard scores, then each sum standardised again within the run."""
    raw = (
        zs.withColumn("ri_raw", _sum(RI_METRICS))
        .withColumn("sil_raw", _sum(SIL_METRICS))
        .withColumn("mds_raw", _sum(MDS_METRICS))
    )
    out = standardise(raw, ["ri_raw", "sil_raw", "mds_raw"], by, suffix="_zz", large_runs=large_runs, residue=RESIDUE)
    return (
        out.withColumnRenamed("ri_raw_zz", "ri_z")
        .withColumnRenamed("sil_raw_zz", "sil_z")
        .withColumnRenamed("mds_raw_zz", "mds_z")
    )


def gap_scores(comp: DataFrame) -> DataFrame:
    """rg = mds_z - ri_z (demand beyond research); tg = ri_z - sil_z (research beyond industry)."""
    return comp.withColumn("rg", F.col("mds_z") - F.col("ri_z")).withColumn(
        "tg", F.col("ri_z") - F.col("sil_z")
    )


def minmax_opportunity(gaps: DataFrame, by: list[str], large_runs: bool = False) -> DataFrame:
    """opportunity = min-max scaled tg + 0.1 within the run (0.1..1.1); 1.0 when tg is constant."""
    out = _with_stats(gaps, by, {"_tg_min": F.min("tg"), "_tg_max": F.max("tg")}, large_runs)
    span = F.col("_tg_max") - F.col("_tg_min")
    opp = F.when(span <= RESIDUE, F.lit(CONSTANT_OPPORTUNITY)).otherwise(
        (F.col("tg") - F.col("_tg_min")) / span + F.lit(OPP_FLOOR)
    )
    return out.withColumn("opportunity", opp).drop("_tg_min", "_tg_max")


def research_axis(ri_z: Column) -> Column:
    """Vertical map position: log10(100 * e^ri_z + 1)."""
    return F.log10(F.exp(ri_z) * F.lit(100.0) + F.lit(1.0))


@dataclass(frozen=True)
class BubbleSizes:
    """Bubbles grow from ``smallest`` to ``largest`` with opportunity to the power ``exponent``."""

    smallest: float = 250.0
    largest: float = 2200.0
    exponent: float = 1.7


def map_layout(
    opp: DataFrame, by: list[str], large_runs: bool = False, sizes: BubbleSizes = BubbleSizes()
) -> DataFrame:
    """Map coordinates, bubble size and colour position per row within its run.

    need = mds_z; research_intensity = 100 * e^ri_z; y_log = log10(research_intensity + 1);
    bubble_size = 250 + (opportunity / run max)^1.7 * 1950 by default; gap_color = min-max of rg (0.0 for
    all rows when rg is constant), so 1 marks the most underserved row.
    """
    out = _with_stats(
        opp,
        by,
        {"_opp_max": F.max("opportunity"), "_rg_min": F.min("rg"), "_rg_max": F.max("rg")},
        large_runs,
    )
    span = F.col("_rg_max") - F.col("_rg_min")
    return (
        out.withColumn("need", F.col("mds_z"))
        .withColumn("research_intensity", F.exp(F.col("ri_z")) * F.lit(100.0))
        .withColumn("y_log", research_axis(F.col("ri_z")))
        .withColumn(
            "bubble_size",
            F.lit(sizes.smallest)
            + F.pow(F.col("opportunity") / F.col("_opp_max"), F.lit(sizes.exponent))
            * F.lit(sizes.largest - sizes.smallest),
        )
        .withColumn(
            "gap_color",
            F.when(span <= RESIDUE, F.lit(0.0)).otherwise((F.col("rg") - F.col("_rg_min")) / span),
        )
        .drop("_opp_max", "_rg_min", "_rg_max")
    )


def _label(need: Column, med_need: Column, y: Column, med_y: Column) -> Column:
    """Quadrant around the medians; a value on the median counts as Low."""
    n = F.when(need > med_need, F.lit("High Need")).otherwise(F.lit("Low Need"))
    r = F.when(y > med_y, F.lit("High Research")).otherwise(F.lit("Low Research"))
    return F.concat(n, F.lit(" / "), r)


def quadrant(
    layout: DataFrame,
    by: list[str],
    approximate: bool = False,
    accuracy: int = 10000,
    large_runs: bool = False,
) -> DataFrame:
    """Quadrant label around the run's medians of need and y_log.

    Exact medians (mean of the two middle values for even counts) by default; with
    ``approximate`` the medians come from ``percentile_approx`` sketches, whose memory per run
    is bounded by ``accuracy`` whatever the run's size.
    """
    if approximate:
        aggs = {
            "med_need": F.percentile_approx("need", 0.5, accuracy),
            "med_y": F.percentile_approx("y_log", 0.5, accuracy),
        }
        out = _with_stats(layout, by, aggs, large_runs)
    elif large_runs:
        base = materialize(layout)
        out = base.join(exact_medians(base, by, {"med_need": "need", "med_y": "y_log"}), by, "left")
    else:
        out = _with_stats(layout, by, {"med_need": F.median("need"), "med_y": F.median("y_log")})
    return out.withColumn(
        "quadrant", _label(F.col("need"), F.col("med_need"), F.col("y_log"), F.col("med_y"))
    )


# Largest run (rows) that the window plan may hold in one task.
MAX_WINDOW_RUN_ROWS = 1_000_000


def has_large_runs(df: DataFrame, by: list[str], limit: int | None = None) -> bool:
    """Whether any run holds more than ``limit`` rows (default ``MAX_WINDOW_RUN_ROWS``).

    One partial aggregate; a single number reaches the driver.
    """
    limit = MAX_WINDOW_RUN_ROWS if limit is None else limit
    largest = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return largest is not None and largest > limit


def score(
    df: DataFrame,
    by: list[str],
    absent: frozenset[str] | set[str] = frozenset(),
    approximate: bool = False,
    large_runs: bool | None = False,
    sizes: BubbleSizes = BubbleSizes(),
) -> DataFrame:
    """The whole scoring chain over zero-filled metrics: z, composites, gaps, layout, quadrant.

    ``large_runs=None`` measures the largest run first and uses the aggregate plan only when some
    run is too large for one task.
    """
    if large_runs is None:
        large_runs = has_large_runs(df, by)
    zs = zscore(df, by, absent, large_runs)
    comp = composites(zs, by, large_runs)
    gaps = gap_scores(comp)
    opp = minmax_opportunity(gaps, by, large_runs)
    layout = map_layout(opp, by, large_runs, sizes)
    return quadrant(layout, by, approximate=approximate, large_runs=large_runs)


def quadrant_stability(loaded: DataFrame, by: list[str], large_runs: bool = False) -> DataFrame:
    """Each row's quadrant, and which single metrics would change it by their absence.

    Adds quadrant, n_same (how many of the seven metrics behind need and research can be left out
    without a change) and changed_by (the others, comma-joined). Standard scores of a metric don't
    depend on the other metrics, so all eight placings come from one scoring: a metric left out
    changes only the sum of its own area.
    """
    zs = zscore(loaded, by, large_runs=large_runs)
    areas = {"mds": MDS_METRICS, "ri": RI_METRICS}
    sums = {area: _sum(names) for area, names in areas.items()}
    for area, names in areas.items():
        sums |= {f"{area}_without_{m}": _sum([n for n in names if n != m]) for m in names}
    out = standardise(zs.withColumns(sums), list(sums), by, suffix="_at", large_runs=large_runs, residue=RESIDUE)
    research = [name for name in sums if name.startswith("ri")]
    out = out.withColumns({f"{name}_at": research_axis(F.col(f"{name}_at")) for name in research})
    medians = {f"{name}_med": f"{name}_at" for name in sums}
    if large_runs:
        out = materialize(out)
        out = out.join(exact_medians(out, by, medians), by, "left")
    else:
        out = _with_stats(out, by, {med: F.median(at) for med, at in medians.items()})

    def placed(need: str, research: str) -> Column:
        return _label(F.col(f"{need}_at"), F.col(f"{need}_med"), F.col(f"{research}_at"), F.col(f"{research}_med"))

    without = {m: placed("mds", f"ri_without_{m}") for m in RI_METRICS}
    without |= {m: placed(f"mds_without_{m}", "ri") for m in MDS_METRICS}
    changed = F.array_compact(F.array(*[F.when(q != F.col("quadrant"), F.lit(m)) for m, q in without.items()]))
    return (
        out.withColumn("quadrant", placed("mds", "ri"))
        .withColumn("changed_by", F.array_join(changed, ","))
        .withColumn("n_same", (F.lit(len(without)) - F.size(changed)).cast("bigint"))
    )


def opportunity_zones(quadrants: DataFrame, by: list[str], large_runs: bool = False) -> DataFrame:
    """High-need, low-research rows with zone_rank by rg descending (equal rg share a rank)."""
    zones = quadrants.where(F.col("quadrant") == HIGH_NEED_LOW_RESEARCH)
    if large_runs:
        places = value_places(zones, by, "rg", descending=True)
        return zones.join(places.select(*by, "rg", (F.col("before") + 1).cast("bigint").alias("zone_rank")), [*by, "rg"])
    w = Window.partitionBy(*by).orderBy(F.desc("rg"))
    return zones.withColumn("zone_rank", F.rank().over(w).cast("bigint"))


def score_summary(gaps: DataFrame, by: list[str]) -> DataFrame:
    """Per run: rows, extremes of rg and tg, and the subfield with the greatest rg.

    Ties on rg go to the smaller subfield text, null subfields last.
    """
    # Smallest (-rg, subfield is null, subfield): greatest rg, then non-null, then smaller text.
    order = F.struct(F.negative(F.col("rg")), F.col("subfield").isNull(), F.col("subfield"))
    return gaps.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("rg").alias("rg_min"),
        F.max("rg").alias("rg_max"),
        F.min("tg").alias("tg_min"),
        F.max("tg").alias("tg_max"),
        F.min_by("subfield", order).alias("top_subfield"),
    )
