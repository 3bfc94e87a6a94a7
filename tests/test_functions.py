"""Column functions on literal edge cases (inputs made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from oppscore.functions import numeric, text, time


def _eval(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


CLEAN_CASES = [
    ("102,000", 102000.0), ("1,2,3", 123.0), (" 12\t", 12.0), ("1e3", 1000.0), ("-5", -5.0),
    ("+7", 7.0), (".5", 0.5), ("5.", 5.0), ("N/A", None), ("n/a", None), ("abc", None), ("", None),
    (None, None), ("inf", None), ("NaN", None), ("1_000", None), ("1.5d", None), ("2f", None),
    ("0x10", None), ("1e999", None),
]


def test_clean_numeric(spark):
    got = _eval(spark, [(c,) for c, _ in CLEAN_CASES], "v string", numeric.clean_numeric("v"))
    assert got == [e for _, e in CLEAN_CASES]


FORMAT_CASES = [
    (None, "N/A"), (0.0, "0.0"), (900.0, "900.0"), (999.0, "999.0"), (1000.0, "1,000"), (8000.0, "8,000"),
    (102000.0, "102,000"), (1234.5, "1234.5"), (-2000.0, "-2000.0"), (45.5, "45.5"), (0.1, "0.1"),
    (1e-05, "1e-05"), (0.0001, "0.0001"), (-1e16, "-1e+16"), (1.5e-7, "1.5e-07"), (123456789.25, "123456789.25"),
]


def test_format_thousands_reads_like_shortest_decimal(spark):
    got = _eval(spark, [(v,) for v, _ in FORMAT_CASES], "v double", numeric.format_thousands("v"))
    assert got == [e for _, e in FORMAT_CASES]


def test_format_numeric(spark):
    cases = [(None, "N/A"), (12.345, "12.35"), (45.5, "45.5"), (900.0, "900.0"), (102000.0, "102,000"), (1.005, "1.01")]
    got = _eval(spark, [(v,) for v, _ in cases], "v double", numeric.format_numeric("v"))
    assert got == [e for _, e in cases]


GROWTH_CASES = [(0, 0, 0.0), (0, 5, 100.0), (8, 1, -87.5), (4, 6, 50.0), (3, 4, 33.33), (800, 801, 0.13), (10, 0, -100.0)]


def test_growth_guard(spark):
    got = _eval(spark, [(p, c) for p, c, _ in GROWTH_CASES], "p long, c long", numeric.growth("p", "c"))
    assert got == [e for _, _, e in GROWTH_CASES]


CLASS_CASES = [
    ("Toshiba Corp", "company"), ("Princeton University", "company"), ("Province of Ontario", "company"),
    ("Costco Wholesale", "company"), ("Stanford University", "university"),
    ("Massachusetts Institute of Technology", "university"), ("London School of Economics", "university"),
    ("National Renewable Energy Laboratory", "government"), ("Fraunhofer Institute", "government"),
    ("John Smith", "unknown"), ("", "unknown"), (None, "unknown"),
]


def test_classify_applicant(spark):
    got = _eval(spark, [(n,) for n, _ in CLASS_CASES], "n string", text.classify_applicant("n"))
    assert got == [e for _, e in CLASS_CASES]


def test_academic_citations(spark):
    schema = "w array<struct<doi:string,journal:string,pmid:string,raw:string>>"
    rows = [
        ([("10.1/x", None, None, None)],),
        ([("", "", "", "US 1234")],),
        ([(None, None, None, "Some JOURNAL vol 3")],),
        ([],),
        (None,),
        ([None, ("", None, "123", None)],),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [(r[0], r[1]) for r in df.select(text.cites_academic("w"), text.count_academic("w")).collect()]
    assert got == [(True, 1), (False, 0), (True, 1), (False, 0), (False, 0), (True, 1)]


def test_slug_and_run_id(spark):
    assert _eval(spark, [("Solid/State Cell x",), ("  lead",)], "n string", text.slug("n")) == [
        "Solid_State_Cell_x", "__lead",
    ]
    got = _eval(
        spark,
        [("2025-03-21T14:30:05",), ("2025-03-21 14:30:05.123",), ("2025-03-21T16:30:05+02:00",), ("2025-03-21T14:30:05Z",)],
        "g string",
        time.run_id_of(time.parse_utc_text("g")),
    )
    assert got == ["20250321_143005"] * 4


@pytest.mark.parametrize(
    "shown,count",
    [("12,345", 12345), (" 157 ", 157), ("1.2k", None), (" 12 results ", None), ("", None)],
)
def test_shown_counts(spark, shown, count):
    html = f'<div><span class="result-count">{shown}</span> matches <span class="result-count">9</span></div>'
    got = spark.createDataFrame([(html,)], "h string").select(
        text.shown_count("h"), text.parse_count(text.shown_count("h"))
    ).first()
    assert got[0] == shown and got[1] == count


def test_phrase_predicates(spark):
    df = spark.createDataFrame([("the solid-state battery for energy  storage",)], "t string")
    row = df.select(
        text.mentions(F.col("t"), F.lit("solid-state battery")),
        text.mentions(F.col("t"), F.lit("energy storage")),
        text.mentions_all_words(F.col("t"), F.lit("energy storage")),
        text.occurrences(F.col("t"), F.lit("e")),
        text.occurrences(F.lit("aaaaa"), F.lit("aa")),
    ).first()
    assert tuple(row) == (True, False, True, 6, 2)
