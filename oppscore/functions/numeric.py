"""Column functions for metric text and numbers: parsing, display formatting, growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oppscore.functions.text import strip_ws

# What remains of a number after removing commas and surrounding white space: an optional sign,
# digits with an optional point and digits (or a point and digits), an optional exponent.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_numeric(c: Column | str) -> Column:
    """Metric text to DOUBLE; 'N/A', empty, junk, non-finite or unparsable text gives null.

    Every comma is removed (thousands separators), then surrounding white space is trimmed. Only
    plain decimal or exponent notation is accepted, so forms such as 'inf', 'NaN', '1_000', '2f'
    or '0x10' never become numbers.
    """
    s = strip_ws(F.regexp_replace(_col(c).cast("string"), ",", ""))
    parsed = s.try_cast("double")
    finite = ~parsed.isin(float("inf"), float("-inf"))
    return F.when(s.rlike(NUMBER_SHAPE) & finite, parsed)


def zero_fill(c: Column | str) -> Column:
    """Null (and NaN) become 0.0: the entrance to scoring, where absent counts as low."""
    x = _col(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(0.0))


def _shortest_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double.

    Plain positional notation with '.0' on whole values for 1e-4 <= |x| < 1e16 (and 0);
    otherwise exponent form with a signed, at least two-digit exponent ('1e-05', '1.5e+16').
    """
    # Casting a double to decimal goes through its shortest decimal digits; 22 fraction digits
    # hold every double from 1e-4 upward exactly as printed, and 16 integer digits reach 1e16.
    plain = F.regexp_replace(x.try_cast("decimal(38,22)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    sci = x.cast("string")  # e.g. 1.0E-5, 1.5E16
    mantissa = F.regexp_replace(F.regexp_extract(sci, r"^(-?[0-9.]+)[eE]", 1), r"\.0$", "")
    exponent = F.regexp_extract(sci, r"[eE](-?[0-9]+)$", 1).cast("int")
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    # Values too small or too large for the positional form are first rendered by the engine
    # in exponent form; when they are not, build that form from the decimal digits.
    sci_mantissa = F.when(mantissa == "", F.lit(None)).otherwise(mantissa)
    exp_form = F.concat(sci_mantissa, F.lit("e"), exp_text)
    ax = F.abs(x)
    use_exp = (ax != 0) & ((ax < 1e-4) | (ax >= 1e16))
    return F.when(use_exp, F.coalesce(exp_form, _exp_from_double(x))).otherwise(plain)


def _exp_from_double(x: Column) -> Column:
    """Exponent form for doubles the engine prints positionally (e.g. 1e-4 < |x| < 1e-3)."""
    e = F.floor(F.log10(F.abs(x))).cast("int")
    scaled = x / F.pow(F.lit(10.0), e)
    m = F.regexp_replace(
        F.regexp_replace(F.format_string("%.16g", scaled), r"0+$", ""), r"\.$", ""
    )
    return F.concat(
        m,
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(e).cast("string"), 2, "0"),
    )


def is_whole(x: Column) -> Column:
    # Doubles from 2^53 on have no fraction; floor() ends at 2^63.
    return (F.abs(x) >= float(2**53)) | (x == F.floor(x))


def _whole_digits(x: Column) -> Column:
    """Comma-grouped digits of a whole double, exact beyond 2^53 too."""
    unit = F.lit(float(2**60))
    high = F.floor(x / unit)
    low = (x - high * unit).cast("bigint").cast("decimal(38,0)")
    exact = high.cast("decimal(18,0)") * F.lit(2**60).cast("decimal(19,0)") + low
    return F.when(x < 1e35, F.format_number(exact, 0)).otherwise(F.format_number(x, 0))


def format_thousands(c: Column | str) -> Column:
    """Display text of a cleaned metric for the combined sheet.

    null -> 'N/A'; whole values of at least 1000 -> comma-grouped integer digits ('102,000');
    every other value -> its shortest round-trip decimal text ('900.0', '1234.5', '-2000.0').
    """
    x = _col(c).cast("double")
    grouped = _whole_digits(x)
    return (
        F.when(x.isNull(), F.lit("N/A"))
        .when((x >= 1000) & is_whole(x), grouped)
        .otherwise(_shortest_text(x))
    )


def plain_text(c: Column | str) -> Column:
    """Text of a metric without thousands commas: its shortest round-trip decimal text; null 'N/A'."""
    x = _col(c).cast("double")
    return F.when(x.isNull(), F.lit("N/A")).otherwise(_shortest_text(x))


def count_text(c: Column | str) -> Column:
    """Text of a count: plain integer digits ('0', '1534'); null gives 'N/A'."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("N/A")).otherwise(x.cast("bigint").cast("string"))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal digits, so 1.005 gives 1.01 and 0.125
    gives 0.13, as a reader of the printed value expects.
    """
    return F.round(_col(c).cast("double"), scale)


def format_numeric(c: Column | str, decimals: int = 2) -> Column:
    """Display form: 'N/A' for missing, commas for whole values >= 1000, else rounded to ``decimals``."""
    x = _col(c).cast("double")
    rounded = round_half_up(x, decimals)
    return (
        F.when(x.isNull(), F.lit("N/A"))
        .when((x >= 1000) & is_whole(x), _whole_digits(x))
        .otherwise(format_thousands(rounded))
    )


def growth(prev: Column | str, cur: Column | str, scale: int = 2) -> Column:
    """Percentage growth from ``prev`` to ``cur`` with the zero guard.

    prev = 0: 0.0 when cur = 0, else 100.0. Otherwise (cur - prev) * 100 / prev, rounded to
    ``scale`` decimals, halves away from zero. The guard comes first, so no division by zero.
    """
    p = _col(prev).cast("double")
    q = _col(cur).cast("double")
    # Multiplied first: the one rounding left, of the division, then can't move an exact half.
    ratio = (q - p) * F.lit(100.0) / F.when(p != 0, p)
    return (
        F.when(p == 0, F.when(q == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
        .otherwise(round_half_up(ratio, scale))
    )
