"""Column functions on times: run identifiers and half-open window bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_ID_PATTERN = "yyyyMMdd_HHmmss"


def parse_utc_text(c: Column | str) -> Column:
    """ISO-8601 date-time text in UTC to TIMESTAMP_NTZ (UTC wall clock).

    A trailing 'Z' or a numeric offset is honoured: the result is always the UTC wall time.
    """
    s = F.col(c) if isinstance(c, str) else c
    base = F.regexp_extract(s, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)", 1)
    ntz = F.to_timestamp_ntz(F.regexp_replace(base, "T", " "))
    offset = F.regexp_extract(s, r"([+-])(\d{2}):?(\d{2})$", 0)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (
        F.regexp_extract(offset, r"([+-])(\d{2}):?(\d{2})$", 2).cast("int") * 60
        + F.regexp_extract(offset, r"([+-])(\d{2}):?(\d{2})$", 3).cast("int")
    ) * sign
    shifted = ntz - F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    return F.when(base == "", F.lit(None).cast("timestamp_ntz")).when(offset == "", ntz).otherwise(shifted)


def run_id_of(ts: Column | str) -> Column:
    """Run identifier text 'yyyyMMdd_HHmmss' of a UTC wall-clock time; fractions dropped."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, RUN_ID_PATTERN)


def ts_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, e.g. ``ts_literal('2026-01-01 00:00:00')``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def in_range(ts: Column | str, lo: Column, hi: Column) -> Column:
    """Half-open window lo <= ts < hi (written as comparisons so Parquet min/max stats prune)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (t >= lo) & (t < hi)


def year_start(year: int) -> Column:
    return ts_literal(f"{year:04d}-01-01 00:00:00")


def in_years(ts: Column | str, first: int, last: int) -> Column:
    """Calendar years ``first``..``last`` inclusive, as one half-open range."""
    return in_range(ts, year_start(first), year_start(last + 1))


def days_before(as_of: Column, days: int) -> Column:
    return as_of - F.make_dt_interval(F.lit(days))
