"""Metric-text parsing and display formats against plain Python definitions of the same rules.

Every distinct metric cell of the odd tables (junk, 'N/A' in any case, commas, padding,
non-finite text) is parsed and formatted by the Spark jobs and by the Python rules below.
"""

import math
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from oppscore import catalog

SHAPE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def clean(v):
    s = v.replace(",", "").strip(" \t\n\r\f\v")
    if s.lower() == "n/a" or not SHAPE.fullmatch(s):
        return None
    x = float(s)
    return x if math.isfinite(x) else None


def thousands(x):
    if x is None:
        return "N/A"
    if x == int(x) and x >= 1000:
        return f"{int(x):,}"
    return repr(float(x))


def numeric(x):
    if x is None:
        return "N/A"
    if x == int(x) and x >= 1000:
        return f"{int(x):,}"
    return repr(float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))


def run_id(text):
    d = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if d.tzinfo:
        d = d.astimezone(timezone.utc)
    return d.strftime("%Y%m%d_%H%M%S")


@pytest.fixture(scope="module")
def odd_base(data_dir):
    return f"{data_dir}/odd"


def test_clean_numeric(spark, odd_base):
    rows = catalog.clean_numeric(spark, odd_base).collect()
    assert rows and all(r.cleaned == clean(r.value) for r in rows)


def test_format_thousands(spark, odd_base):
    rows = catalog.format_thousands(spark, odd_base).collect()
    assert rows and all(r.text == thousands(r.value) for r in rows)


def test_format_numeric(spark, odd_base):
    rows = catalog.format_numeric(spark, odd_base).collect()
    assert rows and all(r.text == numeric(r.value) for r in rows)


def test_run_id_format(spark, odd_base):
    rows = catalog.run_id_format(spark, odd_base).collect()
    assert rows and all(r.formatted == run_id(r.generated_at) for r in rows)
