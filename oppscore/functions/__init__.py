"""Column -> Column functions used by the operators."""

from oppscore.functions.numeric import (
    clean_numeric,
    count_text,
    format_numeric,
    format_thousands,
    growth,
    plain_text,
    round_half_up,
    zero_fill,
)
from oppscore.functions.text import (
    classify_applicant,
    cites_academic,
    count_academic,
    fact_text,
    first_applicant,
    is_academic,
    is_blank,
    mentions,
    mentions_all_words,
    norm_term,
    occurrences,
    parse_count,
    shown_count,
    slug,
    strip_ws,
)
from oppscore.functions.time import in_range, in_years, parse_utc_text, run_id_of, ts_literal

__all__ = [
    "clean_numeric", "count_text", "format_numeric", "format_thousands", "growth", "plain_text",
    "round_half_up", "zero_fill", "classify_applicant", "cites_academic", "count_academic",
    "fact_text", "first_applicant", "is_academic", "is_blank", "mentions", "mentions_all_words",
    "norm_term", "occurrences", "parse_count", "shown_count", "slug", "strip_ws", "in_range",
    "in_years", "parse_utc_text", "run_id_of", "ts_literal",
]
