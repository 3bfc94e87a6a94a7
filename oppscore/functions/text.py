"""Column functions on text: trimming, phrase tests, slugs, applicant classes, page counts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: spaces, tabs, line breaks, vertical tab and form feed.
_EDGE_WS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
# A run of white space: what separates the words of a term.
WS_RUN = r"[ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim spaces, tabs and line breaks at both ends; interior text and other characters stay."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after trimming; null for null."""
    return strip_ws(c) == ""


def norm_term(c: Column | str) -> Column:
    """Search phrase as matched: trimmed and lower-cased; null stays null."""
    return F.lower(strip_ws(c))


def fact_text(first: Column | str, second: Column | str) -> Column:
    """Lower-cased text a phrase is searched in: ``first``, a space, then ``second`` (null = empty)."""
    return F.lower(F.concat(_col(first), F.lit(" "), F.coalesce(_col(second), F.lit(""))))


def mentions(text: Column, phrase: Column) -> Column:
    """Plain substring test; both sides are expected lower-cased already."""
    return F.contains(text, phrase)


def mentions_all_words(text: Column, term: Column) -> Column:
    """Every white-space separated word of ``term`` occurs in ``text`` (order and adjacency free)."""
    words = F.split(term, WS_RUN)
    return F.forall(words, lambda w: F.contains(text, w))


def occurrences(text: Column, phrase: Column) -> Column:
    """Non-overlapping occurrences of ``phrase`` in ``text``, scanning left to right."""
    removed = F.length(text) - F.length(F.replace(text, phrase, F.lit("")))
    return (removed / F.length(phrase)).cast("bigint")


def slug(c: Column | str) -> Column:
    """File-safe name: every space (U+0020) and '/' becomes '_'; nothing else changes."""
    return F.translate(_col(c), " /", "__")


# Ordered keyword lists that classify an applicant name by plain substring tests
# (lower-cased name, tested in this order: company, university, government).
COMPANY_KEYWORDS = ["inc", "ltd", "llc", "corp", "corporation", "company", "gmbh", "co.", "co "]
UNIVERSITY_KEYWORDS = ["university", "college", "institute of technology", "school"]
GOVERNMENT_KEYWORDS = ["government", "agency", "department", "national", "institute"]


def _any_substring(s: Column, words: list[str]) -> Column:
    return reduce(or_, [F.contains(s, F.lit(w)) for w in words])


def classify_applicant(name: Column | str) -> Column:
    """Class of an applicant name: 'company', 'university', 'government' or 'unknown'.

    Plain substring tests on the lower-cased, untrimmed name, in list order, so 'princeton'
    counts as a company ('inc'). Null or empty names are 'unknown'.
    """
    s = F.lower(_col(name))
    return (
        F.when(s.isNull() | (s == ""), F.lit("unknown"))
        .when(_any_substring(s, COMPANY_KEYWORDS), F.lit("company"))
        .when(_any_substring(s, UNIVERSITY_KEYWORDS), F.lit("university"))
        .when(_any_substring(s, GOVERNMENT_KEYWORDS), F.lit("government"))
        .otherwise(F.lit("unknown"))
    )


def first_applicant(applicants: Column | str) -> Column:
    """First element of the applicant list; null when the list is null or empty."""
    return F.try_element_at(_col(applicants), F.lit(1))


def _filled(c: Column) -> Column:
    return F.coalesce(c.isNotNull() & (c != ""), F.lit(False))


def is_academic(work: Column) -> Column:
    """A cited work is academic literature.

    Its doi, journal or pmid is non-null and non-empty, or its raw text holds 'doi' or 'journal'
    in any case. A null work is not academic. Never null.
    """
    raw = F.lower(work["raw"])
    return (
        _filled(work["doi"])
        | _filled(work["journal"])
        | _filled(work["pmid"])
        | F.coalesce(F.contains(raw, F.lit("doi")) | F.contains(raw, F.lit("journal")), F.lit(False))
    )


def cites_academic(cited_works: Column | str) -> Column:
    """Any element of the cited-works list is academic; false for a null or empty list."""
    return F.coalesce(F.exists(_col(cited_works), is_academic), F.lit(False))


def count_academic(cited_works: Column | str) -> Column:
    """Number of academic elements of the cited-works list; 0 for a null list."""
    return F.coalesce(
        F.size(F.filter(_col(cited_works), is_academic)).cast("bigint"), F.lit(0).cast("bigint")
    )


_RESULT_SPAN = r'(?s)<span class="result-count">(.*?)</span>'


def shown_count(html: Column | str) -> Column:
    """Inner text of the first ``<span class="result-count">`` element, as stored; null if none."""
    h = _col(html)
    return F.when(h.rlike(_RESULT_SPAN), F.regexp_extract(h, _RESULT_SPAN, 1))


def parse_count(shown: Column | str) -> Column:
    """Shown count text to BIGINT: commas dropped, trimmed, digits only; '1.2k' and words give null."""
    s = strip_ws(F.regexp_replace(_col(shown), ",", ""))
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
