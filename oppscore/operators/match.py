"""Matching fact rows to target subfields by their search phrases.

Phrase semantics are plain lower-cased substrings: no tokenising, stemming or normalising.

Two plans compute the same pairs:

* **Nested loop** (short target lists): each fact row is tested against the whole broadcast target
  list in one pass, a broadcast nested-loop join that never shuffles the facts. Its cost grows with
  facts x targets, so it is used only while the list is short (``NESTED_LOOP_MAX_TARGETS``).
* **Gram index** (long target lists): a substring of the text contains every ``GRAM``-character
  piece of the phrase, so each target is given one key, the rarest such piece among its phrases,
  and each fact row is exploded into the distinct keys in its text and equi-joined to the targets.
  A phrase (or, for word matching, a word) of fewer characters is a piece by itself. Pieces that
  are no target's key are passed over while the text is read, unless keys are too many to broadcast.
  Only rows holding a target's key become candidates, and every candidate is then tested with the
  exact predicate, so the result equals the nested loop's while the work grows with the text, not
  with facts x targets. Piece frequencies come from a bounded sample of the facts and only choose
  the keys; every row is still probed. The key table is broadcast while its row count is within
  ``MAX_BROADCAST_KEYS``; beyond that, candidates are found by a shuffle join on the piece and the
  rows are joined back by a hash of their columns. A stream has
  no fact sample, so there each target takes the piece shared by the fewest targets; the exact
  test keeps the result the same whatever keys are chosen.

Matches are returned as plans, so Spark drops the columns a job doesn't use; a job that reads them
more than once materializes them itself.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oppscore.functions.pieces import pieces_in
from oppscore.functions.text import WS_RUN, fact_text, mentions, occurrences
from oppscore.operators.current import current_keys
from oppscore.session import materialize

MODES = ("and", "and_words", "or", "or_words")

# Plan choice and size bounds. The crossover of the two plans was measured on the test tables;
# the broadcast bounds keep every broadcast table within a few tens of megabytes.
NESTED_LOOP_MAX_TARGETS = 256
MAX_BROADCAST_TARGETS = 20_000
MAX_BROADCAST_KEYS = 500_000
GRAM = 4
STATS_ROWS = 50_000


def _predicate(mode: str, max_words: int = 0) -> Column:
    """The exact match test over the joined row: ``_text`` against the target's phrases.

    For word matching the targets carry their terms split into words, and the test is unrolled
    to ``max_words`` positions (the longest term of the target list), which keeps it in generated
    code instead of evaluating a lambda per word.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    core, secondary = _has_term(mode, "core", max_words), _has_term(mode, "secondary", max_words)
    return core & secondary if mode.startswith("and") else core | secondary


def _has_term(mode: str, term: str, max_words: int) -> Column:
    """The text has this one term ('core' or 'secondary'): as a phrase, or all of its words."""
    if _by_words(mode):
        return _has_all(F.col("_text"), F.col(f"{term}_words"), max_words)
    return mentions(F.col("_text"), F.col(term))


def _by_words(mode: str) -> bool:
    """Terms are found by all of their words, wherever these stand, and not as phrases."""
    return mode.endswith("_words")


def _has_all(text: Column, words: Column, max_words: int) -> Column:
    """Every element of ``words`` (at most ``max_words`` of them) occurs in ``text``."""
    n = F.size(words)
    tests = [(n <= i) | F.contains(text, F.element_at(words, i + 1)) for i in range(max_words)]
    return reduce(and_, tests, F.lit(True))


def _longest_term(targets: DataFrame, mode: str) -> int:
    """Words in the longest term of the (small) target list; 0 unless matching by words."""
    if not _by_words(mode):
        return 0
    longest = targets.agg(F.max(F.greatest(F.size("core_words"), F.size("secondary_words")))).first()[0]
    return int(longest or 0)


def _with_words(targets: DataFrame, mode: str) -> DataFrame:
    """For word matching, split each term into its words once, on the small target side."""
    if not _by_words(mode):
        return targets
    return targets.withColumn("core_words", F.split("core", WS_RUN)).withColumn(
        "secondary_words", F.split("secondary", WS_RUN)
    )


def grams(c: Column, q: int = GRAM) -> Column:
    """Distinct substrings of ``q`` characters of ``c`` (empty for shorter text, null for null).

    One left-to-right regex pass with a look-ahead capture yields every overlapping piece.
    """
    return F.array_distinct(F.regexp_extract_all(c, F.lit(f"(?s)(?=(.{{{q}}}))"), 1))


def _pieces(term: Column) -> Column:
    """What any text with ``term`` in it can be found by: its pieces, or the whole of a shorter term."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(term) - (GRAM - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(term, at, F.lit(GRAM))))


def _word_pieces(term: Column) -> Column:
    """Pieces of every word of ``term``."""
    return F.array_distinct(F.flatten(F.transform(F.split(term, WS_RUN), _pieces)))


def _text_pieces(text: Column, wanted: DataFrame) -> Column:
    """Distinct pieces of ``text`` that can be among those in column ``gram`` of ``wanted``.

    Pieces that fit into a task's memory are looked for by themselves. Where they are too many, all
    pieces of the text are listed that have the length of one. To be exploded with ``explode_outer``
    before an inner join: for ``explode``, Spark would find the pieces a second time in a filter.
    """
    distinct = wanted.select("gram").distinct()
    if distinct.count() <= MAX_BROADCAST_KEYS:
        return pieces_in(text, [row.gram for row in distinct.collect()])
    lengths = sorted(row[0] for row in distinct.select(F.char_length("gram")).distinct().collect())
    return F.concat(*[grams(text, q) for q in lengths])


def _units(targets: DataFrame, mode: str) -> DataFrame:
    """(subfield_id, unit, grams): the alternatives of a target's predicate and their key pieces.

    A row that satisfies unit ``u`` of a target contains every piece of ``grams``. "and" and
    "and_words" have one unit (both terms); "or" and "or_words" have one per term.
    """
    core, secondary = F.col("core"), F.col("secondary")
    if mode == "and":
        alts = [F.array_union(_pieces(core), _pieces(secondary))]
    elif mode == "and_words":
        alts = [F.array_union(_word_pieces(core), _word_pieces(secondary))]
    elif mode == "or":
        alts = [_pieces(core), _pieces(secondary)]
    elif mode == "or_words":
        alts = [_word_pieces(core), _word_pieces(secondary)]
    else:
        raise ValueError(f"mode must be one of {MODES}")
    units = F.array(*[F.struct(F.lit(i).alias("unit"), g.alias("grams")) for i, g in enumerate(alts)])
    return targets.select("subfield_id", F.inline(units))


def _stats_sample(facts: DataFrame) -> DataFrame:
    """At most about ``STATS_ROWS`` fact rows, spread over the input, for piece frequencies."""
    n = facts.count()
    fraction = STATS_ROWS / max(n, 1)
    return facts if fraction >= 1.0 else facts.sample(fraction=fraction, seed=11)


def _keys(facts: DataFrame, text: Column, targets: DataFrame, mode: str) -> DataFrame:
    """One key piece per unit of every target, the rarest in the facts.

    Columns: gram, subfield_id, core, secondary, prior (the key of the target's first unit when this
    row is for the second unit under another key; a row holding ``prior`` was already paired).
    """
    cand = materialize(_units(targets, mode).select("subfield_id", "unit", F.explode("grams").alias("gram")))
    if facts.isStreaming:
        freq = cand.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    else:
        needed = cand.select("gram").distinct()
        seen = _stats_sample(facts).select(F.explode_outer(_text_pieces(text, cand)).alias("gram"))
        freq = seen.join(needed, "gram").groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    # Of equally rare pieces the longer one is the safer guess for facts outside the sample.
    order = F.struct(F.coalesce("_n", F.lit(0)), -F.char_length("gram"), F.col("gram"))
    chosen = cand.join(freq, "gram", "left").groupBy("subfield_id", "unit").agg(F.min_by("gram", order).alias("gram"))
    first = chosen.where("unit = 0").select("subfield_id", F.col("gram").alias("_g0"))
    keys = (
        chosen.join(first, "subfield_id", "left")
        .where((F.col("unit") == 0) | (F.col("gram") != F.col("_g0")))
        .select("gram", "subfield_id", F.when(F.col("unit") > 0, F.col("_g0")).alias("prior"))
        .join(targets, "subfield_id")
    )
    return materialize(keys)


def _nested_loop(narrow: DataFrame, targets: DataFrame, exact: Column) -> DataFrame:
    """Pairs by testing every row against the broadcast target list, in bounded chunks."""
    out = None
    for chunk in _target_chunks(targets):
        part = narrow.join(
            F.broadcast(chunk), exact, "inner"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _target_chunks(targets: DataFrame) -> list[DataFrame]:
    """The target list in pieces of bounded size, each safe to broadcast."""
    n = targets.count()
    chunks = max(1, math.ceil(n / MAX_BROADCAST_TARGETS))
    if chunks == 1:
        return [targets]
    bucket = F.pmod(F.xxhash64("subfield_id"), F.lit(chunks))
    return [targets.where(bucket == i) for i in range(chunks)]


def _gram_index(narrow: DataFrame, keys: DataFrame, exact: Column, keep: list[str]) -> DataFrame:
    """Pairs through the key pieces: candidates by equi-join, then the exact predicate."""
    small, pieces = keys.count() <= MAX_BROADCAST_KEYS, _text_pieces(F.col("_text"), keys)
    if small or narrow.isStreaming:
        # Each row meets a target once: a second-unit key is skipped when the row holds the first.
        probe = narrow.select("*", F.explode_outer(pieces).alias("gram"))
        once = F.col("prior").isNull() | ~F.contains(F.col("_text"), F.col("prior"))
        side = F.broadcast(keys) if small else keys
        return probe.join(side, "gram").where(exact & once).drop("gram", "prior")
    rows = narrow.withColumn("_row", F.xxhash64(*[F.col(c) for c in keep], F.col("_text")))
    cands = (
        rows.select("_row", F.explode_outer(pieces).alias("gram"))
        .join(keys.select("gram", "subfield_id"), "gram")
        .select("_row", "subfield_id")
        .distinct()
    )
    # Equal hashes of unequal rows only add candidates; the exact test below removes them.
    return (
        rows.join(cands, "_row")
        .join(keys.drop("gram", "prior").distinct(), "subfield_id")
        .where(exact)
        .drop("_row")
    )


def single_terms(targets: DataFrame) -> DataFrame:
    """Every distinct term as a target of its own, whose ``subfield_id`` is the term."""
    term = F.explode(F.array("core", "secondary")).alias("subfield_id")
    return targets.select(term).distinct().select("subfield_id", F.col("subfield_id").alias("core"), F.col("subfield_id").alias("secondary"))


def match_pairs(
    facts: DataFrame,
    targets: DataFrame,
    *,
    text: Column,
    mode: str,
    keep: list[str],
    relevance: bool = False,
    terms: bool = False,
    counts: bool = False,
) -> DataFrame:
    """Every (target, fact row) whose text satisfies the mode; rows are not de-duplicated.

    ``targets`` holds subfield_id, core and secondary (trimmed, lower-cased, non-empty).
    ``keep`` are fact columns carried to the output. With ``relevance`` the number of
    non-overlapping occurrences of both phrases is added, with ``terms`` whether the text has each
    term by itself (has_core, has_secondary), with ``counts`` how often (n_core, n_secondary).
    """
    narrow = facts.select(*keep, text.alias("_text"))
    # The target list is derived deterministically from a small table, so it is counted and
    # joined as it is; only the larger key table of the index plan is checkpointed.
    targets = _with_words(targets.select("subfield_id", "core", "secondary"), mode)
    longest = _longest_term(targets, mode)
    exact = _predicate(mode, longest)
    if targets.count() <= NESTED_LOOP_MAX_TARGETS:
        joined = _nested_loop(narrow, targets, exact)
    else:
        joined = _gram_index(narrow, _keys(facts, text, targets, mode), exact, keep)
    cols = [F.col("subfield_id"), *[F.col(k) for k in keep]]
    if relevance:
        cols.append(
            (occurrences(F.col("_text"), F.col("core")) + occurrences(F.col("_text"), F.col("secondary"))).alias(
                "relevance"
            )
        )
    if counts:
        cols += [occurrences(F.col("_text"), F.col(term)).alias(f"n_{term}") for term in ("core", "secondary")]
    if terms:
        cols += [_has_term(mode, term, longest).alias(f"has_{term}") for term in ("core", "secondary")]
    return joined.select(*cols)


def match_current(
    facts: DataFrame,
    targets: DataFrame,
    *,
    key: str,
    version: str,
    text: Column,
    mode: str,
    keep: list[str],
    where: Column | None = None,
    relevance: bool = False,
    terms: bool = False,
    counts: bool = False,
) -> DataFrame:
    """Matches of each fact's current version (greatest ``version``), one row per (target, key).

    The text columns are matched where they lie, without shuffling them: the current version
    is found from the two narrow columns (key, version) and applied to the matches afterwards.
    ``where`` filters fact rows before matching (e.g. a date window that Parquet can prune).

    Targets that need both phrases are not looked up one by one when there are many: the distinct
    phrases of all are found first, and the targets that combine two of a fact's phrases follow from
    these. So the work on texts grows with the distinct phrases, not with the targets.
    """
    latest = current_keys(facts, key, version)
    source = facts if where is None else facts.where(where)
    cols = list(dict.fromkeys([key, version, *keep]))
    # Combining terms found one by one pays where many targets share them.
    combine = mode == "and" and not (terms or counts) and not facts.isStreaming and targets.count() > NESTED_LOOP_MAX_TARGETS
    if combine:
        pairs = match_pairs(source, single_terms(targets), text=text, mode="or", keep=cols, counts=relevance)
    else:
        pairs = match_pairs(source, targets, text=text, mode=mode, keep=cols, relevance=relevance, terms=terms, counts=counts)
    # Join on the key alone (version as a residual test): the result stays hash-partitioned by
    # key, which already clusters (subfield_id, key) for the de-duplication of equal copies.
    current = pairs.join(
        latest.withColumnRenamed(key, "_k"),
        (F.col(key) == F.col("_k")) & (F.col(version) >= F.col("_current")),
        "inner",
    ).drop("_k", "_current")
    found = current.dropDuplicates(["subfield_id", key])
    return _with_both_terms(found, targets, key, relevance) if combine else found


def _with_both_terms(found: DataFrame, targets: DataFrame, key: str, relevance: bool) -> DataFrame:
    """(target, fact) for every target whose two terms are among those ``found`` in the fact.

    ``found`` has a row for each term (as ``subfield_id``) and fact.
    """
    others = [c for c in found.columns if c not in ("subfield_id", "n_core", "n_secondary", key)]
    term = F.struct(F.col("subfield_id").alias("term"), (F.col("n_core") if relevance else F.lit(1)).alias("n"))
    facts = found.groupBy(key).agg(F.collect_list(term).alias("_terms"), *[F.first(c).alias(c) for c in others])
    both = facts.select("*", F.inline("_terms").alias("core", "_n_core")).select("*", F.inline("_terms").alias("secondary", "_n_secondary"))
    pairs = both.join(targets.select("subfield_id", "core", "secondary"), ["core", "secondary"])
    occurring = [(F.col("_n_core") + F.col("_n_secondary")).alias("relevance")] if relevance else []
    return pairs.select("subfield_id", key, *others, *occurring)


def match_any(
    facts: DataFrame,
    targets: DataFrame,
    *,
    key: str,
    text: Column,
    mode: str,
    where: Column | None = None,
) -> DataFrame:
    """(subfield_id, key) for every fact key with at least one matching row."""
    source = facts if where is None else facts.where(where)
    return match_pairs(source, targets, text=text, mode=mode, keep=[key]).dropDuplicates(["subfield_id", key])


# Fact texts per table: the columns a phrase is searched in.
def paper_text() -> Column:
    return fact_text("title", "abstract")


def patent_text() -> Column:
    return fact_text("title", "abstract")


def question_text() -> Column:
    return fact_text("title", "body")


def repository_text() -> Column:
    return fact_text("full_name", "description")


def match_papers(papers: DataFrame, targets: DataFrame, where: Column | None = None, keep=None, relevance=False):
    """Papers mentioning both phrases of a target, current version; one row per pair."""
    return match_current(
        papers,
        targets,
        key="paper_id",
        version="ingested_at",
        text=paper_text(),
        mode="and",
        keep=keep or ["published", "citation_count"],
        where=where,
        relevance=relevance,
    )


def match_questions(questions: DataFrame, targets: DataFrame, where: Column | None = None) -> DataFrame:
    """Questions holding every word of the core or of the secondary term; one row per pair."""
    pairs = match_pairs(
        questions if where is None else questions.where(where),
        targets,
        text=question_text(),
        mode="or_words",
        keep=["question_id", "asked", "ingested_at"],
    )
    return pairs.dropDuplicates(["subfield_id", "question_id"])


def match_repositories(repos: DataFrame, targets: DataFrame, where: Column | None = None) -> DataFrame:
    """Repositories any of whose observations mentions either phrase; one row per pair."""
    return match_any(repos, targets, key="repo_id", text=repository_text(), mode="or", where=where)
