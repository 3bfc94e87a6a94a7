"""Propose targets: topics that developers ask about together, and how much research covers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oppscore.functions.text import strip_ws
from oppscore.operators import match
from oppscore.operators.current import current_keys
from oppscore.operators.metrics import DEFAULT_AS_OF, question_window, research_window
from oppscore.operators.score import standardise
from oppscore.session import materialize

_ALNUM = r"[\p{L}\p{Nd}]"
_RUNS = rf"({_ALNUM}+)"


def _plain(text: Column) -> Column:
    """Lower-cased, with hyphens read as spaces."""
    return F.translate(F.lower(text), "-", " ")


def _runs(text: Column) -> Column:
    """Distinct runs of letters and digits; an empty one stands for all other characters."""
    return F.array_union(F.regexp_extract_all(text, F.lit(_RUNS), 1), F.array(F.lit("")))


def mentioned_tags(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """(``paper_id``, ``tag``) of every tag that stands in ``text`` with no letter or digit beside it.

    Such a tag's runs of letters and digits are whole runs of the text too, so texts and tags meet at
    the tag's longest run, and only these pairs are tested.
    """
    longest = F.element_at(F.array_sort(F.transform(_runs(F.col("tag")), lambda r: F.struct(F.length(r).alias("n"), r.alias("run")))), -1)["run"]
    escaped = F.regexp_replace("tag", rf"(?!{_ALNUM})(.)", r"\\$1")
    pattern = F.concat(F.lit(f"(?s)(?<!{_ALNUM})"), escaped, F.lit(f"(?!{_ALNUM})"))
    known = tags.select("tag", longest.alias("run"), pattern.alias("pattern"))
    words = texts.select("paper_id", "text", F.explode(_runs(F.col("text"))).alias("run"))
    met = words.join(known, "run").where(F.contains("text", F.col("tag")))
    return met.where(F.expr("text rlike pattern")).select("paper_id", "tag").distinct()


def new_targets(subfields: DataFrame, questions: DataFrame, papers: DataFrame, as_of: str = DEFAULT_AS_OF, min_questions: int = 3) -> DataFrame:
    """Pairs of tags that at least ``min_questions`` questions of the last 365 days have together.

    ``subfields`` are the valid targets; pairs that are the two terms of one are left out. Columns:
    tag_a < tag_b, n_questions, n_papers (three years' papers that mention both tags), and gap, the
    standard score of questions less that of papers. Tags, terms and texts compare lower-cased, with
    hyphens read as spaces.
    """
    asked = questions.where(question_window(as_of)).select("question_id", "tags").dropDuplicates(["question_id"])
    tags = F.array_distinct(F.transform(F.filter("tags", lambda t: t.isNotNull()), lambda t: strip_ws(_plain(t))))
    asked = asked.select(F.array_sort(F.filter(tags, lambda t: t != "")).alias("tags"))
    pairs = lambda df: df.select("tags", F.explode("tags").alias("tag_a")).select("tag_a", F.explode("tags").alias("tag_b")).where("tag_a < tag_b")
    counts = pairs(asked).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_questions")).where(F.col("n_questions") >= min_questions)
    core, secondary = strip_ws(_plain(F.col("core"))), strip_ws(_plain(F.col("secondary")))
    listed = subfields.select(F.least(core, secondary).alias("tag_a"), F.greatest(core, secondary).alias("tag_b"))
    proposed = materialize(counts.join(listed, ["tag_a", "tag_b"], "left_anti"))

    versions = papers.where(research_window()).select("paper_id", "ingested_at", _plain(match.paper_text()).alias("text"))
    latest = current_keys(papers, "paper_id", "ingested_at").withColumnRenamed("paper_id", "_k")
    current = versions.join(latest, (F.col("paper_id") == F.col("_k")) & (F.col("ingested_at") >= F.col("_current")))
    wanted = proposed.select(F.explode(F.array("tag_a", "tag_b")).alias("tag")).distinct()
    # A paper's tags are bounded by the length of its text.
    together = mentioned_tags(current, wanted).groupBy("paper_id").agg(F.collect_set("tag").alias("tags"))
    covered = pairs(together).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_papers"))
    both = proposed.join(covered, ["tag_a", "tag_b"], "left").fillna(0, ["n_papers"]).withColumn("all", F.lit(1))
    scores = standardise(both, ["n_questions", "n_papers"], ["all"], large_runs=True)
    return scores.select("tag_a", "tag_b", "n_questions", "n_papers", (F.col("n_questions_z") - F.col("n_papers_z")).alias("gap"))
