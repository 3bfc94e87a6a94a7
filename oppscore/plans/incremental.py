"""Keeping the processed metric table current as fact rows arrive in batches.

Each fact row is matched against the targets once, when its batch arrives. What the metrics need is
kept in narrow stores, each cut into ``buckets`` folders by a hash:

* by fact: every fetch or observation of a fact, and the targets it was ever matched with. For the
  facts of a batch, late ones included, these buckets tell how each of them stands now.
* by target: how each paper or patent stands that a target ever found, as each batch left it. The
  latest of these rows counts, whatever order batches came in.
* by term: the same for questions and repositories, which need only one of a target's terms. Targets
  that share a term share its rows.

So a batch reads the buckets of its own facts, then those of the targets these facts concern, and
recomputes the metrics of these targets only. The metric table is cut by target as well: a batch
writes a new version of the buckets it changed.

Re-applying a batch replaces its own store folders with the same rows and yields the same table;
a batch recorded as applied is skipped. The record is written after the table version commits, so
a stop in between repeats the (idempotent) batch instead of losing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.operators import match, metrics, terms
from oppscore.operators.current import repository_stars
from oppscore.plans.current_tables import _versions
from oppscore.schemas import METRICS
from oppscore.session import materialize
from oppscore.sinks import files
from oppscore.sources import targets as target_source

_PAPER = "published timestamp_ntz, citation_count bigint, relevance bigint"
_PATENT = "published timestamp_ntz, cited_by bigint, is_company boolean, cites_academic boolean"
_STARS = "created timestamp_ntz, snapshot_at timestamp_ntz, stars bigint"

#: Columns of each store. Those named by_fact are cut by the fact's id, the others by target or term.
STORES = {
    "paper_fetches_by_fact": "paper_id bigint, ingested_at timestamp_ntz",
    "paper_pairs_by_fact": f"subfield_id bigint, paper_id bigint, ingested_at timestamp_ntz, {_PAPER}",
    "papers": f"subfield_id bigint, paper_id bigint, latest timestamp_ntz, counts boolean, {_PAPER}",
    "patent_fetches_by_fact": "patent_id bigint, ingested_at timestamp_ntz",
    "patent_pairs_by_fact": f"subfield_id bigint, patent_id bigint, ingested_at timestamp_ntz, {_PATENT}",
    "patents": f"subfield_id bigint, patent_id bigint, latest timestamp_ntz, counts boolean, {_PATENT}",
    "questions": "term string, question_id bigint, asked timestamp_ntz",
    "repo_observations_by_fact": f"repo_id bigint, {_STARS}",
    "repo_terms_by_fact": "term string, repo_id bigint",
    "repos": f"term string, repo_id bigint, {_STARS}",
}


def _columns(ddl: str) -> list[str]:
    return [column.split()[0] for column in ddl.split(", ")]


class IncrementalMetrics:
    """The processed metric table (as ``metric_merge``) maintained batch by batch under ``root``.

    ``buckets`` is fixed for a table. More of them make a small batch cheaper, but mean more files.
    """

    def __init__(
        self, spark: SparkSession, root: str, subfields: DataFrame, as_of: str = metrics.DEFAULT_AS_OF, buckets: int = 16
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.buckets = buckets
        self.targets = target_source.valid_targets(subfields)

    # -------------------------------------------------------------- stores

    def _bucket(self, key: str) -> Column:
        value = F.col(key) if key == "term" else F.col(key).cast("bigint")
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")

    def _key(self, store: str) -> str:
        """The column whose hash cuts this store."""
        names = _columns(STORES[store])
        return next(c for c in names if c not in ("subfield_id", "term")) if store.endswith("by_fact") else names[0]

    def _write(self, store: str, batch_id: str, df: DataFrame) -> None:
        rows = df.select(*_columns(STORES[store])).withColumn("bucket", self._bucket(self._key(store)))
        # The hash of the row splits a bucket that holds much of the batch over several tasks.
        spread = rows.repartition("bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(16)))
        spread.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/stores/{store}/batch={batch_id}")

    def _keys(self, rows: DataFrame, key: str) -> tuple[DataFrame, list[int]]:
        """The distinct keys of ``rows``, and the buckets that hold them: as many numbers as there are buckets, at most."""
        keys = rows.select(key).distinct()
        return keys, [row[0] for row in keys.select(self._bucket(key)).distinct().collect()]

    def _read(self, store: str, keys: tuple[DataFrame, list[int]]) -> DataFrame:
        """Stored rows with these ``_keys``, from the buckets that can hold them only."""
        path = f"{self.root}/stores/{store}"
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], STORES[store])
        rows = self.spark.read.schema(f"{STORES[store]}, bucket int").parquet(path).where(F.col("bucket").isin(keys[1]))
        return rows.select(*_columns(STORES[store])).join(keys[0], self._key(store), "left_semi")

    def is_applied(self, batch_id: str) -> bool:
        path = f"{self.root}/applied"
        if not files.exists(self.spark, path):
            return False
        return bool(self.spark.read.parquet(path).where(F.col("batch_id") == batch_id).take(1))

    # -------------------------------------------------------------- the table

    def _newest(self) -> dict[int, str]:
        """The folder of the newest committed version of each bucket that was ever changed."""
        newest = {}
        for version in _versions(self.spark, f"{self.root}/metrics"):
            folder = f"{self.root}/metrics/version={version}"
            if files.is_complete(self.spark, folder):
                newest |= {bucket: f"{folder}/bucket={bucket}" for bucket in files.partitions(self.spark, folder, "bucket")}
        return newest

    def table(self) -> DataFrame:
        """The metric table as the last committed batch left it (all valid targets)."""
        folders, empty = self._newest(), self._empty_table()
        if not folders:
            return empty
        # A changed bucket holds all of its targets; those of the others have no matches yet.
        rows = self.spark.read.schema(empty.schema).parquet(*folders.values())
        return rows.unionByName(empty.join(rows, "subfield_id", "left_anti"))

    def _empty_table(self) -> DataFrame:
        zeros = {m: F.lit(0.0) for m in METRICS}
        zeros["corp_share"] = F.lit(None).cast("double")
        return self.targets.select("subfield_id", "name", *[zeros[m].alias(m) for m in METRICS])

    # -------------------------------------------------------------- one batch

    def apply(
        self,
        batch_id: str,
        papers: DataFrame | None = None,
        patents: DataFrame | None = None,
        questions: DataFrame | None = None,
        repos: DataFrame | None = None,
    ) -> bool:
        """Apply one batch of fact rows; False when the batch was applied before."""
        if self.is_applied(batch_id):
            return False
        changed = []
        if papers is not None:
            pairs = match.match_pairs(
                papers, self.targets, text=match.paper_text(), mode="and",
                keep=["paper_id", "ingested_at", "published", "citation_count"], relevance=True,
            )
            changed.append(self._apply_fetches("paper", batch_id, papers, pairs))
        if patents is not None:
            pairs = match.match_pairs(
                metrics.patent_flags(patents), self.targets, text=match.patent_text(), mode="and",
                keep=["patent_id", "ingested_at", "published", "cited_by", "is_company", "cites_academic"],
            )
            changed.append(self._apply_fetches("patent", batch_id, patents, pairs))
        if questions is not None:
            # Copies of a question are equal, so nothing about a question ever changes.
            found = terms.terms_found(
                questions, self.targets, text=match.question_text(), mode="or_words", keep=["question_id", "asked"]
            )
            self._write("questions", batch_id, found.dropDuplicates(["term", "question_id"]))
            changed.append(self._written("questions", batch_id))
        if repos is not None:
            changed.append(self._apply_observations(batch_id, repos))
        if changed:
            self._commit(reduce(DataFrame.unionByName, changed).distinct())
        self.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(
            f"{self.root}/applied"
        )
        return True

    def _written(self, store: str, batch_id: str) -> DataFrame:
        """The targets that a batch concerns, from what it wrote to this store."""
        path = f"{self.root}/stores/{store}/batch={batch_id}"
        written = self.spark.read.schema(STORES[store]).parquet(path).select(self._key(store)).distinct()
        return self._terms(self.targets).join(written, "term").select("subfield_id").distinct() if "term" in written.columns else written

    def _terms(self, targets: DataFrame) -> DataFrame:
        """(subfield_id, term) for both terms of each target."""
        return targets.select("subfield_id", F.explode(F.array("core", "secondary")).alias("term"))

    def _apply_fetches(self, kind: str, batch_id: str, rows: DataFrame, pairs: DataFrame) -> DataFrame:
        """Store how the papers or patents of a batch stand now, for every target that ever found them.

        A fact counts for a target if the latest fetch of all matches it, be it in this batch or not.
        """
        key, fetches, found = f"{kind}_id", f"{kind}_fetches_by_fact", f"{kind}_pairs_by_fact"
        self._write(fetches, batch_id, rows)
        self._write(found, batch_id, pairs)
        facts = self._keys(rows, key)
        latest = self._read(fetches, facts).groupBy(key).agg(F.max("ingested_at").alias("latest"))
        known = self._read(found, facts)
        values = [c for c in known.columns if c not in ("subfield_id", key)]
        last = known.groupBy("subfield_id", key).agg(F.max_by(F.struct(*values), "ingested_at").alias("last"))
        stands = last.join(latest, key).select("subfield_id", key, "last.*", "latest").withColumn("counts", F.col("ingested_at") == F.col("latest"))
        self._write(f"{kind}s", batch_id, stands)
        return self._written(f"{kind}s", batch_id)

    def _apply_observations(self, batch_id: str, repos: DataFrame) -> DataFrame:
        """Store created time and latest stars of a batch's repositories, for every term ever found in them."""
        self._write("repo_observations_by_fact", batch_id, repos)
        found = terms.terms_found(repos, self.targets, text=match.repository_text(), mode="or", keep=["repo_id"])
        self._write("repo_terms_by_fact", batch_id, found.distinct())
        facts = self._keys(repos, "repo_id")
        stands = repository_stars(self._read("repo_observations_by_fact", facts))
        self._write("repos", batch_id, self._read("repo_terms_by_fact", facts).distinct().join(stands, "repo_id"))
        return self._written("repos", batch_id)

    def _matched(self, rows: DataFrame, targets: tuple[DataFrame, list[int]]) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The facts that count for these targets, as the metrics take them; ``targets`` are the keys of ``rows``."""

        def current(store: str, key: str) -> DataFrame:
            rows = self._read(store, targets)
            values = [c for c in rows.columns if c not in ("subfield_id", key)]
            last = rows.groupBy("subfield_id", key).agg(F.max_by(F.struct(*values), "latest").alias("last"))
            return last.select("subfield_id", key, "last.*").where("counts")

        searched = self._keys(self._terms(rows), "term")
        stored = materialize(self._read("repos", searched))
        stars = stored.groupBy("repo_id").agg(
            F.max("created").alias("created"), F.max_by("stars", F.struct("snapshot_at", "stars")).alias("stars")
        )
        repos = terms.by_search(stored.select("term", "repo_id"), rows, "repo_id").join(stars, "repo_id")
        questions = terms.by_search(self._read("questions", searched), rows, "question_id")
        return current("papers", "paper_id"), current("patents", "patent_id"), questions, repos

    def _recompute(self, targets: DataFrame, keys: tuple[DataFrame, list[int]]) -> DataFrame:
        papers, patents, questions, repos = self._matched(targets, keys)
        out = targets.select("subfield_id", "name")
        for area in (
            metrics.research_metrics_from(materialize(papers), targets),
            metrics.patent_metrics_from(materialize(patents), targets),
            metrics.question_counts(questions, targets, self.as_of),
            metrics.repo_metrics(materialize(repos), targets),
        ):
            out = out.join(area, "subfield_id", "left")
        return out.select("subfield_id", "name", *[F.col(m).cast("double").alias(m) for m in METRICS])

    def _commit(self, changed: DataFrame) -> None:
        """Write the next version of the buckets that hold changed targets."""
        targets = materialize(self.targets.join(changed, "subfield_id", "left_semi"))
        keys = self._keys(targets, "subfield_id")
        if not keys[1]:
            return
        same = self.table().where(self._bucket("subfield_id").isin(keys[1])).join(targets, "subfield_id", "left_anti")
        folder = f"{self.root}/metrics"
        version = max(_versions(self.spark, folder), default=0) + 1
        rows = same.unionByName(self._recompute(targets, keys)).withColumn("bucket", self._bucket("subfield_id"))
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/version={version}")
