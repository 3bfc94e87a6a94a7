"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.llm import best_fit, exact_dedup, html, jaccard, licenses, merkle, neighbours, packing, pieces, quality, secrets, toxicity
from oppscore.sources.tables import read_table


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def held_out() -> Column:
    """A third of the documents, whose labels no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def secret_samples(docs: DataFrame) -> DataFrame:
    """Labelled samples for the secret scan: identifiers of a share of the texts against strings as
    key generators make them, about ``FIT_SAMPLES`` in all."""
    half = secrets.FIT_SAMPLES // 2
    share = max(1, docs.count() * secrets.TEXT_SAMPLES // half)
    ordinary = secrets.identifiers(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0))
    made = docs.sparkSession.createDataFrame([(s, 1) for s in secrets.random_strings(half)], "text string, label int")
    return ordinary.unionByName(made)


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts, and the document that stays of each."""
    return exact_dedup.exact_groups(read_table(spark, base, "documents"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, base, "documents")
    found = secrets.scan(docs.select("doc_id", "text"), secret_samples(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s.kind != secrets.RANDOM)
    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.PATTERNS),
        F.sha2(secrets.joined(fixed), 256).alias("base_sha256"),
        secrets.joined(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, base, "documents"), tokenizer_definition(), length=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whole_document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in few sequences of 4096 tokens that cut only longer documents."""
    pieces = best_fit.pack(read_table(spark, base, "documents"), tokenizer_definition(), length=4096, end_id=1)
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, with the labelled examples that it resembles most."""
    docs = read_table(spark, base, "documents")
    model = toxicity.learn(docs, read_table(spark, base, "labels").where(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose toxicity is 0.7 or more."""
    toxic = toxicity.score(docs, toxicity.learn(docs, labels.where(~held_out()))).where("score >= 0.7")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document, learnt from good examples and unlabelled text."""
    docs = read_table(spark, base, "documents")
    trusted = read_table(spark, base, "labels").where(~held_out() & (F.col("quality") == 1))
    scored = quality.score(docs, quality.learn(docs, trusted))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary pieces of each document, and whether decoding them returns its text."""
    docs = read_table(spark, base, "documents")
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = pieces.encode(docs.select("doc_id", "text", digest.alias("original")), vocabulary)
    decoded = pieces.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", (F.col("original") == digest).alias("exact"))


def file_licenses(files: DataFrame) -> DataFrame:
    """The licence of each file of a source tree (``path``, ``text``), its own or inherited."""
    short = [(f"{name}/header", text) for name, text in licenses.HEADERS.items() if name.startswith("CC-")]
    templates = files.sparkSession.createDataFrame([*licenses.NOTICES.items(), *short], "license_id string, text string")
    texts = files.sparkSession.createDataFrame(licenses.license_texts(), "license_id string, text string")
    return licenses.scan_licenses(files, templates, texts)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each page, without menus, adverts and other boilerplate."""
    pages = read_table(spark, base, "pages")
    texts = html.main_texts(pages.select("page_id", "url", "html"), html.learn(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard.near_groups(read_table(spark, base, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Root digest of the documents, and whether each text as received (``received_text``) leads to it."""

    def digest(text: str) -> Column:
        return merkle.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest("received_text").alias("received"))
    proven = merkle.manifest(leaves, leaf="leaf", group="source", order="doc_id")
    proven = proven.withColumn("folded_root", merkle.folded_root(F.col("received"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
