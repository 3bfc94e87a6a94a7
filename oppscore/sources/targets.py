"""Target subfields: clean search definitions, validity, and the list of violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oppscore.functions.text import norm_term, strip_ws


def load_targets(subfields: DataFrame) -> DataFrame:
    """One row per target: trimmed name, trimmed lower-cased terms and a validity flag.

    A target is valid when both terms are non-null and non-empty after trimming. Interior text,
    non-ASCII characters included, is kept as it is.
    """
    core = norm_term("core_term")
    secondary = norm_term("secondary_term")
    return subfields.select(
        F.col("subfield_id"),
        strip_ws("name").alias("name"),
        core.alias("core"),
        secondary.alias("secondary"),
    ).withColumn(
        "valid",
        F.coalesce(
            F.col("core").isNotNull()
            & (F.col("core") != "")
            & F.col("secondary").isNotNull()
            & (F.col("secondary") != ""),
            F.lit(False),
        ),
    )


def valid_targets(subfields: DataFrame) -> DataFrame:
    """Valid targets only: subfield_id, name as stored, core and secondary search phrases."""
    terms = subfields.select(
        "subfield_id", "name", norm_term("core_term").alias("core"), norm_term("secondary_term").alias("secondary")
    )
    return terms.where("core <> '' and secondary <> ''")


def entity_targets(subfields: DataFrame) -> DataFrame:
    """One valid target per entity: listings whose names agree, trimmed and upper-cased, are one.

    An entity has the smallest id of its listings and that listing's name, and the phrases of its
    valid listing with the smallest id. Entities without a valid listing are left out.
    """
    phrases = F.struct("subfield_id", norm_term("core_term").alias("core"), norm_term("secondary_term").alias("secondary"))
    keyed = subfields.select(
        F.upper(strip_ws("name")).alias("entity"), F.struct("subfield_id", "name").alias("first"), phrases.alias("terms")
    )
    valid = F.when((F.col("terms.core") != "") & (F.col("terms.secondary") != ""), F.col("terms"))
    entities = keyed.groupBy("entity").agg(F.min("first").alias("first"), F.min(valid).alias("terms"))
    return entities.where("terms is not null").select("first.*", "terms.core", "terms.secondary")


TARGET_FIELDS = ["name", "core_term", "secondary_term"]


def missing_keys(listed: DataFrame, strict: bool = False) -> DataFrame:
    """Targets of a document with the keys each lacks, comma-joined (empty text for none).

    Blank texts are present. With ``strict`` a lacking key raises ``ValueError``.
    """
    absent = [F.when(F.col(c).isNull(), F.lit(c)) for c in TARGET_FIELDS]
    out = listed.select(*TARGET_FIELDS, F.concat_ws(",", *absent).alias("missing_keys"))
    if strict:
        first = out.where("missing_keys <> ''").first()
        if first is not None:
            raise ValueError(f"target without {first.missing_keys}: {first.asDict()}")
    return out


def read_targets_document(spark: SparkSession, path: str) -> DataFrame:
    """Targets of a JSON document ``{"subfields": [{name, core_term, secondary_term}, ...]}``.

    They get their place in the list, from 1, as ``subfield_id``. Absent fields are null, which
    ``validate_targets`` reports.
    """
    schema = "subfields array<struct<name:string,core_term:string,secondary_term:string>>"
    listed = spark.read.schema(schema).json(path, multiLine=True).select(F.posexplode("subfields").alias("at", "target"))
    return listed.select((F.col("at") + 1).cast("long").alias("subfield_id"), "target.*")


def validate_targets(subfields: DataFrame) -> DataFrame:
    """One row per (subfield_id, field) whose value is null ('missing') or blank ('blank')."""
    checks = [
        F.struct(
            F.lit(field).alias("field"),
            F.when(F.col(field).isNull(), F.lit("missing"))
            .when(strip_ws(field) == "", F.lit("blank"))
            .alias("problem"),
        )
        for field in TARGET_FIELDS
    ]
    return (
        subfields.select("subfield_id", F.inline(F.array(*checks)))
        .where(F.col("problem").isNotNull())
    )


def quarantine_targets(subfields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split targets into (valid rows, invalid rows with their violations joined as text)."""
    loaded = load_targets(subfields)
    problems = validate_targets(subfields).groupBy("subfield_id").agg(
        F.concat_ws(
            ",", F.sort_array(F.collect_list(F.concat_ws(":", "field", "problem")))
        ).alias("violations")
    )
    invalid = loaded.where(~F.col("valid")).join(problems, "subfield_id", "left")
    return loaded.where("valid"), invalid


def require_no_violations(violations: DataFrame) -> None:
    """Fail fast when any target violation exists (used when a run is asked to be strict)."""
    found = violations.limit(1).count()
    if found:
        sample = [r.asDict() for r in violations.limit(5).collect()]
        raise ValueError(f"invalid targets: {sample}")


def target_duplicates(subfields: DataFrame) -> DataFrame:
    """Each subfield with the canonical id of its entity: the smallest id of the same name.

    Names compare with surrounding white space trimmed and case folded, so a target listed again
    under a new id with its name upper-cased or padded maps to the first listing. One aggregate
    per name and a join back (no pairs within a name are formed). Columns: subfield_id,
    canonical_id, is_duplicate (canonical_id differs from subfield_id).
    """
    keyed = subfields.select("subfield_id", F.lower(strip_ws("name")).alias("_key"))
    first = keyed.groupBy("_key").agg(F.min("subfield_id").alias("canonical_id"))
    return keyed.join(first, "_key").select(
        "subfield_id", "canonical_id", (F.col("canonical_id") != F.col("subfield_id")).alias("is_duplicate")
    )
