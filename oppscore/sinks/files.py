"""Writing and reading back the job outputs: raw-signal JSON, display CSV, per-run tables, logs.

Every per-run output lives in its own ``run_id=<id>`` folder (Hive-style), so a run is replaced
as a whole without touching other runs, and readers discover runs as a partition column that
equality filters prune. A folder counts as complete only when the commit marker (``_SUCCESS``)
that Spark writes after a successful job is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oppscore.functions.numeric import clean_numeric, format_thousands, plain_text
from oppscore.functions.text import slug as slug_of
from oppscore.schemas import METRICS, PUBLIC_NAMES
from oppscore.session import materialize
from oppscore.sources.signals import RAW_SIGNAL_SCHEMA

# CSV options that keep text exactly: no trimming on write, quoted empty strings, multi-line
# values allowed on read. Sheets hold no nulls, so none is read: an empty name stays one.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {
    "header": "true", "multiLine": "true", "nullValue": "\0",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """The folder holds a committed Spark output (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def partitions(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of ``column`` that a table at ``folder``, cut by it, has folders for."""
    fs, p = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}"


def write_run(df: DataFrame, root: str, run_id: str, fmt: str = "parquet", **options: str) -> int:
    """Replace the folder of one run with ``df`` (rows without the run_id column).

    Returns how many rows it wrote, counted while they were written.
    """
    written = Observation()
    rows = df.drop("run_id").observe(written, F.count(F.lit(1)).alias("n"))
    rows.write.mode("overwrite").options(**options).format(fmt).save(run_folder(root, run_id))
    return written.get.get("n", 0)


def write_runs(df: DataFrame, root: str, fmt: str = "parquet", extra: list[str] | None = None, **options: str) -> None:
    """Write every run of ``df`` to its own folder, replacing only the runs present in ``df``.

    Rows are first range-partitioned by their folder and then by a hash of the row. Small folders
    fall inside one partition and get one file; a folder holding a large share of the rows spans
    several partitions, so several tasks write it. No task writes a file into every folder. The
    number of partitions is given, since adaptive execution joins small ones otherwise, and a single
    task would then create every folder of a small table with many of them.
    """
    _write_folders(df, root, ["run_id", *(extra or [])], fmt, **options)


def _write_folders(df: DataFrame, root: str, folders: list[str], fmt: str, **options: str) -> None:
    """Write one folder for each value of the columns ``folders``, replacing only folders that ``df`` has rows for."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(tasks, *[F.col(c) for c in folders], F.xxhash64(*[F.col(c) for c in df.columns]))
    writer = (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*folders)
        .format(fmt)
    )
    writer.save(root)


def append(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Append rows to a log table, each stamped with the time it was logged (``logged_at``)."""
    df.withColumn("logged_at", F.current_timestamp()).write.mode("append").format(fmt).save(root)


# ------------------------------------------------------------------ raw signal documents

def write_raw_signals(raw: DataFrame, root: str) -> None:
    """One JSON document set per run (``signals/run_id=...``): its signals and a metadata record.

    The metadata record is the one with a ``subfield_count``. It lies with the signals, since with
    many small runs the time goes into creating files. Text is written as UTF-8 without escaping
    non-ASCII characters; metric cells stay text.
    """
    meta = raw.groupBy("run_id").agg(
        F.min("generated_at").alias("generated_at"), F.count(F.lit(1)).alias("subfield_count")
    )
    records = raw.unionByName(meta, allowMissingColumns=True)
    write_runs(records, f"{root}/signals", fmt="json", ignoreNullFields="true")


def read_raw_signals(spark: SparkSession, root: str) -> DataFrame:
    """Raw signals of every written run, each with the signal count of its run's metadata."""
    own = [f for f in RAW_SIGNAL_SCHEMA.fields if f.name != "run_id"]
    schema = T.StructType([*own, T.StructField("subfield_count", T.LongType()), T.StructField("run_id", T.StringType())])
    records = spark.read.schema(schema).json(f"{root}/signals")
    signals = records.where("subfield_count is null").drop("subfield_count")
    meta = records.where("subfield_count is not null").select("run_id", "subfield_count")
    return signals.join(meta, "run_id", "left").select(*RAW_SIGNAL_SCHEMA.fieldNames(), "subfield_count")


# ------------------------------------------------------------------ combined display sheet


def display_sheet(rows: DataFrame) -> DataFrame:
    """Processed rows under the public column names, cells as display text ('N/A', '102,000')."""
    return rows.select(
        "run_id",
        F.col("subfield").alias(PUBLIC_NAMES["subfield"]),
        *[format_thousands(m).alias(PUBLIC_NAMES[m]) for m in METRICS],
    )


def write_processed(rows: DataFrame, root: str) -> None:
    """One headed CSV folder per run with the public names; missing values written as N/A."""
    write_runs(display_sheet(rows), root, fmt="csv", **CSV_WRITE)


def _text_schema(names: list[str], partitions: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in [*names, *partitions]])


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    """Combined sheets read back as numbers: run_id, subfield and the ten internal metric names."""
    names = [PUBLIC_NAMES["subfield"]] + [PUBLIC_NAMES[m] for m in METRICS]
    sheet = spark.read.schema(_text_schema(names, ["run_id"])).options(**CSV_READ).csv(root)
    return sheet.select(
        "run_id",
        F.col(PUBLIC_NAMES["subfield"]).alias("subfield"),
        *[clean_numeric(PUBLIC_NAMES[m]).alias(m) for m in METRICS],
    )


# ------------------------------------------------------------------ per-subfield files


def _by_slug(rows: DataFrame) -> DataFrame:
    """Rows as text with their slug; numbers without thousands commas, missing as N/A."""
    return rows.select(
        "run_id",
        slug_of("subfield").alias("slug"),
        "subfield",
        *[plain_text(m).alias(m) for m in METRICS],
    )


def write_per_entity(rows: DataFrame, root: str) -> None:
    """One CSV folder per (run, slug).

    Rows whose names give the same slug all land in that folder; none overwrites another.
    """
    write_runs(_by_slug(rows), root, fmt="csv", extra=["slug"], **CSV_WRITE)


def write_per_subfield(rows: DataFrame, root: str) -> None:
    """One CSV folder per slug, with the rows of all runs and their ``run_id``.

    So the number of files grows with the subfields and not with runs times subfields. Runs present
    in ``rows`` are replaced and the rows of other runs, written earlier, stay.
    """
    out = _by_slug(rows)
    if exists(rows.sparkSession, root):
        schema = _text_schema(["run_id", "subfield", *METRICS], ["slug"])
        earlier = rows.sparkSession.read.schema(schema).options(**CSV_READ).csv(root)
        others = earlier.join(out.select("run_id").distinct(), "run_id", "left_anti")
        # Stored elsewhere before their folders are replaced.
        out = out.unionByName(materialize(others.withColumn("slug", F.coalesce("slug", F.lit("")))))
    _write_folders(out, root, ["slug"], "csv", **CSV_WRITE)


def read_per_entity(spark: SparkSession, root: str) -> DataFrame:
    sheet = spark.read.schema(_text_schema(["subfield", *METRICS], ["run_id", "slug"])).options(**CSV_READ).csv(root)
    # A folder can't be named by an empty slug; it is read as null, which no slug is.
    return sheet.select("run_id", F.coalesce("slug", F.lit("")).alias("slug"), "subfield", *[clean_numeric(m).alias(m) for m in METRICS])
