"""Streaming count of matched questions per subfield and month asked.

Questions arrive as a file stream. Each micro-batch is matched against the distinct searches of the
targets (a stream-static join): single terms, and the two terms of a target together. Repeated
deliveries are dropped with streaming de-duplication on (search, question), and the counts per
(search, month asked) are kept as streaming aggregation state, so targets that share a term share its
state, too. Pairs already seen are remembered for good: files may be delivered in any order and any
time late, so no row may expire. The state holds one small row for each pair. A question that
arrives months after it was asked still counts in its month, because months are grouping keys, not
event-time windows closed by the watermark. Offsets and state live in the checkpoint folder, so a
restarted query resumes where it stopped without losing or double counting rows.

The result is a change log: in update mode each micro-batch emits only the (search, month) counts
it changed, written to that micro-batch's own folder, so a micro-batch costs what it changed, not
the size of the whole result. A replayed micro-batch rewrites its folder with the same rows. The
current result takes, per (search, month), the count of the newest micro-batch that emitted it, and
adds up those of each target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oppscore.operators import match, terms

QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("asked", T.TimestampNTZType()),
        T.StructField("score", T.LongType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


def monthly_counts(stream: DataFrame, targets: DataFrame) -> DataFrame:
    """Streaming (core, secondary, month, n_questions) of each search, from a stream of question rows."""
    named = terms.searches(targets).select(F.struct("core", "secondary").alias("subfield_id"), "core", "secondary")
    pairs = match.match_pairs(
        stream,
        named,
        text=match.question_text(),
        mode="and_words",
        keep=["question_id", "asked"],
    )
    once = pairs.select("subfield_id.*", "question_id", "asked").dropDuplicates(["core", "secondary", "question_id"])
    return once.groupBy("core", "secondary", F.to_date(F.date_trunc("month", "asked")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_questions")
    )


LOG_SCHEMA = "core string, secondary string, month date, n_questions bigint, batch_id bigint"


def current_result(spark: SparkSession, result_dir: str, targets: DataFrame) -> DataFrame:
    """Current (subfield_id, month, n_questions) from the newest count of each search and month in the change log."""
    from oppscore.sinks import files

    log = spark.createDataFrame([], LOG_SCHEMA)
    if files.exists(spark, result_dir):
        log = spark.read.schema(LOG_SCHEMA).parquet(result_dir)
    counts = log.groupBy("core", "secondary", "month").agg(F.max_by("n_questions", "batch_id").alias("n_questions"))
    return terms.in_either(counts, targets, ["n_questions"], by=["month"])


def run_question_volume(
    spark: SparkSession,
    source_dir: str,
    targets: DataFrame,
    checkpoint_dir: str,
    result_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the stream over the files now in ``source_dir``, then stop.

    The query uses the available-now trigger: it processes every file present when it starts,
    in micro-batches of at most ``files_per_trigger`` files, and ends by itself. Started again
    later with the same ``checkpoint_dir``, it resumes after the last committed micro-batch and
    picks up only the files added since. Each micro-batch writes the counts it changed to its own
    ``batch_id=<n>`` folder; the result is read from that log by ``current_result``.
    """
    reader = spark.readStream.schema(QUESTION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = monthly_counts(reader.parquet(source_dir), targets)

    def write_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_result)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_result(spark, result_dir, targets)
