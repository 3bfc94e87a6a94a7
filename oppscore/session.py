"""Session settings the jobs rely on, and the shared work folder for written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution (runtime coalescing of shuffle
# partitions, skew-join splitting, and conversion to broadcast joins once a side is measured small).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings are passed as keyword pairs."""
    builder = SparkSession.builder.master(master).config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions)
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and reliable checkpoints.

    It is the folder named by ``spark.checkpoint.dir``, so a lost executor never takes away data a
    later stage needs. A local session that names none works below its warehouse; on a cluster that
    could be a disk of one machine, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_oppscore_work"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession, name: str) -> str:
    """Folder of one job's written tables inside the shared work folder."""
    return f"{work_dir(spark)}/oppscore/{name}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one intermediate result (e.g. matched pairs) feeds several consumers: without it
    Spark would re-run the producing join once per consumer, and a lost executor would recompute
    from the fact tables instead of from the checkpoint.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
