"""Session settings and the shared working folder jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are planned for.  Co-partitioning by entity alone lets the panel's
# joins and its per-entity window share one shuffle; timestamps are read and written as UTC.
RECOMMENDED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings in RECOMMENDED_SQL_CONF on an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "strata", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings and the UI switched off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_SQL_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs put their working tables below it.

    A local session that names none gets a new temporary folder, since it has no other machines.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "(for example with SparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/strata-work/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str, partition_by: tuple[str, ...] = ()):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage, so later stages read the written table instead of recomputing its inputs,
    and a lost executor only costs the tasks after the write.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # an empty partitioned table has no file to tell it
