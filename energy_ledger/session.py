"""Session settings the calculations rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: How much larger than its files Spark takes a table to be.
FILE_FACTOR = "spark.sql.sources.fileCompressionFactor"

# Settings recommended for running the jobs on a cluster. Adaptive execution
# re-plans joins from runtime sizes (turning a small side into a broadcast
# only after measuring it) and splits skewed shuffle partitions. Rows of the
# server snapshot take about 30 times the space of their files.
RECOMMENDED_CONF = {
    FILE_FACTOR: "30",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Readings are instants; a reading's day and hour are its UTC calendar
    day and hour, so every job that derives a date from a timestamp needs
    the session zone to be UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def plan_by_row_size(spark: SparkSession) -> None:
    """Let Spark plan joins by the size of rows in memory instead of that of their files.

    Snapshots repeat the same names every day, so their Parquet files are
    much smaller than their rows. Going by the files, Spark would send a
    snapshot of millions of rows whole to the driver and to every executor.
    A factor that the session has already stays.
    """
    if float(spark.conf.get(FILE_FACTOR, "1.0")) == 1.0:
        spark.conf.set(FILE_FACTOR, RECOMMENDED_CONF[FILE_FACTOR])


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint dir). It must be set by whoever runs the job, since only they
    know which shared file system every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach"
            )
        # A single-machine session has no shared file system to name, so a
        # folder of its own is the shared folder.
        root = tempfile.mkdtemp(prefix="energy-ledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")



def shared_table(df, name: str):
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder; read it back.

    Used where one intermediate feeds several branches of a plan that the
    optimizer would otherwise recompute (each branch gets different pushed
    filters, so their shuffles are not reused). Writing a table computes the
    plan once (a reliable RDD checkpoint would compute it twice), cuts the
    lineage, and a lost executor re-reads the files instead of recomputing.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
