"""Session-level helpers: the shared working folder and input parallelism."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How much more than an even share of the rows one task may have, and the tasks per core that replace such a scan.
MOST_SHARES, TASKS_PER_CORE = 1.5, 4


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...). Only in local mode, where the driver is the
    only machine, an unset value is filled with a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder (not created until something writes to it)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Give every core a share of a scan's rows.

    A scan is cut by bytes, but a Parquet row group is read whole by one task. However many splits a
    file has, a few large row groups would otherwise be parsed by a few tasks. The round-robin shuffle
    only happens when the scan is narrower than the cluster, or when one task has over ``MOST_SHARES``
    times an even share; rows are counted from the files' metadata.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    rows = df.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    if (rows["most"] or 0) * cores > MOST_SHARES * (rows["all"] or 0):
        return df.repartition(TASKS_PER_CORE * cores)
    return df
