"""Session helpers: the shared work folder and defaults every job reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder). When neither is set and Spark runs in local mode, a fresh folder is
    created for this session; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder that all "
                "executors share (for example on HDFS or object storage)"
            )
        configured = tempfile.mkdtemp(prefix="barbook-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    base = checkpoint_dir(spark)
    path = f"{base}/barbook-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df, key: str, min_partitions: int | None = None):
    """Hash-distribute ``df`` on ``key`` when it has fewer partitions than the
    cluster can run at once (a small table stored as one file scans as a
    single task). Large inputs already have more partitions and pass through
    unchanged, so this never adds a shuffle where parallelism already exists."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
