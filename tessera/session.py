"""Session construction and the shared work folder.

Jobs that must write intermediate or final data (snapshots, container files,
checkpoints of streams) put it under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tessera")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  A local session without the setting gets a
    private folder; a cluster session without it is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    path = tempfile.mkdtemp(prefix="tessera-")
    # later calls find this folder through the context's checkpoint directory
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str, create: bool = False) -> str:
    """A new, unique folder path under the shared folder for one run of one job.

    The folder is not created unless ``create`` is set (and the folder is local), so
    that writers in ``errorifexists`` mode can claim it.
    """
    base = shared_dir(spark)
    path = f"{base}/tessera/{name}-{uuid.uuid4().hex[:12]}"
    if create and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/tessera/rdd-checkpoints")
