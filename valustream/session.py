"""Session helpers: settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Timestamps are UTC instants, so the session time zone is
# pinned to UTC to keep hour windows and printed times the same on every cluster.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises when the session names none: streaming state and materialised intermediates
    must live on storage every executor can reach, never on one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:  # classic sessions also expose the static configuration of the context
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:  # a Spark Connect session has no SparkContext
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism, also on Spark Connect sessions."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:  # a Spark Connect session has no SparkContext
        return int(spark.conf.get("spark.default.parallelism", None) or spark.conf.get("spark.sql.shuffle.partitions"))
