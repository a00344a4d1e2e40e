"""Session helpers: settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the engine's results depend on. Timestamps are wall-clock
# ``timestamp_ntz`` values; formatting and truncation must not shift them.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that matter for performance at scale; applied only when unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine needs; return the same session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", None) or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. A
    local session without the setting uses the checkpoint folder already
    given to its SparkContext, or else a private folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="mirrorline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root for one
    run; Spark's writers create it on first write, on any file system."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"
