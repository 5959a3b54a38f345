"""Spark session defaults and the shared work folder.

Jobs that must cut lineage or keep state (iterative graph algorithms,
streaming checkpoints, keyed tables) write below the folder the cluster names
in ``spark.checkpoint.dir``.  A local session that has none (a laptop, a unit
test) gets a fresh folder under the system temp directory, set once per
session; on a cluster a missing setting is an error, because a folder local
to one machine would not survive the loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # Spark removes rounds that nothing refers to
}


def build_session(app: str = "kinship", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE on).

    With a ``local`` master the driver is also the only executor, so it gets
    a larger heap unless ``conf`` says otherwise.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and "spark.driver.memory" not in (conf or {}):
            builder = builder.config("spark.driver.memory", "16g")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set from a fresh temp folder when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":  # local-cluster[...] has executors of its own
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS "
                               "or object storage) before running iterative or streaming jobs")
        configured = tempfile.mkdtemp(prefix="kinship-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
