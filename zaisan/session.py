"""Session settings and shared scratch locations.

Jobs that must persist intermediate tables or streaming progress write below
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that is
a shared, fault-tolerant file system; locally (tests, notebooks) a fresh folder
is created when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC session clock, adaptive execution with
#: skew-join splitting and partition coalescing, Arrow for pandas exchange,
#: and removal of a run's own checkpointed copies (row numbering writes one per
#: call) once nothing refers to them, so a long-running stream does not pile
#: them up.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "zaisan", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally if unset."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        # Only a local session without the setting gets a folder of its own.
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        configured = tempfile.mkdtemp(prefix="zaisan-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return local_path(spark.sparkContext.getCheckpointDir()).rstrip("/")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder below the configured checkpoint folder that later sessions find under the same name."""
    # Spark gives each session a folder of its own in the configured one.
    return f"{checkpoint_root(spark).rsplit('/', 1)[0]}/{name}"


def local_path(path: str) -> str:
    """``file:`` URIs as plain paths; other file-system URIs unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
