"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, ANSI arithmetic (overflow and bad
# casts raise instead of silently producing NULL), and adaptive execution so
# that shuffle partitions are coalesced and skewed join partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "civitas", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` applied, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or output files (checkpoints, staged
    tables, exports made by the convenience runners) put them here, because a
    machine-local temporary folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        # A single-machine session: its local disk is visible to every task.
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at :func:`shared_dir` if not done yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/civitas/{purpose}/{uuid.uuid4().hex}"
