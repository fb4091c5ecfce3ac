"""Session defaults and the shared work folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "tidepool"


def build_session(app_name: str = "tidepool", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Times are handled as UTC wall clock, adaptive execution is on so that skewed
    shuffles are split at run time, and the web UI is off. ``checkpoint_dir`` names
    the shared folder for checkpoints and job state (``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               # Keyed streaming state on local disk (RocksDB), not in executor memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints, staged files and job state.

    It is the shared folder named by ``spark.checkpoint.dir``. When the setting is
    absent and the session runs in local mode, a private folder is created and
    registered as the checkpoint folder; on a cluster the setting is required,
    because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current.rsplit("/", 1)[0] if current.count("/") > 1 else current
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tidepool-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder, for one run of a job."""
    root = work_dir(spark)
    path = f"{root}/{WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once to the checkpoint folder and return a DataFrame reading it back.

    Used where one input feeds two branches of a plan (rows and their per-block
    summaries): the input is computed once, keeps its partitioning, and a lost
    executor does not force recomputing it from the source.
    """
    work_dir(df.sparkSession)
    # Cached first: writing the checkpoint would otherwise compute the input again.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
