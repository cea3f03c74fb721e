"""Spark session settings and the shared working folder of a run.

Jobs that write tables, checkpoints or quarantines put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a local session that
does not name one, a new temporary folder is created and registered, so that
tests and single-machine runs work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing, and vectorised Arrow transfer
# for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Long-running services start many short jobs; keep only recent history.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
}


def build_session(master: str | None = None, app_name: str = "fleetpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new temporary one on an unset local session."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach "
            "(for example on HDFS or an object store) before running fleetpulse jobs."
        )
    folder = tempfile.mkdtemp(prefix="fleetpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
