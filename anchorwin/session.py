"""Spark session settings and shared folders for anchorwin jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions (a single stay
# may hold a large share of the events) and turns a join into a broadcast
# only when the runtime size of one side is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(master: str = "local[*]", app_name: str = "anchorwin",
              shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def run_together(spark: SparkSession, calls: Sequence[Callable[[], Any]]) -> list:
    """Results of independent Spark jobs that share the cluster instead of waiting for each other."""
    with ThreadPool(max(1, len(calls))) as pool:
        return pool.map(lambda call: call(), [inheritable_thread_target(spark)(call) for call in calls])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on
    the context). Only a local session without one gets a fresh private
    folder; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="anchorwin-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder where jobs store their tables and reports.

    ``spark.anchorwin.outputDir`` wins when set; otherwise the outputs go
    under the shared checkpoint folder.
    """
    configured = spark.conf.get("spark.anchorwin.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/anchorwin-output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/anchorwin-scratch/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system form of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
