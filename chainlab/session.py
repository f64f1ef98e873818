"""Session settings and the shared working folder.

Jobs that cut lineage, checkpoint streams or land intermediate tables write under the folder
the cluster names in ``spark.checkpoint.dir``; that folder must be on shared storage. Only a
local-mode session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; the caller's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chainlab", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session, as set in ``spark.checkpoint.dir``."""
    path = _configured_dir(spark)
    if path is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="chainlab-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared working folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "chainlab", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local_path(path), exist_ok=True)
    return path


def history_partitions(spark: SparkSession) -> int:
    """Into how many partitions the histories of symbols are dealt for their many windows.

    A task with dozens of windows takes about a second to set up, however few rows it has. So there are
    a few tasks for each core, and never more than the session's shuffle partitions.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(32, 2 * spark.sparkContext.defaultParallelism))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and continue from the saved copy.

    Reliable checkpoints survive the loss of executors, unlike cached or locally saved data.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
