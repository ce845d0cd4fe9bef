"""Session helpers: building a session and finding shared scratch space.

Jobs that must cut lineage or keep state between runs (checkpoints,
stored warehouse tables, streaming progress) use the shared folder that
the cluster names in ``spark.checkpoint.dir``.  Only when it is unset on
a local master does a private folder get created, the way tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.bucketing.enabled": "true",
    # Generated methods above the JIT's size limit would run interpreted;
    # fall back to split per-expression code for those instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Looking up the calling line for every column expression takes longer
    # than building the expression; plans here have thousands of them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "playmart", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on.

    ``master=None`` leaves the master to the environment (spark-submit).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the session conf.

    Reads ``spark.checkpoint.dir``; when it is unset on a local master a
    private temporary folder is used.  On a cluster an unset folder is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="playmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
