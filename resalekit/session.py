"""Session helpers: a configured local session and the shared output folder.

Jobs never change session settings they depend on. The only setting read here is
the checkpoint folder, which on a cluster names shared storage that every executor
and the driver can reach; outputs and lineage cuts go below it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "resalekit") -> SparkSession:
    """A session for local runs and tests: UTC, AQE with skew splitting, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When a local session names none, a private temporary folder is created and
    registered as the checkpoint folder. On a cluster that folder would be another one
    on every machine, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if configured:
        # A folder named only in the session settings is also made the context's
        # checkpoint folder, so DataFrame.checkpoint() writes there.
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="resalekit-checkpoints-")
    context.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark)}/resalekit/{name}-{uuid.uuid4().hex[:12]}"
