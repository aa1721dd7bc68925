"""Session helpers: the shared scratch folder and a default local session.

Intermediate tables (silver, gold, merge snapshots, stream state) are written
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so written tables survive the loss of an executor
and cut long lineages. A local session without the setting gets a fresh
temporary folder; a cluster session without it is refused, because a
machine-local folder is invisible to the other nodes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for "
                "checkpoints and intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="spokehouse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the checkpoint folder for tables written by this run."""
    base = checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "spokehouse", *parts, uuid.uuid4().hex[:12]])


def local_session(cores: int | None = None, app: str = "spokehouse") -> SparkSession:
    """A local session with settings suited to this library's jobs (for tests and the CLI)."""
    n = cores or os.cpu_count() or 4
    return (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
