"""Session settings and shared work folders.

Jobs that write intermediate tables (marts, quarantines, stream state)
place them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes
written data with it.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on.

    Money is exact decimal arithmetic under ANSI mode, wall-clock times
    are interpreted in UTC, and adaptive execution re-plans joins and
    coalesces shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that
    setting always wins. Only a session in local mode without one (a laptop or a test)
    gets a fresh folder of its own; on a cluster a missing setting is an error.
    """
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillroll-runs/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its tables for the data under ``root``, run after run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{base}/tillroll-tables/{job}/{source}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later reads see exactly the rows written, even if an executor is lost and a
    task is retried, and the upstream plan is not recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
