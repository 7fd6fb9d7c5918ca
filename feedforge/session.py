"""Session helpers: shared storage for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. When the setting is absent and the
    session runs in local mode (tests, a laptop), a fresh temporary folder is created
    once per application and registered as the checkpoint directory. On a cluster
    without the setting this raises, because a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="feedforge-")
        sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[app], "checkpoints"))
    return _LOCAL_FALLBACK[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by registering the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = storage_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{root}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused, never removed."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df):
    """Reliable checkpoint computed once.

    Writing a reliable checkpoint re-runs the plan's last stage; the frame is persisted
    first so that stage (JSON parsing, NFKC, contract casts) is not evaluated twice.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
