"""Where jobs keep what they write when the caller names no folder.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; jobs put their run folders under it.  When a local
session has no such setting, one is created and set, so the same code runs
in tests.  Nothing here deletes anything.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    try:
        spark.conf.set(CHECKPOINT_CONF, configured)
    except Exception:
        # Some deployments reject core settings on a live session; the
        # context's checkpoint folder above is what jobs read back.
        pass
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "tillroll-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path
