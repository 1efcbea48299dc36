"""Where jobs keep their tables and checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor can reach). Only when the session has none,
as in a local test session, is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder if unset
    and the session runs in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for table output")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailstar-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/retailstar/{job}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
