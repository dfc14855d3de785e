"""Where jobs keep the tables they write: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh private folder, which is also set
    as its checkpoint folder; on a cluster the setting is required, because only a
    shared folder survives the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for this job's tables")
    root = tempfile.mkdtemp(prefix="regstar-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
