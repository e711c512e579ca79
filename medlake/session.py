"""Where jobs write: a fresh folder under the cluster's checkpoint directory.

Jobs that must materialise tables (Silver and Gold writes, streaming sinks and
their checkpoints, lineage cuts in iterative jobs) write below the shared
folder that the cluster names in `spark.checkpoint.dir`. Only a local-mode
session without that setting gets a fresh folder under /tmp.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when the cluster names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and sc.master.startswith("local"):
        # A single-machine session with no checkpoint folder: one fresh local
        # folder for this session (never used when running on a cluster).
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder for one job's tables and checkpoints."""
    return f"{checkpoint_root(spark)}/medlake/{name}-{uuid.uuid4().hex[:12]}"
