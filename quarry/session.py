"""Where jobs put the files they write.

Jobs that write intermediate tables (exports, merged snapshots, streaming
progress) place them under the shared folder the cluster names as its
checkpoint directory, so that any executor can read them back and a lost
executor never takes a job's state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  On a cluster it raises if neither is
    set, since a machine-local folder would not be visible to other
    executors; a local-mode session gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            # Named in the session's settings but not yet applied to the context,
            # which DataFrame.checkpoint() reads.
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session has no other executors to share with, so a
        # private temporary folder is a safe checkpoint directory there.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
