"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts must live on storage every executor
    and the driver can reach, so this is read from the session and never
    defaulted to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except (NotImplementedError, AttributeError):  # a remote session has no local context
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder.

    A classic session needs the folder set on its context; a remote session
    reads ``spark.checkpoint.dir`` on the server, so there is nothing to set.
    """
    root = checkpoint_root(spark)
    try:
        context = spark.sparkContext
    except (NotImplementedError, AttributeError):  # a remote session has no local context
        return root
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root
