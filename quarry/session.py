"""Session-level helpers: where durable intermediate data may live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Durable state (reliable checkpoints, streaming checkpoints, job scratch
    output) lives under ``spark.checkpoint.dir`` so that it survives the loss
    of any executor.  The setting is read from the session and never invented
    here: a cluster names a shared file system, a test names a scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for durable state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/quarry-{label}-{uuid.uuid4().hex}"
