"""Checkpoints and scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``.

No result is held only in executor memory or on local disk, so completed steps survive executor loss.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crossledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/crossledger/{name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage so downstream steps can reuse the result cheaply."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
