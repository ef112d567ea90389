"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. On a cluster it must be set: executors on other
    hosts cannot see a machine-local folder. Only a single-machine (``local``) session
    without the setting gets a new temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="strata-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for jobs that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
