"""Where jobs may write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables written by jobs and streaming checkpoints live below it, so that
    every executor (and a restarted driver) can reach them. Raises when the
    session names no such folder: a machine-local fallback would break on a
    cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tripfare/{job}/{uuid.uuid4().hex}"
