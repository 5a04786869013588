"""Where jobs write their tables: a fresh folder per run under the cluster's shared folder.

The shared folder is the one the session names for checkpoints
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster is a distributed file system every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder all executors can reach"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/humus/{job}/{uuid.uuid4().hex}"
