"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are written for; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Fetching and decoding are side effects or heavy Python work: never run twice at once.
    "spark.speculation": "false",
}


def work_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that land, stage or publish write below it unless given a root.
    """
    sc = spark.sparkContext
    # Spark adds a name of its own for each application to the folder it is given.
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    sc.setCheckpointDir(current)
    return current


def under(root: str, *names: str) -> str:
    return "/".join([root.rstrip("/"), *names])
