"""Session helpers: where jobs may write their intermediate and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach, so it is read from the
    session.  Only a local-mode session without the setting gets a fresh temporary folder,
    which is then also registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return base


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"
