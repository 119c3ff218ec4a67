"""Parquet tables stored one file (or folder) per table below a data folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``.  Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder below the shared folder and read it
    back.  Later steps that use it several times read the stored rows instead of
    recomputing them, and a lost executor cannot force a recomputation from the start."""
    path = fresh_path(df.sparkSession, name)
    if (folders := _intermediates.get()) is not None:
        folders.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def written_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``build`` returns, then delete what ``written`` stored on the way.

    Only folders that ``build`` made in this call, from this thread, are deleted.
    """
    folders: list[str] = []
    token = _intermediates.set(folders)
    try:
        df = build()
    finally:
        _intermediates.reset(token)
    result = written(df, name)
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result
