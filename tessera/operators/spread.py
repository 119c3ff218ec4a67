"""Deal rows over tasks before a step that makes them much larger."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, rows_per_task: int) -> DataFrame:
    """``df`` with about ``rows_per_task`` rows in a task or fewer; a table that small stays as it is.

    Spark sizes tasks by what it reads, which says little where a row grows to thousands of values.
    """
    tasks = -(-df.count() // rows_per_task)
    return df if tasks <= 1 else df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism))


def deal(df: DataFrame, most: int, worth: int) -> DataFrame:
    """``df`` dealt over as many tasks as there are cores, but with ``worth`` rows in a task or more.

    Only what exceeds ``most`` rows in a task gets more tasks.  For steps that go over the same rows
    again and again, where many small tasks cost more than their work.
    """
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, -(-rows // most), min(cores, rows // worth)))
