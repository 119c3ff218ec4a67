"""A keyed table kept as numbered changes, readable by latest change per key.

A change is a Parquet folder with the new rows of the keys it touches.  It counts from the
moment its entry in the table's log appears, which happens after its data is complete: readers
never see half a change, and one that failed is simply written again.  Only one writer can make
the entry of a number, so of two that started from the same table, the other one starts again
from the newer table.  From time to time a change holds the whole table, so readers need only
look back that far.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 20
_ENTRY = "number long, folder string, whole boolean, batch string"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """The committed changes; None if there is no table yet."""
    try:
        return spark.read.schema(_ENTRY).json(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _changes(log: DataFrame | None) -> list:
    """Changes since the last whole one, oldest first."""
    if log is None:
        return []
    since = log.where("whole").select(F.coalesce(F.max("number"), F.lit(0))).scalar()
    return log.where(F.col("number") >= since).orderBy("number").collect()


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [c for c in rows.columns if c != "_change"]
    latest = F.max_by(F.struct(*[c for c in columns if c not in keys]), "_change").alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*columns)


def _read(spark: SparkSession, path: str, keys: Sequence[str], changes: list) -> DataFrame | None:
    if not changes:
        return None
    rows = spark.read.parquet(*[f"{path}/{c.folder}" for c in changes])
    return _latest(rows, keys) if len(changes) > 1 else rows.drop("_change")


def _claim(spark: SparkSession, path: str, entry: dict) -> bool:
    """Make the log entry of a change; False if another writer has made the one of this number."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    draft, final = hadoop.Path(f"{path}/log/.{uuid.uuid4().hex}"), hadoop.Path(f"{path}/log/{entry['number']:012d}.json")
    files = hadoop.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
    store = draft.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(draft)
    out.write(json.dumps(entry).encode())
    out.close()
    keep_existing = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    keep_existing[0] = hadoop.Options.Rename.NONE
    try:
        files.rename(draft, final, keep_existing)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        store.delete(draft, False)
        return False
    return True


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The table's current rows; None before the first change."""
    return _read(spark, path, keys, _changes(_log(spark, path)))


def write_change(spark: SparkSession, path: str, keys: Sequence[str],
                 rows: DataFrame | Callable[[DataFrame | None], DataFrame], batch: str | None = None) -> None:
    """Commit ``rows``, one per key, as the next change of the table.

    ``rows`` can be a function of the table's current rows (None at first); it is called again if
    another writer was faster.  ``batch`` names a piece of work that may be repeated, like a batch
    of a stream: one that is already committed changes nothing.
    """
    while True:
        log = _log(spark, path)
        if batch and log is not None and not log.where(F.col("batch") == batch).isEmpty():
            return
        changes = _changes(log)
        number = changes[-1].number + 1 if changes else 1
        current = _read(spark, path, keys, changes)
        new = (rows(current) if callable(rows) else rows).withColumn("_change", F.lit(number).cast("long"))
        whole = number % WHOLE_EVERY == 0
        if whole and current is not None:
            new = _latest(current.withColumn("_change", F.lit(0).cast("long")).unionByName(new), keys).withColumn(
                "_change", F.lit(number).cast("long"))
        folder = f"change-{number}-{uuid.uuid4().hex[:12]}"
        new.write.parquet(f"{path}/{folder}")
        if _claim(spark, path, {"number": number, "folder": folder, "whole": whole, "batch": batch}):
            return
