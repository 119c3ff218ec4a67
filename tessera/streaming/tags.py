"""Streaming tag ingestion: parse times, quarantine unreadable rows, drop exact repeats.

Two streaming queries share the source.  Valid rows are compared with the clean table itself, so the
stream keeps no state that grows with it.  Equal rows have equal times: the table is divided by month,
and a batch reads only the months it has rows of.  A batch that is repeated after a stop finds what it
stored before and adds the rest.  Unreadable rows go to the quarantine through a file sink, whose
commit log makes every batch land exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.catalogue import parse_tags

TAG_SCHEMA = "user_id BIGINT, movie_id BIGINT, tag STRING, tagged_at STRING"
CLEAN_COLUMNS = ["user_id", "movie_id", "tag", "tagged_ts"]
_STORED_SCHEMA = "user_id BIGINT, movie_id BIGINT, tag STRING, tagged_ts TIMESTAMP_NTZ, month INT"
# Months of a century apart share a folder, so that senseless times cannot make folders without end.
MONTH_FOLDERS = 1200


def add_new_tags(batch: DataFrame, clean_path: str) -> None:
    """Append the rows of ``batch`` that the clean table does not hold, once each.

    Only one writer may add to a table at a time.
    """
    month = F.pmod(F.year("tagged_ts") * 12 + F.month("tagged_ts"), F.lit(MONTH_FOLDERS)).cast("int")
    rows = batch.select(*CLEAN_COLUMNS).distinct().withColumn("month", month).persist()
    months = [r.month for r in rows.select("month").distinct().collect()]
    if months:
        stored = read_stored_tags(batch.sparkSession, clean_path).where(F.col("month").isin(months))
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in rows.columns])
        (rows.join(stored, same, "left_anti").hint("rebalance", "month")
         .write.mode("append").partitionBy("month").parquet(clean_path))
    rows.unpersist()


def tag_queries(spark: SparkSession, source_dir: str, checkpoint_dir: str, clean_path: str,
                quarantine_path: str, files_per_batch: int | None = None,
                available_now: bool = True) -> list[StreamingQuery]:
    """Start the clean and quarantine streaming queries over the tag files of a folder."""
    reader = spark.readStream.schema(TAG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parsed = parse_tags(reader.parquet(source_dir))
    spark.createDataFrame([], _STORED_SCHEMA).write.mode("ignore").partitionBy("month").parquet(clean_path)
    clean = (parsed.where(F.col("tagged_ts").isNotNull()).writeStream
             .foreachBatch(lambda batch, _: add_new_tags(batch, clean_path)))
    bad = (parsed.where(F.col("tagged_ts").isNull()).drop("tagged_ts").writeStream
           .format("parquet").outputMode("append").option("path", quarantine_path))
    queries = []
    for writer, name in [(clean, "clean"), (bad, "quarantine")]:
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def read_stored_tags(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean tag table with the number of each row's folder."""
    return spark.read.schema(_STORED_SCHEMA).parquet(clean_path)


def read_clean_tags(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean tag table written by the stream."""
    return read_stored_tags(spark, clean_path).select(*CLEAN_COLUMNS)
