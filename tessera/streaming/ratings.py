"""Streaming rating aggregates kept current in keyed tables.

The jobs read rating files as they arrive, keep running aggregates in Spark's state
store (progress and state live in the checkpoint folder, so a stopped job resumes where
it left off, without loss or double counting), and after every micro-batch write the
changed keys into a keyed table (``tessera.sources.keyed``).  The sink is idempotent per
batch: a batch that is replayed after a failure is not stored again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.epoch import epoch_to_utc
from tessera.sources.keyed import read_keyed, write_change

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
ARRIVAL_SCHEMA = f"arrival_id BIGINT, received_at BIGINT, {RATING_SCHEMA}"
LATENESS = 400 * 86_400  # seconds after which a delivered rating counts as late


def rating_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                  schema: str = RATING_SCHEMA) -> DataFrame:
    """Rating files of a folder as a stream, optionally a few files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(counts: DataFrame, checkpoint_dir: str, table_path: str, keys: list[str], available_now: bool) -> StreamingQuery:
    """Store the new rows of the keys that each batch touches in the keyed table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_change(batch.sparkSession, table_path, keys, batch, batch=f"{checkpoint_dir} {batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _month() -> list[Column]:
    at = epoch_to_utc(F.col("rated_at"))
    return [F.year(at).alias("year"), F.month(at).alias("month")]


def monthly_counts_query(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count ratings per UTC (year, month) as they arrive.

    Rows of any age count in their own month; the state holds one row per month.
    """
    counts = rating_stream(spark, source_dir, files_per_batch).groupBy(*_month()).agg(F.count(F.lit(1)).alias("n_ratings"))
    return _start(counts, checkpoint_dir, table_path, ["year", "month"], available_now)


def punctual_counts_query(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          lateness: int = LATENESS) -> StreamingQuery:
    """Count delivered ratings per UTC (year, month), and late ones in a side table.

    A rating is late if it was received more than ``lateness`` seconds after it was given, whatever
    else has arrived.  Counts and late counts are parts of one keyed table, so a batch changes both
    or neither, also if the job stops between them.
    """
    late = F.col("received_at") - F.col("rated_at") > lateness
    counts = (rating_stream(spark, source_dir, files_per_batch, ARRIVAL_SCHEMA)
              .groupBy(F.coalesce(late, F.lit(False)).alias("late"), *_month()).agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, checkpoint_dir, table_path, ["late", "year", "month"], available_now)


def film_stats_query(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep min, max, sum and count of non-NULL ratings per film; each batch upserts the
    films it touched."""
    stats = (rating_stream(spark, source_dir, files_per_batch)
             .groupBy("movie_id")
             .agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                  F.sum("rating").alias("sum_rating"), F.count("rating").alias("n_ratings")))
    return _start(stats, checkpoint_dir, table_path, ["movie_id"], available_now)


def read_monthly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current monthly counts table."""
    rows = read_keyed(spark, table_path, ["year", "month"])
    return rows.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("n_ratings").cast("bigint"))


def _part_counts(spark: SparkSession, table_path: str, late: bool, name: str) -> DataFrame:
    rows = read_keyed(spark, table_path, ["late", "year", "month"])
    return rows.where(F.col("late") == late).select("year", "month", F.col("n").alias(name))


def read_punctual_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Ratings per month that came in time."""
    return _part_counts(spark, table_path, False, "n_ratings")


def read_late_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The side table: ratings per month that came too late to count."""
    return _part_counts(spark, table_path, True, "n_late")


def read_months_with_late(spark: SparkSession, table_path: str) -> DataFrame:
    """Both counts of every month that has any rating."""
    rows = read_keyed(spark, table_path, ["late", "year", "month"])
    count = lambda late: F.sum(F.when(F.col("late") == late, F.col("n")).otherwise(0))
    return rows.groupBy("year", "month").agg(count(False).alias("n_ratings"), count(True).alias("n_late"))


def read_film_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-film statistics, with the mean from sum and count."""
    rows = read_keyed(spark, table_path, ["movie_id"])
    return rows.select("movie_id", "min_rating", "max_rating",
                       F.try_divide(F.col("sum_rating"), F.col("n_ratings")).alias("avg_rating"),
                       F.col("n_ratings").cast("bigint"))
