"""Exact duplicates: documents with equal texts up to white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SALTS = 16


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find rows with equal texts and the row of each group that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Runs of white space
    count as one space and null as an empty text.  The smallest doc_id of a group stays;
    where ids are null or repeated, a group without any id has keep_id null and is kept
    whole, and rows that share the smallest id all stay.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Every task first merges its own copies, then the tasks' results meet in salted groups,
    and last the salts of each text: however many copies there are, no task gets more than
    one row per text from each source.  All steps group by the text itself beside its digest.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    rows = docs.select(F.col("doc_id"), text.alias("content")).withColumn("digest", F.sha2("content", 256))
    salted = (rows.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "content", "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n")))
    groups = (salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    # One digest now stands for one compared text; two texts under it stop the job.
    alone = F.when(F.count("*") == 1, F.sum("n")).otherwise(
        F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
    groups = groups.groupBy("digest").agg(F.min("keep_id").alias("keep_id"), alone.alias("group_size"))
    # Only repeated texts need their group, and its rows meet it in SALTS places.
    groups = (groups.where("group_size > 1")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    found = (rows.select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
             .join(groups, ["digest", "salt"], "left"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.col("digest").alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
