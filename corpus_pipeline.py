"""From raw documents to training tokens.

Run ``run(spark, data_dir)`` to apply all stages to ``documents.parquet`` in ``data_dir``.
Each stage takes the documents that the one before kept, and is stored before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import without_passages
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.pieces import encoding_digests, read_model
from tessera.llm.quality import good_rows, label_model
from tessera.sources.tables import read_table, written, written_result


def _numbered(docs: DataFrame) -> DataFrame:
    """Store the rows as (row, doc), so that each has a number of its own; ids can be null or repeated."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "pipeline-rows")


def _texts(rows: DataFrame) -> DataFrame:
    """The numbered texts, with the row's number as doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``dropped`` (row)."""
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def _one_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of ``rows``, but of each group in ``groups`` (row, group) only the one with the smallest doc_id."""
    groups = written(groups, "pipeline-groups")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("group").agg(F.min("order").alias("first"))
    return _without(rows, groups.join(first.select("first.row"), "row", "left_anti").select("row"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, filtered in one pass."""
    return good_rows(docs, label_model(docs, read_table(spark, data_dir, "labels")), top=2)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    rows = _numbered(docs)
    found = exact_duplicates(_texts(rows)).where("group_size > 1")
    return _one_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = _numbered(docs)
    found = near_duplicates(_texts(rows))
    return _one_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages, filtered in one pass."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of the documents that are left, as counts and digests."""
    return encoding_digests(docs, read_model())


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("decontamination", uncontaminated_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing the result of each and deleting its intermediates."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_result(spark, lambda: stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
