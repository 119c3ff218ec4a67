"""Pairs of sets that share members, without a task that sees all pairs of one member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups
from tessera.sources.tables import written

BLOCK = 256


def overlapping_sets(rows: DataFrame, item: str, member: str, least: int = 1) -> DataFrame:
    """Every two different items that share ``least`` members or more, each pair in both orders.

    ``rows`` has (item, member) pairs, each once; rows with a null in either are left out.
    Returns (item, other, n_both, similarity), where similarity is the share of common members
    among those of either item.

    A member of many items has them dealt into blocks of about BLOCK items.  Each pair of blocks is a
    group of its own, so that a member's pairs are made by many tasks, and every task adds up its
    pairs before they are shuffled.
    """
    rows = rows.select(F.col(item).alias("item"), F.col(member).alias("member")).where("item is not null and member is not null")
    rows = written(rows, "memberships")
    sizes = written(rows.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least), "set-sizes")
    active = (rows.groupBy("member").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    rows = attach_groups(rows, sizes.select("item"), ["item"]).join(active, "member", "left").fillna(1, ["blocks"])
    cells = (rows.withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("member", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
             .agg(F.collect_list(F.when(F.col("block") <= F.col("with"), F.col("item"))).alias("ours"),
                  F.collect_list(F.when(F.col("block") >= F.col("with"), F.col("item"))).alias("theirs")))
    # Two blocks share no item; in a block paired with itself, each pair is taken once.
    pairs = (cells.select("low", "high", "theirs", F.explode("ours").alias("a"))
             .select("low", "high", "a", F.explode("theirs").alias("b")).where("low < high or a < b")
             .groupBy(F.least("a", "b").alias("item"), F.greatest("a", "b").alias("other"))
             .agg(F.count("*").alias("n_both")).where(F.col("n_both") >= least))
    pairs = attach_groups(attach_groups(pairs, sizes, ["item"]).withColumnRenamed("n", "n_item"),
                          sizes.select(F.col("item").alias("other"), "n"), ["other"])
    similarity = F.col("n_both") / (F.col("n_item") + F.col("n") - F.col("n_both"))
    both = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return (pairs.select(F.explode(both).alias("pair"), "n_both", similarity.alias("similarity"))
            .select("pair.*", "n_both", "similarity"))
