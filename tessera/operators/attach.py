"""Bring one-row-per-group results back to the rows of the groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
SALTS = 32


def attach_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per value of ``keys``; NULL keys match.

    A group may hold a large share of all rows, so rows are never shuffled by the keys
    alone.  Up to BROADCAST_ROWS groups are broadcast; more of them are copied to SALTS
    places each, among which the rows of a group are dealt.  Spark estimates the copies at the size
    of the groups alone, so it is told to shuffle them; else it would send all copies through its driver.
    """
    renamed = groups.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    if groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        joined = rows.join(F.broadcast(renamed), same)
    else:
        copies = renamed.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dealt = rows.withColumn("_salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
        joined = dealt.join(copies.hint("merge"), same & (F.col("_salt") == F.col("_copy"))).drop("_copy", "_salt")
    return joined.drop(*[f"_key_{k}" for k in keys])
