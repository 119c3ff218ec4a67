"""Seeded splits, samples and shuffles that do not depend on partitioning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform
from tessera.operators.ordering import with_positions


def hash_split(df: DataFrame, key: str, train_fraction: float, seed: int,
               column: str = "split") -> DataFrame:
    """Label each row 'train' or 'test'; every row of one key lands on the same side."""
    draw = uniform(seed, F.col(key))
    return df.withColumn(column, F.when(draw < F.lit(train_fraction), "train").otherwise("test"))


def hash_folds(df: DataFrame, key: str, folds: int, seed: int, column: str = "fold") -> DataFrame:
    """Assign fold 0..folds-1 from the seeded draw of the key."""
    draw = uniform(seed, F.col(key))
    return df.withColumn(column, F.least(F.floor(draw * folds).cast("int"), F.lit(folds - 1)))


def hash_sample(df: DataFrame, fraction, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction`` (a number or a column), independently.

    Equal rows are counted first and every copy draws for itself, so the sample depends on
    the seed and the rows alone, not on their partitioning.
    """
    columns = df.columns
    copies = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    draw = uniform(seed, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns], F.col("_copy"))
    return copies.where(draw < (fraction if not isinstance(fraction, (int, float)) else F.lit(float(fraction)))).select(*columns)


def hash_shuffle(df: DataFrame, key: str, seed: int, position: str = "position") -> DataFrame:
    """Number all rows 1..n in a seeded random order fixed by the seed and the key."""
    keyed = df.withColumn("_draw", uniform(seed, F.col(key)))
    return with_positions(keyed, [("_draw", True), (key, True)], position=position).drop("_draw")


def sample_copies(counts: DataFrame, n: str, fraction: Column, seed: int) -> DataFrame:
    """Sample rows of which each of ``counts`` stands for ``n`` equal ones, without making those.

    Every equal row is kept with probability ``fraction``, independently, so the number that is kept
    of each is drawn at once.  Draws depend on the seed and the row's other values alone.
    """
    columns = [c for c in counts.columns if c != n]

    @F.pandas_udf("long")
    def kept(key: pd.Series, n: pd.Series, fraction: pd.Series) -> pd.Series:
        draws = (np.random.default_rng([seed, k % 2**64]).binomial(m, p) for k, m, p in zip(key, n, fraction))
        return pd.Series(list(draws), dtype="int64")

    drawn = counts.withColumn("_fraction", fraction).withColumn("_kept", kept(F.xxhash64(*columns), F.col(n), F.col("_fraction")))
    return drawn.where("_kept > 0").select(*columns, F.explode(F.sequence(F.lit(1), F.col("_kept")))).select(*columns)
