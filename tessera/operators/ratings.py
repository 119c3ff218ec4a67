"""Rating aggregates that reduce the large rating table before it meets the catalogue.

Ratings are summed per film first (partial aggregation on the map side, so a film that
holds a large share of all ratings is pre-reduced in every task); only one row per film
then joins the film catalogue, and per-genre or per-title statistics merge those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_by(df: DataFrame, *keys: str, value: str = "rating") -> DataFrame:
    """Per key: n_rows, n_rated (non-NULL values), sum, min and max of the value."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias("n_rated"),
        F.sum(value).alias("sum_rating"),
        F.min(value).alias("min_rating"),
        F.max(value).alias("max_rating"),
    )


def merged_stats(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge per-film totals into min, mean, max and count of non-NULL ratings per key."""
    return totals.groupBy(*keys).agg(
        F.min("min_rating").alias("min_rating"),
        F.try_divide(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating"),
        F.max("max_rating").alias("max_rating"),
        F.sum("n_rated").cast("bigint").alias("cnt_rating"),
    )
