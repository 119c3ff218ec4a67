"""Equal-width histograms, computed in one pass with empty bins filled in.

The bounds of every column come from one aggregate used as a scalar subquery, so the
data is never joined to them: each row computes its bins locally, partial aggregation
reduces the rows to at most ``bins`` per column and task, and the full bin grid is built
from the one bounds row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = hi - lo
    raw = F.floor((value - lo) * F.lit(bins) / width).cast("int")
    # least() skips NULLs, so a missing value must be kept out explicitly.
    return F.when(value.isNull(), F.lit(None)).when(width == 0, F.lit(0)).otherwise(
        F.greatest(F.least(raw, F.lit(bins - 1)), F.lit(0)))


def column_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    weight: str | None = None,
    count_name: str = "n",
) -> DataFrame:
    """One ``bins``-bin histogram per column over its non-NULL values.

    Value v falls in bin least(floor((v - lo) * bins / (hi - lo)), bins - 1), all in bin 0
    when lo = hi.  Returns (column_name, bin, bin_lo, bin_hi, <count_name>); columns with
    no value give no rows.  With ``weight`` the bins sum that column instead of counting.
    """
    cols = list(columns)
    bounds_row = df.select(
        F.struct(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).alias("b")
    )
    bounds = bounds_row.scalar()
    pairs = [
        F.struct(F.lit(c).alias("column_name"),
                 _bin(F.col(c).cast("double"), bounds[f"lo{i}"], bounds[f"hi{i}"], bins).alias("bin"))
        for i, c in enumerate(cols)
    ]
    measure = F.col(weight) if weight else F.lit(1)
    agg = F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias(count_name)
    binned = (
        df.select(F.explode(F.array(*pairs)).alias("p"), measure.alias("w"))
        .where(F.col("p.bin").isNotNull())
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.bin").alias("bin"))
        .agg(agg)
    )
    grid = (
        bounds_row.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"b.lo{i}").alias("lo"), F.col(f"b.hi{i}").alias("hi"))
            for i, c in enumerate(cols)])).alias("g"))
        .select("g.*")
        .where(F.col("lo").isNotNull())
        .select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (
        grid.join(binned, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
            (F.col("lo") + F.col("bin") * width + width).alias("bin_hi"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
    )


def histogram(df: DataFrame, value: str, bins: int = 50, weight: str | None = None,
              count_name: str = "n") -> DataFrame:
    """A single equal-width histogram of ``value``: (bin, bin_lo, bin_hi, <count_name>)."""
    return column_histograms(df, [value], bins, weight, count_name).drop("column_name")
