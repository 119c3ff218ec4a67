"""Many time series at once, as long tables (key, t, value).

Windows are partitioned by series key.  A series holds one value per distinct day of its
key, so its length is bounded by the calendar span rather than by the data volume: a
station that receives many repeated rows still has at most one row per day here.  All
sums are ordinary aggregates over exploded lags or harmonics; nothing is collected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.vectorsum import vector_sums


def daily_series(df: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """One value per (key, day), days numbered t = 0, 1, ... in ascending order.

    Repeated rows of a day must agree on the value; gaps are skipped, not filled, and
    rows arriving out of order are placed by their day.
    """
    days = df.groupBy(key, day).agg(F.max(value).alias("value"))
    # One row per key and day: a key's series is bounded by the calendar, so a plain
    # window per key is enough here.
    t = F.row_number().over(Window.partitionBy(key).orderBy(day)) - 1
    return days.withColumn("t", t.cast("int"))


def lag_features(series: DataFrame, key: str, lags: int = 40, day: str | None = None) -> DataFrame:
    """(key, [day], t, lag, value at t - lag) for lag 0..lags-1; NULL before the start."""
    w = Window.partitionBy(key).orderBy("t")
    arr = F.array(*[F.lag("value", k).over(w) for k in range(lags)])
    keep = [key] + ([day] if day else []) + ["t"]
    return (series.select(*keep, arr.alias("_lags"))
            .select(*keep, F.posexplode("_lags").alias("lag", "value"))
            .withColumn("lag", F.col("lag").cast("int")))


def autocorrelation(series: DataFrame, key: str, max_lag: int = 40, z: float = 1.96) -> DataFrame:
    """Sample ACF for lags 0..max_lag with Bartlett's band, per series.

    acf(k) = sum_{t>=k} (y_t - m)(y_{t-k} - m) / sum_t (y_t - m)^2, 0 when k >= N, NULL
    for a constant series; band(k) = z * sqrt((1 + 2 * sum_{1<=j<k} acf(j)^2) / N).
    """
    whole = Window.partitionBy(key)
    w = Window.partitionBy(key).orderBy("t")
    centred = series.select(key, "t", (F.col("value") - F.avg("value").over(whole)).alias("d"),
                            F.count(F.lit(1)).over(whole).alias("n"))
    lagged = centred.select(key, *[(F.col("d") * F.coalesce(F.lag("d", k).over(w), F.lit(0.0))).alias(f"p{k}")
                                   for k in range(max_lag + 1)])
    sums = (vector_sums(lagged, [key], [F.col(f"p{k}") for k in range(max_lag + 1)])
            .select(key, "n", F.posexplode("sums").alias("lag", "s")))
    denom = F.max(F.when(F.col("lag") == 0, F.col("s"))).over(Window.partitionBy(key))
    acf = F.when(denom == 0, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("s"), F.lit(0.0)) / denom)
    with_acf = sums.select(key, F.col("lag").cast("int").alias("lag"), "n", acf.alias("acf"))
    before = Window.partitionBy(key).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    squares = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(before), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.lit(z) * F.sqrt((F.lit(1.0) + F.lit(2.0) * squares) / F.col("n")))
    return with_acf.select(key, "lag", "acf", band.alias("band"))


def seasonal_decomposition(series: DataFrame, key: str, period: int = 30, day: str | None = None) -> DataFrame:
    """Additive trend, seasonal and residual parts with a centred moving average.

    For an even period the average spans period + 1 points with half weight at both ends;
    the trend is NULL where the window does not fit.  The seasonal part is the per-phase
    mean of (value - trend), centred so the available phase means average to zero.
    """
    half = period // 2
    w = Window.partitionBy(key).orderBy("t")
    frame = w.rowsBetween(-half, half)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    y = F.col("value").cast("double")
    if period % 2 == 0:
        total = F.sum(y).over(frame) - F.lit(0.5) * F.lag(y, half).over(w) - F.lit(0.5) * F.lead(y, half).over(w)
    else:
        total = F.sum(y).over(frame)
    fits = (F.col("t") >= half) & (F.col("t") <= n - 1 - half)
    keep = [key, "t"] + ([day] if day else [])
    trended = series.select(*keep, y.alias("observed"), F.when(fits, total / F.lit(period)).alias("trend"),
                            (F.col("t") % F.lit(period)).alias("phase"))
    means = (trended.where(F.col("trend").isNotNull())
             .groupBy(key, "phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("s")))
    centred = means.select(key, "phase", (F.col("s") - F.avg("s").over(Window.partitionBy(key))).alias("seasonal"))
    out = trended.join(centred, [key, "phase"], "left")
    return out.select(*keep, "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"))


def amplitude_spectrum(series: DataFrame, key: str, harmonics: int = 39) -> DataFrame:
    """(2 / N) * |sum_t y_t * exp(-i * 2 pi ((k t) mod N) / N)| for k = 1..harmonics."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    rows = series.select(key, "t", F.col("value").cast("double").alias("y"), n.alias("n"))
    k = F.col("_h")
    angle = F.lit(2 * math.pi) * F.pmod(k.cast("long") * F.col("t").cast("long"), F.col("n").cast("long")) / F.col("n")
    terms = rows.select(key, "t", "n", "y", F.explode(F.sequence(F.lit(1), F.lit(harmonics))).alias("_h"))
    sums = terms.groupBy(key, "_h").agg(
        F.sum(F.col("y") * F.cos(angle)).alias("_c"), F.sum(F.col("y") * F.sin(angle)).alias("_s"),
        F.first("n").alias("_n"))
    return sums.select(key, F.col("_h").cast("int").alias("harmonic"),
                       (F.lit(2.0) / F.col("_n") * F.hypot("_c", "_s")).alias("amplitude"))


def lag_correlation_matrix(series: DataFrame, key: str, lags: int = 40) -> DataFrame:
    """Per series, Pearson r of every pair of lags over positions where both exist.

    Each series (one row per day, so bounded by the calendar) is handled by one grouped pandas
    call.  The sums of all pairs come from four matrix products of the lagged values and a mask of
    those that exist.  r is NULL with fewer than two positions, or if either lag is constant there.
    """
    key_type = series.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, lag_a int, lag_b int, r double"
    lag_a, lag_b = (i.ravel() for i in np.indices((lags, lags)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("t")["value"].to_numpy(dtype=float)
        # Correlations don't change when all values move; small whole numbers keep the sums exact.
        y = y - np.round(np.nanmean(y)) if np.isfinite(y).any() else y
        padded = np.concatenate([np.full(lags - 1, np.nan), y])
        lagged = np.lib.stride_tricks.sliding_window_view(padded, lags)[:, ::-1]
        known = ~np.isnan(lagged)
        x, known = np.where(known, lagged, 0.0), known.astype(float)
        n, total = known.T @ known, x.T @ known
        squares = n * ((x * x).T @ known)
        spread = squares - total * total
        # Rounding leaves a constant lag a spread of a tiny part of its squares.
        spread[spread <= 1e-12 * squares] = 0.0
        scale = np.sqrt(spread * spread.T)
        r = np.divide(n * (x.T @ x) - total * total.T, scale, out=np.full_like(scale, np.nan), where=(n >= 2) & (scale > 0))
        return pd.DataFrame({key: pdf[key].iloc[0], "lag_a": lag_a, "lag_b": lag_b, "r": r.ravel()})

    return series.select(key, "t", "value").groupBy(key).applyInPandas(run, schema)
