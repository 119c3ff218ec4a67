"""Pearson correlations of many column pairs in one pass.

Each pair uses the rows where both of its columns are present.  A task turns its rows into
masked matrix products, which give the counts, means and centred products of all pairs at
once; these small summaries are merged by their means.  A side that is constant over the
pair's rows gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGERS = 64  # tasks that merge summaries before the last one does
_PLANES = 8


def _summary(values: np.ndarray) -> np.ndarray:
    """Per pair (a, b): rows, mean of a, mean of b, the centred sums of ab, aa and bb, and the
    least and greatest a."""
    mask = ~np.isnan(values)
    present = mask.astype(float)
    centre = np.where(mask.any(axis=0), np.nansum(values, axis=0) / np.maximum(mask.sum(axis=0), 1), 0.0)
    v = np.where(mask, values - centre, 0.0)
    n = present.T @ present
    total, square = v.T @ present, (v * v).T @ present
    each = np.maximum(n, 1)
    low, high = (np.stack([edge(np.where(mask & mask[:, [i]], values[:, [i]], none), axis=0, initial=none)
                           for i in range(values.shape[1])]) for edge, none in ((np.min, np.inf), (np.max, -np.inf)))
    return np.stack([n, total / each + centre[:, None], total.T / each + centre,
                     v.T @ v - total * total.T / each, square - total**2 / each, square.T - total.T**2 / each, low, high])


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    dx, dy, weight = b[1] - a[1], b[2] - a[2], a[0] * share
    return np.stack([n, a[1] + dx * share, a[2] + dy * share, a[3] + b[3] + dx * dy * weight,
                     a[4] + b[4] + dx * dx * weight, a[5] + b[5] + dy * dy * weight,
                     np.minimum(a[6], b[6]), np.maximum(a[7], b[7])])


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per pair (k, a, b, r) with r over rows where both a and b are non-NULL."""
    pairs = list(pairs)
    columns = sorted({c for pair in pairs for c in pair})
    at, k = {c: i for i, c in enumerate(columns)}, len(columns)
    empty = np.zeros((_PLANES, k, k))
    empty[6], empty[7] = np.inf, -np.inf

    def read(rows: pd.DataFrame) -> np.ndarray:
        return reduce(_merged, (np.reshape(s, (_PLANES, k, k)) for s in rows["summary"]), empty)

    def summarise(batches):
        found = reduce(_merged, (_summary(pdf.to_numpy(dtype=float)) for pdf in batches), empty)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId() % _MERGERS], "summary": [found.ravel()]})

    def merge(rows):
        return pd.DataFrame({"summary": [read(rows).ravel()]})

    def finish(rows):
        _, _, _, xy, xx, yy, low, high = read(rows)
        out = []
        for i, (a, b) in enumerate(pairs):
            s = at[a], at[b]
            varies = low[s] < high[s] and low[s[::-1]] < high[s[::-1]] and xx[s] > 0 and yy[s] > 0
            out.append((i, a, b, xy[s] / (xx[s] * yy[s]) ** 0.5 if varies else None))
        return pd.DataFrame(out, columns=["k", "a", "b", "r"])

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInPandas(summarise, "part int, summary array<double>")
    return (parts.groupBy("part").applyInPandas(merge, "summary array<double>")
            .groupBy().applyInPandas(finish, "k int, a string, b string, r double"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair; r(a, b) = r(b, a); the diagonal is 1
    unless r is NULL."""
    cols = list(columns)
    upper = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    half = pair_correlations(df, upper)
    r = F.when(F.col("a") == F.col("b"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r"))
    # Mirror each computed pair in place, so the aggregate runs once.
    forward = F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b"), r.alias("r"))
    backward = F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b"), r.alias("r"))
    entries = F.when(F.col("a") == F.col("b"), F.array(forward)).otherwise(F.array(forward, backward))
    return half.select(F.explode(entries).alias("e")).select("e.*")


def target_correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """(feature, r): Pearson r of each feature with the target column."""
    out = pair_correlations(df, [(f, target) for f in features])
    return out.select(F.col("a").alias("feature"), "r")
