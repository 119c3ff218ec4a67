"""Penalised least squares from sufficient statistics.

A least-squares objective depends on the data only through counts, means and
covariances.  Those are computed by one Spark aggregate per group (numerically stable,
mergeable partial aggregates, so a group holding a third of all rows is still reduced in
every task).  The elastic-net problem is then solved per group on that small summary by
coordinate descent, in the standardised form used by Spark's ``LinearRegression``
(features and label scaled by their population standard deviations, penalty
``regParam / std(label)``), so results agree with it.

``line_fit`` is the one-feature case in closed form as column expressions, with no Python
at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups


# ---------------------------------------------------------------- one feature, closed form

def line_fit(df: DataFrame, groups: Sequence[str], x: str, y: str, reg: float, alpha: float) -> DataFrame:
    """Per group: slope and intercept of the elastic-net line y ~ x, plus n, lo, hi, mean_y.

    slope = sign(z) * max(|z| - reg * alpha, 0) / (sx * (1 + reg * (1 - alpha) / sy)) with
    z = covar_pop(x, y) / sx; slope = 0 when sx or sy is 0; intercept = mean(y) - slope * mean(x).
    Only rows with both values present are used.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cxy"),
        F.min(x).alias("lo"), F.max(x).alias("hi"),
    )
    sx, sy = F.col("sx"), F.col("sy")
    z = F.col("cxy") / sx
    shrunk = F.greatest(F.abs(z) - F.lit(reg * alpha), F.lit(0.0))
    slope = F.when((sx == 0) | (sy == 0), F.lit(0.0)).otherwise(
        F.signum(z) * shrunk / (sx * (F.lit(1.0) + F.lit(reg * (1 - alpha)) / sy)))
    return (stats.withColumn("slope", slope)
            .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
            .select(*groups, "n", "slope", "intercept", "mean_y", "lo", "hi"))


def line_predictions(df: DataFrame, fits: DataFrame, groups: Sequence[str], x: str, y: str) -> DataFrame:
    """Rows with both values present, joined to their group's line: prediction and residual."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pred = F.col("intercept") + F.col("slope") * F.col(x)
    return (attach_groups(rows, fits.select(*groups, "slope", "intercept", "mean_y"), groups)
            .withColumn("prediction", pred)
            .withColumn("residual", F.col(y) - F.col("prediction")))


def error_measures(scored: DataFrame, groups: Sequence[str], y: str, pred: str = "prediction",
                   mean_y: Column | None = None) -> DataFrame:
    """Per group: n, mse, rmse, mae and r2 (NULL when the label is constant)."""
    e = F.col(y) - F.col(pred)
    centre = mean_y if mean_y is not None else F.col("mean_y")
    out = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.sum((F.col(y) - centre) * (F.col(y) - centre)).alias("_sst"),
        (F.min(y) < F.max(y)).alias("_varies"),
    )
    # The squares around a rounded mean can add up to more than 0 for equal labels.
    r2 = F.when(F.col("_varies"), F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst")))
    return out.select(*groups, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


# ---------------------------------------------------------------- moments of several features

SLOW_SWEEPS = 200  # of coordinate descent, before the signs are searched

_HELD_GROUPS = 10_000  # groups whose partial moments a task holds at a time


def moments(df: DataFrame, groups: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """One row of moments per group over rows where every feature and the label are present.

    Columns: groups, n, mean (features then label) and comoment (the sums of products of
    deviations from the mean, row by row); ``Moments.from_row`` reads them.  Every task
    centres its part of a group on the part's own mean, and the parts are merged by their
    means, so groups far from zero and from one another keep their precision.
    """
    names, groups = list(features) + [label], list(groups)
    rows = df.dropna(subset=names).select(*groups, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(names)])
    values = [f"_v{i}" for i in range(len(names))]
    columns = [*groups, "n", "mean", "comoment"]
    types = [f"`{g}` {rows.schema[g].dataType.simpleString()}" for g in groups]
    schema = ", ".join([*types, "n bigint", "mean array<double>", "comoment array<double>"])

    def frame(parts: dict) -> pd.DataFrame:
        return pd.DataFrame([(*key, int(m.n), m.mean, (m.cov * m.n).ravel()) for key, m in parts.items()], columns=columns)

    def summarise(batches):
        held: dict[tuple, Moments] = {}
        for pdf in batches:
            for key, part in pdf.groupby(groups, dropna=False, sort=False):
                v = part[values].to_numpy()
                mean = v[0] + (v - v[0]).mean(axis=0)  # exact for equal values, so these have no variance
                found = Moments(len(v), mean, (v - mean).T @ (v - mean) / len(v))
                key = tuple(None if pd.isna(k) else k for k in key)
                held[key] = Moments.merge([held[key], found]) if key in held else found
            if len(held) > _HELD_GROUPS:
                yield frame(held)
                held = {}
        yield frame(held)

    def merge(key, pdf):
        return frame({key: Moments.merge([Moments.from_row(r) for _, r in pdf.iterrows()])})

    return rows.mapInPandas(summarise, schema).groupBy(*groups).applyInPandas(merge, schema)


@dataclass
class Moments:
    n: float
    mean: np.ndarray   # p + 1 values: features then label
    cov: np.ndarray    # (p + 1) x (p + 1) population covariance

    @classmethod
    def from_row(cls, row) -> "Moments":
        """From a row of ``moments``."""
        n, mean = float(row["n"]), np.array(row["mean"], dtype=float)
        return cls(n, mean, np.array(row["comoment"], dtype=float).reshape(len(mean), -1) / n)

    def select(self, idx: Sequence[int]) -> "Moments":
        k = list(idx) + [len(self.mean) - 1]
        return Moments(self.n, self.mean[k], self.cov[np.ix_(k, k)])

    @staticmethod
    def merge(parts: Sequence["Moments"]) -> "Moments":
        n = sum(m.n for m in parts)
        mean = parts[0].mean + sum(m.n * (m.mean - parts[0].mean) for m in parts) / n
        comoment = sum(m.n * (m.cov + np.outer(m.mean - mean, m.mean - mean)) for m in parts)
        return Moments(n, mean, comoment / n)


@dataclass
class Fit:
    coefficients: np.ndarray
    intercept: float
    history: list[float]


def _solution_by_signs(a: np.ndarray, c: np.ndarray, l1: float, steps: int = 1_000) -> np.ndarray | None:
    """The w with the least w'aw / 2 - c'w + l1 * |w|_1, or None if ``steps`` don't suffice.

    Each step solves for the current signs of w exactly and goes as far towards that solution as is
    best, stopping only where a coefficient changes its sign.  Nearly dependent features cost no more steps.
    """
    def value(w):
        return 0.5 * w @ a @ w - c @ w + l1 * np.abs(w).sum()

    w = np.zeros(len(c))
    for _ in range(steps):
        pull, signs = c - a @ w, np.sign(w)
        if np.max(np.abs(pull - l1 * signs)[w != 0], initial=0.0) <= 1e-11:
            missing = np.where(w == 0, np.abs(pull) - l1, 0.0)
            j = int(np.argmax(missing))
            if missing[j] <= 1e-11:
                return w
            signs[j] = np.sign(pull[j])
        used = np.flatnonzero(signs)
        step = np.zeros(len(c))
        step[used] = np.linalg.solve(a[np.ix_(used, used)] + 1e-14 * np.eye(len(used)), (pull - l1 * signs)[used])
        stops = [w + step]
        for k in used[w[used] * (w + step)[used] < 0]:
            stops.append(w - w[k] / step[k] * step)
            stops[-1][k] = 0.0
        best = min(stops, key=value)
        if value(best) > value(w) + 1e-15:
            return None
        w = best
    return None


def solve(m: Moments, reg: float, alpha: float, max_sweeps: int = 10_000, tol: float = 1e-13) -> Fit:
    """Elastic net on the standardised problem by cyclic coordinate descent.

    Minimises 1/2 * mean((y' - X'w)^2) + (reg / sy) * (alpha * |w|_1 + (1 - alpha) / 2 * |w|^2)
    with X', y' centred and scaled by population standard deviations; constant features
    get coefficient 0.  ``history`` is the objective after each sweep, from w = 0.
    Descent is slow where features nearly depend on one another, as the powers of a few x do; after
    SLOW_SWEEPS the solution is sought by the signs of its coefficients.
    """
    p = len(m.mean) - 1
    var = np.clip(np.diag(m.cov), 0.0, None)
    sd = np.sqrt(var)
    sy = sd[p]
    if p == 0 or sy == 0:
        return Fit(np.zeros(p), float(m.mean[p]), [0.0])
    active = sd[:p] > 0
    r = np.zeros((p, p))
    c = np.zeros(p)
    idx = np.where(active)[0]
    r[np.ix_(idx, idx)] = m.cov[np.ix_(idx, idx)] / np.outer(sd[idx], sd[idx])
    c[idx] = m.cov[idx, p] / (sd[idx] * sy)
    l1 = reg * alpha / sy
    l2 = reg * (1 - alpha) / sy

    def objective(w):
        return 0.5 * (1.0 - 2.0 * c @ w + w @ r @ w) + l1 * np.abs(w).sum() + 0.5 * l2 * (w @ w)

    def exact_on_support(w):
        # Solve the stationarity equations on the current support and signs; accept the
        # result only if it keeps the signs and satisfies the optimality conditions.
        support = np.where(w != 0)[0]
        if len(support) == 0:
            return None
        signs = np.sign(w[support])
        a = r[np.ix_(support, support)] + l2 * np.eye(len(support))
        try:
            ws = np.linalg.solve(a, c[support] - l1 * signs)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(ws) != signs):
            return None
        cand = np.zeros(p)
        cand[support] = ws
        grad = c - r @ cand
        inactive = np.setdiff1d(idx, support)
        if len(inactive) and np.max(np.abs(grad[inactive])) > l1 * (1 + 1e-12) + 1e-15:
            return None
        return cand

    w = np.zeros(p)
    history = [objective(w)]
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in idx:
            rho = c[j] - r[j] @ w + r[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (r[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        history.append(objective(w))
        if biggest <= tol:
            break
        if sweep % 5 == 4:
            exact = exact_on_support(w)
            if exact is not None and objective(exact) <= history[-1] + 1e-15:
                w = exact
                history.append(objective(w))
                break
        if sweep == SLOW_SWEEPS:
            exact = _solution_by_signs(r[np.ix_(idx, idx)] + l2 * np.eye(len(idx)), c[idx], l1)
            if exact is not None:
                w[idx] = exact
                history.append(objective(w))
                break
    else:
        if biggest > 1e-9:
            raise ArithmeticError(f"no elastic-net solution after {max_sweeps} sweeps; the last one moved by {biggest:.1e}")
    coef = np.zeros(p)
    coef[idx] = w[idx] * sy / sd[idx]
    intercept = float(m.mean[p] - coef @ m.mean[:p])
    return Fit(coef, intercept, history)


def sse(m: Moments, fit: Fit) -> float:
    """Sum of squared errors of a fitted model over the rows summarised by ``m``."""
    p = len(m.mean) - 1
    b = fit.coefficients
    bias = m.mean[p] - fit.intercept - b @ m.mean[:p]
    per_row = m.cov[p, p] - 2.0 * b @ m.cov[:p, p] + b @ m.cov[:p, :p] @ b + bias * bias
    return float(m.n * max(per_row, 0.0))


def r2(m: Moments, fit: Fit) -> float | None:
    """R squared of a fitted model on the rows summarised by ``m``; None for a constant label."""
    sst = m.n * m.cov[-1, -1]
    return None if sst <= 0 else 1.0 - sse(m, fit) / sst


def fit_groups(stats: DataFrame, groups: Sequence[str], features: Sequence[str], reg: float,
               alpha: float) -> DataFrame:
    """Solve every group's problem from its moments row (one small row per group).

    Returns groups, n, term ('intercept' or a feature name), coefficient, iterations.
    """
    p = len(features)
    names = list(features)
    group_fields = [stats.schema[g].dataType.simpleString() for g in groups]
    schema = ", ".join([f"`{g}` {t}" for g, t in zip(groups, group_fields)]
                       + ["n bigint", "term string", "coefficient double", "iterations int"])

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                fit = solve(Moments.from_row(row), reg, alpha)
                base = {g: row[g] for g in groups}
                iters = len(fit.history) - 1
                out.append({**base, "n": int(row["n"]), "term": "intercept", "coefficient": fit.intercept,
                            "iterations": iters})
                for name, value in zip(names, fit.coefficients):
                    out.append({**base, "n": int(row["n"]), "term": name, "coefficient": float(value),
                                "iterations": iters})
            yield pd.DataFrame(out, columns=list(groups) + ["n", "term", "coefficient", "iterations"])

    return stats.mapInPandas(run, schema)
