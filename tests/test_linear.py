"""Elastic-net fits from moments agree with Spark ML's LinearRegression and closed forms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tessera.operators.linear import Moments, error_measures, line_fit, line_predictions, moments, r2, solve


def _data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(5, 2, n)
    x2 = 0.6 * x1 + rng.normal(0, 1, n)
    x3 = rng.uniform(-3, 3, n)
    y = 2.0 * x1 - 1.5 * x2 + 0.3 * x3 + 7 + rng.normal(0, 0.5, n)
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")


@pytest.mark.parametrize("reg,alpha", [(0.0, 0.0), (0.5, 0.0), (0.3, 0.5), (0.2, 1.0), (2.0, 0.8)])
def test_matches_spark_linear_regression(spark, reg, alpha):
    df = _data(spark)
    feats = ["x1", "x2", "x3"]
    row = moments(df.withColumn("g", F.lit(1)), ["g"], feats, "y").first()
    fit = solve(Moments.from_row(row.asDict()), reg, alpha)
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(df)
    model = LinearRegression(labelCol="y", regParam=reg, elasticNetParam=alpha, maxIter=500, tol=1e-12,
                             solver="normal" if alpha == 0 else "auto").fit(assembled)
    assert np.allclose(fit.coefficients, model.coefficients.toArray(), atol=1e-5)
    assert abs(fit.intercept - model.intercept) < 1e-4


def test_line_fit_closed_form_and_constant_groups(spark):
    # made-up groups: a noisy line, a constant-x group and a constant-y group
    rows = [("a", float(i), 3.0 * i + 1 + (0.5 if i % 2 else -0.5)) for i in range(20)]
    rows += [("cx", 2.0, float(i)) for i in range(5)] + [("cy", float(i), 4.0) for i in range(5)]
    rows += [("a", None, 1.0), ("a", 2.0, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in line_fit(df, ["g"], "x", "y", 20.0, 0.5).collect()}
    assert got["cx"].slope == 0.0 and got["cx"].intercept == pytest.approx(2.0)
    assert got["cy"].slope == 0.0 and got["cy"].intercept == pytest.approx(4.0)
    xs = np.arange(20.0)
    ys = 3.0 * xs + 1 + np.where(np.arange(20) % 2 == 1, 0.5, -0.5)
    sx, sy = xs.std(), ys.std()
    z = np.mean((xs - xs.mean()) * (ys - ys.mean())) / sx
    slope = np.sign(z) * max(abs(z) - 10.0, 0) / (sx * (1 + 10.0 / sy))
    assert got["a"].slope == pytest.approx(slope, rel=1e-12)
    assert got["a"].n == 20
    m = Moments.from_row(moments(df.where("g = 'a'"), ["g"], ["x"], "y").first().asDict())
    assert solve(m, 20.0, 0.5).coefficients[0] == pytest.approx(slope, rel=1e-9)


def test_merged_moments_equal_whole(spark):
    df = _data(spark).withColumn("part", (F.monotonically_increasing_id() % 3).cast("int"))
    whole = Moments.from_row(moments(df.withColumn("g", F.lit(1)), ["g"], ["x1", "x2"], "y").first().asDict())
    parts = [Moments.from_row(r.asDict()) for r in moments(df, ["part"], ["x1", "x2"], "y").collect()]
    merged = Moments.merge(parts)
    assert merged.n == whole.n
    assert np.allclose(merged.mean, whole.mean) and np.allclose(merged.cov, whole.cov)


def test_objective_never_rises(spark):
    df = _data(spark)
    m = Moments.from_row(moments(df.withColumn("g", F.lit(1)), ["g"], ["x1", "x2", "x3"], "y").first().asDict())
    for reg, alpha in [(0.3, 0.5), (1.0, 1.0), (0.05, 0.2)]:
        history = solve(m, reg, alpha).history
        assert all(b <= a + 1e-12 for a, b in zip(history, history[1:]))


def test_equal_labels_have_no_r_squared(spark):
    points = spark.createDataFrame([(i, "same", i / 7, 0.1) for i in range(10)] + [(i, "line", i / 7, i / 3) for i in range(10, 20)],
                                   "point_id long, curve string, x double, y double").repartition(4)
    fits = line_fit(points, ["curve"], "x", "y", 0.0, 0.0)
    measures = error_measures(line_predictions(points, fits, ["curve"], "x", "y"), ["curve"], "y")
    assert {r.curve: None if r.r2 is None else round(r.r2, 9) for r in measures.collect()} == {"same": None, "line": 1.0}
    stats = {r.curve: Moments.from_row(r) for r in moments(points, ["curve"], ["x"], "y").collect()}
    assert r2(stats["same"], solve(stats["same"], 0.0, 0.0)) is None
    assert r2(stats["line"], solve(stats["line"], 0.0, 0.0)) == pytest.approx(1.0)


def _steep_curves(spark):
    """Made-up points on steep cubics, few and many of them: their powers of x nearly depend on one another."""
    rng = np.random.default_rng(7)
    rows = []
    for k in range(40):
        x = rng.uniform(*[(0, 60), (-10, 90), (-50, 50)][k % 3], 4 + 60 * (k % 4 == 3))
        y = np.polyval(rng.normal(0, [1, 2, 5, 10]), x)
        rows += [(100 * k + i, f"c{k}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "point_id long, curve string, x double, y double")


def test_dependent_features_have_a_solution():
    # with two equal features and a third nearly equal one, no other point may be better
    rng = np.random.default_rng(2)
    x = rng.normal(size=12)
    v = np.c_[x, x, x + 1e-6 * rng.normal(size=12), 3 * x + rng.normal(size=12)]
    m = Moments(12, v.mean(axis=0), np.cov(v.T, bias=True))

    def loss(b):
        e = v[:, 3] - v[:, 3].mean() - (v[:, :3] - v[:, :3].mean(axis=0)) @ b
        scaled = b * v[:, :3].std(axis=0)
        return (e @ e) / 24 + 0.1 * (0.8 * np.abs(scaled).sum() + 0.1 * scaled @ scaled / v[:, 3].std())

    b = solve(m, 0.1, 0.8).coefficients
    assert np.isfinite(b).all() and all(loss(b) <= loss(b + rng.normal(0, s, 3)) + 1e-9 for s in (1e-4, 1e-2, 1) for _ in range(50))


def test_unfinished_solutions_are_reported():
    cov = np.array([[1.0, 0.999, 1.0], [0.999, 1.0, 0.5], [1.0, 0.5, 3.0]])
    with pytest.raises(ArithmeticError):
        solve(Moments(10, np.zeros(3), cov), 0.0, 0.5, max_sweeps=2)
