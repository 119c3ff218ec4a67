"""Operators on small literal inputs, checked against brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tessera.operators.correlation import correlation_matrix
from tessera.operators.histogram import column_histograms, histogram
from tessera.operators.metrics import class_metrics, classification_report, roc_curve, threshold_curve, weighted_summary
from tessera.operators.sampling import hash_sample, hash_shuffle, hash_split
from tessera.plans.films import approx_distinct_raters
from tessera.operators.timeseries import (amplitude_spectrum, autocorrelation, daily_series, lag_correlation_matrix,
                                          seasonal_decomposition)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None), (None, 5.0, None)],
                               "v double, c double, z double")
    out = {(r.column_name, r.bin): r.n for r in column_histograms(df, ["v", "c", "z"], bins=4).collect()}
    assert out[("v", 0)] == 1 and out[("v", 2)] == 1 and out[("v", 3)] == 1   # the maximum goes in the last bin
    assert sum(n for (c, _), n in out.items() if c == "v") == 3               # NULL is not counted
    assert out[("c", 0)] == 4 and sum(n for (c, _), n in out.items() if c == "c") == 4  # constant column
    assert not any(c == "z" for c, _ in out)                                  # all-NULL column: no bins
    empty = spark.createDataFrame([], "v double")
    assert histogram(empty, "v", 50).count() == 0


def test_split_and_shuffle_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).withColumnRenamed("id", "key")
    a = {r.key: r.split for r in hash_split(df.repartition(9), "key", 0.7, 42).collect()}
    b = {r.key: r.split for r in hash_split(df.coalesce(1), "key", 0.7, 42).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.7) < 3 * math.sqrt(0.21 / len(a))
    s1 = {r.key: r.position for r in hash_shuffle(df.repartition(4), "key", 3).collect()}
    s2 = {r.key: r.position for r in hash_shuffle(df, "key", 3).collect()}
    assert s1 == s2 and sorted(s1.values()) == list(range(1, 3001))


def test_roc_is_exact_and_metrics_match_spark_evaluator(spark):
    rng = np.random.default_rng(0)
    scores = np.round(rng.uniform(0, 1, 500), 2)
    labels = (rng.uniform(0, 1, 500) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "score double, label int")
    curve = {r.threshold: r for r in threshold_curve(df).collect()}
    assert len(curve) == len(set(scores))
    for t in sorted(set(scores))[::17]:
        tp = int(((scores >= t) & (labels == 1)).sum())
        fp = int(((scores >= t) & (labels == 0)).sum())
        assert curve[t].tp == tp and curve[t].fp == fp
        assert curve[t].f_measure == pytest.approx(2 * tp / (2 * tp + fp + (labels.sum() - tp)))
    roc = sorted(roc_curve(df).collect(), key=lambda r: r.position)
    assert (roc[0].fpr, roc[0].tpr) == (0.0, 0.0) and (roc[-1].fpr, roc[-1].tpr) == (1.0, 1.0)
    pred = df.select(F.col("label").cast("double").alias("label"),
                     F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0).alias("prediction"))
    summary = weighted_summary(class_metrics(pred, "label", "prediction")).first()
    for metric, key in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall"), ("f1", "weighted_f_measure"),
                        ("weightedFalsePositiveRate", "weighted_fpr")]:
        expect = MulticlassClassificationEvaluator(metricName=metric).evaluate(pred)
        assert summary[key] == pytest.approx(expect, abs=1e-12), metric


def test_report_handles_unpredicted_class_and_single_class(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "a"), ("b", "a"), ("c", "c")], "y string, p string")
    rep = {r.y: r for r in classification_report(df, "y", "p", name="y").collect()}
    assert rep["b"].precision == 0.0 and rep["b"].recall == 0.0 and rep["b"].f1 == 0.0
    assert rep[None].recall == pytest.approx(3 / 4) and rep[None].support == 4
    one = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    rep1 = {r.y: r for r in classification_report(one, "y", "p", name="y").collect()}
    assert rep1[1.0].f1 == 1.0 and rep1[None].recall == 1.0


def test_correlation_matrix_pairwise_complete(spark):
    rows = [(1.0, 2.0, 7.0, None), (2.0, 4.1, 7.0, 1.0), (3.0, 5.9, 7.0, 2.0), (4.0, None, 7.0, 2.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(r) == 16
    assert r[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    assert r[("a", "b")] == r[("b", "a")] and r[("a", "a")] == 1.0
    assert r[("a", "c")] is None and r[("c", "c")] is None          # constant column
    assert r[("b", "d")] == pytest.approx(1.0)                       # two complete rows


def _series(spark, values_by_key):
    rows = []
    for key, values in values_by_key.items():
        for t, v in enumerate(values):
            rows.append((key, f"2021-01-{1 + t:02d}" if t < 31 else f"2021-02-{t - 30:02d}", float(v)))
    df = spark.createDataFrame(rows, "k string, day string, v double").withColumn("day", F.to_date("day"))
    return daily_series(df.sample(fraction=1.0, seed=1).repartition(3), "k", "day", "v")


def test_acf_spectrum_and_decomposition_against_numpy(spark):
    n = 48
    t = np.arange(n)
    wave = 3.0 * np.cos(2 * np.pi * 5 * t / n)
    rng = np.random.default_rng(2)
    noisy = rng.normal(10, 2, 45)
    series = _series(spark, {"wave": wave, "noisy": noisy, "flat": np.ones(20)})
    amps = {(r.k, r.harmonic): r.amplitude for r in amplitude_spectrum(series, "k", 39).collect()}
    assert amps[("wave", 5)] == pytest.approx(3.0)
    assert all(abs(amps[("wave", h)]) < 1e-9 for h in range(1, n // 2) if h != 5)
    acf = {(r.k, r.lag): r for r in autocorrelation(series, "k", 40).collect()}
    d = noisy - noisy.mean()
    for k in [0, 1, 7, 40]:
        want = (d[k:] * d[:len(d) - k]).sum() / (d * d).sum()
        assert acf[("noisy", k)].acf == pytest.approx(want)
    assert acf[("flat", 3)].acf is None
    band2 = 1.96 * math.sqrt((1 + 2 * acf[("noisy", 1)].acf ** 2) / 45)
    assert acf[("noisy", 2)].band == pytest.approx(band2)
    for period in (6, 7):
        dec = {(r.k, r.t): r for r in seasonal_decomposition(series, "k", period).collect()}
        y = noisy
        half = period // 2
        trend = np.full(len(y), np.nan)
        for i in range(half, len(y) - half):
            win = y[i - half:i + half + 1].copy()
            if period % 2 == 0:
                win[0] *= 0.5
                win[-1] *= 0.5
            trend[i] = win.sum() / period
        assert dec[("noisy", 10)].trend == pytest.approx(trend[10])
        assert dec[("noisy", 0)].trend is None
        phase_means = [np.nanmean((y - trend)[p::period]) for p in range(period)]
        centred = np.array(phase_means) - np.mean(phase_means)
        assert dec[("noisy", 12)].seasonal == pytest.approx(centred[12 % period])


def test_lag_correlations_match_each_pair_on_its_own(spark):
    rng = np.random.default_rng(4)
    values = {"noise": rng.normal(0, 1, 55), "far": 1e6 + rng.integers(0, 9, 50), "flat": np.full(45, 0.1), "short": [3.0, 5.0, 4.0],
              "step": [0.1] * 20 + [0.7] * 3}
    got = {(x.k, x.lag_a, x.lag_b): x.r for x in lag_correlation_matrix(_series(spark, values), "k", 40).collect()}
    assert len(got) == len(values) * 1600
    for (key, a, b), r in got.items():
        y = np.asarray(values[key], dtype=float)
        t = np.arange(max(a, b), len(y))
        x, z = y[t - a], y[t - b]
        if len(t) < 2 or np.ptp(x) == 0 or np.ptp(z) == 0:
            assert r is None, (key, a, b)
        else:
            assert r == pytest.approx(np.corrcoef(x, z)[0, 1], abs=1e-9), (key, a, b)


def test_sampled_copies_draw_for_themselves(spark):
    df = spark.createDataFrame([("a",)] * 1000 + [("b",)] * 1000, "v string")
    sizes = [hash_sample(df, 0.25, seed).count() for seed in range(4)]
    assert all(400 < n < 600 for n in sizes) and len(set(sizes)) > 1


def test_groups_reach_their_rows_by_either_join(spark, monkeypatch):
    from tessera.operators import attach
    rows = spark.createDataFrame([(None, 1)] * 3 + [("x", 2)] * 50 + [("y", 3)], "g string, v int")
    groups = rows.groupBy("g").count()
    few = sorted(map(repr, attach.attach_groups(rows, groups, ["g"]).collect()))
    monkeypatch.setattr(attach, "BROADCAST_ROWS", 1)
    assert sorted(map(repr, attach.attach_groups(rows, groups, ["g"]).collect())) == few and len(few) == 54


def test_many_groups_are_never_broadcast(spark, monkeypatch):
    from tessera.operators import attach
    monkeypatch.setattr(attach, "BROADCAST_ROWS", 100)
    plan = attach.attach_groups(spark.range(5_000), spark.range(1_000), ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_correlation_of_columns_far_from_zero(spark):
    rows = [(1_700_000_000.0 + 100 * i, float(i), 0.1, 0.1 if i < 6 else 1e9, float(i) if i < 6 else None) for i in range(11)]
    table = spark.createDataFrame(rows, "seconds double, i double, same double, late_jump double, early double").repartition(3)
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(table, table.columns).collect()}
    assert r["seconds", "i"] == pytest.approx(1.0) and r["i", "early"] == pytest.approx(1.0)
    assert r["same", "i"] is None and r["same", "same"] is None
    assert r["late_jump", "early"] is None and r["late_jump", "i"] > 0.5  # equal where both are present


def test_films_with_few_raters_are_counted_exactly(spark):
    ratings = spark.range(100_000).selectExpr("id % 20000 as movie_id", "id * 7919 as user_id").union(
        spark.range(30_000).selectExpr("-1L", "id % 25000"))
    found = {r.movie_id: r.n_raters_est for r in approx_distinct_raters(ratings).collect()}
    assert abs(found.pop(-1) / 25_000 - 1) < 0.1 and len(found) == 20_000 and set(found.values()) == {5}
