"""Jobs without a SQL restatement, checked by brute force, invariants or Spark ML evaluators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from tessera.operators.linear import  solve
from tessera.operators.metrics import regression_metrics
from tessera.operators.sampling import hash_split
from tessera.plans import bike, books, exam, films


def test_threshold_tuning_picks_the_best_train_threshold(spark, sf001):
    row = exam.exam_threshold_tuning(spark, sf001).first()
    assert 0.0 <= row.threshold <= 1.0
    assert row.weighted_recall == pytest.approx(row.accuracy)
    labelled = exam.pass_labels(spark.read.parquet(f"{sf001}/exam_results.parquet"))
    rows = hash_split(exam.complete(labelled), "result_id", 0.7, exam.SPLIT_SEED)
    train = rows.where("split = 'train'")
    model = exam.logistic_pipeline().fit(train)
    pts = [(r.p1, r.passed) for r in exam.score(model, train).select("p1", "passed").collect()]
    p = np.array([a for a, _ in pts])
    y = np.array([b for _, b in pts])

    def f1(t):
        tp = np.sum((p >= t) & (y == 1))
        fp = np.sum((p >= t) & (y == 0))
        fn = np.sum((p < t) & (y == 1))
        return 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)

    best = max(f1(t) for t in set(p))
    assert row.train_f_measure == pytest.approx(best)
    assert f1(row.threshold) == pytest.approx(best)


def test_regression_metrics_match_spark_evaluator(spark, sf0001):
    days = spark.read.parquet(f"{sf0001}/bike_days.parquet")
    frame = VectorAssembler(inputCols=bike.feature_names(), outputCol="features").transform(bike.feature_frame(days))
    scored = LinearRegression(labelCol="cnt", regParam=0.5, elasticNetParam=0.5).fit(frame).transform(frame)
    ours = regression_metrics(scored, "cnt").first()
    for name in ["r2", "rmse", "mse", "mae"]:
        expect = RegressionEvaluator(labelCol="cnt", metricName=name).evaluate(scored)
        assert ours[name] == pytest.approx(expect, rel=1e-9)
    holdout = {r.split: r for r in bike.bike_regression_holdout(spark, sf0001).collect()}
    assert set(holdout) == {"train", "test"} and holdout["train"].r2 > 0.5


def test_elastic_net_grid_flags_its_best_setting(spark, sf0001):
    grid = bike.bike_tune_elastic_net(spark, sf0001).collect()
    assert len(grid) == len(bike.REG_GRID) * len(bike.ELASTIC_GRID)
    best = [r for r in grid if r.best]
    assert len(best) == 1 and best[0].mean_r2 == max(r.mean_r2 for r in grid)


def test_authorship_tree_and_importances(spark, sf001):
    report = {r.author: r for r in books.authorship_tree(spark, sf001).collect()}
    total = report[None]
    counts = spark.read.parquet(f"{sf001}/book_passages.parquet").groupBy("author").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    assert total.recall >= majority
    importances = [r.importance for r in books.authorship_term_importances(spark, sf001).collect()]
    assert importances and all(v > 0 for v in importances)
    assert sum(importances) == pytest.approx(1.0)


def test_corpus_comparison_has_one_row_per_corpus(spark, sf0001):
    out = books.compare_corpora_bayes(spark, sf0001).collect()
    corpora = {r.corpus for r in spark.read.parquet(f"{sf0001}/book_passages.parquet").select("corpus").distinct().collect()}
    assert {r.corpus for r in out} == corpora
    assert all(r.f1 is None or 0.0 <= r.f1 <= 1.0 for r in out)


def test_grid_search_marks_one_best_with_holdout_metrics(spark, sf0001):
    out = books.tune_author_bayes(spark, sf0001).collect()
    assert len(out) == len(books.BAYES_GRID["vocab_size"]) * len(books.BAYES_GRID["model_type"])
    best = [r for r in out if r.best]
    assert len(best) == 1
    assert best[0].mean_cv_f1 == max(r.mean_cv_f1 for r in out if r.mean_cv_f1 is not None)
    assert best[0].holdout_accuracy is not None


def test_report_job_writes_every_report(spark, sf0001):
    summary = {r.report: r.n_rows for r in films.film_rating_report_job(spark, sf0001).collect()}
    assert summary["genre_stats"] == films.genre_rating_stats(spark, sf0001).count()
    assert summary["release_lag_histogram"] == 50
    assert summary["monthly_ratings"] == films.monthly_rating_counts(spark, sf0001).count()
