"""Model jobs against known answers and brute-force versions."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from tessera.plans import bike, books, exam
from tessera.session import fresh_path

# Made-up ship's notes of three writers; every count below is worked out from these lines.
NOTES = [
    (10, "mate", "anchor rope rope"), (11, "mate", "rope sail"), (12, "cook", "salt"), (13, "cook", "salt fish salt rope"),
    (14, "cook", "fish"), (15, "cook", "fish salt sail"), (16, "pilot", "star sail star"), (17, "pilot", "star anchor"),
    (18, "pilot", "sail"),
]


def notes(spark):
    return spark.createDataFrame([(i, "log", a, "w", c, c) for i, a, c in NOTES], books.PASSAGE_SCHEMA)


def test_unsmoothed_bayes_parameters(spark):
    table = books.bayes_parameter_table(notes(spark), smoothing=0.0, size=50, min_df=1)
    got = {(r.author, r.term): r.value for r in table.collect()}
    assert [got[(a, None)] for a in ("mate", "cook", "pilot")] == pytest.approx([2 / 9, 4 / 9, 3 / 9])
    assert got[("mate", "rope")] == pytest.approx(3 / 5) and got[("cook", "salt")] == pytest.approx(4 / 9)
    assert got[("pilot", "star")] == pytest.approx(3 / 6) and got[("cook", "fish")] == pytest.approx(3 / 9)
    assert not got.get(("mate", "fish"))                   # zero probability (NULL log)


def test_smoothed_bayes_sums_to_one_and_scores_with_priors(spark):
    rows = books.bayes_parameter_table(notes(spark), smoothing=0.5, size=50, min_df=1).collect()
    for author in ("mate", "cook", "pilot"):
        assert sum(r.value for r in rows if r.author == author and r.term) == pytest.approx(1.0)
    value = {(r.author, r.term): r.value for r in rows}
    assert value[("mate", "rope")] == pytest.approx((3 + 0.5) / (5 + 6 * 0.5))
    scores = {r.passage_id: r for r in books.bayes_scores(notes(spark), 0.5, 50, 1).collect()}
    assert {i: scores[i].predicted for i in (10, 13, 16)} == {10: "mate", 13: "cook", 16: "pilot"}
    want = value[("pilot", None)] * value[("pilot", "star")] ** 2 * value[("pilot", "sail")]
    assert scores[16].raw_max == pytest.approx(math.log(want)) and scores[16].n_terms == 3


def test_repeated_passages_are_separate_documents(spark):
    df = notes(spark)
    doubled = df.unionByName(df.where("passage_id = 18"))
    assert {r.author: r.n_passages for r in books.label_index(doubled).collect()} == {"mate": 2, "cook": 4, "pilot": 4}
    assert books.bayes_scores(doubled, 0.5, 50, 1).where("passage_id = 18").count() == 2


@pytest.mark.parametrize("priors", [True, False])
def test_scores_equal_sums_over_the_parameters_of_all_authors(spark, odd, priors):
    # Made-up passages: writers of one passage each, of whom most use none of another's words.
    lone = [(10_000 + i, "log", f"hand {i:02d}", "w", f"knot{i % 7} knot{i % 7} deck", "") for i in range(30)]
    df = spark.read.parquet(f"{odd}/book_passages.parquet").unionByName(spark.createDataFrame(lone, books.PASSAGE_SCHEMA))
    logs, prior = {}, {}
    for r in books.bayes_parameter_table(df).collect():
        if r.term is None:
            prior[r.author] = r.log_value if priors else 0.0
        else:
            logs.setdefault(r.term, {})[r.author] = r.log_value
    label = {r.author: r.label for r in books.label_index(df).collect()}
    got = books.bayes_scores(df) if priors else books.likelihood_classify(df).withColumnRenamed("score", "raw_max")
    words = {r.passage_id: r.tokens for r in books.distinct_passages(df).collect()}
    rows = got.collect()
    assert len(rows) == df.count()
    for r in rows:
        known = [logs[w] for w in words[r.passage_id] if w in logs]
        raw = {a: round(p + math.fsum(k[a] for k in known), 8) for a, p in prior.items()}
        best = max(raw, key=lambda a: (raw[a], -label[a] if priors else label[a]))
        assert (r.predicted, r.raw_max) == (best, pytest.approx(raw[best], abs=1e-6)), r


def test_trees_of_several_depths_from_one_fit(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/book_passages.parquet")
    docs, vocab, _ = books.bag_of_words(df)
    rows = books.featurize(docs.drop("copies"), [r.term for r in vocab.orderBy("term_index").limit(60).collect()], books.label_index(df))
    train, test = rows.where("passage_id % 3 > 0").cache(), rows.where("passage_id % 3 = 0").cache()
    depths = [0, 1, 2, 4, 12]
    apart = books.separate_fits(lambda d: DecisionTreeClassifier(maxDepth=d, seed=42))(train, test, depths)
    assert books.nested_trees(train, test, depths) == apart
    assert len({m["f1"] for m in apart.values()}) > 2


def _newton_logistic(x, y, reg):
    """Exact minimiser of mean log-loss + reg/2 * sum((b_j * s_j)^2) by Newton's method."""
    n, p = x.shape
    s = x.std(axis=0, ddof=1)
    xa = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(p + 1)
    pen = np.concatenate([[0.0], reg * s * s])
    for _ in range(100):
        z = xa @ w
        prob = 1 / (1 + np.exp(-z))
        grad = xa.T @ (prob - y) / n + pen * w
        hess = (xa.T * (prob * (1 - prob))) @ xa / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_fit_is_the_penalised_minimiser(spark, sf001):
    got = {r.term: r.coefficient for r in exam.exam_logistic_fit(spark, sf001).collect()}
    rows = exam.complete(exam.pass_labels(spark.read.parquet(f"{sf001}/exam_results.parquet"))).collect()
    x = np.array([[r.grade_c, r.grade_cpp, float(r.date_epoch)] for r in rows])
    y = np.array([r.passed for r in rows], dtype=float)
    w = _newton_logistic(x, y, 0.1)
    assert got["intercept"] == pytest.approx(w[0], rel=1e-4, abs=1e-4)
    for name, value in zip(exam.FEATURES, w[1:]):
        assert got[name] == pytest.approx(value, rel=1e-4, abs=1e-9)
    odds = {r.term: r for r in exam.exam_odds_ratios(spark, sf001).collect()}
    assert odds["date_epoch"].odds_ratio == pytest.approx(math.exp(86400 * got["date_epoch"]))


def test_predictions_export_writes_five_parts_and_audit_agrees(spark, sf001):
    labelled = exam.pass_labels(spark.read.parquet(f"{sf001}/exam_results.parquet"))
    model = exam.fit_model(labelled)
    path = fresh_path(spark, "export-test")
    back = exam.export_predictions(spark, exam.score(model, exam.complete(labelled)), path)
    local = path[len("file:"):] if path.startswith("file:") else path
    assert len(glob.glob(os.path.join(local, "part-*.csv"))) == 5
    audit = exam.explain_scores(model, exam.complete(labelled))
    joined = back.join(audit, "result_id").select("prob", "p_max").collect()
    assert all(abs(r.prob - r.p_max) < 1e-9 for r in joined)


def test_passage_without_known_terms(spark):
    df = notes(spark).unionByName(spark.createDataFrame([(99, "log", "mate", "w", "whale", "whale")], books.PASSAGE_SCHEMA))
    scores = {r.passage_id: r for r in books.bayes_scores(df, 0.5, 50, 2).collect()}
    assert scores[99].n_terms == 0 and scores[99].predicted == "cook"    # the largest prior wins
    labels = {r.author: r.label for r in books.label_index(df).collect()}
    likely = {r.passage_id: r for r in books.likelihood_classify(df, 0.5).collect()}
    assert likely[99].score == 0.0 and labels[likely[99].predicted] == max(labels.values())


def test_rows_with_many_features_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(books, "TASK_CELLS", 300)
    docs = spark.createDataFrame([("Ann", ["a", "b"]), ("Bo", ["b"])] * 200, "author string, tokens array<string>").coalesce(1)
    labels = spark.createDataFrame([("Ann", 0.0), ("Bo", 1.0)], "author string, label double")
    rows = books.featurize(docs, ["a", "b", "c"], labels)
    assert rows.count() == 400 and rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 150


def test_expanded_days_are_dealt_over_tasks(spark, monkeypatch):
    # made-up days of one station
    days = spark.range(400).coalesce(1).selectExpr(
        "id as instant", "1L as station_id", "date_add(date'2021-01-01', cast(id as int)) as dteday", "cast(id % 4 + 1 as int) as season",
        "cast(id div 365 as int) as yr", "cast(id % 12 + 1 as int) as mnth", "cast(id % 2 as int) as holiday",
        "cast(id % 7 as int) as weekday", "cast(id % 2 as int) as workingday", "cast(id % 3 + 1 as int) as weathersit",
        "id % 10 / 10D as temp", "id % 11 / 10D as atemp", "id % 9 / 10D as hum", "id % 5 / 10D as windspeed",
        "id % 40 as casual", "id % 90 as registered", "id % 40 + id % 90 as cnt")
    largest, expand = [], bike.PolynomialExpansion.transform

    def seen(self, df):
        largest.append(df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return expand(self, df)

    monkeypatch.setattr(bike, "EXPANDED_ROWS", 50, raising=False)
    monkeypatch.setattr(bike.PolynomialExpansion, "transform", seen)
    assert bike.interaction_regression(days, degree=1).first().n == 400 and largest[0] <= 100


def test_few_rows_are_fitted_in_few_tasks(spark):
    docs = spark.createDataFrame([("Ann", ["a", "b"]), ("Bo", ["b"])] * 200, "author string, tokens array<string>").repartition(60)
    labels = spark.createDataFrame([("Ann", 0.0), ("Bo", 1.0)], "author string, label double")
    rows = books.featurize(docs, ["a", "b", "c"], labels)
    assert rows.count() == 400 and rows.rdd.getNumPartitions() == 1
