"""Exam scoring: pass labels, a logistic model of passing, threshold tuning and scoring.

Inputs: ``exam_results`` (result_id, student, grade_c, grade_c_date, grade_cpp,
exam_grade) and ``exam_scenarios`` (what-if rows without an exam grade).  A grade of 3.0
or better passes.  The model is Spark ML's ``LogisticRegression``; curves and metrics are
aggregates over the scored rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.epoch import date_to_epoch
from tessera.operators.metrics import (best_threshold, class_metrics, classification_report, roc_curve,
                                       threshold_curve, weighted_summary)
from tessera.operators.sampling import hash_split
from tessera.session import fresh_path
from tessera.sources.csv import read_csv_typed, write_csv
from tessera.sources.tables import read_table

FEATURES = ["grade_c", "grade_cpp", "date_epoch"]
PASS_GRADE = 3.0
# Logistic regression settings: maxIter, regParam, elasticNetParam.
LOGISTIC_SETTINGS = (100, 0.1, 0.0)
# Odds-ratio step per feature: one grade point, one day of seconds.
ODDS_STEPS = {"grade_c": 1.0, "grade_cpp": 1.0, "date_epoch": 86400.0}
EXPORT_PARTS = 5
SPLIT_SEED = 11
PREDICTION_COLUMNS = "result_id BIGINT, grade_c DOUBLE, grade_cpp DOUBLE, date_epoch BIGINT, passed INT, prediction DOUBLE, prob DOUBLE"
SCENARIO_COLUMNS = "scenario_id BIGINT, student STRING, grade_c DOUBLE, grade_c_date DATE, grade_cpp DOUBLE, p_pass DOUBLE, result STRING"


def pass_labels(results: DataFrame) -> DataFrame:
    """passed = 1 when exam_grade >= 3.0 (NULL fails); date_epoch = UTC midnight seconds."""
    return results.select(
        "result_id", "grade_c", "grade_cpp",
        date_to_epoch(F.col("grade_c_date")).alias("date_epoch"),
        F.when(F.col("exam_grade") >= PASS_GRADE, 1).otherwise(0).alias("passed"))


def complete(labelled: DataFrame) -> DataFrame:
    """Rows with every model feature present."""
    return labelled.dropna(subset=FEATURES)


def logistic_pipeline(max_iter: int = LOGISTIC_SETTINGS[0], reg: float = LOGISTIC_SETTINGS[1],
                      elastic: float = LOGISTIC_SETTINGS[2]) -> Pipeline:
    """Assembler and binary L2 logistic regression with standardisation, in one pipeline."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="passed", maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic, standardization=True, tol=1e-10)
    return Pipeline(stages=[assembler, lr])


def fit_model(labelled: DataFrame) -> PipelineModel:
    """The logistic pipeline fitted on the complete labelled rows."""
    return logistic_pipeline().fit(complete(labelled))


def coefficient_table(spark: SparkSession, model: PipelineModel, n_rows: DataFrame) -> DataFrame:
    """(term, coefficient, n): the intercept and one row per feature."""
    lr = model.stages[-1]
    values = [("intercept", float(lr.intercept))] + [(f, float(b)) for f, b in zip(FEATURES, lr.coefficients)]
    terms = spark.createDataFrame(values, "term string, coefficient double")
    n = n_rows.select(F.count(F.lit(1))).scalar()
    return terms.select("term", "coefficient", n.alias("n"))


def odds_ratios(coefficients: DataFrame) -> DataFrame:
    """Odds ratio and percentage change of the odds per step of each feature."""
    step = F.coalesce(*[F.when(F.col("term") == t, F.lit(s)) for t, s in ODDS_STEPS.items()])
    per_step = F.col("coefficient") * step
    return coefficients.where(F.col("term") != "intercept").select(
        "term", step.alias("step"), per_step.alias("coefficient_per_step"),
        F.exp(per_step).alias("odds_ratio"), (F.lit(100.0) * (F.exp(per_step) - 1)).alias("pct_change"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model output with p1 (probability of passing) and prob (of the predicted class)."""
    probs = vector_to_array(F.col("probability"))
    return (model.transform(rows)
            .withColumn("p1", probs[1])
            .withColumn("prob", F.array_max(probs))
            .drop("features", "rawPrediction", "probability"))


def explain_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Logit and class probabilities recomputed from the fitted coefficients."""
    lr = model.stages[-1]
    logit = F.lit(float(lr.intercept))
    for f, b in zip(FEATURES, lr.coefficients):
        logit = logit + F.lit(float(b)) * F.col(f)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit")))
    return (rows.select("result_id", logit.alias("logit"))
            .withColumn("p_pass", p)
            .withColumn("p_fail", F.lit(1.0) - F.col("p_pass"))
            .withColumn("p_max", F.greatest("p_pass", "p_fail")))


def grade_scores(labelled: DataFrame) -> DataFrame:
    """A simple pass score: the two grades' sum over ten, rounded to two places."""
    rows = labelled.where(F.col("grade_c").isNotNull() & F.col("grade_cpp").isNotNull())
    return rows.select(F.round((F.col("grade_c") + F.col("grade_cpp")) / 10, 2).alias("score"),
                       F.col("passed").alias("label"))


def export_predictions(spark: SparkSession, scored: DataFrame, path: str, parts: int = EXPORT_PARTS) -> DataFrame:
    """Write scored rows as headed CSV in exactly ``parts`` files and read them back."""
    flat = scored.select("result_id", "grade_c", "grade_cpp", "date_epoch", "passed", "prediction", "prob")
    write_csv(flat, path, parts=parts)
    return read_csv_typed(spark, path, PREDICTION_COLUMNS)


def threshold_tuning(labelled: DataFrame, train_fraction: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit on a seeded 70%, take the F1-best probability threshold there, evaluate on 30%."""
    rows = hash_split(complete(labelled), "result_id", train_fraction, seed)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    model = logistic_pipeline().fit(train)
    curve = threshold_curve(score(model, train), score="p1", label="passed")
    chosen = best_threshold(curve)
    t = chosen.select("threshold").scalar()
    tested = score(model, test).withColumn("decision", F.when(F.col("p1") >= t, 1).otherwise(0))
    summary = weighted_summary(class_metrics(tested, "passed", "decision"))
    return summary.select(
        t.alias("threshold"), chosen.select("f_measure").scalar().alias("train_f_measure"),
        "accuracy", "weighted_precision", "weighted_recall", "weighted_f_measure",
        F.col("total").cast("bigint").alias("n_test"))


def scenario_scores(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """Probability of passing and the decoded result for each scenario with a C grade."""
    rows = (scenarios.where(F.col("grade_c").isNotNull())
            .withColumn("date_epoch", date_to_epoch(F.col("grade_c_date"))))
    scored = score(model, rows)
    return scored.select("scenario_id", "student", "grade_c", "grade_c_date", "grade_cpp",
                         F.col("p1").alias("p_pass"),
                         F.when(F.col("p1") > 0.5, "passed").otherwise("failed").alias("result"))


def read_exam_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read semicolon-separated exam results (CRLF lines, ISO dates, '"' quoting) with the
    declared schema bound by position; header names are ignored, bad cells become NULL."""
    schema = ("result_id BIGINT, student STRING, grade_c DOUBLE, grade_c_date DATE, grade_cpp DOUBLE, "
              "exam_grade DOUBLE")
    return (spark.read.schema(schema).option("header", True).option("sep", ";")
            .option("quote", '"').option("escape", '"').option("dateFormat", "yyyy-MM-dd")
            .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


# ================================================================= registered jobs

def _results(spark, data_dir):
    return read_table(spark, data_dir, "exam_results")


def exam_pass_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass label and grade date as epoch seconds for every exam row."""
    return pass_labels(_results(spark, data_dir))


def exam_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the L2 logistic model of passing."""
    labelled = pass_labels(_results(spark, data_dir))
    return coefficient_table(spark, fit_model(labelled), complete(labelled))


def exam_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio and percentage change per grade point and per day."""
    return odds_ratios(exam_logistic_fit(spark, data_dir))


def exam_predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete exam row, export to five CSV parts and return what was written."""
    labelled = pass_labels(_results(spark, data_dir))
    model = fit_model(labelled)
    return export_predictions(spark, score(model, complete(labelled)), fresh_path(spark, "exam_predictions"))


def exam_score_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit and probabilities of every scored row recomputed from the coefficients."""
    labelled = pass_labels(_results(spark, data_dir))
    return explain_scores(fit_model(labelled), complete(labelled))


def exam_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold chosen on a 70% fit and the metrics it gives on the other 30%."""
    return threshold_tuning(pass_labels(_results(spark, data_dir)))


def exam_scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the what-if scenarios, write them as CSV and return what was written."""
    model = fit_model(pass_labels(_results(spark, data_dir)))
    scored = scenario_scores(model, read_table(spark, data_dir, "exam_scenarios"))
    path = fresh_path(spark, "exam_scenarios_scored")
    write_csv(scored, path)
    return read_csv_typed(spark, path, SCENARIO_COLUMNS)


def exam_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of the grade-sum pass score."""
    return roc_curve(grade_scores(pass_labels(_results(spark, data_dir))))


def exam_f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of passing at every distinct grade-sum score."""
    curve = threshold_curve(grade_scores(pass_labels(_results(spark, data_dir))))
    return curve.select("threshold", "f_measure").orderBy(F.col("threshold").desc())


def f1_thresholds_after_offset(spark: SparkSession, data_dir: str, offset: int = 35) -> DataFrame:
    """The F1-by-threshold rows after the 35 highest thresholds, numbered from 36."""
    curve = threshold_curve(grade_scores(pass_labels(_results(spark, data_dir))))
    return curve.where(F.col("position") > offset).select("position", "threshold", "f_measure")


def exam_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-best threshold and how many rows it predicts as passing."""
    scores = grade_scores(pass_labels(_results(spark, data_dir)))
    best = best_threshold(threshold_curve(scores))
    t = best.select("threshold").scalar()
    n = scores.select(F.count(F.when(F.col("score") >= t, 1))).scalar()
    return best.select("threshold", "f_measure", n.alias("n_predicted_pass"))


def _thresholded(spark, data_dir, cut: float = 0.5):
    scores = grade_scores(pass_labels(_results(spark, data_dir)))
    return scores.select(F.col("label").cast("double").alias("label"),
                         F.when(F.col("score") >= cut, 1.0).otherwise(0.0).alias("prediction"))


def exam_training_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted FPR, TPR, precision, recall and F of the score at 0.5."""
    summary = weighted_summary(class_metrics(_thresholded(spark, data_dir), "label", "prediction"))
    return summary.drop("total")


def exam_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and weighted precision, recall and F1 of the score at 0.5."""
    return classification_report(_thresholded(spark, data_dir), "label", "prediction")


def exam_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exam job: label, fit, export predictions, tune a threshold on a holdout,
    evaluate, and score the scenarios.  Returns (step, measure, value) rows."""
    labelled = pass_labels(_results(spark, data_dir))
    model = fit_model(labelled)
    rows = complete(labelled)
    exported = export_predictions(spark, score(model, rows), fresh_path(spark, "exam_predictions"))
    training = weighted_summary(class_metrics(exported.withColumn("passed", F.col("passed").cast("double")),
                                              "passed", "prediction"))
    tuned = threshold_tuning(labelled)
    scenarios = scenario_scores(model, read_table(spark, data_dir, "exam_scenarios"))
    path = fresh_path(spark, "exam_scenarios_scored")
    write_csv(scenarios, path)
    written = read_csv_typed(spark, path, SCENARIO_COLUMNS)
    lr = model.stages[-1]
    facts = [("fit", "intercept", float(lr.intercept))]
    facts += [("fit", f, float(b)) for f, b in zip(FEATURES, lr.coefficients)]
    facts += [("fit", "iterations", float(lr.summary.totalIterations))]
    facts = spark.createDataFrame(facts, "step string, measure string, value double")
    train_rows = training.select(F.explode(F.array(*[
        F.struct(F.lit("training").alias("step"), F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in ["accuracy", "weighted_precision", "weighted_recall", "weighted_f_measure"]])).alias("r")).select("r.*")
    tuned_rows = tuned.select(F.explode(F.array(*[
        F.struct(F.lit("holdout").alias("step"), F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in ["threshold", "accuracy", "weighted_precision", "weighted_recall", "weighted_f_measure"]])).alias("r")).select("r.*")
    scen = written.groupBy("result").count().select(
        F.lit("scenarios").alias("step"), F.col("result").alias("measure"), F.col("count").cast("double").alias("value"))
    return facts.unionByName(train_rows).unionByName(tuned_rows).unionByName(scen)


# ---------------------------------------------------------------- oracle SQL (DuckDB)

PASS_LABEL_SQL = """
SELECT result_id, grade_c, grade_cpp, CAST(date_diff('day', DATE '1970-01-01', grade_c_date) AS BIGINT) * 86400 AS date_epoch,
       CASE WHEN exam_grade >= 3.0 THEN 1 ELSE 0 END AS passed
FROM exam_results
"""

_SCORES_CTE = f"""
scores AS (
  SELECT round((grade_c + grade_cpp) / 10, 2) AS score, passed AS label
  FROM ({PASS_LABEL_SQL}) WHERE grade_c IS NOT NULL AND grade_cpp IS NOT NULL),
per AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scores GROUP BY score),
tot AS (SELECT sum(label) AS p, sum(1 - label) AS n, count(DISTINCT score) AS k FROM scores),
cum AS (SELECT score, row_number() OVER (ORDER BY score DESC) AS position,
               sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM per),
curve AS (
  SELECT position, score AS threshold, tp, fp,
         CASE WHEN tot.n = 0 THEN NULL ELSE fp / tot.n END AS fpr,
         CASE WHEN tot.p = 0 THEN NULL ELSE tp / tot.p END AS tpr,
         CASE WHEN 2 * tp + fp + (tot.p - tp) = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + (tot.p - tp)) END AS f_measure
  FROM cum, tot)
"""

ROC_SQL = f"""
WITH {_SCORES_CTE}
SELECT 0 AS position, NULL::DOUBLE AS threshold, CASE WHEN n = 0 THEN NULL ELSE 0.0 END AS fpr,
       CASE WHEN p = 0 THEN NULL ELSE 0.0 END AS tpr FROM tot WHERE k > 0
UNION ALL SELECT CAST(position AS INTEGER), threshold, fpr, tpr FROM curve
UNION ALL SELECT CAST(k + 1 AS INTEGER), NULL::DOUBLE, CASE WHEN n = 0 THEN NULL ELSE 1.0 END,
       CASE WHEN p = 0 THEN NULL ELSE 1.0 END FROM tot WHERE k > 0
"""

F1_BY_THRESHOLD_SQL = f"WITH {_SCORES_CTE} SELECT threshold, f_measure FROM curve ORDER BY threshold DESC"

F1_AFTER_OFFSET_SQL = f"""
WITH {_SCORES_CTE} SELECT CAST(position AS INTEGER) AS position, threshold, f_measure FROM curve WHERE position > 35
"""

BEST_THRESHOLD_SQL = f"""
WITH {_SCORES_CTE},
best AS (SELECT threshold, f_measure FROM curve ORDER BY f_measure DESC, threshold DESC LIMIT 1)
SELECT threshold, f_measure, (SELECT count(*) FROM scores WHERE score >= best.threshold) AS n_predicted_pass FROM best
"""

_CLASS_CTE = f"""
scores AS (
  SELECT CAST(passed AS DOUBLE) AS label, CASE WHEN round((grade_c + grade_cpp) / 10, 2) >= 0.5 THEN 1.0 ELSE 0.0 END AS pred
  FROM ({PASS_LABEL_SQL}) WHERE grade_c IS NOT NULL AND grade_cpp IS NOT NULL),
classes AS (SELECT label AS c FROM scores UNION SELECT pred FROM scores),
total AS (SELECT count(*) AS t FROM scores),
per AS (
  SELECT c, (SELECT count(*) FROM scores WHERE label = c) AS support,
            (SELECT count(*) FROM scores WHERE pred = c) AS predicted,
            (SELECT count(*) FROM scores WHERE label = c AND pred = c) AS tp
  FROM classes),
m AS (
  SELECT c, support, tp,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         CASE WHEN t - support = 0 THEN 0.0 ELSE (predicted - tp) / (t - support) END AS fpr, t
  FROM per, total),
mf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
"""

TRAINING_MEASURES_SQL = f"""
WITH {_CLASS_CTE}
SELECT sum(tp) / max(t) AS accuracy, sum(support / t * fpr) AS weighted_fpr, sum(support / t * recall) AS weighted_tpr,
       sum(support / t * precision) AS weighted_precision, sum(support / t * recall) AS weighted_recall,
       sum(support / t * f1) AS weighted_f_measure
FROM mf
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_CLASS_CTE}
SELECT c AS label, precision, recall, f1, support FROM mf WHERE support > 0
UNION ALL
SELECT NULL, sum(support / t * precision), sum(support / t * recall), sum(support / t * f1), max(t) FROM mf
"""
