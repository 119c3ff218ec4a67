"""Daily bike rentals per station: profiling, encodings, seasonality and regressors.

Input: ``bike_days`` (instant, station_id, dteday, calendar codes, weather, casual,
registered, cnt); ``cnt`` is the label.  Station series are analysed for all stations at
once.  Model selection over the elastic-net grid is solved from per-fold moments, so the
whole 35-setting, 5-fold search is one pass over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.correlation import correlation_matrix, target_correlations
from tessera.operators.histogram import column_histograms
from tessera.operators.linear import Moments, moments, r2, solve
from tessera.operators.metrics import regression_metrics
from tessera.operators.sampling import hash_folds, hash_split
from tessera.operators.spread import spread
from tessera.operators.timeseries import (amplitude_spectrum, autocorrelation, daily_series, lag_correlation_matrix,
                                          lag_features, seasonal_decomposition)
from tessera.sources.tables import read_table, written

LABEL = "cnt"
NUMERIC = ["season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum",
           "windspeed", "casual", "registered", "cnt"]
CODED = ["season", "holiday", "mnth", "yr", "weekday", "workingday", "weathersit"]
WEATHER = ["temp", "atemp", "hum", "windspeed"]
BIKE_COLUMNS = ["instant", "station_id", "dteday", "season", "yr", "mnth", "holiday", "weekday", "workingday",
                "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"]
BIKE_TYPES = {"instant": "bigint", "station_id": "bigint", "dteday": "date", "season": "int", "yr": "int",
              "mnth": "int", "holiday": "int", "weekday": "int", "workingday": "int", "weathersit": "int",
              "temp": "double", "atemp": "double", "hum": "double", "windspeed": "double", "casual": "bigint",
              "registered": "bigint", "cnt": "bigint"}
# Periods in days of the sine/cosine calendar features.
PERIODS = [8, 9, 11, 12, 14]
# (maxIter, regParam, elasticNetParam) of the fits.
HOLDOUT_SETTINGS = (100, 3.0, 0.5)
LINEAR_COMPARE_SETTINGS = (100, 0.0, 0.1)
INTERACTION_SETTINGS = (20, 0.02, 1.0)
TREND_PERIODIC_SETTINGS = (50, 0.01, 0.8)
REG_GRID = [0.1, 0.5, 1.0, 2.0, 3.0, 5.0, 10.0]
ELASTIC_GRID = [0.1, 0.25, 0.5, 0.75, 1.0]
SPLIT_SEED = 42
FOLD_SEED = 5


def _bike(spark, data_dir):
    return read_table(spark, data_dir, "bike_days")


def read_bike_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with inferred types, conformed to the bike schema, label first."""
    raw = (spark.read.option("header", True).option("inferSchema", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    typed = raw.select(*[F.col(c).cast(BIKE_TYPES[c]).alias(c) for c in BIKE_COLUMNS])
    return label_first(typed, LABEL)


def label_first(df: DataFrame, label: str) -> DataFrame:
    """The same columns with ``label`` moved to the front."""
    return df.select(label, *[c for c in df.columns if c != label])


def _filled(numbers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same rows with missing values of ``columns`` replaced by the column's mean."""
    means = numbers.select(F.struct(*[F.avg(c).alias(c) for c in columns])).scalar()
    return numbers.select(*[F.coalesce(c, means[c]).alias(c) if c in columns else c for c in numbers.columns])


def feature_frame(days: DataFrame) -> DataFrame:
    """All non-label columns as numbers (the day as epoch days), missing weather filled with the mean."""
    numbers = [(F.unix_date(c) if c == "dteday" else F.col(c)).cast("double").alias(c) for c in [*feature_names(), LABEL]]
    return _filled(days.where(F.col(LABEL).isNotNull()).select(*numbers), ["weathersit", *WEATHER])


PLANNED = ["dteday", "season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum",
           "windspeed"]


def feature_names() -> list[str]:
    """Every column of the daily table except the label."""
    return [c for c in BIKE_COLUMNS if c != LABEL]


def planned_frame(days: DataFrame) -> DataFrame:
    """What is known of a day before its rentals: calendar and weather as numbers in
    ``x_<column>``, missing weather filled with the column's mean, beside instant, day and label."""
    numbers = days.select("instant", "dteday", F.col(LABEL).cast("double").alias(LABEL), *[
        (F.unix_date(c) if c == "dteday" else F.col(c)).cast("double").alias(f"x_{c}") for c in PLANNED])
    return _filled(numbers, [f"x_{c}" for c in PLANNED])


def one_hot_long(days: DataFrame, columns=CODED) -> DataFrame:
    """(instant, column_name, size, hot): codes used directly as slots, the last dropped."""
    tops = days.select(F.struct(*[F.max(c).alias(c) for c in columns])).scalar()
    pairs = [F.struct(F.lit(c).alias("column_name"), tops[c].cast("int").alias("size"),
                      F.when(F.col(c) < tops[c], F.col(c)).cast("int").alias("hot")) for c in columns]
    return days.select("instant", F.explode(F.array(*pairs)).alias("p")).select("instant", "p.*")


def periodic_features(days: DataFrame, periods=PERIODS) -> DataFrame:
    """sin and cos of 2 pi d / k for each period k, with d the day number since 1970-01-01."""
    d = F.unix_date("dteday").cast("double")
    cols = []
    for k in periods:
        angle = F.lit(2 * math.pi) * d / F.lit(float(k))
        cols += [F.sin(angle).alias(f"sin_{k}"), F.cos(angle).alias(f"cos_{k}")]
    return days.select("instant", "dteday", *cols)


def station_series(days: DataFrame) -> DataFrame:
    """Each station's daily counts as a series numbered t = 0, 1, ... by date."""
    return daily_series(days, "station_id", "dteday", LABEL)


def linear_model(settings, features="features") -> LinearRegression:
    """Spark ML linear regression on the label with (maxIter, regParam, elasticNetParam)."""
    max_iter, reg, elastic = settings
    return LinearRegression(featuresCol=features, labelCol=LABEL, maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic)


def holdout(days: DataFrame, settings=HOLDOUT_SETTINGS, train_fraction: float = 0.8,
            seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 80/20 split by instant, elastic net on all other columns, metrics per side."""
    frame = hash_split(feature_frame(days), "instant", train_fraction, seed)
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="features")
    model = Pipeline(stages=[assembler, linear_model(settings)]).fit(frame.where(F.col("split") == "train"))
    scored = model.transform(frame)
    return regression_metrics(scored, LABEL, groups=["split"])


def tune_elastic_net(days: DataFrame, folds: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Mean 5-fold R^2 of every (regParam, elasticNetParam) setting; best flagged.

    One aggregate gives the moments of each fold; every setting and fold is solved from
    the merged moments of the other folds and scored on the held-out fold's moments.
    """
    feats = [f"x_{c}" for c in PLANNED]
    stats = moments(hash_folds(planned_frame(days), "instant", folds, seed), ["fold"], feats, LABEL)
    schema = "reg_param double, elastic_net_param double, mean_r2 double, folds int, best boolean"

    def run(pdf):
        # All folds' moments arrive together: one small row per fold.
        parts = {int(r["fold"]): Moments.from_row(r) for _, r in pdf.iterrows()}
        out = []
        for reg in REG_GRID:
            for a in ELASTIC_GRID:
                scores = []
                for f, held in parts.items():
                    rest = [m for g, m in parts.items() if g != f]
                    if rest:
                        s = r2(held, solve(Moments.merge(rest), reg, a))
                        if s is not None:
                            scores.append(s)
                out.append((reg, a, sum(scores) / len(scores) if scores else None, len(scores), False))
        grid = pd.DataFrame(out, columns=["reg_param", "elastic_net_param", "mean_r2", "folds", "best"])
        if grid["mean_r2"].notna().any():
            grid.loc[grid["mean_r2"].idxmax(), "best"] = True
        return grid

    return stats.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, schema)


def best_elastic_net(days: DataFrame) -> DataFrame:
    """(term, coefficient, reg_param, elastic_net_param) of the search's best setting, refitted
    on all days."""
    setting = tune_elastic_net(days).where("best").first()
    stats = moments(planned_frame(days).withColumn("_all", F.lit(0)), ["_all"], [f"x_{c}" for c in PLANNED], LABEL)
    fit = solve(Moments.from_row(stats.first().asDict()), setting["reg_param"], setting["elastic_net_param"])
    rows = zip(["intercept", *PLANNED], [fit.intercept, *fit.coefficients.tolist()])
    return days.sparkSession.createDataFrame(
        [(term, float(value), setting["reg_param"], setting["elastic_net_param"]) for term, value in rows],
        "term string, coefficient double, reg_param double, elastic_net_param double")


def model_curves(frame: DataFrame, models: Mapping[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Label and prediction of every row by each of ``models``, given as functions that add a
    ``prediction`` column, such as the ``transform`` of any fitted Spark ML model."""
    scored = [model(frame).select(F.lit(name).alias("model"), "instant", "dteday", F.col(LABEL).cast("bigint").alias("actual"),
                                  "prediction") for name, model in models.items()]
    return reduce(DataFrame.unionByName, scored)


def fitted_regressors(days: DataFrame, seed: int = 42) -> DataFrame:
    """Five regressors fitted on all days, side by side."""
    frame = written(VectorAssembler(inputCols=[f"x_{c}" for c in PLANNED], outputCol="features")
                    .transform(planned_frame(days)), "bike-frame")
    b = {r.term: r.coefficient for r in best_elastic_net(days).collect()}
    elastic = sum((F.col(f"x_{c}") * b[c] for c in PLANNED), F.lit(b["intercept"]))
    estimators = {
        "linear": LinearRegression(labelCol=LABEL, solver="normal"),
        "tree": DecisionTreeRegressor(labelCol=LABEL, maxDepth=5, seed=seed),
        "forest": RandomForestRegressor(labelCol=LABEL, numTrees=20, maxDepth=5, seed=seed),
        "boosted": GBTRegressor(labelCol=LABEL, maxIter=20, stepSize=0.1, seed=seed),
    }
    fitted = {name: estimator.fit(frame).transform for name, estimator in estimators.items()}
    return model_curves(frame, {"elastic_net": lambda rows: rows.withColumn("prediction", elastic)} | fitted)


def compare_regressors(days: DataFrame, seed: int = 42) -> DataFrame:
    """Training metrics of a linear fit and default tree, forest and boosted regressors."""
    frame = VectorAssembler(inputCols=feature_names(), outputCol="features").transform(feature_frame(days))
    frame = frame.select("features", LABEL).persist()
    models = {
        "linear": linear_model(LINEAR_COMPARE_SETTINGS),
        "decision_tree": DecisionTreeRegressor(labelCol=LABEL, seed=seed),
        "random_forest": RandomForestRegressor(labelCol=LABEL, seed=seed),
        "gradient_boosted": GBTRegressor(labelCol=LABEL, seed=seed),
    }
    report = []
    for name, estimator in models.items():
        scored = estimator.fit(frame).transform(frame)
        m = regression_metrics(scored, LABEL).first()
        report.append((name, int(m["n"]), m["r2"], m["rmse"], m["mse"], m["mae"]))
    frame.unpersist()
    return days.sparkSession.createDataFrame(
        report, "model string, n bigint, r2 double, rmse double, mse double, mae double")


def encoded_features(days: DataFrame) -> tuple[DataFrame, list[str]]:
    """One-hot vectors of the coded columns (codes as slots, last dropped) and weather.

    A missing weather code becomes the most frequent one, other missing weather the column's mean."""
    usual = days.select(F.mode("weathersit", deterministic=True)).scalar()
    rows = _filled(days.where(F.col(LABEL).isNotNull()).withColumn("weathersit", F.coalesce("weathersit", usual)), WEATHER)
    encoder = OneHotEncoder(inputCols=CODED, outputCols=[f"{c}Vec" for c in CODED], dropLast=True)
    encoded = encoder.fit(rows).transform(rows)
    return encoded, [f"{c}Vec" for c in CODED] + WEATHER


EXPANDED_ROWS = 10_000  # in a task; each has up to thousands of terms


def interaction_regression(days: DataFrame, degree: int = 3, settings=INTERACTION_SETTINGS) -> DataFrame:
    """Linear fit on the full degree-3 expansion of the encoded features.

    The expansion has C(n + d, d) - 1 terms.  Beyond 4,096 terms Spark fits by L-BFGS/OWL-QN over sparse vectors instead of normal equations.
    """
    encoded, inputs = encoded_features(days)
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw").transform(spread(encoded, EXPANDED_ROWS))
    n_inputs = assembled.select(F.col("raw")).first()[0].size
    width = math.comb(n_inputs + degree, degree) - 1
    expanded = PolynomialExpansion(degree=degree, inputCol="raw", outputCol="features").transform(assembled)
    model = linear_model(settings).fit(expanded)
    metrics = regression_metrics(model.transform(expanded), LABEL)
    nonzero = int(sum(1 for v in model.coefficients if v != 0.0))
    return metrics.select(F.lit(n_inputs).alias("inputs"), F.lit(width).alias("terms"),
                          F.lit(nonzero).alias("nonzero_terms"), "n", "r2", "rmse", "mse", "mae")


def trend_periodic_frame(days: DataFrame) -> DataFrame:
    """Day index since the first day, periodic features and the label."""
    first = days.select(F.min(F.unix_date("dteday"))).scalar()
    d = F.unix_date("dteday").cast("double")
    cols = []
    for k in PERIODS:
        angle = F.lit(2 * math.pi) * d / F.lit(float(k))
        cols += [F.sin(angle).alias(f"sin_{k}"), F.cos(angle).alias(f"cos_{k}")]
    return days.where(F.col(LABEL).isNotNull()).select(
        "station_id", "dteday", (F.unix_date("dteday") - first).cast("double").alias("day_index"),
        *cols, F.col(LABEL).cast("double").alias(LABEL))


def trend_periodic_pipeline(degree: int = 3, settings=TREND_PERIODIC_SETTINGS) -> Pipeline:
    """Polynomial expansion of the day index, assembled with the periodic features, then a linear fit."""
    periodic = [f"{f}_{k}" for k in PERIODS for f in ("sin", "cos")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=["day_index"], outputCol="day_vec"),
        PolynomialExpansion(degree=degree, inputCol="day_vec", outputCol="trend"),
        VectorAssembler(inputCols=["trend"] + periodic, outputCol="features"),
        linear_model(settings)])


def trend_periodic_regression(days: DataFrame) -> DataFrame:
    """Coefficients and training metrics of the cubic-trend-plus-periodic model."""
    frame = trend_periodic_frame(days)
    model = trend_periodic_pipeline().fit(frame)
    lr = model.stages[-1]
    names = ["day_index", "day_index^2", "day_index^3"] + [f"{f}_{k}" for k in PERIODS for f in ("sin", "cos")]
    spark = days.sparkSession
    coefs = spark.createDataFrame([("coefficient", "intercept", float(lr.intercept))]
                                  + [("coefficient", n, float(v)) for n, v in zip(names, lr.coefficients)],
                                  "kind string, name string, value double")
    metrics = regression_metrics(model.transform(frame), LABEL)
    metric_rows = metrics.select(F.explode(F.array(*[
        F.struct(F.lit("metric").alias("kind"), F.lit(m).alias("name"), F.col(m).cast("double").alias("value"))
        for m in ["r2", "rmse", "mse", "mae"]])).alias("r")).select("r.*")
    return coefs.unionByName(metric_rows)


def actual_vs_predicted(days: DataFrame, start: int = 0, end: int = -1) -> DataFrame:
    """Label and prediction of the trend-periodic model at each station's day positions
    start .. end - 1 (end = -1 means to the last day)."""
    frame = trend_periodic_frame(days)
    model = trend_periodic_pipeline().fit(frame)
    series = station_series(days).select("station_id", "dteday", "t")
    scored = model.transform(frame).select("station_id", "dteday", F.col(LABEL).alias("actual"), "prediction")
    joined = series.join(scored.dropDuplicates(["station_id", "dteday"]), ["station_id", "dteday"])
    window = F.col("t") >= start
    if end >= 0:
        window = window & (F.col("t") < end)
    return joined.where(window).select("station_id", "t", "dteday", "actual", "prediction")


# ================================================================= registered jobs

def bike_column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of every numeric column."""
    return column_histograms(_bike(spark, data_dir), NUMERIC, 10)


def bike_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns."""
    return correlation_matrix(_bike(spark, data_dir), NUMERIC)


def bike_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each numeric feature with the rental count."""
    return target_correlations(_bike(spark, data_dir), [c for c in NUMERIC if c != LABEL], LABEL)


def bike_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots of the coded calendar and weather columns, long form."""
    return one_hot_long(_bike(spark, data_dir))


def bike_periodic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine features for periods of 8, 9, 11, 12 and 14 days."""
    return periodic_features(_bike(spark, data_dir))


def bike_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily count shifted by 0 to 39 positions."""
    out = lag_features(station_series(_bike(spark, data_dir)), "station_id", 40, day="dteday")
    return out.select("station_id", "dteday", F.col("t").cast("int"), "lag", F.col("value").cast("bigint"))


def bike_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 x 40 correlation matrix of each station's lagged counts."""
    return lag_correlation_matrix(station_series(_bike(spark, data_dir)), "station_id", 40)


def bike_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF of each station's counts for lags 0..40 with a 95% band."""
    return autocorrelation(station_series(_bike(spark, data_dir)), "station_id", 40)


def bike_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal and residual parts of each station's counts, period 30."""
    out = seasonal_decomposition(station_series(_bike(spark, data_dir)), "station_id", 30, day="dteday")
    return out.select("station_id", F.col("t").cast("int"), "dteday", "observed", "trend", "seasonal", "resid")


def bike_amplitude_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourier amplitudes of harmonics 1..39 per station."""
    return amplitude_spectrum(station_series(_bike(spark, data_dir)), "station_id", 39)


def bike_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 holdout metrics of the elastic net (100, 3.0, 0.5)."""
    return holdout(_bike(spark, data_dir))


def bike_tune_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold R^2 over the 7 x 5 elastic-net grid, best setting flagged."""
    return tune_elastic_net(_bike(spark, data_dir))


def bike_best_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the best elastic net of the grid search, refitted on all days."""
    return best_elastic_net(_bike(spark, data_dir))


def bike_models_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rentals beside the predictions of five fitted regressors."""
    return fitted_regressors(_bike(spark, data_dir))


def bike_compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of linear, tree, forest and boosted regressors."""
    return compare_regressors(_bike(spark, data_dir))


def bike_interaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso fit on the degree-3 expansion of the one-hot encoded features."""
    return interaction_regression(_bike(spark, data_dir))


def bike_trend_periodic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic day trend plus periodic features, fitted at (50, 0.01, 0.8)."""
    return trend_periodic_regression(_bike(spark, data_dir))


def bike_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted counts at every station's day positions."""
    return actual_vs_predicted(_bike(spark, data_dir))


def bike_regression_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bike study end to end; returns (step, measure, value) rows of its results."""
    days = _bike(spark, data_dir).cache()

    def target():
        r = target_correlations(days, [c for c in NUMERIC if c != LABEL], LABEL)
        return r.select(F.lit("target_correlation"), F.col("feature"), F.col("r"))

    def profile():
        hist = column_histograms(days, NUMERIC, 10).groupBy("column_name").agg(F.sum("n").alias("n"))
        return hist.select(F.lit("profile_values"), F.col("column_name"), F.col("n").cast("double"))

    def metric_rows(df, step, names):
        return df.select(F.explode(F.array(*[F.struct(step.alias("s"), F.lit(m).alias("m"),
                                                      F.col(m).cast("double").alias("v")) for m in names])).alias("r")
                         ).select("r.*")

    def held_out():
        return metric_rows(holdout(days), F.concat(F.lit("holdout_"), F.col("split")), ["r2", "rmse"])

    def tuned():
        best = tune_elastic_net(days).where(F.col("best"))
        return metric_rows(best, F.lit("tuned"), ["reg_param", "elastic_net_param", "mean_r2"])

    def compared():
        comp = compare_regressors(days)
        return comp.select(F.concat(F.lit("compare_"), F.col("model")), F.lit("r2"), F.col("r2"))

    def seasonality():
        acf = autocorrelation(station_series(days), "station_id", 40).groupBy("lag").agg(F.avg("acf").alias("v"))
        return acf.where(F.col("lag").isin(1, 7, 30)).select(F.lit("mean_acf"), F.col("lag").cast("string"), "v")

    def trend():
        rows = trend_periodic_regression(days).where(F.col("kind") == "metric")
        return rows.select(F.lit("trend_periodic"), F.col("name"), "value")

    # The steps are independent Spark jobs over the cached input; run them concurrently.
    # Each result is a few rows, kept as the summary; then the cached input is released.
    steps = [target, profile, held_out, tuned, compared, seasonality, trend]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda step: [tuple(r) for r in step().collect()], steps))
    days.unpersist()
    return spark.createDataFrame([row for rows in results for row in rows],
                                 "step string, measure string, value double")


# ---------------------------------------------------------------- oracle SQL (DuckDB)

_NUMERIC_SQL = ", ".join(NUMERIC)


def _unpivot_sql() -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM bike_days" for c in NUMERIC)


COLUMN_HISTOGRAMS_SQL = f"""
WITH u AS ({_unpivot_sql()}),
b AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM u GROUP BY column_name),
binned AS (
  SELECT u.column_name, CASE WHEN b.hi = b.lo THEN 0
                             ELSE least(CAST(floor((u.v - b.lo) * 10 / (b.hi - b.lo)) AS INTEGER), 9) END AS bin
  FROM u JOIN b ON b.column_name = u.column_name WHERE u.v IS NOT NULL),
c AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT b.column_name, CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * (b.hi - b.lo) / 10 AS bin_lo,
       b.lo + g.bin * (b.hi - b.lo) / 10 + (b.hi - b.lo) / 10 AS bin_hi, coalesce(c.n, 0) AS n
FROM b, (SELECT unnest(range(10)) AS bin) g LEFT JOIN c ON c.column_name = b.column_name AND c.bin = g.bin
WHERE b.lo IS NOT NULL
"""


def _pearson_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({a}, {b}) * regr_syy({a}, {b}) = 0 THEN NULL "
            f"ELSE regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN ({_pearson_sql(a, b)}) IS NULL THEN NULL ELSE 1.0 END" if a == b else _pearson_sql(
        f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"))
    + " AS r FROM bike_days"
    for a in NUMERIC for b in NUMERIC)

TARGET_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature, {_pearson_sql(f'CAST({a} AS DOUBLE)', 'CAST(cnt AS DOUBLE)')} AS r FROM bike_days"
    for a in NUMERIC if a != LABEL)

ONE_HOT_SQL = " UNION ALL ".join(
    f"SELECT instant, '{c}' AS column_name, CAST((SELECT max({c}) FROM bike_days) AS INTEGER) AS size, "
    f"CAST(CASE WHEN {c} < (SELECT max({c}) FROM bike_days) THEN {c} END AS INTEGER) AS hot FROM bike_days"
    for c in CODED)

PERIODIC_SQL = "SELECT instant, dteday, " + ", ".join(
    f"sin(2 * pi() * date_diff('day', DATE '1970-01-01', dteday) / {k}.0) AS sin_{k}, "
    f"cos(2 * pi() * date_diff('day', DATE '1970-01-01', dteday) / {k}.0) AS cos_{k}" for k in PERIODS) + " FROM bike_days"

_SERIES_CTE = """
series AS (
  SELECT station_id, dteday, max(cnt) AS value,
         CAST(row_number() OVER (PARTITION BY station_id ORDER BY dteday) - 1 AS INTEGER) AS t
  FROM bike_days GROUP BY station_id, dteday)
"""

LAG_FEATURES_SQL = f"""
WITH {_SERIES_CTE}
SELECT s.station_id, s.dteday, s.t, CAST(k AS INTEGER) AS lag, p.value
FROM series s, (SELECT unnest(range(40)) AS k) ks
LEFT JOIN series p ON p.station_id = s.station_id AND p.t = s.t - ks.k
"""

AUTOCORRELATION_SQL = f"""
WITH {_SERIES_CTE},
c AS (SELECT station_id, t, value - avg(value) OVER (PARTITION BY station_id) AS d,
             count(*) OVER (PARTITION BY station_id) AS n FROM series),
k AS (SELECT unnest(range(41)) AS lag),
s AS (SELECT c.station_id, k.lag, max(c.n) AS n,
             (SELECT sum(a.d * b.d) FROM c a JOIN c b ON a.station_id = b.station_id AND b.t = a.t - k.lag
              WHERE a.station_id = c.station_id) AS num,
             (SELECT sum(a.d * a.d) FROM c a WHERE a.station_id = c.station_id) AS den
      FROM c, k GROUP BY c.station_id, k.lag),
a AS (SELECT station_id, CAST(lag AS INTEGER) AS lag, n,
             CASE WHEN den = 0 THEN NULL ELSE coalesce(num, 0) / den END AS acf FROM s)
SELECT station_id, lag, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(
         sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER (PARTITION BY station_id ORDER BY lag
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM a
"""

SEASONAL_SQL = f"""
WITH {_SERIES_CTE},
tr AS (
  SELECT station_id, t, dteday, CAST(value AS DOUBLE) AS observed,
         CASE WHEN t >= 15 AND t <= count(*) OVER (PARTITION BY station_id) - 16 THEN
           (sum(value) OVER (PARTITION BY station_id ORDER BY t ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING)
            - 0.5 * lag(value, 15) OVER (PARTITION BY station_id ORDER BY t)
            - 0.5 * lead(value, 15) OVER (PARTITION BY station_id ORDER BY t)) / 30 END AS trend
  FROM series),
ph AS (SELECT station_id, t % 30 AS phase, avg(observed - trend) AS s FROM tr WHERE trend IS NOT NULL GROUP BY ALL),
sc AS (SELECT station_id, phase, s - avg(s) OVER (PARTITION BY station_id) AS seasonal FROM ph)
SELECT tr.station_id, tr.t, tr.dteday, tr.observed, tr.trend, sc.seasonal, tr.observed - tr.trend - sc.seasonal AS resid
FROM tr LEFT JOIN sc ON sc.station_id = tr.station_id AND sc.phase = tr.t % 30
"""

SPECTRUM_SQL = f"""
WITH {_SERIES_CTE},
n AS (SELECT station_id, count(*) AS n FROM series GROUP BY station_id)
SELECT s.station_id, CAST(k AS INTEGER) AS harmonic,
       2.0 / max(n.n) * sqrt(pow(sum(s.value * cos(2 * pi() * ((k * s.t) % n.n) / n.n)), 2)
                           + pow(sum(s.value * sin(2 * pi() * ((k * s.t) % n.n) / n.n)), 2)) AS amplitude
FROM series s JOIN n ON n.station_id = s.station_id, (SELECT unnest(range(1, 40)) AS k)
GROUP BY s.station_id, k
"""
