"""Forecasts of daily bike rentals per station, from the calendar and the weather.

One model for all stations learns how busy a day is beside a station's usual day.  What is usual
for a station comes from its latest known days, so the forecasts follow its growth.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups
from tessera.session import fresh_path
from tessera.sources.tables import read_table, written

MEASURED = ["temp", "hum", "windspeed"]
FEATURES = [*MEASURED, "temp_squared", "workingday", "holiday", *[f"weathersit_{k}" for k in (2, 3, 4)],
            *[f"weekday_{k}" for k in range(1, 7)], "years", *[f"{f}_{k}" for k in (1, 2) for f in ("sin", "cos")]]


def _features(days: DataFrame) -> DataFrame:
    """Add the columns of FEATURES, as far as they are known, to the days."""
    year = F.dayofyear("dteday") * F.lit(2 * math.pi / 365.25)
    flags = [F.coalesce((F.col(c) == k).cast("double"), F.lit(0.0)).alias(f"{c}_{k}")
             for c, codes in (("weathersit", (2, 3, 4)), ("weekday", range(1, 7))) for k in codes]
    waves = [wave(year * k).alias(f"{name}_{k}") for name, wave in (("sin", F.sin), ("cos", F.cos)) for k in (1, 2)]
    return days.select(
        "station_id", "instant", "dteday", "cnt", *[F.col(c).cast("double").alias(c) for c in MEASURED],
        (F.col("temp") * F.col("temp")).alias("temp_squared"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("workingday", "holiday")],
        *flags, (F.unix_date("dteday") / 365.25).alias("years"), *waves)


def fit_busyness(days: DataFrame) -> PipelineModel:
    """Learn the logarithm of a day's rentals beside its station's mean.

    Weather and calendar multiply what a station has, so their effects add up in logarithms.  Missing
    measurements count as the column's mean, missing codes as ordinary days.
    """
    usual = days.groupBy("station_id").agg(F.log1p(F.avg("cnt")).alias("usual"))
    rows = attach_groups(_features(days), usual, ["station_id"]).withColumn("label", F.log1p("cnt") - F.col("usual"))
    measured = [*MEASURED, "temp_squared"]
    filled = [f"{c}_filled" for c in measured]
    return Pipeline(stages=[
        Imputer(inputCols=measured, outputCols=filled),
        VectorAssembler(inputCols=[*filled, *[c for c in FEATURES if c not in measured]], outputCol="features"),
        LinearRegression(regParam=1e-4, solver="normal", predictionCol="log_busy")]).fit(rows.where("label IS NOT NULL"))


def forecast_rentals(days: DataFrame, model_path: str, horizon: int = 30, recent: int = 28) -> DataFrame:
    """Forecast the rentals of the last ``horizon`` days of the table from the days before.

    The fitted model is stored at ``model_path``.  A station's level is that of its ``recent`` days before
    the forecast, or of all its earlier days if it has none there.  Stations without earlier days have
    no forecast.  ``baseline`` is the plain mean of the same days.
    """
    last = F.date_sub(days.select(F.max("dteday")).scalar(), horizon)
    fit_busyness(days.where(F.col("dteday") <= last)).write().save(model_path)
    rated = PipelineModel.load(model_path).transform(_features(days)).select(
        "station_id", "instant", "dteday", "cnt", F.exp("log_busy").alias("busy"))
    rated = written(rated.withColumn("ahead", F.col("dteday") > last).withColumn("near", F.col("dteday") > F.date_sub(last, recent)), "busy-days")

    def nearby(aggregate, column):
        """The aggregate over the recent days, or over all of them if there are none."""
        return F.coalesce(aggregate(F.when(F.col("near"), F.col(column))), aggregate(column))

    levels = rated.where(~F.col("ahead")).groupBy("station_id").agg(
        nearby(F.avg, "cnt").alias("baseline"), nearby(F.avg, "busy").alias("usual_busy"))
    forecast = F.col("baseline") * F.col("busy") / F.col("usual_busy")
    return attach_groups(rated.where("ahead"), levels, ["station_id"]).select(
        "station_id", "instant", "dteday", F.col("cnt").alias("actual"), forecast.alias("forecast"), "baseline")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Total absolute error of the forecasts and of the baseline, as one row."""
    return forecasts.agg(*[F.sum(F.abs(F.col("actual") - F.col(c))).alias(f"{c}_error") for c in ("forecast", "baseline")])


def bike_rental_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every station's last 30 days, and store the model and the total errors beside the forecasts."""
    folder = fresh_path(spark, "rental-forecast")
    forecasts = written(forecast_rentals(read_table(spark, data_dir, "bike_days"), f"{folder}/model"), "rental-forecasts")
    forecast_errors(forecasts).write.parquet(f"{folder}/errors")
    return forecasts
