"""Forecasts of bike rentals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import rentals
from tessera.session import fresh_path

KEYS = ["station_id", "instant", "dteday"]


def test_forecasts_beat_the_baseline_and_never_see_the_last_days(spark, sf001):
    days = spark.read.parquet(f"{sf001}/bike_days.parquet")
    got = rentals.bike_rental_forecast_job(spark, sf001)
    errors = rentals.forecast_errors(got).first()
    assert errors.forecast_error <= 0.8 * errors.baseline_error
    ahead = days.where(F.col("dteday") > F.date_sub(days.select(F.max("dteday")).scalar(), 30))
    assert sorted(got.select(*KEYS, "actual").collect()) == sorted(ahead.select(*KEYS, "cnt").collect())

    # Made-up rentals for the days that are forecast, without weather on some, and a station that is new.
    late = ahead.select("instant").distinct().withColumn("late", F.lit(True))
    changed = days.join(late, "instant", "left").withColumn("cnt", F.when(F.col("late"), F.lit(7).cast("long")).otherwise(F.col("cnt"))).drop("late")
    new = ahead.limit(3).withColumn("station_id", F.lit(-1).cast("long")).select(*changed.columns)
    again = {tuple(r[k] for k in KEYS): r for r in rentals.forecast_rentals(changed.unionByName(new), fresh_path(spark, "model")).collect()}
    for r in got.collect():
        same = again[tuple(r[k] for k in KEYS)]
        assert (same.forecast, same.baseline, same.actual) == (pytest.approx(r.forecast), pytest.approx(r.baseline), 7)
    assert not any(station == -1 for station, *_ in again)


def test_forecasts_without_weather_or_recent_days(spark, odd):
    days = spark.read.parquet(f"{odd}/bike_days.parquet")
    last = F.date_sub(days.select(F.max("dteday")).scalar(), 30)
    known = ["season", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed"]
    blank = days.select(*[F.when(F.col("dteday") <= last, F.col(c)).alias(c) if c in known else c for c in days.columns])
    gap = blank.where((F.col("dteday") > last) | (F.col("dteday") <= F.date_sub(last, 40)))
    got = rentals.forecast_rentals(gap, fresh_path(spark, "model")).collect()
    assert len(got) == days.where(F.col("dteday") > last).count() and all(r.forecast >= 0 for r in got)
    mean = {r.station_id: r.m for r in gap.where(F.col("dteday") <= last).groupBy("station_id").agg(F.avg("cnt").alias("m")).collect()}
    assert all(r.baseline == pytest.approx(mean[r.station_id]) for r in got)
