"""Rankings, model studies and forecasts against direct computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tessera.operators.linear import line_fit
from tessera.plans import bike, energy, films


def test_best_films_of_every_genre(spark):
    # Made-up ratings of four films; the third has too few.
    catalogue = spark.createDataFrame([(1, "a", "X|Y|X"), (2, "b", "X"), (3, "c", "X"), (4, "d", None)],
                                      "movie_id long, title string, genres string")
    ratings = spark.createDataFrame([(1, 3.0)] * 4 + [(2, 3.0)] * 5 + [(3, 5.0)] * 2 + [(4, 5.0)] * 9 + [(3, None)] * 5,
                                    "movie_id long, rating double")
    got = films.genre_best_films(catalogue, ratings, over=3, top=10).collect()
    assert {(r.genre, r["rank"], r.movie_id, r.cnt_rating) for r in got} == {("X", 1, 2, 5), ("X", 2, 1, 4), ("Y", 1, 1, 4)}


def test_refitted_regressors(spark, sf001):
    days = spark.read.parquet(f"{sf001}/bike_days.parquet")
    rows = defaultdict(list)
    for r in bike.fitted_regressors(days).collect():
        rows[r.model].append((r.actual, r.prediction))
    actual = np.array([r.cnt for r in days.collect()], dtype=float)
    assert set(rows) == {"elastic_net", "linear", "tree", "forest", "boosted"}
    errors = {}
    for model, pairs in rows.items():
        y, p = np.array(pairs, dtype=float).T
        errors[model] = ((y - p) ** 2).sum()
        assert len(y) == len(actual)
        if model in ("elastic_net", "linear", "tree"):
            assert p.mean() == pytest.approx(actual.mean(), rel=1e-6)
        if model in ("tree", "forest"):
            assert actual.min() <= p.min() and p.max() <= actual.max()
    assert errors["linear"] <= errors["elastic_net"]


def test_demand_forecast(spark):
    # Made-up countries: two with equal growth, one that shrinks, one without demand.
    rows = [(c, 2000 + t, base + step * t) for c, base, step in [("a", 10.0, 2.0), ("b", 50.0, 2.0), ("c", 90.0, -1.0)] for t in range(20)]
    panel = spark.createDataFrame([*rows, ("d", 2001, None)], "country string, year int, electricity_demand double")
    got = {r.country: r for r in energy.demand_forecast(panel).collect()}
    assert set(got) == {"a", "b", "c"} and got["c"].growth_rank == 3 and {got["a"].growth_rank, got["b"].growth_rank} <= {1, 2}
    assert (got["b"].last_year, got["b"].last_demand) == (2019, 88.0) and got["b"].r2 is not None


def test_backtest_equals_a_fit_per_year(spark, odd):
    panel = spark.read.parquet(f"{odd}/energy_panel.parquet").select("country", "year", "electricity_demand")
    # Made-up countries: one with equal demands, and one with a gap.
    panel = panel.union(spark.createDataFrame([("same", 2000 + t, 0.1) for t in range(9)]
                                              + [("gap", t, t / 7) for t in (1990, 1991, 1991, 2005)], panel.schema))
    found = energy.demand_backtest(panel).collect()
    known = [r for r in panel.where("electricity_demand is not null").collect()]
    tested = {(r.country, r.year) for r in known if any(o.country == r.country and o.year < r.year for o in known)}
    assert {(r.country, r.year) for r in found} == tested and len(found) == len(tested)
    cases = [(f"{r.country} {r.year}", o.year, o.electricity_demand) for r in found for o in known if o.country == r.country and o.year < r.year]
    fits = {f.case: f for f in line_fit(spark.createDataFrame(cases, "case string, year int, demand double"), ["case"], "year", "demand",
                                        *energy.TREND_SETTINGS).collect()}
    for r in found:
        fit = fits[f"{r.country} {r.year}"]
        assert r.forecast == pytest.approx(fit.intercept + fit.slope * r.year, rel=1e-6, abs=1e-6)
        last = max(o.year for o in known if o.country == r.country and o.year < r.year)
        mean = lambda year: np.mean([o.electricity_demand for o in known if (o.country, o.year) == (r.country, year)])
        assert (r.actual, r.last_known) == (pytest.approx(mean(r.year)), pytest.approx(mean(last)))
        assert r.country != "same" or r.forecast == r.last_known


def test_every_day_takes_part_in_the_bike_models(spark, odd):
    days = spark.read.parquet(f"{odd}/bike_days.parquet")
    assert days.where("hum is null or weathersit is null").count() > 0
    for rows in (bike.feature_frame(days), bike.encoded_features(days)[0]):
        assert rows.count() == days.count() and rows.dropna().count() == days.count()
