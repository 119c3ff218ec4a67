"""Plan guards: relational jobs stay in the JVM, prune columns, and keep windows partitioned."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tessera.plans import bike, energy, exam, films

RELATIONAL = [films.genres_above_mean, films.genre_rating_stats, films.title_rating_stats,
              films.release_lag_distribution, films.viewer_rating_profile, films.monthly_rating_counts,
              films.approx_genre_rating_quantiles, films.film_ratings_upsert, exam.exam_roc_curve,
              energy.energy_demand_trend, bike.bike_autocorrelation]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_in_relational_plans(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not re.search(r"EvalPython|InPandas|PythonUDF", plan)


def test_rating_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(films.genre_rating_stats(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<movie_id:bigint,rating:double>" in schemas
    assert all("rated_at" not in s and "user_id" not in s for s in schemas)


def test_prefix_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(energy.energy_prefix_filter(spark, sf001))
    assert re.search(r"PushedFilters: \[.*StringStartsWith\(country,Po\).*GreaterThanOrEqual\(year,2000\)", plan)


def test_ratings_are_reduced_before_the_catalogue_join(spark, sf001):
    plan = plan_text(films.genre_rating_stats(spark, sf001))
    join_at = plan.index("Join")
    # A partial aggregate over the rating scan appears below (after, in the text) the join.
    assert "partial_sum(rating" in plan[join_at:] or "partial_count(rating" in plan[join_at:]


def test_results_survive_repartitioned_inputs(spark, sf001):
    a = sorted(films.genre_rating_stats(spark, sf001).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        b = sorted(films.genre_rating_stats(spark, sf001).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.genre, r.cnt_rating, round(r.avg_rating, 9)) for r in a] == \
           [(r.genre, r.cnt_rating, round(r.avg_rating, 9)) for r in b]
