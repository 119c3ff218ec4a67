"""Reports refreshed by batches of ratings, and tag texts of bounded length."""

from __future__ import annotations

from collections import Counter

import pytest
from comparison import assert_same, duck, rows_of
from pyspark.sql import functions as F

from tessera.plans import films, reports
from tessera.session import fresh_path


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refreshed_reports_equal_a_full_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(reports.film_reports_refresh_job(spark, data_dir), duck(data_dir), reports.REPORTS_REFRESH_SQL)


def test_replaced_ratings_leave_the_reports_once_even_after_a_stop(spark, monkeypatch):
    catalogue = spark.createDataFrame([(1, "Dune (2000)", "Sea|Sea"), (2, "No year", None)], "movie_id long, title string, genres string")
    folder, day = fresh_path(spark, "reports-test"), 86_400

    def feed(*rows):
        return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")

    def found():
        return {(r.report, r.item): (r.n_ratings, r.min_rating, r.avg_rating, r.max_rating) for r in reports.read_reports(spark, folder).collect()}

    reports.refresh_reports(catalogue, feed((7, 1, 0.5, day), (8, 1, 4.0, day), (8, 2, 3.0, day), (8, 3, 3.0, day)), folder, "a")
    assert found()[("title", "Dune")] == (2, 0.5, 2.25, 4.0) and found()[("genre", "Sea")] == (4, 0.5, 2.25, 4.0)
    assert found()[("lag", None)] == (1, 3.0, 3.0, 3.0)

    second = feed((7, 1, 5.0, 400 * day), (8, 1, 1.0, 0), (8, 2, None, 9 * day))
    commit = reports.write_change

    def stop_before_ratings(session, path, *rest):
        if path.endswith("/ratings"):
            raise RuntimeError("stopped")
        commit(session, path, *rest)

    monkeypatch.setattr(reports, "write_change", stop_before_ratings)
    with pytest.raises(RuntimeError, match="stopped"):
        reports.refresh_reports(catalogue, second, folder, "b")
    monkeypatch.setattr(reports, "write_change", commit)
    for batch in ("b", "b", "the same again"):
        reports.refresh_reports(catalogue, second, folder, batch)
        assert found() == {("title", "Dune"): (2, 4.0, 4.5, 5.0), ("genre", "Sea"): (4, 4.0, 4.5, 5.0), ("lag", "-30"): (1, 4.0, 4.0, 4.0),
                           ("lag", "-29"): (1, 5.0, 5.0, 5.0), ("title", "No year"): (1, 3.0, 3.0, 3.0), ("lag", None): (1, 3.0, 3.0, 3.0)}


def test_tag_text_parts_are_bounded_and_whole(spark, odd):
    viewers = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "quiet"), (5, "none")], "user_id long, email string")
    rows = [(1 + i % 3, "x" * (i * 7 % 23)) for i in range(400)] + [(1, "y" * 10), (1, "y" * 9), (2, "y" * 70), (4, None), (4, None), (3, None)]
    tags = spark.createDataFrame(rows, "user_id long, tag string")
    email = {r.user_id: r.email for r in viewers.collect()}
    want = {}
    for user, tag in rows:
        want.setdefault(email[user], []).extend([] if tag is None else [tag])
    got = {}
    for r in reports.tag_text_parts(viewers, tags, limit=20).orderBy("part").collect():
        got.setdefault(r.email, []).append(r)
    assert set(got) == {"a", None, "quiet"}
    for group, parts in got.items():
        assert [p.part for p in parts] == list(range(1, len(parts) + 1))
        assert all(len(p.tags) <= 20 or p.n_tags == 1 for p in parts)
        assert sum(p.n_tags for p in parts) == len(want[group])
        assert len(parts) <= 1 + 2 * len(" ".join(want[group])) / 20
        assert Counter(" ".join(p.tags for p in parts).split(" ")) == Counter(" ".join(want[group]).split(" "))

    whole = films.viewer_tag_text_report(spark, odd).select("email", F.length("tags"))
    parts = reports.viewer_tag_text_parts(spark, odd).groupBy("email").agg(F.sum(F.length("tags") + 1) - 1)
    assert rows_of(parts) == rows_of(whole)
