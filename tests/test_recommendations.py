"""Film recommendations: how often the costly comparison of films is made."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.overlap import overlapping_sets
from tessera.plans import films


def test_films_are_compared_once(spark, monkeypatch):
    passed = spark.sparkContext.accumulator(0)

    def seen(item):
        passed.add(1)
        return True

    monkeypatch.setattr(films, "overlapping_sets",
                        lambda *args: overlapping_sets(*args).where(F.udf(seen, "boolean")("item")))
    # Made-up ratings: users 0 to 3 admire films 0 to 4, user 4 all of these but film 4.
    ratings = spark.range(24).selectExpr("id div 5 as user_id", "id % 5 as movie_id", "5.0D as rating", "1L as rated_at")
    catalogue = spark.range(5).selectExpr("id as movie_id", "concat('film ', id) as title")
    found = films.recommended_films(catalogue, ratings).collect()
    assert [tuple(r) for r in found] == [(4, 1, 4, "film 4", 3.2, 4)]
    assert passed.value == 5 * 4
