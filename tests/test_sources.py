"""CSV round trips, the keyed ratings table and the streaming jobs."""

from __future__ import annotations

import glob
import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tessera.plans import films
from tessera.session import fresh_path
from tessera.sources import keyed
from tessera.sources.keyed import read_keyed, write_change
from tessera.sources.tables import written
from tessera.streaming import ratings as rating_streams


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


# Made-up text values that are awkward for CSV: quotes, separators, line breaks, padding.
ODD_TEXT = [
    (1, "it's 'quoted'", "a|b"), (2, 'say "hi", then go', None), (3, "line\nbreak", ""),
    (4, "  padded  ", "Drama|"), (5, "back\\slash, comma", "x"), (6, "«Łódź» — „tak” …", "y"),
]


def test_upsert_is_idempotent_and_order_free(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/film_ratings.parquet")
    path = fresh_path(spark, "upsert-test")
    first = films.upsert_ratings(spark, path, feed)
    again = films.upsert_ratings(spark, path, feed)
    assert sorted(first.collect()) == sorted(again.collect())
    reversed_feed = feed.orderBy(F.col("rated_at").desc()).repartition(3)
    alt = films.merge_ratings(None, reversed_feed.limit(10_000_000))
    assert sorted(alt.collect()) == sorted(first.collect())


def _stage(spark, df, folder, chunks):
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    ids = sorted(r._pos for r in ordered.select("_pos").collect())
    for i in range(chunks):
        lo, hi = ids[i * n // chunks], ids[min((i + 1) * n // chunks, n) - 1]
        ordered.where(F.col("_pos").between(lo, hi)).drop("_pos").coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_a_restart_and_equal_batch_results(spark, sf0001):
    ratings = spark.read.parquet(f"{sf0001}/film_ratings.parquet")
    src, ck, table = fresh_path(spark, "src"), fresh_path(spark, "ck"), fresh_path(spark, "table")
    ck2, table2 = fresh_path(spark, "ck2"), fresh_path(spark, "table2")
    halves = ratings.randomSplit([0.5, 0.5], seed=1)
    for half in halves:
        _stage(spark, half, src, 2)
        rating_streams.monthly_counts_query(spark, src, ck, table, files_per_batch=1).awaitTermination()
        rating_streams.film_stats_query(spark, src, ck2, table2, files_per_batch=1).awaitTermination()
    monthly = sorted(tuple(r) for r in rating_streams.read_monthly_counts(spark, table).collect())
    batch = sorted(tuple(r) for r in films.monthly_counts(ratings).collect())
    assert monthly == batch
    stats = {r.movie_id: r for r in rating_streams.read_film_stats(spark, table2).collect()}
    want = {r.movie_id: r for r in ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n"), F.avg("rating").alias("avg")).collect()}
    assert set(stats) == set(want)
    assert all(stats[k].n_ratings == want[k].n for k in want)
    assert all((stats[k].avg_rating is None and want[k].avg is None)
               or stats[k].avg_rating == pytest.approx(want[k].avg) for k in want)


def test_keyed_table_skips_half_written_and_repeated_changes(spark):
    path = fresh_path(spark, "keyed-test")
    write_change(spark, path, ["k"], spark.createDataFrame([(k, "old") for k in range(50)], "k long, v string"), batch="a 0")
    change = spark.createDataFrame([(k, "new") for k in range(40, 60)], "k long, v string")
    # Made-up remains of a change whose job stopped before its commit.
    change.limit(3).write.parquet(f"{path}/change-2-lost")
    assert {r.v for r in read_keyed(spark, path, ["k"]).collect()} == {"old"}
    for rows in (change, change.withColumn("v", F.lit("repeated"))):
        write_change(spark, path, ["k"], rows, batch="a 1")
        got = {r.k: r.v for r in read_keyed(spark, path, ["k"]).collect()}
        assert got == {k: "new" if k >= 40 else "old" for k in range(60)}


def test_keyed_table_keeps_the_changes_of_all_writers(spark, monkeypatch):
    monkeypatch.setattr(keyed, "WHOLE_EVERY", 3)
    path, meet = fresh_path(spark, "writers-test"), Barrier(4)

    def add(writer: int) -> None:
        started = []

        def more(current):
            if not started:
                meet.wait()  # all writers have read the same table
            started.append(1)
            seen = {r.k: r.n for r in current.collect()} if current is not None else {}
            return spark.createDataFrame([(None, seen.get(None, 0) + 1), (writer, 1)], "k long, n long")

        write_change(spark, path, ["k"], more)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(4)))
    assert {tuple(r) for r in read_keyed(spark, path, ["k"]).collect()} == {(None, 4), (0, 1), (1, 1), (2, 1), (3, 1)}


def test_late_ratings_count_in_a_side_table(spark):
    limit, at = rating_streams.LATENESS, 1_500_000_000
    rows = [(k, at + late, 1, 1, None if k % 5 == 0 else 3.0, at) for k, late in
            enumerate([limit - 1, limit, limit + 1, -50, 0, 2 * limit] * 4)] + [(99, at + 3 * limit, 1, 1, 4.0, at + 2 * limit - 1)]
    src, ck, table = (fresh_path(spark, f"late-{name}") for name in ("source", "progress", "table"))
    for part in (rows[:7], rows[7:]):  # stopped and started again
        spark.createDataFrame(part + part[:1], rating_streams.ARRIVAL_SCHEMA).write.mode("append").parquet(src)
        rating_streams.punctual_counts_query(spark, src, ck, table, files_per_batch=1).awaitTermination()
    both = {tuple(r) for r in rating_streams.read_months_with_late(spark, table).collect()}
    assert both == {(2017, 7, 18, 8), (2019, 9, 0, 1)}
    assert {tuple(r) for r in rating_streams.read_late_counts(spark, table).collect()} == {(2017, 7, 8), (2019, 9, 1)}
    assert {tuple(r) for r in rating_streams.read_punctual_counts(spark, table).collect()} == {(2017, 7, 18)}


def test_genre_flags_can_be_written(spark, sf0001):
    flags = written(films.genre_flags(spark.read.parquet(f"{sf0001}/films.parquet")), "flags-test")
    assert len({c.lower() for c in flags.columns}) == len(flags.columns) > 2
