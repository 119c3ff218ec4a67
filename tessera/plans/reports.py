"""Film reports that follow their tables as they grow: refreshed by each batch of ratings, or in bounded parts.

The refreshed reports rest on two keyed tables below one folder: the current ratings, and how many of
them have each rating value per report and item.  Ratings have ten values, so these counts also
tell the smallest and largest rating that is left when another one replaces it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.epoch import epoch_to_utc
from tessera.functions.genres import genre_list
from tessera.functions.titles import lenient_title_year
from tessera.operators.attach import attach_groups
from tessera.operators.ordering import with_positions
from tessera.plans.films import latest_ratings
from tessera.session import fresh_path
from tessera.sources.keyed import read_keyed, write_change
from tessera.sources.tables import read_table, written

RATING_KEYS = ["user_id", "movie_id"]
COUNT_KEYS = ["report", "item", "rating"]


def _report_items(films: DataFrame, changes: DataFrame) -> DataFrame:
    """(report, item, rating, n): the changes per film, rating and year as changes of the reports' items."""
    title, year = lenient_title_year(F.col("title"))

    def item(report, value):
        return F.struct(F.lit(report).alias("report"), value.cast("string").alias("item"))

    genres = F.transform(F.coalesce(genre_list(F.col("genres")), F.array().cast("array<string>")), lambda g: item("genre", g))
    known = films.select("movie_id", genres.alias("genres"), title.alias("name"), F.when(year != "", year.cast("int")).alias("released"))
    items = F.concat(F.array(item("title", F.col("name")), item("lag", F.col("year") - F.col("released"))), "genres")
    return (changes.join(known, "movie_id").select("rating", "n", F.inline(items))
            .groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n")).where("n <> 0"))


def refresh_reports(films: DataFrame, feed: DataFrame, folder: str, batch: str) -> None:
    """Apply a batch of ratings to the current ratings and the report counts in ``folder``.

    Counts change by the ratings that the batch adds or replaces; no report is computed again.  The
    counts are committed first, then the ratings, both under the name of the batch.  A batch that
    stopped between the two finds the same changes again and commits only the second.  Repeated
    batches change nothing.  Batches must be applied one at a time, with a stopped one repeated first.
    """
    spark = feed.sparkSession
    current = read_keyed(spark, f"{folder}/ratings", RATING_KEYS)
    value = F.struct("rated_at", "rating")
    latest = latest_ratings(feed).select(*RATING_KEYS, value.alias("new"))
    if current is None:
        changed = latest.withColumn("old", F.lit(None).cast(latest.schema["new"].dataType))
    else:
        changed = (latest.join(current.select(*RATING_KEYS, value.alias("old")), RATING_KEYS, "left")
                   .where(F.col("old").isNull() | (F.col("new") > F.col("old"))))
    changed = written(changed, "changed-ratings")

    signed = F.array(F.struct("new.*", F.lit(1).alias("n")), F.struct("old.*", F.lit(-1).alias("n")))
    per_film = (changed.select("movie_id", F.inline(signed)).where("rating IS NOT NULL")
                .groupBy("movie_id", "rating", F.year(epoch_to_utc(F.col("rated_at"))).alias("year")).agg(F.sum("n").alias("n")))
    changes = _report_items(films, per_film)

    def counted(counts: DataFrame | None) -> DataFrame:
        if counts is None:
            return changes
        same = reduce(lambda a, b: a & b, [changes[c].eqNullSafe(counts[c]) for c in COUNT_KEYS])
        return changes.join(counts, same, "left").select(
            *[changes[c] for c in COUNT_KEYS], (changes["n"] + F.coalesce(counts["n"], F.lit(0))).alias("n"))

    write_change(spark, f"{folder}/counts", COUNT_KEYS, counted, batch)
    write_change(spark, f"{folder}/ratings", RATING_KEYS, changed.select(*RATING_KEYS, "new.rating", "new.rated_at"), batch)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per title, genre and years since release, of the current ratings in ``folder``."""
    n = F.sum("n")
    return (read_keyed(spark, f"{folder}/counts", COUNT_KEYS).where("n > 0").groupBy("report", "item")
            .agg(n.alias("n_ratings"), F.min("rating").alias("min_rating"),
                 (F.sum(F.col("rating") * F.col("n")) / n).alias("avg_rating"), F.max("rating").alias("max_rating")))


def tag_text_parts(viewers: DataFrame, tags: DataFrame, limit: int = 10_000) -> DataFrame:
    """Each email's non-NULL tags as texts of at most ``limit`` characters; a longer tag is a text of its own.

    Tags of half the limit or more come first and form a part each.  The others are laid end to end,
    and those that start in the same half of the limit share a part.  Emails may be NULL; one without
    any non-NULL tag has an empty part.
    """
    half = limit // 2
    given = written(attach_groups(tags.select("user_id", "tag"), viewers.select("user_id", "email"), ["user_id"]).select("email", "tag"), "email-tags")
    size = F.length("tag") + 1
    sized = given.where("tag IS NOT NULL").select(
        "email", "tag", F.when(size <= half, size).otherwise(0).alias("small"), (size > half).cast("int").alias("large"))
    placed = with_positions(sized, [("large", False), ("tag", True)], ["email"], running_sums=["small", "large"])
    shared = F.when(F.col("large") == 0, F.floor((F.col("cum_small") - F.col("small")) / half) + 1).otherwise(0)
    parts = (placed.groupBy("email", (F.col("cum_large") + shared).cast("int").alias("part"))
             .agg(F.concat_ws(" ", F.collect_list("tag")).alias("tags"), F.count("*").alias("n_tags")))
    silent = given.groupBy("email").agg(F.count("tag").alias("n_tags")).where("n_tags = 0")
    return parts.unionByName(silent.select("email", F.lit(1).alias("part"), F.lit("").alias("tags"), "n_tags"))


# ================================================================= registered jobs

def film_reports_refresh_job(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Reports per title, genre and release lag, kept current while ratings arrive in batches."""
    films, feed, folder = read_table(spark, data_dir, "films"), read_table(spark, data_dir, "film_ratings"), fresh_path(spark, "reports")
    for batch in range(batches):
        refresh_reports(films, feed.where(F.pmod(F.xxhash64("user_id", "movie_id", "rated_at"), F.lit(batches)) == batch), folder, str(batch))
    return read_reports(spark, folder)


def viewer_tag_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tags written under each email address, as texts of bounded length."""
    return tag_text_parts(read_table(spark, data_dir, "viewers"), read_table(spark, data_dir, "film_tags"))


# ---------------------------------------------------------------- oracle SQL (DuckDB)

REPORTS_REFRESH_SQL = r"""
WITH valid AS (
  SELECT * FROM film_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
latest AS (
  SELECT movie_id, rating, rated_at FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
named AS (
  SELECT movie_id, genres, regexp_extract(title, '(?s)^(.*?)\s*\(([0-9]{4})\)', 1) AS name, title,
         CAST(nullif(regexp_extract(title, '(?s)^(.*?)\s*\(([0-9]{4})\)', 2), '') AS INT) AS released
  FROM films),
items AS (
  SELECT 'title' AS report, CASE WHEN name <> '' THEN name ELSE title END AS item, rating FROM latest JOIN named USING (movie_id)
  UNION ALL
  SELECT 'genre', unnest(string_split(genres, '|')), rating FROM latest JOIN named USING (movie_id)
  UNION ALL
  SELECT 'lag', CAST(year(make_timestamp(rated_at * 1000000)) - released AS VARCHAR), rating FROM latest JOIN named USING (movie_id))
SELECT report, item, count(*) AS n_ratings, min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating
FROM items GROUP BY report, item
"""
