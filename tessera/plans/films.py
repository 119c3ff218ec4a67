"""Film-rating analytics: catalogue parsing, rating statistics and user reports.

Inputs are the tables ``films`` (movie_id, title, genres), ``film_ratings`` (user_id,
movie_id, rating, rated_at), ``film_tags`` (user_id, movie_id, tag, tagged_at) and
``viewers`` (user_id, fore_name, sur_name, email) below one data folder.

The rating table is by far the largest and is skewed towards a few films, so every job
that joins it to the catalogue first reduces it per film (see ``operators.ratings``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.epoch import epoch_to_utc, strip_space, text_seconds
from tessera.functions.genres import NO_GENRES, genre_list
from tessera.functions.titles import lenient_title_year, strict_title_year
from tessera.operators.attach import attach_groups
from tessera.operators.histogram import histogram
from tessera.operators.overlap import overlapping_sets
from tessera.operators.ratings import merged_stats, totals_by
from tessera.operators.sampling import sample_copies
from tessera.session import fresh_path
from tessera.sources.keyed import read_keyed, write_change
from tessera.sources.tables import read_table, written

# Valid ratings are the half steps 0.5, 1.0, ..., 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Salt buckets per user when concatenating tag texts.
TAG_TEXT_SALTS = 32


def _films(spark, data_dir):
    return read_table(spark, data_dir, "films")


def _ratings(spark, data_dir):
    return read_table(spark, data_dir, "film_ratings")


# ---------------------------------------------------------------- catalogue parsing

def title_year_strict(films: DataFrame) -> DataFrame:
    """(movie_id, title, year) with the strict split of each title."""
    name, year = strict_title_year(F.col("title"))
    return films.select("movie_id", name.alias("title"), year.alias("year"))


def title_year_lenient(films: DataFrame) -> DataFrame:
    """(movie_id, title, year) with the lenient split of each title."""
    title, year = lenient_title_year(F.col("title"))
    return films.select("movie_id", title.alias("title"), year.alias("year"))


def genre_rows(films: DataFrame) -> DataFrame:
    """One row per film and genre piece, with its place in the list from 0."""
    return films.select("movie_id", F.posexplode(genre_list(F.col("genres"))).alias("position", "genre"))


def genre_flags(films: DataFrame) -> DataFrame:
    """One row per film with an ``is_<genre>`` boolean per catalogue genre.

    The genre names are discovered with one small distinct aggregate; the flags are then
    a single narrow projection, so the catalogue is not shuffled.
    """
    found = (genre_rows(films).select("genre").distinct()
             .where(F.col("genre") != NO_GENRES).orderBy("genre"))
    lists = films.select("movie_id", genre_list(F.col("genres")).alias("_g"))
    # Column names are the same in any case: genres that differ only in case are numbered.
    flags, taken = [], set()
    for genre in (r.genre for r in found.collect()):
        name, number = f"is_{genre}", 1
        while name.lower() in taken:
            number += 1
            name = f"is_{genre}_{number}"
        taken.add(name.lower())
        flags.append(F.coalesce(F.array_contains("_g", genre), F.lit(False)).alias(name))
    return lists.select("movie_id", *flags)


def distinct_genres(films: DataFrame) -> DataFrame:
    """Distinct genre pieces with the number of films listing each at least once."""
    pieces = genre_rows(films).select("movie_id", "genre").distinct()
    return pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("n_films"))


# ---------------------------------------------------------------- rating statistics

def genre_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """min/avg/max/count of ratings per genre; a rating counts once per genre piece."""
    per_film = totals_by(ratings, "movie_id")
    pieces = films.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
    return (merged_stats(pieces.join(per_film, "movie_id"), "genre")
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("genre")))


def global_mean(ratings: DataFrame) -> DataFrame:
    """Mean, maximum and counts of all ratings as one row."""
    return ratings.agg(
        F.avg("rating").alias("mean_rating"),
        F.max("rating").alias("max_rating"),
        F.count("rating").alias("n_rated"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def genres_above(films: DataFrame, ratings: DataFrame, ascending: bool = False) -> DataFrame:
    """Genre statistics strictly above the mean of all ratings (an uncorrelated scalar)."""
    mean = ratings.select(F.avg("rating")).scalar()
    stats = genre_stats(films, ratings).where(F.col("avg_rating") > mean)
    order = F.col("avg_rating").asc() if ascending else F.col("avg_rating").desc()
    return stats.orderBy(order, F.col("genre"))


def top_genres(films: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k genres with the best mean rating, ranked."""
    best = (genre_stats(films, ratings).where(F.col("avg_rating").isNotNull())
            .orderBy(F.col("avg_rating").desc(), F.col("genre")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("avg_rating").desc(), F.col("genre")))
    return best.select(rank.cast("int").alias("rank"), "genre", "avg_rating")


def title_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Statistics per lenient title, so remakes sharing a name merge; most rated first."""
    per_film = totals_by(ratings, "movie_id")
    titles = title_year_lenient(films).select("movie_id", "title")
    return (merged_stats(titles.join(per_film, "movie_id"), "title")
            .orderBy(F.col("cnt_rating").desc(), F.col("title")))


def title_bands(films: DataFrame, ratings: DataFrame, high: float = 4.5, mid_low: float = 3.5,
                mid_high: float = 4.5, mid_count: int = 200) -> DataFrame:
    """Titles in the bands 'all' (mean >= 0), 'high' and 'mid' (with many ratings)."""
    stats = title_stats(films, ratings)
    avg, cnt = F.col("avg_rating"), F.col("cnt_rating")
    bands = F.filter(F.array(
        F.when(avg >= 0, F.lit("all")),
        F.when(avg >= high, F.lit("high")),
        F.when(avg.between(mid_low, mid_high) & (cnt > mid_count), F.lit("mid")),
    ), lambda b: b.isNotNull())
    return stats.select(F.explode(bands).alias("band"), "title", "avg_rating", "cnt_rating")


def title_mean_histogram(films: DataFrame, ratings: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of the mean rating of each title."""
    means = title_stats(films, ratings).select("avg_rating")
    return histogram(means, "avg_rating", bins, count_name="n_titles")


# ---------------------------------------------------------------- release lags

def release_lags(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating counts per release-to-rating lag in years (NULL when the title has no year).

    Ratings are first counted per (film, rating year), so only one row per film and year
    meets the catalogue.
    """
    per_year = (ratings.select("movie_id", F.year(epoch_to_utc(F.col("rated_at"))).alias("ry"))
                .groupBy("movie_id", "ry").agg(F.count(F.lit(1)).alias("n")))
    _, year = lenient_title_year(F.col("title"))
    years = films.select("movie_id", F.when(year != "", year.cast("int")).alias("release_year"))
    lag = (F.col("ry") - F.col("release_year")).cast("int")
    return (per_year.join(years, "movie_id")
            .groupBy(lag.alias("release_to_rating_year"))
            .agg(F.sum("n").cast("bigint").alias("n_ratings"))
            .orderBy(F.col("release_to_rating_year").asc_nulls_first()))


SUSPECT_LAGS = [-1]


def lag_quarantine(lags: DataFrame) -> DataFrame:
    """Flag lag groups that are suspect: exactly one year before release, or unknown."""
    lag = F.col("release_to_rating_year")
    return lags.select("release_to_rating_year", "n_ratings",
                       (lag.isNull() | lag.isin(SUSPECT_LAGS)).alias("suspect"))


def split_lag_groups(lags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid groups, quarantined groups)."""
    flagged = lag_quarantine(lags)
    return (flagged.where(~F.col("suspect")).drop("suspect"),
            flagged.where(F.col("suspect")).drop("suspect"))


def lag_histogram(lags: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of valid release lags weighted by their rating counts."""
    valid, _ = split_lag_groups(lags)
    return histogram(valid, "release_to_rating_year", bins, weight="n_ratings", count_name="weight")


def lag_sample(films: DataFrame, ratings: DataFrame, target: int = 500, seed: int = 7) -> DataFrame:
    """The lags of about ``target`` of the joined ratings, each kept by a seeded draw.

    Ratings with equal lags are equal here, so the small table of counts is sampled.
    """
    lags = written(release_lags(films, ratings), "lag-counts")
    fraction = F.least(F.lit(1.0), F.lit(float(target)) / lags.select(F.sum("n_ratings")).scalar())
    return sample_copies(lags, "n_ratings", fraction, seed)


# ---------------------------------------------------------------- time parts

def epoch_parts(ratings: DataFrame) -> DataFrame:
    """Rating times as UTC date-time text and padded year, month and day text."""
    text = F.date_format(epoch_to_utc(F.col("rated_at")), "yyyy-MM-dd HH:mm:ss")
    return ratings.select(
        "user_id", "movie_id", "rating", "rated_at", text.alias("datetime"),
        F.substring(text, 1, 4).alias("year"), F.substring(text, 6, 2).alias("month"),
        F.substring(text, 9, 2).alias("day"))


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC year and month, newest first."""
    ts = epoch_to_utc(F.col("rated_at"))
    return (ratings.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def monthly_tag_counts(tags: DataFrame) -> DataFrame:
    """Tags per UTC year and month of their epoch text (NULL when unreadable), newest first."""
    ts = epoch_to_utc(text_seconds(F.col("tagged_at")))
    return (tags.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_tags"))
            .orderBy(F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last()))


def year_month_axis(monthly: DataFrame) -> DataFrame:
    """Monthly counts with a 'yyyy-m' label and the fractional year."""
    return monthly.select(
        "year", "month",
        F.concat(F.col("year").cast("string"), F.lit("-"), F.col("month").cast("string")).alias("label"),
        (F.col("year") + (F.col("month") - 1) / F.lit(12.0)).alias("x"),
        "n_ratings")


# ---------------------------------------------------------------- user reports

def viewer_profile(viewers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and joined-row count per email; ratings are reduced per user first."""
    per_user = totals_by(ratings, "user_id")
    joined = viewers.select("user_id", "email").join(per_user, "user_id")
    return (joined.groupBy("email").agg(
        F.try_divide(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating"),
        F.coalesce(F.sum(F.when(F.col("email").isNotNull(), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("cnt"))
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("email")))


def viewer_tag_counts(viewers: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows per email, counted per user first."""
    per_user = tags.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (viewers.select("user_id", "email").join(per_user, "user_id")
            .groupBy("email").agg(F.sum("n").cast("bigint").alias("n_tags")))


def viewer_tag_text(viewers: DataFrame, tags: DataFrame) -> DataFrame:
    """Each email's non-NULL tags joined by single spaces.

    Tags are first concatenated per user and salt bucket (the salt is a hash of the tag
    row, so even a user holding a large share of all tags is split over many tasks), and
    only the partial texts are shuffled to their email group.  The final text of a group
    is the output itself.
    """
    salt = F.pmod(F.xxhash64("movie_id", "tag", "tagged_at"), F.lit(TAG_TEXT_SALTS))
    # A bucket whose tags are all NULL yields a NULL part, which the final join skips;
    # a group with no non-NULL tag at all still appears, with the empty text.
    partial = (tags.groupBy("user_id", salt.alias("_salt"))
               .agg(F.collect_list("tag").alias("_tags"))
               .select("user_id", F.when(F.size("_tags") > 0, F.concat_ws(" ", "_tags")).alias("_text")))
    return (viewers.select("user_id", "email").join(partial, "user_id")
            .groupBy("email").agg(F.concat_ws(" ", F.collect_list("_text")).alias("tags")))


# ---------------------------------------------------------------- approximate reports

def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Estimate the distinct raters per film by HyperLogLog++ (relative standard error ``rsd``).

    Where there are fewer than ``exact_below`` raters, one collision would be a large error, so these
    films are counted exactly.  Most films have fewer ratings than that and never get registers, which
    take kilobytes a film in every task.
    """
    rows = ratings.select("movie_id", "user_id")
    rated = written(rows.groupBy("movie_id").agg(F.count("*").alias("n")), "rating-counts")
    often = attach_groups(rows, rated.where(F.col("n") >= exact_below).select("movie_id"), ["movie_id"])
    found = written(often.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("n_raters_est"))
                    .where(F.col("n_raters_est") >= exact_below), "raters")
    raters = rows.join(found, rows["movie_id"].eqNullSafe(found["movie_id"]), "left_anti").distinct()
    return (found.unionByName(raters.groupBy("movie_id").agg(F.count("user_id").alias("n_raters_est")))
            .select("movie_id", F.col("n_raters_est").cast("bigint")))


def genre_rating_quantiles(films: DataFrame, ratings: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Quartiles of the genre-exploded ratings, read off exact cumulative counts.

    Ratings take few distinct values, so they are counted per (film, rating), joined to
    the genre pieces, summed per (genre, rating), and each quantile is the smallest
    rating whose cumulative count reaches ceil(q * n).  Every returned value is a rating
    and its rank error is 0, well inside the allowed 0.01 * n + 1.
    """
    per_value = (ratings.where(F.col("rating").isNotNull())
                 .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n")))
    pieces = films.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
    counts = (pieces.join(per_value, "movie_id").groupBy("genre", "rating")
              .agg(F.sum("n").alias("n")))
    w = Window.partitionBy("genre").orderBy("rating")
    cum = (counts.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("n").over(Window.partitionBy("genre"))))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(q)), F.col("rating"))).alias(f"q{int(q * 100)}")
             for q in probs]
    return cum.groupBy("genre").agg(*picks)


def normal_tag(tag):
    """A tag without surrounding white space, lower-cased."""
    return F.lower(strip_space(tag))


def top_tags(tags: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tags after trimming and lower-casing, with exact counts.

    Counting is an ordinary partial aggregation and only the top k rows reach the driver,
    so the count error is 0, inside the allowed eps * N.
    """
    t = normal_tag(F.col("tag"))
    counted = (tags.select(t.alias("tag")).where(F.col("tag").isNotNull() & (F.col("tag") != ""))
               .groupBy("tag").agg(F.count(F.lit(1)).alias("n_est")))
    return counted.orderBy(F.col("n_est").desc(), F.col("tag")).limit(k)


def distinctive_tags(films: DataFrame, tags: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` tags that set each film of the catalogue apart from the others.

    Tags are compared without surrounding white space and in lower case.  A tag scores the number of
    users who gave it to the film, times the logarithm of how rare it is among tagged films.  Ties go to
    more users, then to the tag that comes first.
    """
    given = (attach_groups(tags.select("movie_id", "user_id", normal_tag(F.col("tag")).alias("tag")).where("tag <> ''"),
                           films.select("movie_id").distinct(), ["movie_id"]).distinct()
             .groupBy("movie_id", "tag").agg(F.count("*").alias("n_users")))
    given = written(given, "film-tags")
    tagged = given.select(F.count_distinct("movie_id")).scalar()
    rarity = F.log(tagged / F.col("films"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("score"), F.desc("n_users"), "tag")
    return (attach_groups(given, given.groupBy("tag").agg(F.count("*").alias("films")), ["tag"])
            .withColumn("score", F.round(F.col("n_users") * rarity, 9))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("movie_id", "rank", "tag", "n_users", "score"))


def genre_best_films(films: DataFrame, ratings: DataFrame, over: int = 200, top: int = 10) -> DataFrame:
    """The ``top`` best-rated films of each genre among films with more than ``over`` ratings.

    Ratings are reduced per film first, so only films meet their genres."""
    rated = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("cnt_rating")).where(F.col("cnt_rating") > over))
    pieces = films.select("movie_id", "title", F.explode(F.array_distinct(genre_list(F.col("genres")))).alias("genre"))
    order = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("cnt_rating").desc(), "movie_id")
    ranked = pieces.join(rated, "movie_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("genre", "rank", "movie_id", "title", "avg_rating", "cnt_rating")


def preview(films: DataFrame, n: int = 20, columns=("movie_id", "title")) -> DataFrame:
    """The n rows with the smallest movie_id, numbered; a top-n, not a whole-column collect."""
    first = films.select(*columns).orderBy("movie_id").limit(n)
    return first.select(F.row_number().over(Window.orderBy("movie_id")).cast("int").alias("position"), *columns)


# ---------------------------------------------------------------- keyed current-ratings table

def latest_ratings(feed: DataFrame) -> DataFrame:
    """Each (user, film)'s latest valid rating; the largest value wins a tie on time."""
    valid = feed.where(F.col("rating").isin(VALID_RATINGS) & F.col("rated_at").isNotNull())
    best = F.max(F.struct("rated_at", "rating")).alias("b")
    return (valid.groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at")))


def merge_ratings(current: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge a feed into the current table.  The result does not depend on feed order or
    batching, and merging the same feed again changes nothing."""
    rows = feed.select("user_id", "movie_id", "rating", "rated_at")
    if current is not None:
        rows = current.select("user_id", "movie_id", "rating", "rated_at").unionByName(rows)
    return latest_ratings(rows)


def upsert_ratings(spark: SparkSession, table_path: str, feed: DataFrame) -> DataFrame:
    """Apply a feed to the keyed table at ``table_path`` and return the table.

    Only ratings that are new or better than the stored ones are written.  Several feeds can be
    applied at the same time: one that finds the table changed is merged again with the newer table.
    """
    keys, latest = ["user_id", "movie_id"], latest_ratings(feed)

    def better(current: DataFrame | None) -> DataFrame:
        if current is None:
            return latest
        merged = merge_ratings(current.join(latest.select(*keys), keys, "left_semi"), latest)
        return merged.join(current, merged.columns, "left_anti")

    write_change(spark, table_path, keys, better)
    return read_keyed(spark, table_path, keys)


# ================================================================= registered jobs

def most_similar_films(ratings: DataFrame, admired: float = 4.5, least: int = 3, top: int = 10) -> DataFrame:
    """For each film, the ``top`` films whose admirers overlap most with its own.

    ``ratings`` is a feed of ratings, of which each user's latest valid one of a film counts; a user
    admires a film rated ``admired`` or better.  Pairs with fewer than ``least`` common admirers are
    left out.  Ties go to more common admirers, then to the smaller film number.
    """
    fans = latest_ratings(ratings).where(F.col("rating") >= admired)
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("n_both"), "other")
    return (overlapping_sets(fans, "movie_id", "user_id", least)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("item").alias("movie_id"), "rank", F.col("other").alias("similar_id"), "n_both", "similarity"))


def recommended_films(films: DataFrame, ratings: DataFrame, admired: float = 4.5, top: int = 10) -> DataFrame:
    """For each user, the ``top`` films without a rating of theirs that are most similar to those they admire.

    A film's score is the sum of its similarities to admired films that have it among their most
    similar ones (n_reasons of them).  Only films in the catalogue are recommended.
    """
    current = written(latest_ratings(ratings), "current-ratings")
    catalogue = films.select("movie_id", "title")
    similar = (written(most_similar_films(current, admired), "similar-films")
               .join(catalogue.select(F.col("movie_id").alias("similar_id")), "similar_id", "left_semi"))
    # An admired film has few similar ones, so its admirers meet them without a shuffle by film.
    listed = written(similar.groupBy("movie_id").agg(F.collect_list(F.struct("similar_id", "similarity")).alias("similar")), "similar-lists")
    fans = current.where(F.col("rating") >= admired).select("user_id", "movie_id")
    scored = (attach_groups(fans, listed, ["movie_id"]).select("user_id", F.inline("similar"))
              .groupBy("user_id", F.col("similar_id").alias("movie_id"))
              .agg(F.round(F.sum(F.col("similarity").cast("decimal(38,18)")), 9).cast("double").alias("score"),
                   F.count("*").alias("n_reasons"))
              .join(current.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("n_reasons"), "movie_id")

    def best(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Only the best films get their titles; they are ranked again, as a film may be in the catalogue twice.
    return (best(attach_groups(best(scored), catalogue, ["movie_id"]))
            .select("user_id", "rank", "movie_id", "title", "score", "n_reasons"))


def merge_feeds(spark: SparkSession, table_path: str, feeds: Sequence[DataFrame], batches: int = 3) -> DataFrame:
    """Apply several rating feeds to one keyed table at the same time, each in batches, and return the table.

    Every feed has a writer of its own.  A writer whose table was changed by another one merges its
    batch again, so no feed loses rows, and applying a batch twice changes nothing.
    """
    def apply(feed: DataFrame) -> None:
        for batch in range(batches):
            upsert_ratings(spark, table_path, feed.where(F.pmod(F.xxhash64("user_id", "movie_id", "rated_at"), F.lit(batches)) == batch))

    with ThreadPoolExecutor(len(feeds)) as pool:
        list(pool.map(apply, feeds))
    return read_keyed(spark, table_path, ["user_id", "movie_id"])


def film_title_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and year of titles that end exactly in '(yyyy)'; ('', '') otherwise."""
    return title_year_strict(_films(spark, data_dir))


def film_title_year_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title cut at its first '(yyyy)', keeping the original title when nothing precedes it."""
    return title_year_lenient(_films(spark, data_dir))


def film_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film and pipe-separated genre piece."""
    return genre_rows(_films(spark, data_dir)).select("movie_id", F.col("position").cast("int"), "genre")


def film_genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """A boolean column per catalogue genre, one row per film."""
    return genre_flags(_films(spark, data_dir))


def distinct_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre values with the number of films listing each."""
    return distinct_genres(_films(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per genre, best mean first."""
    return genre_stats(_films(spark, data_dir), _ratings(spark, data_dir))


def genres_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres whose mean rating is strictly above the mean of all ratings."""
    return genres_above(_films(spark, data_dir), _ratings(spark, data_dir)).select("genre", "avg_rating", "cnt_rating")


GENRES_ABOVE_MEAN_SPARK_SQL = """
WITH per_film AS (
  SELECT movie_id, sum(rating) AS sum_rating, count(rating) AS n_rated
  FROM {ratings} GROUP BY movie_id),
pieces AS (
  SELECT movie_id, explode(split(genres, '[|]', -1)) AS genre FROM {films})
SELECT p.genre, try_divide(sum(f.sum_rating), sum(f.n_rated)) AS avg_rating, sum(f.n_rated) AS cnt_rating
FROM pieces p JOIN per_film f ON f.movie_id = p.movie_id
GROUP BY p.genre
HAVING avg_rating > (SELECT avg(rating) FROM {ratings})
ORDER BY avg_rating DESC, genre
"""


def genres_above_mean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report written as Spark SQL over the two tables, passed as named
    relations; the same plan as ``genres_above_mean`` (ratings reduced per film first,
    the global mean an uncorrelated scalar subquery in HAVING)."""
    return spark.sql(GENRES_ABOVE_MEAN_SPARK_SQL, films=_films(spark, data_dir), ratings=_ratings(spark, data_dir))


def genres_above_mean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full statistics of the genres above the global mean, lowest mean first."""
    return genres_above(_films(spark, data_dir), _ratings(spark, data_dir), ascending=True)


def top_three_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three genres with the best mean rating."""
    return top_genres(_films(spark, data_dir), _ratings(spark, data_dir))


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and counts of the whole rating table as one row."""
    return global_mean(_ratings(spark, data_dir))


def title_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per title with the year removed, most rated first."""
    return title_stats(_films(spark, data_dir), _ratings(spark, data_dir))


def title_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles in three overlapping rating bands."""
    return title_bands(_films(spark, data_dir), _ratings(spark, data_dir))


def avg_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram of title mean ratings."""
    return title_mean_histogram(_films(spark, data_dir), _ratings(spark, data_dir))


def release_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings counted by years between release and rating."""
    return release_lags(_films(spark, data_dir), _ratings(spark, data_dir))


def release_lag_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lag group with a suspect flag (-1 or unknown lag), read back from two tables:
    the valid groups and the quarantined ones."""
    lags = written(release_lags(_films(spark, data_dir), _ratings(spark, data_dir)), "lags")
    valid, suspect = split_lag_groups(lags)
    return (written(valid, "valid-lags").withColumn("suspect", F.lit(False))
            .unionByName(written(suspect, "quarantined-lags").withColumn("suspect", F.lit(True))))


def release_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram of valid lags weighted by rating counts."""
    return lag_histogram(release_lags(_films(spark, data_dir), _ratings(spark, data_dir)))


def genre_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated films of every genre among films with more than 200 ratings."""
    return genre_best_films(_films(spark, data_dir), _ratings(spark, data_dir))


def rating_sample_500(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 500 sampled release-to-rating lags for plotting."""
    return lag_sample(_films(spark, data_dir), _ratings(spark, data_dir))


def rating_epoch_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times as UTC date-time text with padded year, month and day parts."""
    return epoch_parts(_ratings(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC year and month, newest first."""
    return monthly_counts(_ratings(spark, data_dir))


def monthly_tag_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags per UTC year and month read from epoch text, newest first."""
    return monthly_tag_counts(read_table(spark, data_dir, "film_tags"))


def year_month_axis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating counts with a 'yyyy-m' label and a fractional year."""
    return year_month_axis(monthly_counts(_ratings(spark, data_dir)))


def viewer_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count per email address."""
    return viewer_profile(read_table(spark, data_dir, "viewers"), _ratings(spark, data_dir))


def viewer_tag_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags written per email address."""
    return viewer_tag_counts(read_table(spark, data_dir, "viewers"), read_table(spark, data_dir, "film_tags"))


def viewer_tag_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tags under each email address as one text."""
    return viewer_tag_text(read_table(spark, data_dir, "viewers"), read_table(spark, data_dir, "film_tags"))


def approx_distinct_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film."""
    return approx_distinct_raters(_ratings(spark, data_dir))


def approx_genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of ratings per genre."""
    return genre_rating_quantiles(_films(spark, data_dir), _ratings(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent normalised tags."""
    return top_tags(read_table(spark, data_dir, "film_tags"))


def films_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 films by key with their titles."""
    return preview(_films(spark, data_dir))


def rating_reports(films: DataFrame, ratings: DataFrame, tags: DataFrame, viewers: DataFrame) -> dict[str, DataFrame]:
    """Every report of the film analytics run, by name."""
    lags = release_lags(films, ratings)
    return {
        "monthly_ratings": monthly_counts(ratings),
        "monthly_tags": monthly_tag_counts(tags),
        "title_stats": title_stats(films, ratings),
        "title_bands": title_bands(films, ratings),
        "genre_stats": genre_stats(films, ratings),
        "genres_above_mean": genres_above(films, ratings),
        "release_lags": lag_quarantine(lags),
        "release_lag_histogram": lag_histogram(lags),
        "viewer_profile": viewer_profile(viewers, ratings),
        "viewer_tag_counts": viewer_tag_counts(viewers, tags),
        "viewer_tag_text": viewer_tag_text(viewers, tags),
    }


def run_rating_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the four film tables, write every report below ``out_dir`` and return one row
    per report with its folder and row count (counted from what was written)."""
    films = _films(spark, data_dir)
    ratings = _ratings(spark, data_dir)
    tags = read_table(spark, data_dir, "film_tags")
    viewers = read_table(spark, data_dir, "viewers")
    def write(item):
        name, report = item
        path = f"{out_dir}/{name}"
        report.write.mode("errorifexists").parquet(path)
        return name, path, spark.read.parquet(path).count()

    # The reports are independent jobs; several are written at once.
    with ThreadPoolExecutor(4) as pool:
        summary = list(pool.map(write, rating_reports(films, ratings, tags, viewers).items()))
    return spark.createDataFrame(summary, "report string, path string, n_rows bigint")


def film_rating_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film analytics run: monthly, title, genre, lag and user reports, written out."""
    return run_rating_reports(spark, data_dir, fresh_path(spark, "film_reports"))


def film_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating feed into a fresh current-ratings table and return the table."""
    return upsert_ratings(spark, fresh_path(spark, "current_ratings"), _ratings(spark, data_dir))


def film_distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most distinctive tags of every film."""
    return distinctive_tags(_films(spark, data_dir), read_table(spark, data_dir, "film_tags"))


def viewer_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every user that they have not rated, by what they admire."""
    return recommended_films(_films(spark, data_dir), _ratings(spark, data_dir))


def rating_feeds_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings from the rating table and the collector's deliveries, merged at the same time."""
    arrivals = read_table(spark, data_dir, "rating_arrivals").select("user_id", "movie_id", "rating", "rated_at")
    return merge_feeds(spark, fresh_path(spark, "merged_ratings"), [_ratings(spark, data_dir), arrivals])


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar films of every film, by all current ratings."""
    return most_similar_films(_ratings(spark, data_dir))


# ---------------------------------------------------------------- oracle SQL (DuckDB)

_STRICT_SQL = r"'(?s)^(.*?)\s*\(([0-9]{4})\)\z'"
_LENIENT_SQL = r"'(?s)^(.*?)\s*\(([0-9]{4})\)'"

SIMILAR_FILMS_SQL = """
WITH fans AS (
  SELECT user_id, movie_id
  FROM (SELECT user_id, movie_id, arg_max(rating, {'at': rated_at, 'rating': rating}) AS rating
        FROM film_ratings WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) GROUP BY ALL)
  WHERE rating >= 4.5),
sizes AS (SELECT movie_id, count(*) AS n FROM fans GROUP BY 1),
pairs AS (
  SELECT a.movie_id AS movie_id, b.movie_id AS similar_id, count(*) AS n_both
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 3),
scored AS (
  SELECT p.*, n_both / (a.n + b.n - n_both) AS similarity
  FROM pairs p JOIN sizes a ON a.movie_id = p.movie_id JOIN sizes b ON b.movie_id = p.similar_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_both DESC, similar_id) AS INT) AS rank,
       similar_id, n_both, similarity
FROM scored QUALIFY rank <= 10
"""

RECOMMENDATIONS_SQL = f"""
WITH alike AS ({SIMILAR_FILMS_SQL}),
current_ratings AS (
  SELECT user_id, movie_id, arg_max(rating, {{'at': rated_at, 'rating': rating}}) AS rating
  FROM film_ratings WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) GROUP BY ALL),
scored AS (
  SELECT c.user_id, s.similar_id AS movie_id, round(sum(s.similarity), 9) AS score, count(*) AS n_reasons
  FROM current_ratings c JOIN alike s ON s.movie_id = c.movie_id WHERE c.rating >= 4.5 GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, n_reasons DESC, movie_id) AS INT) AS rank,
       movie_id, title, score, n_reasons
FROM scored JOIN films USING (movie_id) ANTI JOIN current_ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""

FEEDS_MERGE_SQL = """
SELECT user_id, movie_id, arg_max(rating, {'at': rated_at, 'rating': rating}) AS rating, max(rated_at) AS rated_at
FROM (SELECT user_id, movie_id, rating, rated_at FROM film_ratings
      UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rating_arrivals)
WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) GROUP BY 1, 2
"""

DISTINCTIVE_TAGS_SQL = r"""
WITH given AS (
  SELECT movie_id, tag, count(DISTINCT user_id) AS n_users
  FROM (SELECT movie_id, user_id, lower(regexp_replace(tag, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS tag FROM film_tags)
  WHERE tag <> '' AND movie_id IN (SELECT movie_id FROM films) GROUP BY ALL),
films_with AS (SELECT tag, count(*) AS d FROM given GROUP BY 1),
scored AS (
  SELECT movie_id, tag, n_users, round(n_users * ln((SELECT count(DISTINCT movie_id) FROM given) / d), 9) AS score
  FROM given JOIN films_with USING (tag))
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, n_users DESC, tag) AS INT) AS rank, tag, n_users, score
FROM scored QUALIFY rank <= 5
"""

TITLE_YEAR_STRICT_SQL = f"""
SELECT movie_id, regexp_extract(title, {_STRICT_SQL}, 1) AS title,
       regexp_extract(title, {_STRICT_SQL}, 2) AS year
FROM films
"""

LENIENT_TITLES_CTE = f"""
lenient AS (
  SELECT movie_id,
         CASE WHEN regexp_extract(title, {_LENIENT_SQL}, 1) <> '' THEN regexp_extract(title, {_LENIENT_SQL}, 1)
              ELSE title END AS title,
         regexp_extract(title, {_LENIENT_SQL}, 2) AS year
  FROM films)
"""

TITLE_YEAR_LENIENT_SQL = f"WITH {LENIENT_TITLES_CTE} SELECT movie_id, title, year FROM lenient"

GENRE_ROWS_SQL = """
SELECT movie_id, CAST(unnest(range(len(g))) AS INTEGER) AS position, unnest(g) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS g FROM films WHERE genres IS NOT NULL)
"""

DISTINCT_GENRES_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS n_films FROM ({GENRE_ROWS_SQL}) GROUP BY genre
"""

GENRE_STATS_SQL = f"""
SELECT g.genre, min(r.rating) AS min_rating, avg(r.rating) AS avg_rating, max(r.rating) AS max_rating,
       count(r.rating) AS cnt_rating
FROM ({GENRE_ROWS_SQL}) g JOIN film_ratings r ON r.movie_id = g.movie_id
GROUP BY g.genre
ORDER BY avg_rating DESC NULLS LAST, genre
"""

GENRES_ABOVE_MEAN_SQL = f"""
SELECT genre, avg_rating, cnt_rating FROM ({GENRE_STATS_SQL})
WHERE avg_rating > (SELECT avg(rating) FROM film_ratings)
ORDER BY avg_rating DESC, genre
"""

GENRES_ABOVE_MEAN_STATS_SQL = f"""
SELECT * FROM ({GENRE_STATS_SQL})
WHERE avg_rating > (SELECT avg(rating) FROM film_ratings)
ORDER BY avg_rating, genre
"""

GLOBAL_MEAN_SQL = """
SELECT avg(rating) AS mean_rating, max(rating) AS max_rating, count(rating) AS n_rated, count(*) AS n_rows
FROM film_ratings
"""

TITLE_STATS_SQL = f"""
WITH {LENIENT_TITLES_CTE}
SELECT l.title, min(r.rating) AS min_rating, avg(r.rating) AS avg_rating, max(r.rating) AS max_rating,
       count(r.rating) AS cnt_rating
FROM lenient l JOIN film_ratings r ON r.movie_id = l.movie_id
GROUP BY l.title
ORDER BY cnt_rating DESC, title
"""

TITLE_BANDS_SQL = f"""
WITH s AS ({TITLE_STATS_SQL})
SELECT 'all' AS band, title, avg_rating, cnt_rating FROM s WHERE avg_rating >= 0
UNION ALL SELECT 'high', title, avg_rating, cnt_rating FROM s WHERE avg_rating >= 4.5
UNION ALL SELECT 'mid', title, avg_rating, cnt_rating FROM s
  WHERE avg_rating BETWEEN 3.5 AND 4.5 AND cnt_rating > 200
"""


def _histogram_sql(values_sql: str, value: str, bins: int, measure: str, name: str) -> str:
    return f"""
WITH v AS ({values_sql}),
b AS (SELECT min({value}) AS lo, max({value}) AS hi FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE least(CAST(floor((v.{value} - b.lo) * {bins} / (b.hi - b.lo)) AS INTEGER), {bins - 1}) END AS bin,
         {measure} AS w
  FROM v, b WHERE v.{value} IS NOT NULL),
counts AS (SELECT bin, sum(w) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       b.lo + g.bin * (b.hi - b.lo) / {bins} AS bin_lo,
       b.lo + g.bin * (b.hi - b.lo) / {bins} + (b.hi - b.lo) / {bins} AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS {name}
FROM b, (SELECT unnest(range({bins})) AS bin) g LEFT JOIN counts c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
"""


AVG_RATING_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT avg_rating FROM ({TITLE_STATS_SQL}) WHERE avg_rating IS NOT NULL", "avg_rating", 50, "1", "n_titles")

RELEASE_LAGS_SQL = f"""
WITH {LENIENT_TITLES_CTE}
SELECT CAST(year(make_timestamp(r.rated_at * 1000000)) - CAST(nullif(l.year, '') AS INTEGER) AS INTEGER)
         AS release_to_rating_year,
       count(*) AS n_ratings
FROM lenient l JOIN film_ratings r ON r.movie_id = l.movie_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

RELEASE_LAG_QUARANTINE_SQL = f"""
SELECT release_to_rating_year, n_ratings,
       (release_to_rating_year IS NULL OR release_to_rating_year = -1) AS suspect
FROM ({RELEASE_LAGS_SQL})
"""

RELEASE_LAG_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT release_to_rating_year, n_ratings FROM ({RELEASE_LAG_QUARANTINE_SQL}) WHERE NOT suspect",
    "release_to_rating_year", 50, "v.n_ratings", "weight")

EPOCH_PARTS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       strftime(make_timestamp(rated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime,
       strftime(make_timestamp(rated_at * 1000000), '%Y') AS year,
       strftime(make_timestamp(rated_at * 1000000), '%m') AS month,
       strftime(make_timestamp(rated_at * 1000000), '%d') AS day
FROM film_ratings
"""

MONTHLY_COUNTS_SQL = """
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(rated_at * 1000000)) AS INTEGER) AS month,
       count(*) AS n_ratings
FROM film_ratings GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

_TAG_TEXT = r"regexp_replace(tagged_at, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
_TAG_SECONDS = (
    f"CASE WHEN regexp_matches({_TAG_TEXT}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN "
    f"CAST(CASE WHEN regexp_extract({_TAG_TEXT}, '^([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN '0' "
    f"ELSE regexp_extract({_TAG_TEXT}, '^([+-]?[0-9]*)', 1) END AS BIGINT) END"
)

MONTHLY_TAG_COUNTS_SQL = f"""
SELECT CAST(year(make_timestamp(s * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(s * 1000000)) AS INTEGER) AS month, count(*) AS n_tags
FROM (SELECT {_TAG_SECONDS} AS s FROM film_tags)
GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST, 2 DESC NULLS LAST
"""

YEAR_MONTH_AXIS_SQL = f"""
SELECT year, month, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS label,
       year + (month - 1) / 12.0 AS x, n_ratings
FROM ({MONTHLY_COUNTS_SQL})
"""

VIEWER_PROFILE_SQL = """
SELECT v.email, avg(r.rating) AS avg_rating, count(v.email) AS cnt
FROM viewers v JOIN film_ratings r ON r.user_id = v.user_id
GROUP BY v.email ORDER BY avg_rating DESC NULLS LAST, email
"""

VIEWER_TAG_COUNTS_SQL = """
SELECT v.email, count(*) AS n_tags FROM viewers v JOIN film_tags t ON t.user_id = v.user_id GROUP BY v.email
"""

FILMS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS position, movie_id, title
FROM (SELECT movie_id, title FROM films ORDER BY movie_id LIMIT 20)
"""

RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, max(rating) AS rating, rated_at FROM (
  SELECT *, max(rated_at) OVER (PARTITION BY user_id, movie_id) AS latest
  FROM film_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND rated_at IS NOT NULL)
WHERE rated_at = latest
GROUP BY user_id, movie_id, rated_at
"""
