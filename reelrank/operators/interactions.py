"""Rating-log cleaning, activity filters and per-user rating statistics.

Every aggregate here is a ``groupBy`` (partial aggregation before the shuffle)
joined back on its key rather than a window over the key: one blockbuster
movie or one heavy user can hold a large share of all rows, and a window
would hand that whole group to a single task, while partial aggregation and
AQE's skew-join splitting keep the work spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog import MOVIE_INFO_SQL

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _is_valid(ratings: DataFrame) -> F.Column:
    return F.col("rating").between(1, 5) & F.col("rated_at").isNotNull()


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with stars 1..5 and a time; exact repeated rows once, rating as double.

    Re-ratings of a movie are distinct rows and all stay.
    """
    return (
        ratings.where(_is_valid(ratings))
        .select(*RATING_COLUMNS)
        .dropDuplicates(RATING_COLUMNS)
        .select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"), "rated_at")
    )


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Every invalid rating occurrence with the first reason that applies."""
    reason = (
        F.when(F.col("rating").isNull(), "rating_null")
        .when(~F.col("rating").between(1, 5), "rating_range")
        .when(F.col("rated_at").isNull(), "time_null")
    )
    return ratings.withColumn("reason", reason).where(F.col("reason").isNotNull())


def read_interactions(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into the valid table and the quarantine table."""
    return valid_ratings(ratings), rejected_ratings(ratings)


def known_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings of movies present in the catalogue."""
    return valid_ratings(ratings).join(movies.select("movie_id"), "movie_id", "left_semi").select(
        *RATING_COLUMNS
    )


def enrich_interactions(ratings: DataFrame, info: DataFrame) -> DataFrame:
    """Valid ratings inner-joined to the catalogue's genre, category and year.

    ``info`` is :func:`reelrank.operators.catalog.movie_info`.
    """
    return valid_ratings(ratings).join(
        info.select("movie_id", "genre", "category", "year"), "movie_id", "inner"
    ).select(*RATING_COLUMNS, "genre", "category", "year")


def split_items_by_activity(known: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Per rated movie: its number of rows and whether it reaches ``min_ratings``."""
    return (
        known.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .withColumn("is_hot", F.col("n_ratings") >= F.lit(min_ratings))
    )


def filter_active(known: DataFrame, item_min: int = 50, user_min: int = 40) -> DataFrame:
    """Rows of hot movies, then of users with ``user_min`` rows left; one pass, in that order."""
    hot_movies = (
        known.groupBy("movie_id").count().where(F.col("count") >= item_min).select("movie_id")
    )
    step1 = known.join(hot_movies, "movie_id", "left_semi")
    hot_users = step1.groupBy("user_id").count().where(F.col("count") >= user_min).select("user_id")
    return step1.join(hot_users, "user_id", "left_semi").select(*RATING_COLUMNS)


def dataset_stats(known: DataFrame, item_min: int = 50, user_min: int = 40) -> DataFrame:
    """One row of counts before and after the activity filter."""
    per_movie = known.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    hot_movies = per_movie.where(F.col("n") >= item_min).select("movie_id")
    step1 = known.join(hot_movies, "movie_id", "left_semi")
    per_user = step1.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    hot_users = per_user.where(F.col("n") >= user_min).select("user_id")
    left = step1.join(hot_users, "user_id", "left_semi")

    totals = known.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
    )
    movies_split = per_movie.agg(
        F.count_if(F.col("n") >= item_min).alias("n_hot_movies"),
        F.count_if(F.col("n") < item_min).alias("n_cold_movies"),
    )
    n_hot_users = per_user.agg(F.count_if(F.col("n") >= user_min).alias("n_hot_users"))
    n_left = left.agg(F.count(F.lit(1)).alias("n_rows_left"))
    # Each side is a one-row aggregate: scalar subqueries, not a join.
    return totals.select(
        "n_rows",
        "n_users",
        "n_movies",
        movies_split.select("n_hot_movies").scalar().alias("n_hot_movies"),
        movies_split.select("n_cold_movies").scalar().alias("n_cold_movies"),
        n_hot_users.select("n_hot_users").scalar().alias("n_hot_users"),
        (F.col("n_users") - n_hot_users.select("n_hot_users").scalar()).alias("n_cold_users"),
        n_left.select("n_rows_left").scalar().alias("n_rows_left"),
    )


def above_global_mean(valid: DataFrame) -> DataFrame:
    """Rows whose rating is strictly above the mean of all rows."""
    mean = valid.agg(F.avg("rating")).scalar()
    return valid.where(F.col("rating") > mean).select(*RATING_COLUMNS)


def label_by_user_mean(valid: DataFrame) -> DataFrame:
    """``like`` is 1 when the rating is strictly above the user's mean rating."""
    means = valid.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    return valid.join(means, "user_id").select(
        *RATING_COLUMNS,
        "user_mean",
        (F.col("rating") > F.col("user_mean")).cast("int").alias("like"),
    )


def user_sequences(valid: DataFrame) -> DataFrame:
    """Each user's movie ids in (rated_at, movie_id, rating) order, one list per user."""
    return valid.groupBy("user_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rated_at", "movie_id", "rating"))),
            lambda s: s["movie_id"],
        ).alias("movie_ids")
    )


VALID_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, rated_at
FROM ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
"""

KNOWN_RATINGS_SQL = f"""
SELECT * FROM ({VALID_RATINGS_SQL}) v WHERE movie_id IN (SELECT movie_id FROM movies)
"""

READ_INTERACTIONS_SQL = VALID_RATINGS_SQL

ABOVE_GLOBAL_MEAN_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT * FROM v WHERE rating > (SELECT avg(rating) FROM v)
"""

LABEL_BY_USER_MEAN_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
m AS (SELECT user_id, avg(rating) AS user_mean FROM v GROUP BY user_id)
SELECT v.*, m.user_mean, CAST(v.rating > m.user_mean AS INTEGER) AS "like"
FROM v JOIN m USING (user_id)
"""

SPLIT_ITEMS_BY_ACTIVITY_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(*) >= 50 AS is_hot
FROM ({KNOWN_RATINGS_SQL}) k GROUP BY movie_id
"""

FILTER_ACTIVE_SQL = f"""
WITH k AS ({KNOWN_RATINGS_SQL}),
s1 AS (SELECT * FROM k WHERE movie_id IN
        (SELECT movie_id FROM k GROUP BY movie_id HAVING count(*) >= 50))
SELECT * FROM s1 WHERE user_id IN
        (SELECT user_id FROM s1 GROUP BY user_id HAVING count(*) >= 40)
"""

DATASET_STATS_SQL = f"""
WITH k AS ({KNOWN_RATINGS_SQL}),
pm AS (SELECT movie_id, count(*) AS n FROM k GROUP BY movie_id),
s1 AS (SELECT * FROM k WHERE movie_id IN (SELECT movie_id FROM pm WHERE n >= 50)),
pu AS (SELECT user_id, count(*) AS n FROM s1 GROUP BY user_id),
lft AS (SELECT * FROM s1 WHERE user_id IN (SELECT user_id FROM pu WHERE n >= 40))
SELECT (SELECT count(*) FROM k) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM k) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM k) AS n_movies,
       (SELECT count(*) FROM pm WHERE n >= 50) AS n_hot_movies,
       (SELECT count(*) FROM pm WHERE n < 50) AS n_cold_movies,
       (SELECT count(*) FROM pu WHERE n >= 40) AS n_hot_users,
       (SELECT count(DISTINCT user_id) FROM k) - (SELECT count(*) FROM pu WHERE n >= 40)
           AS n_cold_users,
       (SELECT count(*) FROM lft) AS n_rows_left
"""

USER_SEQUENCES_SQL = f"""
SELECT user_id, list(movie_id ORDER BY rated_at, movie_id, rating) AS movie_ids
FROM ({VALID_RATINGS_SQL}) v GROUP BY user_id
"""

ENRICH_INTERACTIONS_SQL = f"""
SELECT v.user_id, v.movie_id, v.rating, v.rated_at, i.genre, i.category, i.year
FROM ({VALID_RATINGS_SQL}) v JOIN ({MOVIE_INFO_SQL}) i USING (movie_id)
"""
