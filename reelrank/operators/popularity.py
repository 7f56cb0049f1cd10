"""Popularity scores, per-category hot lists and the cold-item pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import r3
from reelrank.operators.interactions import ENRICH_INTERACTIONS_SQL


def item_popularity(enriched: DataFrame) -> DataFrame:
    """Mean rating, count and blended popularity per (category, movie).

    ``popularity = r3(mean/5*0.6 + log5(n)/5*0.4)``, not capped at 1.  Movies
    without a category have no row.  The count is a partial aggregate, so the
    blockbuster movie costs no more than any other key.
    """
    agg = (
        enriched.where(F.col("category").isNotNull())
        .groupBy("category", "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    score = F.col("mean_rating") / 5 * 0.6 + F.log(F.col("n_ratings").cast("double")) / F.log(
        F.lit(5.0)
    ) / 5 * 0.4
    return agg.select("category", "movie_id", "n_ratings", "mean_rating", r3(score).alias("popularity"))


def hot_lists(popularity: DataFrame, k: int | None = None) -> DataFrame:
    """Movies ranked from 1 within each category by popularity, then movie_id."""
    w = Window.partitionBy("category").orderBy(F.desc("popularity"), F.asc("movie_id"))
    ranked = popularity.select(
        "category", F.row_number().over(w).alias("rank"), "movie_id", "popularity"
    )
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def cold_pool(
    enriched: DataFrame,
    info: DataFrame | None = None,
    cold_below: int = 100,
    include_unrated: bool = False,
) -> DataFrame:
    """Movies with 1 <= n < ``cold_below`` valid ratings, with their category and count.

    With ``include_unrated`` the catalogue's categorised movies without any
    rating join the pool with n = 0 (``info`` is then required).
    """
    counts = (
        enriched.where(F.col("category").isNotNull())
        .groupBy("category", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pool = counts.where((F.col("n") >= 1) & (F.col("n") < cold_below))
    if include_unrated:
        if info is None:
            raise ValueError("include_unrated needs the movie info table")
        unrated = (
            info.where(F.col("category").isNotNull())
            .select("category", "movie_id")
            .join(counts.select("movie_id"), "movie_id", "left_anti")
            .withColumn("n", F.lit(0).cast("bigint"))
        )
        pool = pool.unionByName(unrated)
    return pool.select("category", "movie_id", "n")


def item_info(popularity: DataFrame, info: DataFrame) -> DataFrame:
    """``movie_id, popularity, genre, category`` for movies with a popularity row."""
    return popularity.select("movie_id", "popularity", "category").join(
        info.select("movie_id", "genre"), "movie_id", "inner"
    )


ITEM_POPULARITY_SQL = f"""
SELECT category, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       floor((avg(rating) / 5 * 0.6 + ln(count(*)) / ln(5.0) / 5 * 0.4) * 1000 + 0.5) / 1000
           AS popularity
FROM ({ENRICH_INTERACTIONS_SQL}) e
WHERE category IS NOT NULL
GROUP BY category, movie_id
"""

HOT_LISTS_SQL = f"""
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY popularity DESC, movie_id) AS INTEGER)
           AS rank,
       movie_id, popularity
FROM ({ITEM_POPULARITY_SQL}) p
"""

COLD_POOL_SQL = f"""
SELECT category, movie_id, count(*) AS n
FROM ({ENRICH_INTERACTIONS_SQL}) e
WHERE category IS NOT NULL
GROUP BY category, movie_id
HAVING count(*) >= 1 AND count(*) < 100
"""

TOP10_PER_CATEGORY_SQL = f"""
SELECT * FROM ({HOT_LISTS_SQL}) h WHERE rank <= 10
"""

SERVING_BOOTSTRAP_SQL = f"""
WITH s AS (
  SELECT movie_id, any_value(category) AS category, count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM ({ENRICH_INTERACTIONS_SQL}) e GROUP BY movie_id
),
p AS (
  SELECT *, floor((mean_rating / 5 * 0.6 + ln(n_ratings) / ln(5.0) / 5 * 0.4) * 1000 + 0.5) / 1000 AS popularity
  FROM s
)
SELECT movie_id, category, n_ratings, mean_rating, popularity,
       CASE WHEN category IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY category
            ORDER BY popularity DESC, movie_id) AS INTEGER) END AS rank
FROM p
"""
