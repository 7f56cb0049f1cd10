"""Catalogue parsing: genre lists, release year, clean title and category.

The catalogue is small next to the rating log, but every rating join reads it,
so it is parsed once as a projection over the movies table (no UDFs: regular
expressions and array functions stay inside whole-stage codegen).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A final "(YYYY)" after trimming; blanks before it belong to the suffix.
YEAR_SUFFIX = r" *\((\d{4})\)$"


def genre_list(genres) -> F.Column:
    """Split ``a|b|c`` into a list; empty pieces dropped, pieces kept verbatim."""
    pieces = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.filter(pieces, lambda g: g != F.lit(""))


def read_items(movies: DataFrame) -> DataFrame:
    """The catalogue with its genre text as a list; titles untouched."""
    return movies.select("movie_id", "title", genre_list(F.col("genres")).alias("genres"))


def read_users(users: DataFrame) -> DataFrame:
    """User demographics exactly as stored; postal codes stay text."""
    return users.select("user_id", "gender", "age", "occupation", "zip")


def item_attributes(movies: DataFrame) -> DataFrame:
    """Release year, clean title, genre list and primary genre per movie."""
    title = F.trim(F.col("title"))
    year_text = F.regexp_extract(title, YEAR_SUFFIX, 1)
    genres = genre_list(F.col("genres"))
    return movies.select(
        "movie_id",
        F.regexp_replace(title, YEAR_SUFFIX, "").alias("clean_title"),
        F.when(year_text != "", year_text.cast("int")).alias("year"),
        genres.alias("genres"),
        F.get(genres, 0).alias("genre"),
    )


def map_categories(movies: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Primary genre to one of nine categories; exact match, else NULL.

    ``genre_map`` is a fixed 18-row dimension, so it is broadcast.
    """
    attrs = item_attributes(movies).select("movie_id", "genre")
    gm = F.broadcast(genre_map.select("genre", "category"))
    return attrs.join(gm, "genre", "left").select("movie_id", "genre", "category")


def movie_info(movies: DataFrame, genre_map: DataFrame) -> DataFrame:
    """``movie_id, genre, category, year``: the per-movie attributes joins need."""
    attrs = item_attributes(movies).select("movie_id", "genre", "year")
    gm = F.broadcast(genre_map.select("genre", "category"))
    return attrs.join(gm, "genre", "left").select("movie_id", "genre", "category", "year")


READ_ITEMS_SQL = """
SELECT movie_id, title,
       list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '') AS genres
FROM movies
"""

READ_USERS_SQL = "SELECT user_id, gender, age, occupation, zip FROM users"

ITEM_ATTRIBUTES_SQL = r"""
SELECT movie_id,
       regexp_replace(trim(title), ' *\((\d{4})\)$', '') AS clean_title,
       CAST(nullif(regexp_extract(trim(title), ' *\((\d{4})\)$', 1), '') AS INTEGER) AS year,
       list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '') AS genres,
       list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '')[1] AS genre
FROM movies
"""

MAP_CATEGORIES_SQL = """
WITH a AS (
  SELECT movie_id,
         list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '')[1] AS genre
  FROM movies
)
SELECT a.movie_id, a.genre, gm.category
FROM a LEFT JOIN genre_map gm ON gm.genre = a.genre
"""

MOVIE_INFO_SQL = r"""
SELECT a.movie_id, a.genre, gm.category, a.year
FROM (
  SELECT movie_id,
         list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '')[1] AS genre,
         CAST(nullif(regexp_extract(trim(title), ' *\((\d{4})\)$', 1), '') AS INTEGER) AS year
  FROM movies
) a LEFT JOIN genre_map gm ON gm.genre = a.genre
"""
