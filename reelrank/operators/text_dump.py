"""Import of text files with fields separated by ``::``: typed tables, and the lines that break the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = r"\A[0-9]{1,10}\z"
STARS = r"\A[1-5]\z"
#: Fields that a line of each file must have.
FIELDS = {"users": 5, "movies": 3, "ratings": 4}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``valid`` to ``lines`` (line_id, file, line).

    A line of an unknown file, or none at all, is not valid.  Fields are found from left
    to right and may be empty, apart from ids, stars and times.
    """
    field = lambda k: F.get("fields", F.lit(k))
    number = F.create_map(*(F.lit(x) for pair in FIELDS.items() for x in pair))[F.col("file")]
    rating = field(1).rlike(ID) & field(2).rlike(STARS) & field(3).rlike(ID)
    valid = (F.size("fields") == number) & field(0).rlike(ID) & ((F.col("file") != "ratings") | rating)
    return lines.withColumn("fields", F.split("line", "::", -1)).withColumn("valid", F.coalesce(valid, F.lit(False)))


def typed_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """``users``, ``movies``, ``ratings`` and ``rejects``; of several lines for one movie the first counts."""

    def of(file: str) -> DataFrame:
        return parsed.where(F.col("valid") & (F.col("file") == file))

    def field(k: int, kind: str = "string") -> Column:
        return F.get("fields", F.lit(k)).try_cast(kind)

    movies = of("movies").select("line_id", field(0, "long").alias("movie_id"), field(1).alias("title"), field(2).alias("genres"))
    first = movies.groupBy("movie_id").agg(F.min_by(F.struct("title", "genres"), "line_id").alias("m"))
    return {
        "users": of("users").select(
            "line_id",
            field(0, "long").alias("user_id"),
            field(1).alias("gender"),
            field(2, "int").alias("age"),
            field(3, "int").alias("occupation"),
            field(4).alias("zip"),
        ),
        "movies": first.select("movie_id", "m.title", "m.genres"),
        "ratings": of("ratings").select(
            "line_id",
            field(0, "long").alias("user_id"),
            field(1, "long").alias("movie_id"),
            field(2, "double").alias("rating"),
            F.timestamp_seconds(field(3, "long")).alias("rated_at"),
        ),
        "rejects": parsed.where(~F.col("valid")).select("line_id", "file", "line"),
    }


def rated_movies(ratings: DataFrame, movies: DataFrame, info: DataFrame) -> DataFrame:
    """Each rating with its movie's title and attributes; ratings of unknown movies drop out."""
    about = movies.select("movie_id", "title").join(info, "movie_id")
    return ratings.join(about, "movie_id").select(
        "line_id", "user_id", "movie_id", "rating", "rated_at", "title", "genre", "category", "year"
    )


IMPORT_TEXT_DUMP_SQL = r"""
WITH s AS (SELECT line_id, file, string_split(line, '::') AS f FROM dump_lines),
m AS (
  SELECT CAST(f[1] AS BIGINT) AS movie_id, arg_min(f[2], line_id) AS title, arg_min(f[3], line_id) AS genres
  FROM s WHERE file = 'movies' AND len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,10}') GROUP BY 1
),
i AS (
  SELECT movie_id, title, list_filter(string_split(genres, '|'), lambda g: g <> '')[1] AS genre,
         CAST(nullif(regexp_extract(trim(title), ' *\((\d{4})\)$', 1), '') AS INTEGER) AS year
  FROM m
)
SELECT s.line_id, CAST(f[1] AS BIGINT) AS user_id, i.movie_id, CAST(f[3] AS DOUBLE) AS rating,
       make_timestamp(CAST(f[4] AS BIGINT) * 1000000) AS rated_at, i.title, i.genre, g.category, i.year
FROM s JOIN i ON i.movie_id = TRY_CAST(f[2] AS BIGINT) LEFT JOIN genre_map g ON g.genre = i.genre
WHERE file = 'ratings' AND len(f) = 4 AND regexp_full_match(f[3], '[1-5]')
  AND regexp_full_match(f[1], '[0-9]{1,10}') AND regexp_full_match(f[2], '[0-9]{1,10}') AND regexp_full_match(f[4], '[0-9]{1,10}')
"""
