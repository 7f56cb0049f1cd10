"""Declared schemas of the recommender's raw tables and a reader for them.

Tables are stored as Parquet, one dataset per table under a common folder
(``<folder>/<name>.parquet``).  Reading always applies the declared schema, so
a file with a drifting physical type fails loudly instead of silently changing
column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLATE_ITEM = T.StructType(
    [T.StructField("movie_id", T.LongType()), T.StructField("category", T.IntegerType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "genre_map": T.StructType(
        [T.StructField("genre", T.StringType()), T.StructField("category", T.IntegerType())]
    ),
    "movies": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("genres", T.StringType()),
        ]
    ),
    "users": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("occupation", T.IntegerType()),
            T.StructField("zip", T.StringType()),
        ]
    ),
    "ratings": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("movie_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("rated_at", T.TimestampType()),
        ]
    ),
    "feedback": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("sent_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("clicked_movie_id", T.LongType()),
            T.StructField("slate", T.ArrayType(SLATE_ITEM)),
        ]
    ),
    "exposures": T.StructType(
        [
            T.StructField("slate_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("served_at", T.TimestampType()),
            T.StructField("movie_ids", T.StringType()),
        ]
    ),
    "movie_factors": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("exported_at", T.TimestampType()),
            T.StructField("features", T.StringType()),
        ]
    ),
    "user_factors": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("exported_at", T.TimestampType()),
            T.StructField("features", T.StringType()),
        ]
    ),
    "bandit_log": T.StructType(
        [
            T.StructField("log_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("logged_at", T.TimestampType()),
            T.StructField("segment", T.StringType()),
            T.StructField("arm", T.IntegerType()),
            T.StructField("reward", T.DoubleType()),
            T.StructField("propensity", T.DoubleType()),
        ]
    ),
}

SCHEMAS["mobile_feedback"] = SCHEMAS["feedback"]
SCHEMAS["dump_lines"] = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
