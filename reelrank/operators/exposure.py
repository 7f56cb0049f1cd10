"""The exposure log: served slates, what each user has seen, and slate attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.catalog import MOVIE_INFO_SQL
from reelrank.operators.popularity import ITEM_POPULARITY_SQL


SLATE_ITEMS = T.StructType(
    [
        T.StructField("slate_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("served_at", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
    ]
)


def slate_items(exposures: DataFrame) -> DataFrame:
    """``slate_id, user_id, served_at, position, movie_id``: one row per shown piece.

    A repeated slate_id is a retried write and counts once.  Pieces are
    trimmed, empty ones dropped, and positions count the remaining pieces
    from 1, so an id shown twice keeps both positions.
    """
    return explode_slates(exposures.dropDuplicates(["slate_id"]))


def explode_slates(slates: DataFrame) -> DataFrame:
    """:func:`slate_items` for slates that are already distinct (for instance a stream)."""
    pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col("movie_ids"), F.lit("")), ","), lambda x: F.trim(x)),
        lambda x: x != "",
    )
    return slates.select("slate_id", "user_id", "served_at", F.posexplode(pieces).alias("i", "piece")).select(
        "slate_id",
        "user_id",
        "served_at",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("piece").try_cast("bigint").alias("movie_id"),
    ).where(F.col("movie_id").isNotNull())


def exposure_set(items: DataFrame) -> DataFrame:
    """Distinct movies shown to each user, first showing and number of slates."""
    per_slate = items.select("user_id", "movie_id", "slate_id", "served_at").dropDuplicates(
        ["user_id", "movie_id", "slate_id"]
    )
    return per_slate.groupBy("user_id", "movie_id").agg(
        F.min("served_at").alias("first_shown_at"), F.count(F.lit(1)).alias("n_slates")
    )


def attach_item_info(items: DataFrame, info: DataFrame) -> DataFrame:
    """Slate pieces with popularity, genre and category; ids without info drop out.

    ``info`` is ``movie_id, popularity, genre, category``.
    """
    return items.join(info, "movie_id", "inner").select(
        "slate_id", "user_id", "position", "movie_id", "popularity", "genre", "category"
    )


def exclude_ordered(items: DataFrame) -> DataFrame:
    """Each slate minus movies of the user's earlier slates, order and repeats kept.

    A piece survives when its slate is the first, in ``(served_at, slate_id)``
    order, to show that movie to the user; that is one aggregate per
    ``(user, movie)`` and a join, not a comparison of slates pairwise.
    """
    first = items.groupBy("user_id", "movie_id").agg(
        F.min(F.struct("served_at", "slate_id")).alias("first")
    )
    kept = items.join(first, ["user_id", "movie_id"]).where(
        F.col("first.slate_id") == F.col("slate_id")
    )
    w = Window.partitionBy("slate_id").orderBy("position")
    return kept.select(
        "slate_id", "user_id", F.row_number().over(w).cast("int").alias("position"), "movie_id"
    )


SLATE_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT ON (slate_id) * FROM exposures),
p AS (
  SELECT slate_id, user_id, served_at,
         list_filter(list_transform(string_split(coalesce(movie_ids, ''), ','), lambda x: trim(x)),
                     lambda x: x <> '') AS pieces
  FROM s
)
SELECT slate_id, user_id, served_at, CAST(i AS INTEGER) AS position,
       TRY_CAST(pieces[i] AS BIGINT) AS movie_id
FROM p, range(1, len(pieces) + 1) t(i)
WHERE TRY_CAST(pieces[i] AS BIGINT) IS NOT NULL
"""

EXPOSURE_SET_SQL = f"""
SELECT user_id, movie_id, min(served_at) AS first_shown_at, count(DISTINCT slate_id) AS n_slates
FROM ({SLATE_ITEMS_SQL}) x GROUP BY user_id, movie_id
"""

EXCLUDE_ORDERED_SQL = f"""
WITH x AS ({SLATE_ITEMS_SQL}),
f AS (SELECT user_id, movie_id, arg_min(slate_id, (served_at, slate_id)) AS first_slate
      FROM x GROUP BY user_id, movie_id)
SELECT x.slate_id, x.user_id,
       CAST(row_number() OVER (PARTITION BY x.slate_id ORDER BY x.position) AS INTEGER) AS position,
       x.movie_id
FROM x JOIN f USING (user_id, movie_id) WHERE f.first_slate = x.slate_id
"""

ATTACH_ITEM_INFO_SQL = f"""
WITH x AS ({SLATE_ITEMS_SQL}), p AS ({ITEM_POPULARITY_SQL}), i AS ({MOVIE_INFO_SQL})
SELECT x.slate_id, x.user_id, x.position, x.movie_id, p.popularity, i.genre, p.category
FROM x JOIN p USING (movie_id) JOIN i USING (movie_id)
"""
