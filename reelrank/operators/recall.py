"""Candidate recall from ranked lists with per-user exclusions.

Walking a ranked list and skipping what a user has already seen is done
without pairing users with the whole catalogue: a user who must skip ``e``
movies of a category needs at most ``want + e`` entries of its list.  Each
request is joined to one row, the shortest of a few beginnings of the list that
is long enough for it, and takes its movies from there.  The answer is exact for
any number of exclusions; the work per user is bounded by what it asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import NUM_CATEGORIES
from reelrank.functions.numeric import hash_long
from reelrank.operators.exposure import SLATE_ITEMS_SQL
from reelrank.operators.interactions import VALID_RATINGS_SQL
from reelrank.operators.popularity import HOT_LISTS_SQL, ITEM_POPULARITY_SQL

#: Length of the shortest beginning of a list; each further one is twice as long.
SHORTEST = 32
#: All users ask for the same few lists, so each list is joined in this many copies.
COPIES = 64


def walk_lists(
    requests: DataFrame, ranked: DataFrame, excluded: DataFrame, shortest: int = SHORTEST, copies: int = COPIES
) -> DataFrame:
    """First ``want`` list entries per request that are not excluded for its user.

    ``requests``: ``user_id, category, want``; ``ranked``: ``category, rank,
    movie_id, popularity``; ``excluded``: ``user_id, movie_id``.  Returns
    ``user_id, category, rank`` (renumbered from 1), ``movie_id, popularity``.
    """
    skips = (
        excluded.select("user_id", "movie_id")
        .join(ranked.select("category", "movie_id"), "movie_id")
        .groupBy("user_id", "category")
        .agg(F.collect_set("movie_id").alias("skip"))
    )
    need = F.col("want") + F.size("skip")
    asked = (
        requests.where(F.col("want") > 0)
        .join(skips, ["user_id", "category"], "left")
        .withColumn("skip", F.coalesce("skip", F.array().cast("array<bigint>")))
        .withColumn("doublings", F.greatest(F.lit(0), F.ceil(F.log2(need / shortest))).cast("int"))
        .withColumn("copy", F.pmod(F.xxhash64("user_id"), F.lit(copies)).cast("int"))
    )
    # An entry belongs to every beginning that reaches its rank, up to the longest one needed.
    longest = asked.groupBy("category").agg(F.max("doublings").alias("most"))
    least = F.greatest(F.lit(0), F.ceil(F.log2(F.col("rank") / shortest))).cast("int")
    starts = (
        ranked.join(longest, "category")
        .where(least <= F.col("most"))
        .select("category", F.explode(F.sequence(least, F.col("most"))).alias("doublings"), F.struct("rank", "movie_id", "popularity").alias("entry"))
        .groupBy("category", "doublings")
        .agg(F.array_sort(F.collect_list("entry")).alias("entries"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    )
    left = F.filter("entries", lambda e: ~F.array_contains("skip", e["movie_id"]))
    # The outer form adds no filter on the list, which would search it again for every request.
    return (
        asked.join(starts, ["category", "doublings", "copy"])
        .select("user_id", "category", F.posexplode_outer(F.slice(left, F.lit(1), F.col("want").cast("int"))).alias("i", "e"))
        .where(F.col("i").isNotNull())
        .select("user_id", "category", (F.col("i") + 1).alias("rank"), "e.movie_id", "e.popularity")
    )


def all_categories(users: DataFrame, want: int) -> DataFrame:
    return users.select(
        "user_id",
        F.explode(F.sequence(F.lit(1), F.lit(NUM_CATEGORIES))).alias("category"),
        F.lit(want).alias("want"),
    )


def recall_popular(users: DataFrame, hot: DataFrame, exposed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best unexposed movies of each category for every user."""
    return walk_lists(all_categories(users, k), hot, exposed)


def recall_by_interest(top: DataFrame, hot: DataFrame, exposed: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best unexposed movies in each of a user's top categories.

    ``top`` is ``user_id, top`` with an array of categories.
    """
    req = top.select("user_id", F.explode("top").alias("category"), F.lit(k).alias("want"))
    return walk_lists(req, hot, exposed)


def global_top(popularity: DataFrame, k: int) -> F.Column:
    """The ``k`` most popular movies overall as one array value (a scalar subquery).

    ``orderBy().limit(k)`` plans as a distributed partial top-k; the result
    is bounded by ``k``, so it can ride along every user row.
    """
    top = popularity.select("movie_id", "popularity").orderBy(F.desc("popularity"), "movie_id").limit(k)
    return top.agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("popularity")).alias("neg"), "movie_id", "popularity"))
        ).alias("top")
    ).scalar()


def filter_seen(
    users: DataFrame, popularity: DataFrame, rated: DataFrame, k: int = 30, exclude_first: bool = False
) -> DataFrame:
    """The top ``k`` popularity candidates per user minus movies the user rated.

    By default the cut comes first, so lists may be shorter than ``k``;
    ``exclude_first`` removes rated movies before cutting (a walk down the
    whole popularity order, ranked once over the catalogue).
    """
    rated = rated.select("user_id", "movie_id").distinct()
    if not exclude_first:
        cands = users.select("user_id", F.posexplode(global_top(popularity, k)).alias("cut", "c")).select(
            "user_id", "cut", "c.movie_id", "c.popularity"
        )
        kept = cands.join(rated, ["user_id", "movie_id"], "left_anti")
        w = Window.partitionBy("user_id").orderBy("cut")
        return kept.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "movie_id", "popularity")
    order = Window.orderBy(F.desc("popularity"), F.asc("movie_id"))
    ranked = popularity.select(
        F.lit(0).alias("category"), F.row_number().over(order).alias("rank"), "movie_id", "popularity"
    )
    req = users.select("user_id", F.lit(0).alias("category"), F.lit(k).alias("want"))
    return walk_lists(req, ranked, rated).select("user_id", "rank", "movie_id", "popularity")


def union_candidates(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` over named sources with the sorted source names."""
    parts = [df.select("user_id", "movie_id", F.lit(name).alias("source")) for name, df in sources.items()]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return allc.groupBy("user_id", "movie_id").agg(F.array_sort(F.collect_set("source")).alias("sources"))


def seeded_category(user_id, seed: int = 42, salt: str = "explore"):
    return (F.lit(1) + F.pmod(hash_long(seed, user_id, salt), F.lit(NUM_CATEGORIES))).cast("int")


RECALL_POPULAR_SQL = f"""
WITH hot AS ({HOT_LISTS_SQL}),
ex AS (SELECT DISTINCT user_id, movie_id FROM ({SLATE_ITEMS_SQL}) s),
c AS (
  SELECT u.user_id, h.category, h.rank AS old_rank, h.movie_id, h.popularity
  FROM users u CROSS JOIN hot h
  WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.user_id = u.user_id AND ex.movie_id = h.movie_id)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, category ORDER BY old_rank) AS rn FROM c
)
SELECT user_id, category, CAST(rn AS INTEGER) AS rank, movie_id, popularity FROM r WHERE rn <= 10
"""

FILTER_SEEN_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
top AS (
  SELECT movie_id, popularity, row_number() OVER (ORDER BY popularity DESC, movie_id) AS cut
  FROM ({ITEM_POPULARITY_SQL}) p QUALIFY cut <= 30
),
c AS (
  SELECT u.user_id, t.cut, t.movie_id, t.popularity
  FROM (SELECT DISTINCT user_id FROM v) u CROSS JOIN top t
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = u.user_id AND v.movie_id = t.movie_id)
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY cut) AS INTEGER) AS rank,
       movie_id, popularity
FROM c
"""
