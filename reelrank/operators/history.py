"""Per-user rating histories and the sliding-window features over them.

A history is a user's valid ratings of known movies, exact repeats once,
ordered by ``(rated_at, movie_id, rating)``; that order is total because the
exact repeats are gone, and ``position`` counts from 0.  Sliding features are
bounded ``rowsBetween`` frames over one ``user_id`` partitioning, so all of
them share a single shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import NUM_CATEGORIES
from reelrank.functions.numeric import r3
from reelrank.operators.catalog import MOVIE_INFO_SQL
from reelrank.operators.interactions import KNOWN_RATINGS_SQL

ORDER = ["rated_at", "movie_id", "rating"]
HORIZONS = (10, 20, 50)
#: Enough for a count over the longest horizon.
COUNT_BITS = max(HORIZONS).bit_length()

# Weights of the 10-, 20- and 50-event shares by how many of them exist.
# COMPUTED_BLEND (the default) applies the first weight to every available
# horizon; DOCUMENTED_BLEND is the alternative 0.6/0.4 and 0.4/0.3/0.3 set.
COMPUTED_BLEND = {1: (1.0,), 2: (0.6, 0.6), 3: (0.4, 0.4, 0.4)}
DOCUMENTED_BLEND = {1: (1.0,), 2: (0.6, 0.4), 3: (0.4, 0.3, 0.3)}


def by_user() -> Window:
    return Window.partitionBy("user_id").orderBy("position")


def history(known: DataFrame, info: DataFrame) -> DataFrame:
    """``user_id, position, movie_id, rating, rated_at, category, year`` per event."""
    w = Window.partitionBy("user_id").orderBy(*ORDER)
    return known.join(info.select("movie_id", "category", "year"), "movie_id", "left").select(
        "user_id",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "movie_id",
        "rating",
        "rated_at",
        "category",
        "year",
    )


#: The last position whose event counts as known before the test.
TRAIN_END = 80


def split_by_position(hist: DataFrame, warmup: int = 20, train_end: int = TRAIN_END) -> DataFrame:
    """Warm-up below ``warmup``, train through ``train_end`` inclusive, test above."""
    split = (
        F.when(F.col("position") < warmup, "warmup")
        .when(F.col("position") <= train_end, "train")
        .otherwise("test")
    )
    return hist.select("user_id", "position", "movie_id", "rated_at", split.alias("split"))


def _items_and_categories(events: F.Column):
    return (
        F.transform(events, lambda e: e["movie_id"]),
        F.transform(events, lambda e: e["category"]),
    )


def recent_history(hist: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """The last ``short`` and ``long`` movies of each user with categories, oldest first.

    Only the last ``long`` events per user reach the aggregation: the rank
    filter becomes a partial group limit that runs before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("position"))
    tail = hist.withColumn("back", F.row_number().over(w)).where(F.col("back") <= long)
    events = F.array_sort(F.collect_list(F.struct("position", "movie_id", "category")))
    agg = tail.groupBy("user_id").agg(events.alias("ev"))
    items_l, cats_l = _items_and_categories(F.col("ev"))
    short_ev = F.slice(F.col("ev"), -short, short)
    short_ev = F.when(F.size("ev") >= short, short_ev).otherwise(F.col("ev"))
    items_s, cats_s = _items_and_categories(short_ev)
    return agg.select(
        "user_id",
        items_s.alias(f"items_{short}"),
        cats_s.alias(f"categories_{short}"),
        items_l.alias(f"items_{long}"),
        cats_l.alias(f"categories_{long}"),
    )


def history_features(hist: DataFrame, length: int = 20) -> DataFrame:
    """For every event, the previous ``length`` movies and their categories."""
    frame = by_user().rowsBetween(-length, -1)
    prev = F.collect_list(F.struct("movie_id", "category")).over(frame)
    return hist.select("user_id", "position", "movie_id", prev.alias("prev")).select(
        "user_id",
        "position",
        "movie_id",
        F.transform("prev", lambda e: e["movie_id"]).alias("prev_items"),
        F.transform("prev", lambda e: e["category"]).alias("prev_categories"),
    )


def shares_of(categories: F.Column, h: int, available: F.Column) -> F.Column:
    """Nine ``r3(count/h)`` shares over the last ``h`` entries of a category list.

    For per-user lists (profiles); per-event shares use running counts instead.
    """
    last = F.slice(categories, -h, h)

    def count_of(c: int) -> F.Column:
        return F.size(F.filter(last, lambda x: x == c))

    return F.when(
        available, F.array(*[r3(count_of(c) / F.lit(float(h))) for c in range(1, NUM_CATEGORIES + 1)])
    )


def _elementwise(arrays: list[F.Column], fn) -> F.Column:
    return F.array(*[fn(*[a[i] for a in arrays]) for i in range(NUM_CATEGORIES)])


def blend_of(share_10: F.Column, share_20: F.Column, share_50: F.Column, weights=None) -> F.Column:
    """Weighted sum of the available horizon shares, ``r3`` per term."""
    weights = weights or COMPUTED_BLEND

    def t(x, c):
        return r3(x * F.lit(float(c)))

    only_10 = _elementwise([share_10], lambda a: t(a, weights[1][0]))
    two = _elementwise([share_10, share_20], lambda a, b: t(a, weights[2][0]) + t(b, weights[2][1]))
    three = _elementwise(
        [share_10, share_20, share_50],
        lambda a, b, c: t(a, weights[3][0]) + t(b, weights[3][1]) + t(c, weights[3][2]),
    )
    return (
        F.when(share_10.isNull(), F.lit(None))
        .when(share_20.isNull(), only_10)
        .when(share_50.isNull(), two)
        .otherwise(three)
    )


def blend_lists(share_10: F.Column, share_20: F.Column, share_50: F.Column, weights=None) -> F.Column:
    """:func:`blend_of` with higher-order functions: each share is referenced once
    per branch, which keeps plans small when the shares are expressions."""
    weights = weights or COMPUTED_BLEND

    def term(share, c):
        return F.transform(share, lambda x: r3(x * F.lit(float(c))))

    def add(a, b):
        return F.zip_with(a, b, lambda x, y: x + y)

    return (
        F.when(share_10.isNull(), F.lit(None))
        .when(share_20.isNull(), term(share_10, weights[1][0]))
        .when(share_50.isNull(), add(term(share_10, weights[2][0]), term(share_20, weights[2][1])))
        .otherwise(
            add(
                add(term(share_10, weights[3][0]), term(share_20, weights[3][1])),
                term(share_50, weights[3][2]),
            )
        )
    )


def with_shares(hist: DataFrame) -> DataFrame:
    """Adds ``share_10/20/50`` per event from running category counts.

    The count over the previous h events is the difference of two running counts,
    so a row costs the same whatever the horizon.  The counts of several categories share one
    number, ``COUNT_BITS`` apart: a difference is at most 50 and so keeps to its own bits.
    """
    running = by_user().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = [range(1, 6), range(6, NUM_CATEGORIES + 1)]
    ones = [
        F.coalesce(*(F.when(F.col("category") == c, 1 << COUNT_BITS * i) for i, c in enumerate(group)), F.lit(0))
        for group in groups
    ]
    out = hist.select("*", *[F.sum(one.cast("long")).over(running).alias(f"_run{g}") for g, one in enumerate(ones)])
    lags = [F.lag(f"_run{g}", k, 0).over(by_user()).alias(f"_lag{g}_{k}") for g in range(2) for k in (1, *(h + 1 for h in HORIZONS))]
    out = out.select("*", *lags)
    share_cols = []
    for h in HORIZONS:
        between = [F.col(f"_lag{g}_1") - F.col(f"_lag{g}_{h + 1}") for g in range(2)]
        counts = [
            F.shiftright(between[g], COUNT_BITS * i).bitwiseAND((1 << COUNT_BITS) - 1)
            for g, group in enumerate(groups)
            for i in range(len(group))
        ]
        share_cols.append(
            F.when(
                F.col("position") >= h, F.array(*[r3(k / F.lit(float(h))) for k in counts])
            ).alias(f"share_{h}")
        )
    return out.select(*hist.columns, *share_cols)


def horizon_shares(hist: DataFrame) -> DataFrame:
    """Category shares of the previous 10, 20 and 50 events; NULL until that many exist."""
    return with_shares(hist.select("user_id", "position", "category")).select(
        "user_id", "position", *[f"share_{h}" for h in HORIZONS]
    )


def blend_horizons(shares: DataFrame, weights=None) -> DataFrame:
    return shares.select(
        "user_id",
        "position",
        blend_of(F.col("share_10"), F.col("share_20"), F.col("share_50"), weights).alias("blend"),
    )


def _r3_sql(x: str) -> str:
    return f"(floor(({x}) * 1000.0::DOUBLE + 0.5::DOUBLE) / 1000.0::DOUBLE)"


HISTORY_SQL = f"""
SELECT k.user_id,
       CAST(row_number() OVER (PARTITION BY k.user_id ORDER BY k.rated_at, k.movie_id, k.rating) - 1
            AS INTEGER) AS position,
       k.movie_id, k.rating, k.rated_at, i.category, i.year
FROM ({KNOWN_RATINGS_SQL}) k LEFT JOIN ({MOVIE_INFO_SQL}) i USING (movie_id)
"""

SPLIT_BY_POSITION_SQL = f"""
SELECT user_id, position, movie_id, rated_at,
       CASE WHEN position < 20 THEN 'warmup' WHEN position <= 80 THEN 'train' ELSE 'test' END AS split
FROM ({HISTORY_SQL}) h
"""

RECENT_HISTORY_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY position DESC) AS back
  FROM ({HISTORY_SQL}) h
)
SELECT user_id,
       list(movie_id ORDER BY position) FILTER (WHERE back <= 20) AS items_20,
       list(category ORDER BY position) FILTER (WHERE back <= 20) AS categories_20,
       list(movie_id ORDER BY position) FILTER (WHERE back <= 50) AS items_50,
       list(category ORDER BY position) FILTER (WHERE back <= 50) AS categories_50
FROM b GROUP BY user_id
"""

HISTORY_FEATURES_SQL = f"""
SELECT user_id, position, movie_id,
       coalesce(list(movie_id) OVER w, []::BIGINT[]) AS prev_items,
       coalesce(list(category) OVER w, []::INTEGER[]) AS prev_categories
FROM ({HISTORY_SQL}) h
WINDOW w AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""


def _share_sql(h: int) -> str:
    count = f"CAST(len(list_filter(prev[-{h}:], lambda x: x = c)) AS DOUBLE)"
    return (
        f"CASE WHEN position >= {h} THEN "
        f"list_transform(range(1, 10), lambda c: {_r3_sql(f'{count} / {h}.0::DOUBLE')}) END"
    )


HORIZON_SHARES_SQL = f"""
WITH f AS (
  SELECT user_id, position,
         coalesce(list(coalesce(category, 0)) OVER (PARTITION BY user_id ORDER BY position
                  ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), []::INTEGER[]) AS prev
  FROM ({HISTORY_SQL}) h
)
SELECT user_id, position,
       {_share_sql(10)} AS share_10, {_share_sql(20)} AS share_20, {_share_sql(50)} AS share_50
FROM f
"""


def _blend_sql() -> str:
    def t(share, c):
        return _r3_sql(f"{share}[i] * {c}::DOUBLE")

    return f"""CASE WHEN share_10 IS NULL THEN NULL
     WHEN share_20 IS NULL THEN list_transform(range(1, 10), lambda i: {t('share_10', 1.0)})
     WHEN share_50 IS NULL THEN list_transform(range(1, 10),
          lambda i: {t('share_10', 0.6)} + {t('share_20', 0.6)})
     ELSE list_transform(range(1, 10),
          lambda i: {t('share_10', 0.4)} + {t('share_20', 0.4)} + {t('share_50', 0.4)}) END"""


BLEND_HORIZONS_SQL = f"""
SELECT user_id, position, {_blend_sql()} AS blend
FROM ({HORIZON_SHARES_SQL}) s
"""
