"""Feed feedback: de-duplication, click attribution and the per-user weight fold.

A feedback event reports one slate shown to a user and the movie clicked, if
any.  Events are applied per user in ``(sent_at, event_id)`` order; only the
categories shown in a slate change, and a click on a movie outside the slate
changes nothing.  The fold is the same NumPy step the history replay uses.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import NUM_CATEGORIES
from reelrank.operators.interest import (
    INITIAL_WEIGHT,
    coalesce_batches,
    final_expr,
    fresh_weights,
    np_update,
    update_expr,
)
from reelrank.operators.history import blend_lists, shares_of
from reelrank.sources.workspace import ensure_importable

K = NUM_CATEGORIES
EVENT_COLUMNS = ["event_id", "user_id", "sent_at", "received_at", "clicked_movie_id", "slate"]


def distinct_events(feedback: DataFrame) -> DataFrame:
    """One row per event_id: the earliest received copy of a redelivered event."""
    cols = [c for c in EVENT_COLUMNS if c != "event_id"]
    first = F.min_by(F.struct(*cols), "received_at")
    return feedback.groupBy("event_id").agg(first.alias("e")).select("event_id", "e.*")


def shown_counts(slate: Column) -> Column:
    """Nine counts of slate items per category; items without a category are not counted."""
    return F.array(
        *[F.size(F.filter(slate, lambda x: x["category"] == c)).cast("int") for c in range(1, K + 1)]
    )


def attribute(events: DataFrame) -> DataFrame:
    """Shown counts, the clicked movie's category and whether the click is in the slate."""
    hit = F.filter(F.col("slate"), lambda x: x["movie_id"] == F.col("clicked_movie_id"))
    matched = F.when(F.col("clicked_movie_id").isNotNull(), F.size(hit) > 0)
    return events.select(
        "event_id",
        "user_id",
        "sent_at",
        shown_counts(F.col("slate")).alias("shown"),
        "clicked_movie_id",
        F.when(matched, F.get(hit, 0)["category"]).alias("clicked_category"),
        matched.alias("matched"),
    )


def attribute_feedback(feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attributed distinct events, and the quarantine of clicks outside the slate."""
    attributed = attribute(distinct_events(feedback))
    return attributed, attributed.where(F.col("matched") == F.lit(False))


# --- one step for every user -----------------------------------------------------


def first_step(attributed: DataFrame) -> DataFrame:
    """Each user's earliest event applied to fresh weights, one row per category."""
    first = attributed.groupBy("user_id").agg(
        F.min_by(F.struct("shown", "clicked_category", "matched"), F.struct("sent_at", "event_id")).alias("e")
    )
    rows = first.select("user_id", "e.*").select(
        "user_id",
        "clicked_category",
        "matched",
        F.posexplode("shown").alias("i", "n"),
    )
    category = F.col("i") + 1
    w = F.lit(INITIAL_WEIGHT)
    applies = F.coalesce(F.col("matched"), F.lit(True)) & (F.col("n") >= 1)
    has_click = F.coalesce(F.col("matched"), F.lit(False))
    new = update_expr(w, F.col("n"), has_click & (F.col("clicked_category") == category), has_click)
    return rows.select(
        "user_id",
        category.alias("category"),
        w.alias("weight_before"),
        F.when(applies, new).otherwise(w).alias("weight_after"),
    )


# --- the fold over all events ------------------------------------------------------

FOLD_FIELDS = [T.StructField(f"w{c}", T.DoubleType()) for c in range(K)]


def _fold_batches(chunk_rows: int):
    """mapInPandas body: events clustered by user, sorted by (sent_at, event_id)."""

    def run(batches):
        carry_user, carry_w = None, None
        for pdf in coalesce_batches(batches, chunk_rows):
            if pdf.empty:
                continue
            uid = pdf["user_id"].to_numpy()
            shown = np.column_stack([pdf[f"n{c}"].to_numpy(dtype="int64") for c in range(K)])
            clicked = pdf["clicked_category"].to_numpy(dtype="float64", na_value=np.nan)
            matched = pdf["matched"].to_numpy(dtype="float64", na_value=np.nan)
            starts = np.r_[0, np.nonzero(uid[1:] != uid[:-1])[0] + 1]
            lens = np.diff(np.r_[starts, len(uid)])
            w = np.full((len(starts), K), INITIAL_WEIGHT)
            if carry_user is not None and uid[0] == carry_user:
                w[0] = carry_w
            out = np.empty((len(uid), K))
            for t in range(int(lens.max())):
                active = np.nonzero(lens > t)[0]
                rows = starts[active] + t
                cur = w[active]
                m = matched[rows]
                k = np.where(np.isnan(clicked[rows]) | (m != 1), -1, np.nan_to_num(clicked[rows]) - 1)
                n = shown[rows]
                nxt = np_update(cur, n, k.astype(np.int64), listed=n >= 1, has_click=m == 1)
                # a click on a movie outside the slate changes nothing
                nxt = np.where((m == 0)[:, None], cur, nxt)
                out[rows] = nxt
                w[active] = nxt
            carry_user, carry_w = uid[-1], w[-1].copy()
            keep = pdf[["event_id", "user_id", "sent_at"]]
            yield keep.assign(**{f"w{c}": out[:, c] for c in range(K)})

    return run


def weights_after_each_event(attributed: DataFrame, chunk_rows: int = 1 << 17) -> DataFrame:
    """``event_id, user_id, sent_at, weights``: a user's nine weights after each event."""
    ensure_importable(attributed.sparkSession)
    base = attributed.select(
        "event_id",
        "user_id",
        "sent_at",
        "clicked_category",
        F.col("matched").cast("double").alias("matched"),
        *[F.col("shown")[c].alias(f"n{c}") for c in range(K)],
    )
    ordered = base.repartition("user_id").sortWithinPartitions("user_id", "sent_at", "event_id")
    schema = T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("sent_at", T.TimestampType()),
        ]
        + FOLD_FIELDS
    )
    flat = ordered.mapInPandas(_fold_batches(chunk_rows), schema)
    return flat.select(
        "event_id", "user_id", "sent_at", F.array(*[F.col(f"w{c}") for c in range(K)]).alias("weights")
    )


def current_weights(attributed: DataFrame) -> DataFrame:
    """``user_id, weights`` after each user's last event."""
    per_event = weights_after_each_event(attributed)
    return per_event.groupBy("user_id").agg(
        F.max_by("weights", F.struct("sent_at", "event_id")).alias("weights")
    )


def last_clicks(attributed: DataFrame) -> DataFrame:
    """Each user's last event with a click (matched or not): movie and time."""
    clicks = attributed.where(F.col("clicked_movie_id").isNotNull())
    last = F.max_by(F.struct("clicked_movie_id", "sent_at"), F.struct("sent_at", "event_id"))
    return clicks.groupBy("user_id").agg(last.alias("c")).select(
        "user_id", F.col("c.clicked_movie_id").alias("movie_id"), F.col("c.sent_at").alias("clicked_at")
    )


def weights_table(weights: DataFrame, clicks: DataFrame) -> DataFrame:
    """Long form ``user_id, category, weight, last_click_movie_id, last_click_at``."""
    long = weights.select("user_id", F.posexplode("weights").alias("i", "weight")).select(
        "user_id", (F.col("i") + 1).alias("category"), "weight"
    )
    return long.join(clicks, "user_id", "left").select(
        "user_id",
        "category",
        "weight",
        F.col("movie_id").alias("last_click_movie_id"),
        F.col("clicked_at").alias("last_click_at"),
    )


def weights_or_default(users: DataFrame, weights: DataFrame) -> DataFrame:
    """Every user with their current weights, fresh weights when they have none."""
    return users.select("user_id").join(weights, "user_id", "left").select(
        "user_id", F.coalesce(F.col("weights"), fresh_weights()).alias("weights")
    )


def click_profile_from_lists(state: DataFrame) -> DataFrame:
    """Shares over the last matched click categories, the blend and the final vector.

    ``state`` holds ``user_id, current, clicks_50`` (oldest click first).
    """
    cats = F.transform("clicks_50", lambda x: F.coalesce(x, F.lit(0)))
    prof = state.select(
        "*", *[shares_of(cats, h, F.size("clicks_50") >= h).alias(f"share_{h}") for h in (10, 20, 50)]
    )
    blend = blend_lists(F.col("share_10"), F.col("share_20"), F.col("share_50"))
    return prof.withColumn("final", final_expr(F.col("current"), blend))


def click_profile(attributed: DataFrame, current: DataFrame, keep: int = 50) -> DataFrame:
    """Per user: weights, the last ``keep`` matched click categories, shares and final vector."""
    from pyspark.sql import Window

    clicks = attributed.where(F.col("matched") == F.lit(True))
    w = Window.partitionBy("user_id").orderBy(F.desc("sent_at"), F.desc("event_id"))
    tail = clicks.withColumn("back", F.row_number().over(w)).where(F.col("back") <= keep)
    lists = tail.groupBy("user_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("sent_at", "event_id", "clicked_category"))),
            lambda s: s["clicked_category"],
        ).alias("clicks_50")
    )
    prof = current.join(lists, "user_id", "left").select(
        "user_id",
        F.col("weights").alias("current"),
        F.coalesce(F.col("clicks_50"), F.array().cast("array<int>")).alias("clicks_50"),
    )
    cats = F.transform("clicks_50", lambda x: F.coalesce(x, F.lit(0)))
    prof = prof.select(
        "*", *[shares_of(cats, h, F.size("clicks_50") >= h).alias(f"share_{h}") for h in (10, 20, 50)]
    )
    blend = blend_lists(F.col("share_10"), F.col("share_20"), F.col("share_50"))
    return prof.withColumn("final", final_expr(F.col("current"), blend))


DISTINCT_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM feedback
) WHERE rn = 1
"""

ATTRIBUTE_FEEDBACK_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL})
SELECT event_id, user_id, sent_at,
       list_transform(range(1, 10),
           lambda c: CAST(len(list_filter(slate, lambda x: x.category = c)) AS INTEGER)) AS shown,
       clicked_movie_id,
       CASE WHEN clicked_movie_id IS NOT NULL
            THEN list_filter(slate, lambda x: x.movie_id = clicked_movie_id)[1].category END
           AS clicked_category,
       CASE WHEN clicked_movie_id IS NOT NULL
            THEN len(list_filter(slate, lambda x: x.movie_id = clicked_movie_id)) > 0 END AS matched
FROM e
"""

LATEST_CLICK_SQL = f"""
SELECT user_id, arg_max(clicked_movie_id, (sent_at, event_id)) AS movie_id,
       max(sent_at) AS clicked_at
FROM ({DISTINCT_EVENTS_SQL}) e WHERE clicked_movie_id IS NOT NULL GROUP BY user_id
"""


def _r(x: str, d: int) -> str:
    scale = f"{10 ** d}.0::DOUBLE"
    return f"(floor(({x}) * {scale} + 0.5::DOUBLE) / {scale})"


UPDATE_INTEREST_SQL = f"""
WITH a AS ({ATTRIBUTE_FEEDBACK_SQL}),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at, event_id) = 1),
c AS (SELECT f.user_id, f.clicked_category, f.matched, CAST(t.c AS INTEGER) AS category,
             f.shown[t.c] AS n
      FROM f, range(1, 10) t(c)),
w AS (
  SELECT user_id, category, 2.0::DOUBLE AS w, n, coalesce(matched, false) AS has_click,
         coalesce(matched, true) AND n >= 1 AS applies,
         coalesce(matched, false) AND clicked_category = category AS is_clicked
  FROM c
)
SELECT user_id, category, w AS weight_before,
       CASE WHEN NOT applies THEN w
            WHEN is_clicked THEN {_r("w + 0.8::DOUBLE", 3)}
            WHEN w > 1 THEN CASE WHEN has_click
                 THEN {_r("greatest(1.0::DOUBLE, w - sqrt(greatest(n, 1)::DOUBLE) * 0.2::DOUBLE)", 3)}
                 ELSE {_r("greatest(1.0::DOUBLE, w - sqrt(greatest(n, 1)::DOUBLE) * 0.2::DOUBLE)", 4)} END
            WHEN w > 0.3 THEN {_r("w * pow(0.95::DOUBLE, floor(sqrt(n::DOUBLE)))", 4)}
            ELSE {_r("w * pow(0.999::DOUBLE, floor(sqrt(n::DOUBLE)))", 4)} END AS weight_after
FROM w
"""
