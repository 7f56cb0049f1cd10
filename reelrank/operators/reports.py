"""Reports on what the feeds and lists achieve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import NUM_CATEGORIES
from reelrank.operators.feedback import DISTINCT_EVENTS_SQL
from reelrank.operators.history import blend_of, with_shares
from reelrank.operators.popularity import COLD_POOL_SQL
from reelrank.sources.workspace import cut_lineage

#: Hours that each period covers from a movie's first showing.
PERIODS = {"hour": 1, "three_hours": 3, "day": 24, "all": None}

#: Bands of positions in a history, by their first.
BANDS = {"1-9": 1, "10-19": 10, "20-49": 20, "50+": 50}
#: A user's interest vectors, by the position from which they exist.
VECTORS = {"current": 1, "final": 1, "share_10": 10, "blend": 10, "share_20": 20, "share_50": 50}


def cold_click_report(events: DataFrame, pool: DataFrame) -> DataFrame:
    """Showings and clicks of each movie in ``pool`` in the periods after it was first shown.

    ``events`` are distinct feedback events.  One join brings each showing its movie's
    first one, and conditional sums fill all periods at once.
    """
    movies = F.array_distinct(F.transform("slate", lambda item: item["movie_id"]))
    shown = (
        events.select("sent_at", "clicked_movie_id", F.explode(movies).alias("movie_id"))
        .join(pool.select("movie_id"), "movie_id", "left_semi")
        .select("movie_id", "sent_at", F.coalesce(F.col("clicked_movie_id") == F.col("movie_id"), F.lit(False)).alias("clicked"))
    )
    first = shown.groupBy("movie_id").agg(F.min("sent_at").alias("first_shown_at"))
    sums = []
    for period, hours in PERIODS.items():
        within = F.lit(True) if hours is None else F.col("sent_at") < F.col("first_shown_at") + F.expr(f"interval {hours} hours")
        sums += [F.count_if(within).alias(f"{period}_shown"), F.count_if(within & F.col("clicked")).alias(f"{period}_clicks")]
    counts = shown.join(first, "movie_id").groupBy("movie_id", "first_shown_at").agg(*sums)
    rows = F.array(
        *(
            F.struct(
                F.lit(period).alias("period"),
                F.coalesce(f"{period}_shown", F.lit(0)).cast("long").alias("n_shown"),
                F.coalesce(f"{period}_clicks", F.lit(0)).cast("long").alias("n_clicks"),
            )
            for period in PERIODS
        )
    )
    return (
        pool.select("movie_id", "category")
        .join(counts, "movie_id", "left")
        .select("movie_id", "category", "first_shown_at", F.explode(rows).alias("r"))
        .select("movie_id", "r.period", "category", "first_shown_at", "r.n_shown", "r.n_clicks")
        .withColumn("click_rate", F.when(F.col("n_shown") > 0, F.col("n_clicks") / F.col("n_shown")))
    )


def recall_backtest(hist: DataFrame, hot: DataFrame, tops: DataFrame, last_past: int, hot_k: int = 10, interest_k: int = 50) -> DataFrame:
    """How many of each user's later movies the recall channels would have found.

    ``hot`` (category, rank, movie_id) and ``tops`` (user_id, top) must come from events up to
    position ``last_past``.  A pair of user and movie is held out if all its events are later.
    Whether a list has the movie follows from its rank, so no list is made for any user.
    """
    held_out = hist.groupBy("user_id", "movie_id").agg(F.min("position").alias("first")).where(F.col("first") > last_past)
    placed = held_out.join(hot.select("movie_id", "category", "rank"), "movie_id", "left").join(tops, "user_id", "left")
    by_hot = F.col("rank") <= hot_k
    by_interest = (F.col("rank") <= interest_k) & F.array_contains("top", F.col("category"))
    channels = {"hot": by_hot, "interest": by_interest, "both": by_hot | by_interest}
    users = placed.groupBy("user_id").agg(
        F.count("*").alias("n"), *(F.count_if(F.coalesce(hit, F.lit(False))).alias(name) for name, hit in channels.items())
    )
    sums = users.agg(
        F.count("*").alias("n_users"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_held_out"),
        F.array(
            *(
                F.struct(F.lit(name).alias("channel"), F.coalesce(F.sum(name), F.lit(0)).alias("n_hits"), F.count_if(F.col(name) > 0).alias("served"))
                for name in channels
            )
        ).alias("channels"),
    )
    return sums.select("n_users", "n_held_out", F.explode("channels").alias("c")).select(
        "c.channel",
        "n_users",
        "n_held_out",
        "c.n_hits",
        F.when(F.col("n_held_out") > 0, F.col("c.n_hits") / F.col("n_held_out")).alias("recall"),
        F.when(F.col("n_users") > 0, F.col("c.served") / F.col("n_users")).alias("hit_rate"),
    )


def interest_backtest(trace: DataFrame) -> DataFrame:
    """How often each interest vector, as it stood before an event, put the event's category first or second.

    ``trace`` has an event's category, ``weights_before`` and the ``top_interests`` by the final
    vector before it.  Events without a category test nothing.  Ties, at four decimals, go to the
    lower category.
    """

    def ahead(vector: Column) -> Column:
        """Number of categories that the vector prefers to the event's."""
        values = [F.floor(vector[i] * 10_000 + 0.5) for i in range(NUM_CATEGORIES)]
        own = F.coalesce(*(F.when(F.col("category") == i + 1, x) for i, x in enumerate(values)))
        return sum((((x > own) | ((x == own) & (F.col("category") > i + 1))).cast("int") for i, x in enumerate(values)), F.lit(0))

    # The vectors of the trace become places first, so that no vector is shuffled.
    placed = trace.select(
        "user_id",
        "position",
        "category",
        ahead(F.col("weights_before")).alias("current"),
        F.when(F.get("top_interests", F.lit(0)) == F.col("category"), 0).when(F.get("top_interests", F.lit(1)) == F.col("category"), 1).otherwise(2).alias("final"),
    )
    events = with_shares(placed).withColumn("blend", blend_of(*(F.col(f"share_{n}") for n in (10, 20, 50))))
    # Stored, because each vector is compared many times and would be computed anew each time.
    events = cut_lineage(events.where("category is not null and position > 0"))
    places = events.select("position", *(F.col(v) if v in placed.columns else ahead(F.col(v)).alias(v) for v in VECTORS))
    band = F.lit(None)
    for name, first in BANDS.items():
        band = F.when(F.col("position") >= first, name).otherwise(band)
    hits = (F.struct(F.count_if(F.col(v) == 0).alias("n_top1"), F.count_if(F.col(v) <= 1).alias("n_top2")).alias(v) for v in VECTORS)
    counts = places.groupBy(band.alias("band")).agg(F.count("*").alias("n"), *hits)
    found = F.explode(F.array(*(F.struct(F.lit(v).alias("vector"), F.col(v)["n_top1"].alias("n_top1"), F.col(v)["n_top2"].alias("n_top2")) for v in VECTORS)))
    pairs = [(b, v) for b, first in BANDS.items() for v, start in VECTORS.items() if start <= first]
    rows = trace.sparkSession.createDataFrame(pairs, "band string, vector string").join(
        counts.select("band", "n", found.alias("r")).select("band", "n", "r.*"), ["band", "vector"], "left"
    )
    n, top1, top2 = (F.coalesce(c, F.lit(0)) for c in ("n", "n_top1", "n_top2"))
    return rows.select(
        "band",
        "vector",
        n.alias("n_events"),
        top1.alias("n_top1"),
        top2.alias("n_top2"),
        F.when(n > 0, top1 / n).alias("top1_rate"),
        F.when(n > 0, top2 / n).alias("top2_rate"),
    )


COLD_CLICK_REPORT_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
s AS (
  SELECT sent_at, coalesce(clicked_movie_id = movie_id, false) AS clicked, movie_id
  FROM (SELECT sent_at, clicked_movie_id,
               unnest(list_distinct(list_transform(slate, lambda x: x.movie_id))) AS movie_id FROM e)
),
f AS (SELECT movie_id, min(sent_at) AS first_shown_at FROM s GROUP BY movie_id),
p(period, hours) AS (VALUES ('hour', 1), ('three_hours', 3), ('day', 24), ('all', 1000000)),
c AS (
  SELECT c.movie_id, p.period, c.category, f.first_shown_at,
         (SELECT count(*) FROM s WHERE s.movie_id = c.movie_id AND s.sent_at < f.first_shown_at + to_hours(p.hours)) AS n_shown,
         (SELECT count(*) FROM s WHERE s.movie_id = c.movie_id AND s.clicked AND s.sent_at < f.first_shown_at + to_hours(p.hours)) AS n_clicks
  FROM ({COLD_POOL_SQL}) c CROSS JOIN p LEFT JOIN f USING (movie_id)
)
SELECT *, CASE WHEN n_shown > 0 THEN n_clicks / n_shown END AS click_rate FROM c
"""
