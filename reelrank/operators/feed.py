"""Feed assembly: quota-filled realtime feeds, exploration, cold items and the merge.

Every step works on all users at once.  Per-user lists are bounded by the
feed's own sizes (quotas of at most 15, channel counts of a few items, model
lists of at most ``k``), so gathering one user's channels into one row and
folding over them is bounded work, never a pass over a whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import r3
from reelrank.operators.interest import fresh_weights, interest_boost, quota_expr
from reelrank.operators.recall import seeded_category, walk_lists
from reelrank.sources.workspace import cut_lineage

# Merge order and slot counts of the channels, and the within-category order
# of the interleave (which deliberately differs from the merge order).
MERGE_ORDER = [("realtime", 3), ("hot", 2), ("cold", 1), ("fm", 3), ("deepfm", 3), ("din", 3)]
REALTIME_SLOTS = dict(MERGE_ORDER)["realtime"]
INTERLEAVE_ORDER = ["realtime", "hot", "din", "deepfm", "fm", "cold"]


def feed_weights(users: DataFrame, final: DataFrame | None, current: DataFrame | None) -> DataFrame:
    """Per user: the profile's final vector, else current feedback weights, else fresh."""
    out = users.select("user_id")
    sources = []
    if final is not None:
        out = out.join(final.select("user_id", F.col("final").alias("_final")), "user_id", "left")
        sources.append(F.col("_final"))
    if current is not None:
        out = out.join(current.select("user_id", F.col("weights").alias("_cur")), "user_id", "left")
        sources.append(F.col("_cur"))
    return out.select("user_id", F.coalesce(*sources, fresh_weights()).alias("weights"))


def quota_requests(weights: DataFrame, slots: int) -> DataFrame:
    """``user_id, category, want``: each category's share of the slots."""
    return weights.select("user_id", F.posexplode(quota_expr(F.col("weights"), slots)).alias("i", "want")).select(
        "user_id", (F.col("i") + 1).alias("category"), "want"
    )


def quota_feed(weights: DataFrame, hot: DataFrame, exposed: DataFrame, slots: int = 15) -> DataFrame:
    """Each category's quota filled with its best unexposed movies; no backfill."""
    return walk_lists(quota_requests(weights, slots), hot, exposed)


def interest_rerank(rows: DataFrame, current: DataFrame, per: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Order the rows of each ``per`` by ``r3((popularity + boost)/2)``, boost from the user's current weights."""
    boost = interest_boost(current)
    scored = rows.join(boost, ["user_id", "category"], "left").withColumn(
        "score", r3((F.col("popularity") + F.col("boost")) / 2)
    )
    w = Window.partitionBy(*per).orderBy(F.desc("score"), F.asc("movie_id"))
    return scored.select(
        *per,
        F.row_number().over(w).cast("int").alias("position"),
        "movie_id",
        "category",
        "popularity",
        "score",
    )


def returning_visits(
    weights: DataFrame, current: DataFrame, hot: DataFrame, exposed: DataFrame, visits: int, slots: int = 15
) -> DataFrame:
    """The feeds of several visits without a click in between, each without what earlier ones showed.

    The quotas stay as they are, so a visit takes up each list where the one before
    left off: one walk finds the movies of all visits.
    """
    quotas = quota_requests(weights, slots)
    rows = walk_lists(quotas.withColumn("want", F.col("want") * visits), hot, exposed).join(quotas, ["user_id", "category"])
    visit = F.ceil(F.col("rank") / F.col("want")).cast("int")
    return interest_rerank(rows.withColumn("visit", visit), current, ("user_id", "visit"))


def explore_popular(
    users: DataFrame, hot: DataFrame, excluded: DataFrame, n: int = 2, seed: int = 42
) -> DataFrame:
    """One seeded category per user and its top ``n`` movies not excluded."""
    req = users.select("user_id", seeded_category(F.col("user_id"), seed).alias("category"), F.lit(n).alias("want"))
    return walk_lists(req, hot, excluded).select("user_id", "rank", "category", "movie_id", "popularity")


def cold_item_pick(favourite: DataFrame, pool: DataFrame) -> DataFrame:
    """The favourite category's cold movie with the most ratings (ties: lower id)."""
    best = pool.groupBy("category").agg(
        F.max_by(F.struct("movie_id", "n"), F.struct(F.col("n"), (-F.col("movie_id")).alias("m"))).alias("b")
    )
    return favourite.select("user_id", "category").join(best, "category").select(
        "user_id", "category", F.col("b.movie_id").alias("movie_id"), F.col("b.n").alias("n")
    )


def merge_channels(channels: dict[str, DataFrame], order=None) -> DataFrame:
    """Fold channels in order; each skips movies already taken and takes its count.

    ``channels`` maps a channel name to ``user_id, ord, movie_id`` (``ord``
    the channel's own order).  One bounded row per user is folded with
    ``aggregate``, which is exactly the sequential rule: a later channel
    skips a taken movie before counting towards its own slots.
    """
    order = order or MERGE_ORDER
    names = [name for name, _ in order]
    parts = []
    for idx, name in enumerate(names):
        if name in channels:
            parts.append(
                channels[name].select("user_id", F.lit(idx).alias("ch"), F.col("ord").cast("long").alias("ord"), "movie_id")
            )
    # Each channel is a long plan of its own; written first, they don't add up to one that no driver can hold.
    rows = cut_lineage(parts[0])
    for p in parts[1:]:
        rows = rows.unionByName(cut_lineage(p))
    per_user = rows.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("ch", "ord", "movie_id"))).alias("all"))

    def items_of(idx: int):
        return F.transform(F.filter("all", lambda x: x["ch"] == idx), lambda x: x["movie_id"])

    chans = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(count).alias("quota"), items_of(idx).alias("items"))
            for idx, (name, count) in enumerate(order)
        ]
    )
    slot_type = "array<struct<movie_id:bigint,channel:string>>"
    init = F.struct(F.array().cast("array<bigint>").alias("taken"), F.array().cast(slot_type).alias("slots"))

    def step(acc, ch):
        start = F.struct(acc["taken"].alias("taken"), acc["slots"].alias("slots"), F.lit(0).alias("n"))

        def take(s, item):
            ok = (s["n"] < ch["quota"]) & ~F.array_contains(s["taken"], item)
            grown = F.struct(
                F.concat(s["taken"], F.array(item)).alias("taken"),
                F.concat(s["slots"], F.array(F.struct(item.alias("movie_id"), ch["name"].alias("channel")))).alias(
                    "slots"
                ),
                (s["n"] + 1).alias("n"),
            )
            return F.when(ok, grown).otherwise(s)

        done = F.aggregate(ch["items"], start, take)
        return F.struct(done["taken"].alias("taken"), done["slots"].alias("slots"))

    folded = per_user.select("user_id", F.aggregate(chans, init, step, lambda acc: acc["slots"]).alias("slots"))
    # The outer form adds no filter on ``slots``, which would fold every user's channels again.
    return folded.select("user_id", F.posexplode_outer("slots").alias("i", "s")).where(F.col("i").isNotNull()).select(
        "user_id", (F.col("i") + 1).cast("int").alias("slot"), F.col("s.movie_id").alias("movie_id"), F.col("s.channel").alias("channel")
    )


def interleave_categories(merged: DataFrame, popularity: DataFrame) -> DataFrame:
    """Round-robin a merged feed across categories; the score shown is popularity.

    A user's feed is a few rows, so windows over one partitioning by user do all of
    it: no table of all users is joined, which Spark might gather to broadcast it.
    """
    rows = merged.join(popularity.select("movie_id", "category", "popularity"), "movie_id", "inner").repartition("user_id")
    category = Window.partitionBy("user_id", "category")
    ch_rank = F.array_position(F.array(*[F.lit(c) for c in INTERLEAVE_ORDER]), F.col("channel"))
    ranked = rows.select(
        "*",
        F.count(F.lit(1)).over(category).alias("cn"),
        F.avg("popularity").over(category).alias("cmean"),
        F.row_number().over(category.orderBy(ch_rank, F.desc("popularity"), F.asc("movie_id"))).alias("in_cat"),
    )
    final = Window.partitionBy("user_id").orderBy("in_cat", F.desc("cn"), F.desc("cmean"), F.asc("category"))
    return ranked.select(
        "user_id",
        F.row_number().over(final).cast("int").alias("position"),
        "movie_id",
        "category",
        "channel",
        F.col("popularity").alias("score"),
    )


def rank_top_k(scored: DataFrame, rated: DataFrame, info: DataFrame, k: int = 30, exclude_first: bool = False) -> DataFrame:
    """Top ``k`` per ``(user_id, model)`` by score, then minus rated movies, renumbered.

    ``scored`` is ``user_id, model, movie_id, score``.  With ``exclude_first``
    rated movies are removed before the cut, so lists stay full.
    """
    rated = rated.select("user_id", "movie_id").distinct()
    w = Window.partitionBy("user_id", "model").orderBy(F.desc("score"), F.asc("movie_id"))
    if exclude_first:
        scored = scored.join(rated, ["user_id", "movie_id"], "left_anti")
    top = scored.withColumn("cut", F.row_number().over(w)).where(F.col("cut") <= k)
    if not exclude_first:
        top = top.join(rated, ["user_id", "movie_id"], "left_anti")
    w2 = Window.partitionBy("user_id", "model").orderBy("cut")
    return top.join(info.select("movie_id", "category"), "movie_id", "left").select(
        "user_id", "model", F.row_number().over(w2).cast("int").alias("rank"), "movie_id", "score", "category"
    )
