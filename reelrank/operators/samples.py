"""Point-in-time training samples: vocabularies, encoding, negatives and batching.

A sample for the event at position ``p`` of a user's (activity-filtered)
history carries only what was known before that event: the previous 20
movies and categories, and the two top interests of the final vector left
by event ``p-1``.  One positive (the event's movie) and four seeded negatives
share those user features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import hash_long
from reelrank.operators.catalog import MOVIE_INFO_SQL
from reelrank.operators.history import HISTORY_SQL, ORDER
from reelrank.operators.interactions import FILTER_ACTIVE_SQL
from reelrank.sources.workspace import cut_lineage

KINDS = ("user", "movie", "year")


def dense_index(values: DataFrame, group: str, value: str, partitions: int = 16) -> DataFrame:
    """``idx`` 0..n-1 per ``group`` in ascending ``value`` order, without a single-partition window.

    Values are range-partitioned; each partition numbers its rows locally
    and adds the number of rows of the partitions before it, a table with
    one row per (group, partition) that is tiny and broadcast.
    """
    ranged = values.repartitionByRange(partitions, group, value).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        group,
        "_pid",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_pid")) - F.col("_n")).alias("_off"),
    )
    local = Window.partitionBy(group, "_pid").orderBy(value)
    return (
        ranged.join(F.broadcast(offsets), [group, "_pid"])
        .withColumn("idx", (F.col("_off") + F.row_number().over(local) - 1).cast("bigint"))
        .drop("_pid", "_off")
    )


def fit_vocabulary(filtered: DataFrame, info: DataFrame) -> DataFrame:
    """Dense ids for the users, movies and release years of the filtered rows."""
    users = filtered.select(F.lit("user").alias("kind"), F.col("user_id").alias("value"))
    movies = filtered.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("value"))
    years = (
        filtered.select("movie_id")
        .distinct()
        .join(info.select("movie_id", "year"), "movie_id")
        .where(F.col("year").isNotNull())
        .select(F.lit("year").alias("kind"), F.col("year").cast("bigint").alias("value"))
    )
    values = users.unionByName(movies).unionByName(years).distinct()
    return dense_index(values, "kind", "value").select("kind", "value", "idx")


def vocabulary_of(vocab: DataFrame, kind: str, value_name: str, idx_name: str) -> DataFrame:
    return vocab.where(F.col("kind") == kind).select(F.col("value").alias(value_name), F.col("idx").alias(idx_name))


def item_features(vocab: DataFrame, info: DataFrame) -> DataFrame:
    """One row per encoded movie: ``item_idx, movie_id, category_idx, year_idx``."""
    movies = vocabulary_of(vocab, "movie", "movie_id", "item_idx")
    years = vocabulary_of(vocab, "year", "year", "year_idx")
    return (
        movies.join(info.select("movie_id", "category", F.col("year").cast("bigint").alias("year")), "movie_id", "left")
        .join(years, "year", "left")
        .select("item_idx", "movie_id", (F.col("category") - 1).cast("bigint").alias("category_idx"), "year_idx")
    )


def encode_ids(hist: DataFrame, vocab: DataFrame, length: int = 20) -> DataFrame:
    """Dense ids of user, movie, year and the previous ``length`` movies of each event.

    Movies are encoded once per event by a join; the history array is then a
    bounded window frame over the encoded ids (structs keep NULL ids in place).
    """
    users = vocabulary_of(vocab, "user", "user_id", "user_idx")
    movies = vocabulary_of(vocab, "movie", "movie_id", "item_idx")
    years = vocabulary_of(vocab, "year", "year", "year_idx")
    events = (
        hist.select("user_id", "position", "movie_id", F.col("year").cast("bigint").alias("year"))
        .join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .join(years, "year", "left")
    )
    frame = Window.partitionBy("user_id").orderBy("position").rowsBetween(-length, -1)
    prev = F.collect_list(F.struct("item_idx")).over(frame)
    return events.select(
        "user_id",
        "position",
        "user_idx",
        "item_idx",
        "year_idx",
        F.transform(prev, lambda s: s["item_idx"]).alias("history_idx"),
    )


def decode_ids(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dense movie ids back to raw ids; ids outside the vocabulary drop out."""
    movies = vocabulary_of(vocab, "movie", "movie_id", "item_idx")
    return encoded.join(movies, "item_idx", "inner")


def filtered_history(filtered: DataFrame, info: DataFrame) -> DataFrame:
    """Positions over the activity-filtered rows, in the history order."""
    w = Window.partitionBy("user_id").orderBy(*ORDER)
    return filtered.join(info.select("movie_id", "category", "year"), "movie_id", "left").select(
        "user_id",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "movie_id",
        "rating",
        "rated_at",
        "category",
        "year",
    )


def negative_samples(
    hist: DataFrame, vocab: DataFrame, warmup: int = 20, draws: int = 4, seed: int = 42
) -> DataFrame:
    """Seeded uniform draws of movies absent from the user's whole filtered history.

    Draw ``d`` of the event at position ``p`` takes ``r = h mod (M - |S|)``
    and returns the ``r``-th unseen dense id, ``r + #{i : S_i - i <= r}`` for
    the user's sorted seen ids ``S``.  The count is a running count over the
    union of draws and gaps sorted per user, so no row ever carries a whole
    seen list.
    """
    movies = vocabulary_of(vocab, "movie", "movie_id", "item_idx")
    n_movies = movies.agg(F.count(F.lit(1))).scalar()
    seen = hist.join(movies, "movie_id").select("user_id", "item_idx").distinct()
    w_seen = Window.partitionBy("user_id").orderBy("item_idx")
    gaps = seen.select(
        "user_id",
        (F.col("item_idx") - (F.row_number().over(w_seen) - 1)).alias("value"),
    )
    n_seen = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    free = n_seen.select("user_id", (F.lit(n_movies) - F.col("n_seen")).alias("free"))
    positives = hist.where(F.col("position") >= warmup).select("user_id", "position")
    draw_rows = (
        positives.select("user_id", "position", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
        .join(free, "user_id")
        .where(F.col("free") > 0)
        .select(
            "user_id",
            "position",
            "draw",
            F.pmod(hash_long(seed, F.col("user_id"), F.col("position"), F.col("draw")), F.col("free")).alias("value"),
        )
    )
    tagged = gaps.select("user_id", "value", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("int").alias("draw")).unionByName(
        draw_rows.select("user_id", "value", F.lit(1).alias("kind"), "position", "draw")
    )
    running = Window.partitionBy("user_id").orderBy("value", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = tagged.withColumn("below", F.sum(1 - F.col("kind")).over(running)).where(F.col("kind") == 1)
    picked = counted.select("user_id", "position", F.col("draw").cast("int").alias("draw"), (F.col("value") + F.col("below")).alias("item_idx"))
    return picked.join(movies, "item_idx").select("user_id", "position", "draw", "item_idx", "movie_id")


def training_events(
    hist: DataFrame,
    trace: DataFrame,
    vocab: DataFrame,
    info: DataFrame,
    negatives: DataFrame,
    length: int = 20,
    warmup: int = 20,
    train_end: int = 80,
) -> DataFrame:
    """Events past warm-up, each with its samples in ``slots``: one positive (slot 0) and the negatives (slots 1..).

    What the samples of an event share stands once, so this is the form to store them
    in; ``sample_rows`` makes them rows.  The history is added after all shuffles.
    """
    feats = item_features(vocab, info)
    item = ["item_idx", "category_idx", "year_idx"]
    drawn = (
        negatives.select("user_id", "position", (F.col("draw") + 1).alias("slot"), "item_idx")
        .join(feats.select(*item), "item_idx", "left")
        .groupBy("user_id", "position")
        .agg(F.collect_list(F.struct(F.col("slot").cast("int").alias("slot"), *item, F.lit(0).cast("bigint").alias("target"))).alias("drawn"))
    )
    tops = trace.select(
        "user_id", "position", F.transform("top_interests", lambda c: (c - 1).cast("bigint")).alias("top_interests")
    )
    frame = Window.partitionBy("user_id").orderBy("position").rowsBetween(-length, -1)
    events = (
        hist.select("user_id", "position", "movie_id")
        .join(feats, "movie_id", "left")
        .join(tops, ["user_id", "position"], "left")
        .join(drawn, ["user_id", "position"], "left")
        .join(vocabulary_of(vocab, "user", "user_id", "user_idx"), "user_id", "left")
        .withColumn("prev", F.collect_list(F.struct("item_idx", "category_idx")).over(frame))
        .where(F.col("position") >= warmup)
    )
    positive = F.array(F.struct(F.lit(0).alias("slot"), *item, F.lit(1).cast("bigint").alias("target")))
    slots = F.when(F.col("drawn").isNull(), positive).otherwise(F.concat(positive, "drawn"))
    return events.select(
        "user_idx",
        "position",
        F.transform("prev", lambda s: s["item_idx"]).alias("history_items"),
        F.transform("prev", lambda s: s["category_idx"]).alias("history_categories"),
        "top_interests",
        F.when(F.col("position") <= train_end, "train").otherwise("test").alias("split"),
        slots.alias("slots"),
    )


def sample_rows(events: DataFrame) -> DataFrame:
    """One row for each slot of ``events``."""
    return events.select("*", F.explode("slots").alias("s")).select(
        "user_idx",
        "position",
        "s.slot",
        "history_items",
        "history_categories",
        "top_interests",
        "s.item_idx",
        "s.category_idx",
        "s.year_idx",
        "s.target",
        "split",
    )


def training_samples(hist: DataFrame, trace: DataFrame, vocab: DataFrame, info: DataFrame, negatives: DataFrame, **sizes: int) -> DataFrame:
    """The samples of :func:`training_events` as rows."""
    return sample_rows(training_events(hist, trace, vocab, info, negatives, **sizes))


def evaluation_subset(samples: DataFrame, keep: int = 50) -> DataFrame:
    """The first ``keep`` test rows per user by (position, slot)."""
    w = Window.partitionBy("user_idx").orderBy("position", "slot")
    return (
        samples.where(F.col("split") == "test")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= keep)
        .select("user_idx", "position", "slot", "item_idx", "target")
    )


def serving_features(samples: DataFrame) -> DataFrame:
    """Per user: features of the last train positive and all train positives' items."""
    pos = samples.where((F.col("target") == 1) & (F.col("split") == "train"))
    return pos.groupBy("user_idx").agg(
        F.max_by(F.struct("history_items", "history_categories", "top_interests"), "position").alias("last"),
        F.array_sort(F.collect_list(F.struct("position", "item_idx", "category_idx"))).alias("clicks"),
    ).select(
        "user_idx",
        "last.history_items",
        "last.history_categories",
        "last.top_interests",
        F.transform("clicks", lambda s: s["item_idx"]).alias("clicked_items"),
        F.transform("clicks", lambda s: s["category_idx"]).alias("clicked_categories"),
    )


def shuffle_batches(
    samples: DataFrame, batch_size: int = 512, epochs: int = 20, seed: int = 42, shard_rows: int = 1 << 17
) -> DataFrame:
    """Seeded per-epoch shuffles of the train rows cut into batches; test rows in order.

    Train rows are dealt into shards of about ``shard_rows`` rows.  In each epoch a
    shard sorts its rows by a seeded key and numbers batches locally; shards follow
    each other in a seeded order, and their offsets make batch numbers consecutive
    from 0.  Every batch but the last of a shard holds exactly ``batch_size`` rows.
    """
    keys = ["user_idx", "position", "slot"]
    samples = cut_lineage(samples.select(*keys, "split"))
    train = samples.where(F.col("split") == "train")
    n_shards = max(1, -(-train.count() // shard_rows))
    dealt = train.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n_shards)))
    every_epoch = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    sizes = dealt.groupBy("_shard").agg(F.ceil(F.count("*") / batch_size).alias("_nb")).select("*", every_epoch)
    order = Window.partitionBy("epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "_shard"), "_shard")
    offs = sizes.select("epoch", "_shard", (F.sum("_nb").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_nb")).alias("_off"))
    # One shuffle serves all epochs: a row is copied for them where its shard is.
    per_epoch = dealt.repartition("_shard").select("*", every_epoch)
    w = Window.partitionBy("_shard", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", *keys), *keys)
    local = per_epoch.withColumn("_b", F.floor((F.row_number().over(w) - 1) / batch_size))
    train_b = local.join(F.broadcast(offs), ["epoch", "_shard"]).select(
        F.col("epoch").cast("int").alias("epoch"), (F.col("_off") + F.col("_b")).cast("bigint").alias("batch"), *keys, "split"
    )
    test = samples.where(F.col("split") == "test").select(*keys, "split")
    ordered = dense_index(test.withColumn("_g", F.lit(0)).withColumn("_k", F.struct(*keys)), "_g", "_k")
    test_b = ordered.select(
        F.lit(0).alias("epoch"), F.floor(F.col("idx") / batch_size).cast("bigint").alias("batch"), *keys, "split"
    )
    return train_b.unionByName(test_b)


def well_formed(slot: Column, length: int = 20, n_interests: int = 2) -> Column:
    """Whether a slot of an event makes a sample that can be trained on."""
    return (
        (F.coalesce(F.size("history_items"), F.lit(-1)) == length)
        & (F.coalesce(F.size("history_categories"), F.lit(-1)) == length)
        & (F.coalesce(F.size("top_interests"), F.lit(-1)) == n_interests)
        & F.col("user_idx").isNotNull()
        & slot["item_idx"].isNotNull()
        & slot["target"].isNotNull()
    )


FILTERED_HISTORY_SQL = f"""
WITH f AS ({FILTER_ACTIVE_SQL})
SELECT f.user_id,
       CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY f.rated_at, f.movie_id, f.rating) - 1
            AS INTEGER) AS position,
       f.movie_id, f.rating, f.rated_at, i.category, i.year
FROM f LEFT JOIN ({MOVIE_INFO_SQL}) i USING (movie_id)
"""

FIT_VOCABULARY_SQL = f"""
WITH f AS ({FILTER_ACTIVE_SQL}),
v AS (
  SELECT DISTINCT 'user' AS kind, user_id AS value FROM f
  UNION SELECT DISTINCT 'movie', movie_id FROM f
  UNION SELECT DISTINCT 'year', CAST(i.year AS BIGINT) FROM (SELECT DISTINCT movie_id FROM f) m
        JOIN ({MOVIE_INFO_SQL}) i USING (movie_id) WHERE i.year IS NOT NULL
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS BIGINT) AS idx FROM v
"""

ITEM_FEATURES_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL})
SELECT m.idx AS item_idx, m.value AS movie_id, CAST(i.category - 1 AS BIGINT) AS category_idx,
       y.idx AS year_idx
FROM v m LEFT JOIN ({MOVIE_INFO_SQL}) i ON i.movie_id = m.value
LEFT JOIN v y ON y.kind = 'year' AND y.value = i.year
WHERE m.kind = 'movie'
"""

ENCODE_IDS_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
e AS (
  SELECT h.user_id, h.position, u.idx AS user_idx, m.idx AS item_idx, y.idx AS year_idx
  FROM ({HISTORY_SQL}) h
  LEFT JOIN v u ON u.kind = 'user' AND u.value = h.user_id
  LEFT JOIN v m ON m.kind = 'movie' AND m.value = h.movie_id
  LEFT JOIN v y ON y.kind = 'year' AND y.value = h.year
)
SELECT user_id, position, user_idx, item_idx, year_idx,
       coalesce(list(item_idx) OVER (PARTITION BY user_id ORDER BY position
                ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), []::BIGINT[]) AS history_idx
FROM e
"""

NEGATIVE_SAMPLES_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
mv AS (SELECT value AS movie_id, idx AS item_idx FROM v WHERE kind = 'movie'),
h AS ({FILTERED_HISTORY_SQL}),
s AS (
  SELECT user_id, list(item_idx ORDER BY item_idx) AS seen
  FROM (SELECT DISTINCT h.user_id, mv.item_idx FROM h JOIN mv USING (movie_id)) GROUP BY user_id
),
d AS (
  SELECT h.user_id, h.position, t.draw, s.seen,
         (('0x' || substr(md5('42:' || h.user_id || ':' || h.position || ':' || t.draw), 1, 15))::BIGINT)
           % ((SELECT count(*) FROM mv) - len(s.seen)) AS r
  FROM h JOIN s USING (user_id), range(0, 4) t(draw)
  WHERE h.position >= 20 AND (SELECT count(*) FROM mv) > len(s.seen)
),
p AS (
  SELECT user_id, position, CAST(draw AS INTEGER) AS draw,
         r + len(list_filter(list_transform(seen, lambda x, i: x - (i - 1)), lambda g: g <= r)) AS item_idx
  FROM d
)
SELECT p.user_id, p.position, p.draw, p.item_idx, mv.movie_id FROM p JOIN mv USING (item_idx)
"""


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Number of dense ids of each embedding table."""
    counts = {r["kind"]: int(r["n"]) for r in vocab.groupBy("kind").agg((F.max("idx") + 1).alias("n")).collect()}
    return {"user": counts.get("user", 1), "item": counts.get("movie", 1), "category": 9, "year": max(counts.get("year", 1), 1)}
