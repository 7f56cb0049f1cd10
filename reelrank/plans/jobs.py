"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler calls.  Each one reads the tables it
needs with their declared schemas, composes the operators of
:mod:`reelrank.operators` into one lazy plan and returns the resulting
DataFrame; side tables a job must write (reject tables, stored stages,
exposure logs) go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window

from pyspark.sql import functions as F

from reelrank.operators import (
    catalog,
    exposure,
    feed,
    feedback,
    history,
    interactions,
    interest,
    popularity,
    recall,
    reports,
    samples,
    text_dump,
    vectors,
)
from reelrank.sources import stores
from reelrank.sources.exposure_log import ExposureLog
from reelrank.sources.tables import Tables
from reelrank.sources.workspace import cut_lineage, run_dir, write_table


class Inputs:
    """Shared derived tables of one job, built lazily from the raw tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.t = Tables(spark, folder)
        #: Slate items served by earlier runs, besides those in ``exposures``.
        self.served: DataFrame | None = None

    def keep(self, *names: str) -> None:
        """Write the named tables once, for jobs whose steps read them several times."""
        for name in names:
            setattr(self, name, cut_lineage(getattr(self, name)))

    @property
    def info(self) -> DataFrame:
        return catalog.movie_info(self.t.movies, self.t.genre_map)

    @property
    def valid(self) -> DataFrame:
        return interactions.valid_ratings(self.t.ratings)

    @property
    def known(self) -> DataFrame:
        return interactions.known_ratings(self.t.ratings, self.t.movies)

    @property
    def enriched(self) -> DataFrame:
        return interactions.enrich_interactions(self.t.ratings, self.info)

    @cached_property
    def popularity(self) -> DataFrame:
        return popularity.item_popularity(self.enriched)

    @cached_property
    def hot(self) -> DataFrame:
        return popularity.hot_lists(self.popularity)

    @property
    def hist(self) -> DataFrame:
        return history.history(self.known, self.info)

    @property
    def trace(self) -> DataFrame:
        return interest.interest_trace(self.hist)

    def trace_of(self, *vectors: str) -> DataFrame:
        """Top interests and the named vectors around each event."""
        return interest.interest_trace(self.hist, vectors=vectors)

    @property
    def profile(self) -> DataFrame:
        if getattr(self, "_profile", None) is None:
            hist = cut_lineage(self.hist)
            self._profile = cut_lineage(interest.profile_snapshot(interest.replay_interest(hist, vectors=("weights_after",)), hist))
        return self._profile

    @property
    def items(self) -> DataFrame:
        return exposure.slate_items(self.t.exposures)

    @cached_property
    def exposed(self) -> DataFrame:
        return exposure.exposure_set(self.items if self.served is None else self.items.unionByName(self.served))

    @property
    def attributed(self) -> DataFrame:
        return feedback.attribute(feedback.distinct_events(self.t.feedback))

    @cached_property
    def current(self) -> DataFrame:
        return feedback.current_weights(self.attributed)

    @property
    def item_info(self) -> DataFrame:
        return popularity.item_info(self.popularity, self.info)

    def weights(self) -> DataFrame:
        return feed.feed_weights(self.t.users, self.profile, self.current)

    def quota_rows(self, slots: int = 15) -> DataFrame:
        return feed.quota_feed(self.weights(), self.hot, self.exposed, slots)

    @cached_property
    def realtime_rows(self) -> DataFrame:
        """What fills the realtime channel's slots of the merged feed."""
        return self.quota_rows(feed.REALTIME_SLOTS)

    def current_or_fresh(self) -> DataFrame:
        return feedback.weights_or_default(self.t.users, self.current)

    def explore(self) -> DataFrame:
        quota = self.realtime_rows.select("user_id", "movie_id")
        excluded = self.exposed.select("user_id", "movie_id").unionByName(quota)
        return feed.explore_popular(self.t.users, self.hot, excluded)

    @property
    def vectors(self) -> DataFrame:
        return vectors.import_vectors(self.t.movie_factors, self.t.user_factors)[0]

    def movie_vectors(self, model: str) -> DataFrame:
        return vectors.vectors_of(self.vectors, "movie", model, "movie_id")

    def user_vectors(self, model: str) -> DataFrame:
        return vectors.vectors_of(self.vectors, "user", model, "user_id")

    @property
    def filtered(self) -> DataFrame:
        return interactions.filter_active(self.known)

    @property
    def fhist(self) -> DataFrame:
        """The filtered history, materialised once: samples read it several times."""
        if getattr(self, "_fhist", None) is None:
            self._fhist = cut_lineage(samples.filtered_history(self.filtered, self.info))
        return self._fhist

    @property
    def vocab(self) -> DataFrame:
        if getattr(self, "_vocab", None) is None:
            fhist = self.fhist.select("user_id", "movie_id")
            self._vocab = cut_lineage(samples.fit_vocabulary(fhist, self.info))
        return self._vocab

    @property
    def sample_events(self) -> DataFrame:
        fhist = self.fhist
        trace = interest.interest_trace(fhist, vectors=())
        negs = samples.negative_samples(fhist, self.vocab)
        return samples.training_events(fhist, trace, self.vocab, self.info, negs)

    @property
    def samples(self) -> DataFrame:
        return samples.sample_rows(self.sample_events)

    def stored_samples(self) -> DataFrame:
        """The samples written once to the shared folder and read back (cuts the lineage)."""
        if getattr(self, "_stored", None) is None:
            self._stored = samples.sample_rows(cut_lineage(self.sample_events))
        return self._stored

    def cold_pick(self) -> DataFrame:
        fav = interest.favourite_category(self.profile)
        return feed.cold_item_pick(fav, popularity.cold_pool(self.enriched))


# --- sources -----------------------------------------------------------------


def read_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings; invalid rows are written to a reject table with a reason."""
    valid, rejects = interactions.read_interactions(Tables(spark, folder).ratings)
    write_table(rejects, run_dir(spark, "ratings_rejects"))
    return valid


def read_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_items(Tables(spark, folder).movies)


def read_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_users(Tables(spark, folder).users)


def import_text_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """An older site's text files as typed tables, and their ratings joined to the movies; broken lines are set aside."""
    t = Tables(spark, folder)
    target = run_dir(spark, "text_dump")
    for name, table in text_dump.typed_tables(text_dump.parse_lines(t.dump_lines)).items():
        write_table(table, f"{target}/{name}")
    ratings, movies = (spark.read.parquet(f"{target}/{name}") for name in ("ratings", "movies"))
    return text_dump.rated_movies(ratings, movies, catalog.movie_info(movies, t.genre_map))


# --- catalogue and rating statistics ----------------------------------------


def item_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.item_attributes(Tables(spark, folder).movies)


def map_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.map_categories(t.movies, t.genre_map)


def enrich_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).enriched


def item_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).popularity


def hot_lists_job(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    return popularity.hot_lists(Inputs(spark, folder).popularity, k=k)


def top10_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most popular movies of every category."""
    return hot_lists_job(spark, folder, k=10)


def cold_pool_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.cold_pool(Inputs(spark, folder).enriched)


def dataset_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.dataset_stats(Inputs(spark, folder).known)


def split_items_by_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.split_items_by_activity(Inputs(spark, folder).known)


def filter_active_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.filter_active(Inputs(spark, folder).known)


def above_global_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.above_global_mean(Inputs(spark, folder).valid)


def label_by_user_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.label_by_user_mean(Inputs(spark, folder).valid)


def user_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.user_sequences(Inputs(spark, folder).valid)


# --- histories and interest -----------------------------------------------------


def split_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    return history.split_by_position(Inputs(spark, folder).hist)


def recent_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return history.recent_history(Inputs(spark, folder).hist)


def history_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_features(Inputs(spark, folder).hist)


def horizon_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return history.horizon_shares(Inputs(spark, folder).hist)


def blend_horizons_job(spark: SparkSession, folder: str) -> DataFrame:
    return history.blend_horizons(history.horizon_shares(Inputs(spark, folder).hist))


def replay_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    return interest.replay_interest(Inputs(spark, folder).hist)


def final_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).trace_of("final").select("user_id", "position", "final")


def top_interests_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).trace_of().select("user_id", "position", "top_interests")


def profile_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).profile


def favourite_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return interest.favourite_category(Inputs(spark, folder).profile)


# --- exposures and feedback ---------------------------------------------------------


def exposure_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).exposed


def attach_item_info_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return exposure.attach_item_info(inp.items, inp.item_info)


def exclude_ordered_job(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.exclude_ordered(Inputs(spark, folder).items)


def attribute_feedback_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the feedback attribution, the result the stream must equal."""
    return Inputs(spark, folder).attributed


def update_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.first_step(Inputs(spark, folder).attributed)


def feedback_weights_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the feedback stream: weights and last click per user."""
    inp = Inputs(spark, folder)
    attributed = inp.attributed
    return feedback.weights_table(feedback.current_weights(attributed), feedback.last_clicks(attributed))


def latest_click_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.last_clicks(Inputs(spark, folder).attributed)


def slot_quota_job(spark: SparkSession, folder: str) -> DataFrame:
    return interest.slot_quota_long(Inputs(spark, folder).current)


def interest_boost_job(spark: SparkSession, folder: str) -> DataFrame:
    return interest.interest_boost(Inputs(spark, folder).current_or_fresh())


def stream_interest_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the streaming interest profile."""
    inp = Inputs(spark, folder)
    attributed = inp.attributed
    prof = feedback.click_profile(attributed, feedback.current_weights(attributed))
    return prof.select("user_id", "current", "clicks_50", "share_10", "share_20", "share_50", "final")


# --- recall and feeds -------------------------------------------------------------


def recall_popular_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return recall.recall_popular(inp.t.users, inp.hot, inp.exposed)


def recall_by_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    top = inp.profile.select("user_id", interest.top2_expr(F.col("final")).alias("top"))
    return recall.recall_by_interest(top, inp.hot, inp.exposed)


def filter_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    valid = inp.valid
    users = valid.select("user_id").distinct()
    return recall.filter_seen(users, inp.popularity, valid)


def quota_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).quota_rows()


def interest_rerank_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return feed.interest_rerank(inp.quota_rows(), inp.current_or_fresh())


def explore_popular_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).explore()


def cold_item_pick_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).cold_pick()


REALTIME = "realtime_feed_job"
FEED_COLUMNS = ["user_id", "position", "movie_id", "category", "popularity", "score"]


def exposure_log(spark: SparkSession, folder: str | None) -> ExposureLog:
    """The log in ``folder``, by default a new one."""
    return ExposureLog(spark, folder or run_dir(spark, "exposure_log"))


def realtime_feed_job(spark: SparkSession, folder: str, log_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Quota-filled, interest-ordered feeds for every user, appended to the log in ``log_dir``.

    Movies that the log shows a user to have been served by earlier runs are left
    out.  A ``run`` that is complete is returned as it was served.
    """
    log = exposure_log(spark, log_dir)
    served = log.run(REALTIME, run) if run else None
    if served is None:
        inp = Inputs(spark, folder)
        inp.served = log.read().select(*inp.items.columns)
        inp.keep("current")
        rows = feed.interest_rerank(inp.quota_rows(), inp.current_or_fresh())
        served = log.append(rows, inp.t.exposures, REALTIME, run)
    return served.select(*FEED_COLUMNS)


def returning_visit_feeds_job(spark: SparkSession, folder: str, visits: int = 3, log_dir: str | None = None) -> DataFrame:
    """The realtime feeds of ``visits`` visits in a row, each without what earlier ones showed.

    No click comes in between, so all visits are served from one walk down the lists.
    Each is logged like a run of the realtime feed.
    """
    inp = Inputs(spark, folder)
    log = exposure_log(spark, log_dir)
    inp.served = log.read().select(*inp.items.columns)
    inp.keep("current")
    target = run_dir(spark, "returning_visits")
    write_table(feed.returning_visits(inp.weights(), inp.current_or_fresh(), inp.hot, inp.exposed, visits), target)
    rows = spark.read.parquet(target)
    for visit in range(1, visits + 1):
        log.append(rows.where(F.col("visit") == visit).drop("visit"), inp.t.exposures, REALTIME)
    return rows.select("user_id", "visit", *FEED_COLUMNS[1:])


# --- vectors and retrieval -------------------------------------------------------------


def vector_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import exported vectors, quarantine malformed ones, write them back as text."""
    t = Tables(spark, folder)
    valid, rejects = vectors.import_vectors(t.movie_factors, t.user_factors)
    base = run_dir(spark, "vector_store")
    write_table(rejects, f"{base}/rejects")
    write_table(vectors.export_vectors(valid), f"{base}/vectors_text")
    return vectors.reimport_vectors(spark.read.parquet(f"{base}/vectors_text"))


def similar_items_job(spark: SparkSession, folder: str, model: str = "item2vec") -> DataFrame:
    return vectors.similar_items(Inputs(spark, folder).movie_vectors(model))


def recall_by_cosine_job(spark: SparkSession, folder: str, model: str = "als") -> DataFrame:
    inp = Inputs(spark, folder)
    return vectors.recall_by_cosine(inp.user_vectors(model), inp.movie_vectors(model))


def seen_item_affinity_job(spark: SparkSession, folder: str, model: str = "als") -> DataFrame:
    inp = Inputs(spark, folder)
    return vectors.seen_item_affinity(inp.user_vectors(model), inp.movie_vectors(model), inp.valid)


def recall_by_inner_product_job(spark: SparkSession, folder: str, model: str = "tower") -> DataFrame:
    inp = Inputs(spark, folder)
    return vectors.recall_by_inner_product(inp.user_vectors(model), inp.movie_vectors(model), inp.valid)


def union_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    top = inp.profile.select("user_id", interest.top2_expr(F.col("final")).alias("top"))
    return recall.union_candidates(
        {
            "tower": recall_by_inner_product_job(spark, folder),
            "hot": recall.recall_popular(inp.t.users, inp.hot, inp.exposed),
            "interest": recall.recall_by_interest(top, inp.hot, inp.exposed),
        }
    )


# --- samples ------------------------------------------------------------------------


def fit_vocabulary_job(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Dense ids of the filtered rows; a saved vocabulary is reused unchanged."""
    if saved is not None and stores.path_exists(spark, f"{saved}/_SUCCESS"):
        return spark.read.parquet(saved)
    target = saved or run_dir(spark, "vocabulary")
    write_table(Inputs(spark, folder).vocab, target)
    return spark.read.parquet(target)


def item_features_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return samples.item_features(inp.vocab, inp.info)


def encode_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return samples.encode_ids(inp.hist, inp.vocab)


def negative_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return samples.negative_samples(inp.fhist, inp.vocab)


def training_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).samples


def evaluation_subset_job(spark: SparkSession, folder: str) -> DataFrame:
    return samples.evaluation_subset(Inputs(spark, folder).samples)


def shuffle_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return samples.shuffle_batches(Inputs(spark, folder).samples)


def serving_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user serving features, written as one row per user."""
    target = run_dir(spark, "serving_features")
    write_table(samples.serving_features(Inputs(spark, folder).samples), target)
    return spark.read.parquet(target)


def candidate_features_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    cands = recall.recall_popular(inp.t.users, inp.hot, inp.exposed).select("user_id", "movie_id").distinct()
    recent = history.recent_history(inp.hist).select("user_id", "items_20", "categories_20")
    tops = inp.profile.select("user_id", interest.top2_expr(F.col("final")).alias("top_interests"))
    info = inp.info.select("movie_id", "category", "year")
    return (
        cands.join(recent, "user_id", "left")
        .join(tops, "user_id", "left")
        .join(info, "movie_id", "left")
        .select(
            "user_id",
            "movie_id",
            F.coalesce("items_20", F.array().cast("array<bigint>")).alias("history_items"),
            F.coalesce("categories_20", F.array().cast("array<int>")).alias("history_categories"),
            "top_interests",
            "category",
            "year",
        )
    )


def sample_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples written by split and read back; malformed rows go to a reject table."""
    path = run_dir(spark, "sample_store")
    stores.write_samples(Inputs(spark, folder).sample_events, path)
    return stores.read_samples(spark, path)


def materialize_stage_job(
    spark: SparkSession, folder: str, item_min: int = 50, user_min: int = 40, root: str | None = None
) -> DataFrame:
    """The activity filter stored under a key of its parameters and reused when present."""
    from reelrank.sources.workspace import shared_dir

    inp = Inputs(spark, folder)
    state = stores.input_state(spark, folder, ["ratings", "movies"])
    params = {"input": state, "item_min": item_min, "user_min": user_min}
    rows, _stored = stores.materialize(
        spark,
        root or f"{shared_dir(spark)}/reelrank/stages",
        "filter_active",
        params,
        lambda: interactions.filter_active(inp.known, item_min, user_min),
    )
    return rows


def sample_generation_job(
    spark: SparkSession, folder: str, root: str | None = None, item_min: int = 50, user_min: int = 40, seed: int = 42
) -> DataFrame:
    """Raw ratings and catalogue to stored, split samples with their vocabularies.

    Stages are stored under a key of the parameters and of the tables' files.
    """
    from reelrank.sources.workspace import shared_dir

    inp = Inputs(spark, folder)
    base = root or f"{shared_dir(spark)}/reelrank/stages"
    activity = {"input": stores.input_state(spark, folder, ["ratings", "movies"]), "item_min": item_min, "user_min": user_min}
    filtered, _ = stores.materialize(
        spark, base, "filter_active", activity, lambda: interactions.filter_active(inp.known, item_min, user_min)
    )
    params = {**activity, "genres": stores.input_state(spark, folder, ["genre_map"])}
    vocab, _ = stores.materialize(spark, base, "vocabulary", params, lambda: samples.fit_vocabulary(filtered, inp.info))
    path = f"{base}/samples/{stores.stage_key('samples', {**params, 'seed': seed})}"
    done = stores.finished_attempts(spark, path)
    target = done[0] if done else stores.new_attempt(path)
    if not done:
        fhist = cut_lineage(samples.filtered_history(filtered, inp.info))
        trace = interest.interest_trace(fhist, vectors=())
        negs = samples.negative_samples(fhist, vocab, seed=seed)
        stores.write_samples(samples.training_events(fhist, trace, vocab, inp.info, negs), target)
    return stores.read_samples(spark, target).withColumnRenamed("label", "target")


def upsert_snapshot_job(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Per-event weight updates merged batch by batch into a stored snapshot."""
    inp = Inputs(spark, folder)
    per_event = feedback.weights_after_each_event(inp.attributed)
    updates = per_event.select(
        "user_id", "event_id", F.col("sent_at").alias("version_at"), F.posexplode("weights").alias("i", "weight")
    ).select("user_id", (F.col("i") + 1).alias("category"), "weight", "version_at", "event_id")
    root = run_dir(spark, "weight_snapshot")
    snap = None
    for b in range(n_batches):
        batch = updates.where(F.pmod(F.xxhash64("event_id"), F.lit(n_batches)) == b)
        merged = stores.merge_snapshot(snap, batch, ["user_id", "category"], ["version_at", "event_id"])
        write_table(merged, f"{root}/v{b}")
        snap = spark.read.parquet(f"{root}/v{b}")
    keys = inp.t.users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("category"))
    return keys.join(snap, ["user_id", "category"], "left").select(
        "user_id", "category", F.coalesce("weight", F.lit(2.0)).alias("weight"), "version_at"
    )


# --- streams -------------------------------------------------------------------------


def _source(folder: str, name: str) -> str:
    from reelrank.sources.tables import table_path

    return table_path(folder, name)


def attribute_feedback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback read as a stream, attributed; clicks outside the slate are quarantined."""
    from reelrank.streaming import feedback as fs

    attributed, _quarantine = fs.run_attribution(spark, _source(folder, "feedback"), run_dir(spark, "attribution"))
    return attributed


def feedback_stream_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed weights and last clicks per user, written as tables; with an earlier ``out``, only new feedback is read."""
    from reelrank.streaming import feedback as fs

    out = out or run_dir(spark, "feedback_stream")
    fs.run_attribution(spark, _source(folder, "feedback"), f"{out}/attribution")
    state = fs.run_interest_stream(spark, _source(folder, "feedback"), f"{out}/interest")
    clicks = state.select("user_id", "last_click_movie_id", "last_click_at")
    table = state.select("user_id", F.posexplode("current").alias("i", "weight"), "last_click_movie_id", "last_click_at")
    weights = stores.new_attempt(f"{out}/weights")
    write_table(table.select("user_id", (F.col("i") + 1).alias("category"), "weight", "last_click_movie_id", "last_click_at"), weights)
    write_table(clicks.where(F.col("last_click_movie_id").isNotNull()), stores.new_attempt(f"{out}/last_click"))
    return spark.read.parquet(weights)


def stream_interest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed weights, recent click categories, horizon shares and final interest; can go on from an earlier ``out``."""
    from reelrank.streaming import feedback as fs

    state = fs.run_interest_stream(spark, _source(folder, "feedback"), out or run_dir(spark, "interest_stream"))
    prof = feedback.click_profile_from_lists(state)
    return prof.select("user_id", "current", "clicks_50", "share_10", "share_20", "share_50", "final")


def feedback_dropped_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per user, the mobile app's events that come too late for the interest stream; can go on from an earlier ``out``."""
    from reelrank.streaming import feedback as fs
    from reelrank.streaming import lateness

    return lateness.dropped_by_user(
        fs.run_lateness(spark, _source(folder, "mobile_feedback"), out or run_dir(spark, "feedback_dropped"))
    )


def latest_click_job(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.streaming import clicks

    return clicks.run_latest_click(spark, _source(folder, "feedback"), run_dir(spark, "latest_click"))


def log_exposures_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The exposure log; with the ``out`` of an earlier run, only new slates are appended."""
    from reelrank.streaming import feedback as fs

    log = fs.run_exposure_log(spark, _source(folder, "exposures"), out or run_dir(spark, "exposure_log"))
    return log.select("slate_id", "position", "user_id", "served_at", "movie_id")


def cold_graduation_job(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Cold-pool exposure counts as slates stream in; graduated movies leave the pool."""
    from reelrank.streaming import clicks

    inp = Inputs(spark, folder)
    out = run_dir(spark, "cold_graduation")
    result = clicks.run_cold_graduation(spark, _source(folder, "exposures"), popularity.cold_pool(inp.enriched), out, limit)
    write_table(result, f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_table(result.where(~F.col("graduated")).select("category", "movie_id", F.col("n_final").alias("n")), f"{out}/pool")
    return result


def cold_graduation_batch_job(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    from reelrank.streaming import clicks

    inp = Inputs(spark, folder)
    return clicks.cold_graduation_batch(inp.items, popularity.cold_pool(inp.enriched), limit)


# --- embedding models --------------------------------------------------------------


def exported_item2vec(spark: SparkSession, folder: str) -> DataFrame:
    """Movie vectors learnt from rating sequences, exported as text and imported again."""
    from reelrank.models import embeddings

    movies = embeddings.item2vec(Inputs(spark, folder).valid).withColumnRenamed("movie_id", "id")
    return exported(spark, "item2vec", embeddings.WORD_VECTOR_SIZE, movies)


def exported_als(spark: SparkSession, folder: str) -> DataFrame:
    """ALS factors of movies and users, exported as text and imported again."""
    from reelrank.models import embeddings

    factors = embeddings.als_factors(Inputs(spark, folder).valid).withColumnRenamed("factors", "vector")
    movies, users = (factors.where(F.col("kind") == kind) for kind in ("movie", "user"))
    return exported(spark, "als", embeddings.ALS_RANK, movies, users)


def exported(spark: SparkSession, model: str, length: int, movies: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Write vectors as the text tables ``movie_factors`` and ``user_factors``, and import them by the store's rules."""
    target = run_dir(spark, model)
    users = movies.limit(0) if users is None else users
    write_table(vectors.export_table(movies, "movie_id", model), f"{target}/movie_factors.parquet")
    write_table(vectors.export_table(users, "user_id", model), f"{target}/user_factors.parquet")
    tables = Tables(spark, target)
    return vectors.import_vectors(tables.movie_factors, tables.user_factors, length)[0]


def item2vec_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movie vectors learnt from rating sequences, as the vector store reads them."""
    return vectors.vectors_of(exported_item2vec(spark, folder), "movie", "item2vec", "movie_id")


def als_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    """ALS user and movie factors, as the vector store reads them."""
    return exported_als(spark, folder).select("kind", "id", F.col("vector").alias("factors"))


def embedding_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors trained from ratings, searched for similar movies and for each user's nearest movies."""
    movies = Tables(spark, folder).movies.select("movie_id", "genres")

    def known(stored: DataFrame, model: str) -> DataFrame:
        return vectors.vectors_of(stored, "movie", model, "movie_id").join(movies.select("movie_id"), "movie_id", "left_semi")

    als = exported_als(spark, folder)
    similar = vectors.similar_items(known(exported_item2vec(spark, folder), "item2vec"))
    nearest = vectors.recall_by_cosine(vectors.vectors_of(als, "user", "als", "user_id"), known(als, "als"))
    found = similar.select(
        F.lit("item2vec").alias("source"), F.col("movie_id").alias("id"), "rank", F.col("similar_movie_id").alias("movie_id"), "cosine"
    ).unionByName(nearest.select(F.lit("als").alias("source"), F.col("user_id").alias("id"), "rank", "movie_id", "cosine"))
    return found.join(movies, "movie_id").select("source", "id", "rank", "movie_id", "cosine", "genres")


# --- bandit and metrics -------------------------------------------------------------


def exp3_policy_job(spark: SparkSession, folder: str) -> DataFrame:
    """EXP3 probabilities per segment and arm; one seeded arm draw per user is written."""
    from reelrank.operators import bandit

    log = Tables(spark, folder).bandit_log
    policy = bandit.exp3_policy(log)
    write_table(bandit.draw_arms(log, policy), run_dir(spark, "arm_draws"))
    return policy


def arm_draws_job(spark: SparkSession, folder: str) -> DataFrame:
    """One exploration arm per user, drawn from the learned policy of the user's segment."""
    from reelrank.operators import bandit

    log = Tables(spark, folder).bandit_log
    return bandit.draw_arms(log, bandit.exp3_policy(log))


def policy_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards and regret, day by day, of the arm policy learned from earlier days."""
    from reelrank.operators import bandit

    return bandit.policy_backtest(Tables(spark, folder).bandit_log)


def interest_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which interest vector best foretells the category of a user's next movie."""
    return reports.interest_backtest(Inputs(spark, folder).trace_of("weights_before"))


def cold_click_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click rates of cold movies in their first hours, and overall."""
    inp = Inputs(spark, folder)
    return reports.cold_click_report(feedback.distinct_events(inp.t.feedback), popularity.cold_pool(inp.enriched))


def recall_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the recall channels would have found of users' later movies, with lists and profiles from earlier events."""
    hist = cut_lineage(Inputs(spark, folder).hist)
    past = hist.where(F.col("position") <= history.TRAIN_END)
    hot = popularity.hot_lists(popularity.item_popularity(past))
    profile = interest.profile_snapshot(interest.replay_interest(past, vectors=("weights_after",)), past)
    tops = profile.select("user_id", interest.top2_expr(F.col("final")).alias("top"))
    return reports.recall_backtest(hist, hot, tops, history.TRAIN_END)


# --- click models ---------------------------------------------------------------------


def fm_ranker_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train the click ranker, publish it as a new version and score every test sample with it."""
    from reelrank.models import ranker

    rows = Inputs(spark, folder).stored_samples()
    root = root or run_dir(spark, "models")
    ranker.save(spark, ranker.train(rows.where(F.col("split") == "train")), root, "fm")
    test = rows.where(F.col("split") == "test")
    return ranker.score(ranker.load(spark, root, "fm"), test).select("user_idx", "position", "slot", "target", "score")


# --- feeds with model channels ------------------------------------------------------


def publish_feed(inp: Inputs, channels: dict[str, DataFrame], log: ExposureLog, run: str | None = None) -> DataFrame:
    """Merge, attribute and interleave the channels; the feed is written as part of the exposure log."""
    rows = feed.interleave_categories(feed.merge_channels(channels), inp.popularity)
    return log.append(rows, inp.t.exposures, "build_feed", run).select(*rows.columns)


# --- ranking with a trained model ---------------------------------------------------------


def rank_by_fm_job(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """Each user's best ``k`` recalled movies by the trained ranker, without those already rated."""
    from reelrank.models import ranker

    inp = Inputs(spark, folder)
    model = ranker.train(inp.stored_samples().where(F.col("split") == "train"))
    candidates = encoded_candidates(inp, union_candidates_job(spark, folder).select("user_id", "movie_id"))
    scored = ranker.score(model, candidates).select("user_id", "movie_id", F.lit("fm").alias("model"), "score")
    return feed.rank_top_k(scored, inp.valid, inp.info, k=k)


def encoded_candidates(inp: Inputs, cands: DataFrame) -> DataFrame:
    """Candidate features (recent history, top interests, category, year) as dense ids."""
    recent = history.recent_history(inp.hist).select("user_id", "items_20", "categories_20")
    tops = inp.profile.select("user_id", interest.top2_expr(F.col("final")).alias("tops"))
    feats = samples.item_features(inp.vocab, inp.info)
    users = samples.vocabulary_of(inp.vocab, "user", "user_id", "user_idx")
    movie_map = samples.vocabulary_of(inp.vocab, "movie", "movie_id", "item_idx")
    base = (
        cands.join(users, "user_id")
        .join(feats, "movie_id")
        .join(recent, "user_id", "left")
        .join(tops, "user_id", "left")
    )
    hist = base.select("user_id", "movie_id", F.posexplode_outer("items_20").alias("p", "hm")).join(
        movie_map.withColumnRenamed("movie_id", "hm").withColumnRenamed("item_idx", "hidx"), "hm", "left"
    )
    hist = hist.groupBy("user_id", "movie_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("p", "hidx"))), lambda s: s["hidx"]
        ).alias("history_items")
    )
    return base.join(hist, ["user_id", "movie_id"], "left").select(
        "user_id",
        "movie_id",
        "user_idx",
        F.lit(0).alias("position"),
        F.row_number().over(Window.partitionBy("user_idx").orderBy("movie_id")).cast("int").alias("slot"),
        F.coalesce("history_items", F.array().cast("array<bigint>")).alias("history_items"),
        F.coalesce(F.transform("categories_20", lambda c: (c - 1).cast("bigint")), F.array().cast("array<bigint>")).alias("history_categories"),
        F.transform("tops", lambda c: (c - 1).cast("bigint")).alias("top_interests"),
        "item_idx",
        "category_idx",
        "year_idx",
        F.lit(0).cast("bigint").alias("target"),
    )


# --- serving start-up and the interactive loop -------------------------------------------


def serving_bootstrap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Item info with popularity and rank, hot lists and recent histories, written for serving."""
    inp = Inputs(spark, folder)
    t = inp.t
    catalog.read_users(t.users)
    enriched = inp.enriched
    stats = enriched.groupBy("movie_id").agg(
        F.first("category", ignorenulls=True).alias("category"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )
    from reelrank.functions.numeric import r3

    score = F.col("mean_rating") / 5 * 0.6 + F.log(F.col("n_ratings").cast("double")) / F.log(F.lit(5.0)) / 5 * 0.4
    scored = stats.withColumn("popularity", r3(score))
    w = Window.partitionBy("category").orderBy(F.desc("popularity"), F.asc("movie_id"))
    info = scored.select(
        "movie_id",
        "category",
        "n_ratings",
        "mean_rating",
        "popularity",
        F.when(F.col("category").isNotNull(), F.row_number().over(w)).cast("int").alias("rank"),
    )
    out = run_dir(spark, "serving")
    write_table(info, f"{out}/item_info")
    info = spark.read.parquet(f"{out}/item_info")
    write_table(info.where(F.col("rank").isNotNull()).select("category", "rank", "movie_id", "popularity"), f"{out}/hot_lists")
    write_table(history.recent_history(inp.hist), f"{out}/recent_history")
    return info


def interactive_feed_loop_job(
    spark: SparkSession, folder: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Show, click, adapt: feedback streams in, and users with news get a feed for their new weights.

    A feed leaves out what earlier ones showed.  With the ``out`` of an earlier run, the loop
    goes on where that run stopped.
    """
    from reelrank.streaming import feedback as fs

    inp = Inputs(spark, folder)
    out = out or run_dir(spark, "interactive_loop")
    log = ExposureLog(spark, f"{out}/served")
    inp.keep("exposed")
    hot = cut_lineage(inp.hot)
    updates = fs.interest_updates(fs.read_stream(spark, _source(folder, "feedback"), "feedback", max_files))

    def serve(batch: DataFrame, batch_id: int) -> None:
        current = cut_lineage(batch.select("user_id", F.col("current").alias("weights")))
        seen = inp.exposed.select("user_id", "movie_id").unionByName(log.read().select("user_id", "movie_id"))
        rows = feed.interest_rerank(feed.quota_feed(current, hot, seen), current)
        log.append(rows, inp.t.exposures, "interactive", f"batch-{batch_id}")

    fs.run_batches(updates, serve, f"{out}/checkpoint")
    return log.read()
