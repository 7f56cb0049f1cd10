"""Vocabulary, encoding, negatives and sample laws."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import samples
from reelrank.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.fit_vocabulary_job, samples.FIT_VOCABULARY_SQL),
    (jobs.item_features_job, samples.ITEM_FEATURES_SQL),
    (jobs.encode_ids_job, samples.ENCODE_IDS_SQL),
    (jobs.negative_samples_job, samples.NEGATIVE_SAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_negative_draw_rule(spark):
    # six movies, seen 1, 2 and 4: r of 0, 1, 2 give the unseen ids 0, 3 and 5
    seen = [0, 1, 2]
    gaps = [s - i for i, s in enumerate([1, 2, 4])]
    for r, want in zip(seen, [0, 3, 5]):
        assert r + sum(1 for g in gaps if g <= r) == want


def test_sample_laws(spark, sf01):
    inp = jobs.Inputs(spark, sf01)
    rows = inp.samples.cache()
    # one positive per event past warm-up, and four negatives unless the user has seen every movie
    per_event = rows.groupBy("user_idx", "position").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("pos")
    )
    assert per_event.where(F.col("pos") != 1).count() == 0
    n_movies = samples.vocabulary_of(inp.vocab, "movie", "movie_id", "item_idx").count()
    seen_all = (
        rows.where(F.col("target") == 1).groupBy("user_idx").agg(F.countDistinct("item_idx").alias("k"))
        .where(F.col("k") == n_movies).select("user_idx")
    )
    short = per_event.where(F.col("n") != 5)
    assert short.where(F.col("n") != 1).count() == 0
    assert short.join(seen_all, "user_idx", "left_anti").count() == 0
    assert rows.where(F.size("history_items") != 20).count() == 0
    assert rows.where(F.col("position") < 20).count() == 0
    # negatives are never movies of the user's history
    users = samples.vocabulary_of(inp.vocab, "user", "user_id", "user_idx")
    movies = samples.vocabulary_of(inp.vocab, "movie", "movie_id", "item_idx")
    seen = inp.fhist.join(users, "user_id").join(movies, "movie_id").select("user_idx", "item_idx")
    negs = rows.where(F.col("target") == 0).select("user_idx", "item_idx")
    assert negs.join(seen, ["user_idx", "item_idx"], "left_semi").count() == 0
    rows.unpersist()


def test_shuffle_batches_cover_each_row_once(spark, sf01):
    rows = jobs.Inputs(spark, sf01).samples
    batches = samples.shuffle_batches(rows, batch_size=512, epochs=2, seed=7)
    n_train = rows.where(F.col("split") == "train").count()
    per_epoch = batches.where(F.col("epoch") > 0).groupBy("epoch").count().collect()
    assert all(r["count"] == n_train for r in per_epoch)
    sizes = batches.groupBy("epoch", "batch").count().where(F.col("count") > 512).count()
    assert sizes == 0
    again = samples.shuffle_batches(rows, batch_size=512, epochs=2, seed=7)
    assert batches.exceptAll(again).count() == 0


def test_samples_shuffle_no_row_per_slot(spark, sf01):
    plan = jobs.Inputs(spark, sf01).samples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join"), "slots become rows after the last join"
