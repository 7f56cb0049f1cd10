"""Relational jobs against independent DuckDB statements over the same tables."""

import pytest

from reelrank.operators import bandit, catalog, interactions, interest, popularity, recall, reports, text_dump
from reelrank.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.read_interactions_job, interactions.READ_INTERACTIONS_SQL),
    (jobs.read_items_job, catalog.READ_ITEMS_SQL),
    (jobs.read_users_job, catalog.READ_USERS_SQL),
    (jobs.item_attributes_job, catalog.ITEM_ATTRIBUTES_SQL),
    (jobs.map_categories_job, catalog.MAP_CATEGORIES_SQL),
    (jobs.enrich_interactions_job, interactions.ENRICH_INTERACTIONS_SQL),
    (jobs.item_popularity_job, popularity.ITEM_POPULARITY_SQL),
    (jobs.hot_lists_job, popularity.HOT_LISTS_SQL),
    (jobs.cold_pool_job, popularity.COLD_POOL_SQL),
    (jobs.dataset_stats_job, interactions.DATASET_STATS_SQL),
    (jobs.split_items_by_activity_job, interactions.SPLIT_ITEMS_BY_ACTIVITY_SQL),
    (jobs.filter_active_job, interactions.FILTER_ACTIVE_SQL),
    (jobs.above_global_mean_job, interactions.ABOVE_GLOBAL_MEAN_SQL),
    (jobs.label_by_user_mean_job, interactions.LABEL_BY_USER_MEAN_SQL),
    (jobs.user_sequences_job, interactions.USER_SEQUENCES_SQL),
    (jobs.top10_per_category_job, popularity.TOP10_PER_CATEGORY_SQL),
    (jobs.serving_bootstrap_job, popularity.SERVING_BOOTSTRAP_SQL),
    (jobs.exp3_policy_job, bandit.EXP3_POLICY_SQL),
    (jobs.arm_draws_job, bandit.ARM_DRAWS_SQL),
    (jobs.cold_click_report_job, reports.COLD_CLICK_REPORT_SQL),
    (jobs.import_text_dump_job, text_dump.IMPORT_TEXT_DUMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same(job(spark, folder), folder, sql) >= 0


def test_backtest_counts_what_lists_would_have_found(spark, odd):
    hist = jobs.Inputs(spark, odd).hist
    past = hist.where("position <= 80")
    hot = popularity.hot_lists(popularity.item_popularity(past))
    profile = interest.profile_snapshot(interest.replay_interest(past), past)
    tops = profile.select("user_id", interest.top2_expr(profile["final"]).alias("top"))
    nothing = hist.limit(0).select("user_id", "movie_id")
    users = hist.select("user_id").distinct()
    lists = {
        "hot": {(r.user_id, r.movie_id) for r in recall.recall_popular(users, hot, nothing).collect()},
        "interest": {(r.user_id, r.movie_id) for r in recall.recall_by_interest(tops, hot, nothing).collect()},
    }
    lists["both"] = lists["hot"] | lists["interest"]
    seen = {(r.user_id, r.movie_id) for r in past.collect()}
    held_out = {(r.user_id, r.movie_id) for r in hist.where("position > 80").collect()} - seen
    found = {r.channel: r for r in jobs.recall_backtest_job(spark, odd).collect()}
    assert held_out and found.keys() == lists.keys()
    for channel, pairs in lists.items():
        hits, r = held_out & pairs, found[channel]
        n_users = len({u for u, _ in held_out})
        assert (r.n_users, r.n_held_out, r.n_hits) == (n_users, len(held_out), len(hits))
        assert (r.recall, r.hit_rate) == (len(hits) / len(held_out), len({u for u, _ in hits}) / n_users)
