"""Exposure, recall and feedback jobs against DuckDB statements, plus feed laws."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reelrank.operators import exposure, feed, feedback, recall
from reelrank.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.exposure_set_job, exposure.EXPOSURE_SET_SQL),
    (jobs.exclude_ordered_job, exposure.EXCLUDE_ORDERED_SQL),
    (jobs.attach_item_info_job, exposure.ATTACH_ITEM_INFO_SQL),
    (jobs.recall_popular_job, recall.RECALL_POPULAR_SQL),
    (jobs.filter_seen_job, recall.FILTER_SEEN_SQL),
    (jobs.attribute_feedback_batch_job, feedback.ATTRIBUTE_FEEDBACK_SQL),
    (jobs.latest_click_batch_job, feedback.LATEST_CLICK_SQL),
    (jobs.update_interest_job, feedback.UPDATE_INTEREST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_quota_feed_laws(spark, sf01):
    inp = jobs.Inputs(spark, sf01)
    rows = inp.quota_rows()
    # at most the quota per category, never an exposed movie, never twice
    assert rows.groupBy("user_id").count().where(F.col("count") > 15).count() == 0
    assert rows.join(inp.exposed, ["user_id", "movie_id"], "left_semi").count() == 0
    assert rows.groupBy("user_id", "movie_id").count().where(F.col("count") > 1).count() == 0


def test_realtime_feed_is_ordered(spark, sf01, tmp_path):
    out = jobs.realtime_feed_job(spark, sf01, log_dir=str(tmp_path / "log")).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r.score, r.movie_id) for r in rows]
        assert keys == sorted(keys)


def test_visits_equal_runs_with_one_log(spark, odd, tmp_path):
    log = str(tmp_path / "log")
    visits = jobs.returning_visit_feeds_job(spark, odd, visits=2, log_dir=str(tmp_path / "visits")).collect()
    runs = [tuple(r) for k in (1, 2) for r in jobs.realtime_feed_job(spark, odd, log).select("user_id", F.lit(k), *jobs.FEED_COLUMNS[1:]).collect()]
    assert sorted(map(tuple, visits)) == sorted(runs) and {k for _, k, *_ in runs} == {1, 2}
    shown = [(u, m) for u, _, _, m, *_ in runs]
    assert len(set(shown)) == len(shown)
    assert not set(shown) & {(r.user_id, r.movie_id) for r in jobs.Inputs(spark, odd).exposed.collect()}
    for folder in (log, str(tmp_path / "visits")):
        logged = jobs.exposure_log(spark, folder).read()
        assert sorted((r.user_id, r.movie_id) for r in logged.collect()) == sorted(shown)
        slates = logged.select("slate_id", "user_id", "served_at").distinct()
        assert slates.count() == slates.select("slate_id").distinct().count() == len({(u, k) for u, k, *_ in runs})


def test_a_run_is_logged_once(spark, odd, tmp_path):
    exposures = jobs.Inputs(spark, odd).t.exposures
    log = jobs.exposure_log(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10)], "user_id long, position int, movie_id long")
    (tmp_path / "feed" / "monday" / "broken").mkdir(parents=True)
    for _ in range(2):
        assert log.append(rows, exposures, "feed", "monday").count() == 3
    log.append(rows, exposures, "feed", "tuesday")
    assert log.append(rows.limit(0), exposures, "other").count() == 0
    slates = {(r.slate_id, r.user_id) for r in log.read().collect()}
    assert log.read().count() == 6 and len(slates) == 4 and all(r.served_at and r.feed == "feed" for r in log.read().collect())
    assert not {s for s, _ in slates} & {r.slate_id for r in exposures.collect()}


def test_explore_popular_rows(spark, odd):
    inp = jobs.Inputs(spark, odd)
    skip = {(r.user_id, r.movie_id) for r in inp.exposed.collect()} | {(r.user_id, r.movie_id) for r in inp.quota_rows(3).collect()}
    lists = {}
    for r in inp.hot.orderBy("rank").collect():
        lists.setdefault(r.category, []).append((r.movie_id, r.popularity))
    expected = []
    for (user,) in inp.t.users.select("user_id").collect():
        category = 1 + int(hashlib.md5(f"42:{user}:explore".encode()).hexdigest()[:15], 16) % 9
        best = [m for m in lists.get(category, []) if (user, m[0]) not in skip][:2]
        expected += [(user, k, category, *m) for k, m in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.explore_popular_job(spark, odd).collect())) == sorted(expected)


def test_merged_feed_goes_round_the_categories(spark):
    channels = {
        "realtime": spark.createDataFrame([(u, k, m) for u in (1, 2) for k, m in enumerate((10, 11, 12, 20))], "user_id long, ord int, movie_id long"),
        "hot": spark.createDataFrame([(1, 1, 10), (1, 2, 21), (1, 3, 30), (1, 4, 31), (3, 1, 99)], "user_id long, ord int, movie_id long"),
    }
    popularity = spark.createDataFrame([(m, m // 10, m / 100) for m in (10, 11, 12, 20, 21, 30, 31)], "movie_id long, category int, popularity double")
    merged = feed.merge_channels(channels)
    out = feed.interleave_categories(merged, popularity)
    found = {}
    for r in sorted(out.collect()):
        found.setdefault(r.user_id, []).append((r.position, r.movie_id))
    assert found == {1: [(1, 12), (2, 30), (3, 21), (4, 11), (5, 10)], 2: [(1, 12), (2, 11), (3, 10)]}
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    # Channels are folded once, and the feeds of all users stand once in the plan.
    assert "Filter (size(" not in plan(merged) and plan(out).count("Join") == 1
    inp = spark.createDataFrame([(1, 1, 2)], "user_id long, category int, want int")
    ranked = spark.createDataFrame([(1, 1, 5, 0.5)], "category int, rank int, movie_id long, popularity double")
    walked = recall.walk_lists(inp, ranked, spark.createDataFrame([(1, 5)], "user_id long, movie_id long"))
    assert walked.count() == 0 and "Filter (size(" not in plan(walked)
