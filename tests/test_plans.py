"""Physical plans of the main jobs: no pair products and no row-at-a-time Python."""

import pytest

from reelrank.plans import jobs

JOBS = [
    jobs.item_popularity_job,
    jobs.filter_active_job,
    jobs.top_interests_job,
    jobs.recall_popular_job,
    jobs.quota_feed_job,
    jobs.exclude_ordered_job,
    jobs.negative_samples_job,
    jobs.recall_by_inner_product_job,
    jobs.filter_seen_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_pair_products(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_are_pruned(spark, sf01):
    plan = jobs.item_popularity_job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    # the validity filter reaches the ratings scan; the unused title is never read
    assert "GreaterThanOrEqual(rating,1)" in plan and "LessThanOrEqual(rating,5)" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan
