"""Backtests against plain restatements."""

import math
from collections import defaultdict

import pytest

from reelrank.operators import bandit
from reelrank.plans import jobs


def plain_policy(rounds, arms, gamma):
    """Rewards and regret by day of rounds (day, segment, arm, reward / propensity)."""
    total = defaultdict(float)
    for _, segment, arm, value in rounds:
        total[segment, arm] += value
    best = {s: max(range(arms), key=lambda a: (total[s, a], -a)) for s in {r[1] for r in rounds}}
    regret, out = defaultdict(float), {}
    for day in sorted({r[0] for r in rounds}):
        earlier, today = defaultdict(float), [r for r in rounds if r[0] == day]
        for d, segment, arm, value in rounds:
            if d < day:
                earlier[segment, arm] += value
        reward = defaultdict(float)
        for _, segment, arm, value in today:
            weights = [math.exp(gamma / arms * earlier[segment, a]) for a in range(arms)]
            reward["exp3"] += value * ((1 - gamma) * weights[arm] / sum(weights) + gamma / arms)
            reward["uniform"] += value / arms
            reward["best_arm"] += value * (arm == best[segment])
        for policy in ("exp3", "uniform", "best_arm"):
            regret[policy] += reward["best_arm"] - reward[policy]
            out[day, policy] = (len(today), reward[policy], reward[policy] / len(today), regret[policy])
    return out


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_policy_rewards(spark, request, scale):
    log = jobs.Tables(spark, request.getfixturevalue(scale)).bandit_log
    rows = log.where("segment is not null and reward is not null and propensity > 0").selectExpr(
        "date_format(to_utc_timestamp(logged_at, current_timezone()), 'yyyy-MM-dd') as day", "segment", "arm", "reward / propensity as value"
    )
    want = plain_policy([tuple(r) for r in rows.collect()], bandit.ARMS, bandit.default_gamma())
    got = {(str(r.day), r.policy): tuple(r)[2:] for r in bandit.policy_backtest(log).collect()}
    assert got.keys() == want.keys()
    for key, values in got.items():
        assert values == pytest.approx(want[key], rel=1e-9, abs=1e-7)


def test_no_rounds(spark, odd):
    assert bandit.policy_backtest(jobs.Tables(spark, odd).bandit_log.limit(0)).count() == 0


def test_interest_vectors_foretell_categories(spark, odd):
    vectors = defaultdict(dict)
    events = {(r.user_id, r.position): r for r in jobs.replay_interest_job(spark, odd).collect()}
    for job in (jobs.horizon_shares_job, jobs.blend_horizons_job):
        for r in job(spark, odd).collect():
            vectors[r.user_id, r.position].update({k: v for k, v in r.asDict().items() if isinstance(v, list)})
    for r in jobs.final_interest_job(spark, odd).collect():
        vectors[r.user_id, r.position + 1]["final"] = r.final
    want = {}
    for band, low, high in (("1-9", 1, 9), ("10-19", 10, 19), ("20-49", 20, 49), ("50+", 50, 10**9)):
        tested = [(k, e) for k, e in events.items() if e.category is not None and low <= e.position <= high]
        for name, since in (("current", 1), ("final", 1), ("share_10", 10), ("blend", 10), ("share_20", 20), ("share_50", 50)):
            if since > low:
                continue
            top1 = top2 = 0
            for key, event in tested:
                values = event.weights_before if name == "current" else vectors[key][name]
                order = sorted(range(1, 10), key=lambda c: (-math.floor(values[c - 1] * 10_000 + 0.5), c))
                top1 += event.category == order[0]
                top2 += event.category in order[:2]
            n = len(tested)
            want[band, name] = (n, top1, top2, top1 / n if n else None, top2 / n if n else None)
    got = {(r.band, r.vector): tuple(r)[2:] for r in jobs.interest_backtest_job(spark, odd).collect()}
    assert got == want and len(got) == 17
    assert sum(v[0] for v in want.values()) > 0
