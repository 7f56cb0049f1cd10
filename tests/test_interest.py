"""Interest rules: worked examples and the replay against a plain-Python fold."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import history, interest
from reelrank.plans import jobs
from tests.oracle import assert_same, duckdb_frame


def r(x, d):
    return math.floor(x * 10**d + 0.5) / 10**d


def brute_quota(w, n_slots=15):
    total = 0.0
    for x in w:
        total += x
    q = [math.floor(x / total * n_slots) for x in w]
    q = [math.floor(0.4 * n_slots) if r(v / n_slots, 2) > 0.4 else v for v in q]
    left = n_slots - sum(q)
    order = sorted(range(9), key=lambda i: -w[i])
    for i in order[: max(left, 0)]:
        q[i] += 1
    return q


def brute_update(w, n, k, listed=None):
    has_click = k is not None
    new = list(w)
    for c in range(9):
        if listed is not None and not listed[c] and c != k:
            continue
        if c == k:
            new[c] = r(w[c] + 0.8, 3)
        elif w[c] > 1:
            x = max(1.0, w[c] - math.sqrt(max(n[c], 1)) * 0.2)
            new[c] = r(x, 3 if has_click else 4)
        elif w[c] > 0.3:
            new[c] = r(w[c] * math.pow(0.95, math.floor(math.sqrt(n[c]))), 4)
        else:
            new[c] = r(w[c] * math.pow(0.999, math.floor(math.sqrt(n[c]))), 4)
    return new


def brute_shares(cats, h):
    if len(cats) < h:
        return None
    last = cats[-h:]
    return [r(sum(1 for x in last if x == c) / h, 3) for c in range(1, 10)]


def brute_blend(s10, s20, s50):
    if s10 is None:
        return None
    if s20 is None:
        return [r(a * 1.0, 3) for a in s10]
    if s50 is None:
        return [r(a * 0.6, 3) + r(b * 0.6, 3) for a, b in zip(s10, s20)]
    return [r(a * 0.4, 3) + r(b * 0.4, 3) + r(c * 0.4, 3) for a, b, c in zip(s10, s20, s50)]


def brute_final(w, blend):
    b = blend or [0.0] * 9
    total = 0.0
    for x in w:
        total += x
    u = [r(r(x / total, 3) * 0.6, 3) + r(y * 0.4, 3) for x, y in zip(w, b)]
    us = 0.0
    for x in u:
        us += x
    return [r(x / us, 3) for x in u]


def test_quota_examples():
    assert interest.py_quota([2.0] * 9) == [2, 2, 2, 2, 2, 2, 1, 1, 1]
    assert interest.py_quota([2.0] * 9, 3) == [1, 1, 1, 0, 0, 0, 0, 0, 0]
    assert interest.py_quota([100.0] + [0.3] * 8) == [7, 1, 1, 1, 1, 1, 1, 1, 1]


def test_update_examples():
    w = np.full((1, 9), 2.0)
    q = interest.np_quota(w)
    after = interest.np_update(w, q, np.array([0]))[0]
    assert after[0] == 2.8 and all(after[1:6] == 1.717) and all(after[6:] == 1.8)
    shown = np.array([[0, 2, 0, 0, 0, 0, 0, 0, 0]])
    no_click = interest.np_update(w, shown, np.array([-1]), listed=shown > 0)[0]
    assert no_click[1] == 1.7172 and all(no_click[[0, 2, 3, 4, 5, 6, 7, 8]] == 2.0)
    bands = np.array([[1.1, 1.0, 0.3, 0.8, 2, 2, 2, 2, 2]])
    counts = np.array([[4, 4, 1, 0, 0, 0, 0, 0, 0]])
    got = interest.np_update(bands, counts, np.array([-1]), listed=np.ones((1, 9), bool))[0]
    assert list(got[:4]) == [1.0, 0.9025, 0.2997, 0.8]


def test_update_expression_matches_kernel(spark):
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(300):
        w = float(rng.choice([rng.uniform(0.05, 0.3), rng.uniform(0.3, 1.0), rng.uniform(1.0, 4.0)]))
        rows.append((round(w, 4), int(rng.integers(0, 16)), bool(rng.integers(0, 2)), bool(rng.integers(0, 2))))
    df = spark.createDataFrame(rows, "w double, n int, is_clicked boolean, has_click boolean")
    out = df.select(
        "*",
        interest.update_expr(F.col("w"), F.col("n"), F.col("is_clicked"), F.col("has_click")).alias("new"),
    ).collect()
    for row in out:
        k = 0 if row.is_clicked else (None if not row.has_click else 1)
        n = [row.n] * 9
        want = brute_update([row.w] * 9, n, k)[0]
        assert row.new == want, row


def test_quota_expression_matches_rule(spark):
    rng = np.random.default_rng(3)
    data = [[float(round(x, 3)) for x in rng.uniform(0.1, 5, 9)] for _ in range(200)]
    data += [[2.0] * 9, [100.0] + [0.3] * 8]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(data)], "user_id long, weights array<double>")
    got = {r.user_id: list(r.q) for r in df.select("user_id", interest.quota_expr(F.col("weights")).alias("q")).collect()}
    for i, w in enumerate(data):
        assert got[i] == brute_quota(w), w


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _brute_trace(folder):
    hist = duckdb_frame(folder, history.HISTORY_SQL).sort_values(["user_id", "position"])
    out = {}
    for uid, g in hist.groupby("user_id"):
        w = [2.0] * 9
        cats = []
        prev_final = None
        for row in g.itertuples():
            c = None if pd.isna(row.category) else int(row.category)
            qb = brute_quota(w)
            k = None if c is None else c - 1
            wa = brute_update(w, qb, k)
            shares = [brute_shares(cats, h) for h in (10, 20, 50)]
            blend = brute_blend(*shares)
            final = brute_final(wa, blend)
            top = None
            if prev_final is not None:
                top = sorted(range(9), key=lambda i: -prev_final[i])[:2]
                top = [t + 1 for t in top]
            out[(uid, row.position)] = (w, qb, wa, brute_quota(wa), final, top)
            w = wa
            prev_final = final
            cats.append(c if c is not None else 0)
    return out


def test_replay_matches_plain_fold(spark, small):
    want = _brute_trace(small)
    got = jobs.Inputs(spark, small).trace.collect()
    assert len(got) == len(want)
    for row in got:
        w, qb, wa, qa, final, top = want[(row.user_id, row.position)]
        assert list(row.weights_before) == w
        assert list(row.quota_before) == qb
        assert list(row.weights_after) == wa
        assert list(row.quota_after) == qa
        assert list(row.final) == final
        assert (None if row.top_interests is None else list(row.top_interests)) == top


def test_replay_does_not_depend_on_partitioning(spark, small):
    base = jobs.Inputs(spark, small).hist
    a = interest.replay_interest(base).orderBy("user_id", "position").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = interest.replay_interest(base.repartition(5)).orderBy("user_id", "position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_small_batches_carry_state(spark, small):
    base = jobs.Inputs(spark, small).hist
    a = interest.replay_interest(base).orderBy("user_id", "position").collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        b = interest.replay_interest(base, chunk_rows=5).orderBy("user_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert a == b


HISTORY_CASES = [
    (jobs.split_by_position_job, history.SPLIT_BY_POSITION_SQL),
    (jobs.recent_history_job, history.RECENT_HISTORY_SQL),
    (jobs.history_features_job, history.HISTORY_FEATURES_SQL),
    (jobs.horizon_shares_job, history.HORIZON_SHARES_SQL),
    (jobs.blend_horizons_job, history.BLEND_HORIZONS_SQL),
]


@pytest.mark.parametrize("job,sql", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
def test_history_matches_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_trace_returns_only_the_wanted_vectors(spark):
    rows = [(1, p, 10 + p, 1 + p % 9) for p in range(12)]
    hist = spark.createDataFrame(rows, "user_id long, position int, movie_id long, category int")
    whole, part = interest.interest_trace(hist), interest.interest_trace(hist, vectors=("final",))
    columns = ["user_id", "position", "movie_id", "category", "final", "top_interests"]
    assert part.columns == columns
    assert part.orderBy("position").collect() == whole.select(columns).orderBy("position").collect()
