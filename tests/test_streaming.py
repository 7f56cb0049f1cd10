"""Streams equal their batch statements, also across a stop and a restart."""

import os
import shutil
import tempfile

import pandas as pd
import pytest

from reelrank.operators import feedback
from reelrank.plans import jobs
from reelrank.streaming import clicks
from reelrank.streaming import feedback as fs
from reelrank.streaming import lateness


def same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(cols), b.select(cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_feedback(spark):
    """The feedback table cut into three files in arrival order, in a fresh folder."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "feedback.parquet")
    frame = pd.read_parquet(src, dtype_backend="pyarrow").sort_values("received_at", kind="stable").reset_index(drop=True)
    folder = tempfile.mkdtemp(prefix="reelrank-stream-")
    # contiguous thirds of the arrival order, as a live log would be cut into files
    cuts = [0, len(frame) // 3, 2 * len(frame) // 3, len(frame)]
    parts = [frame.iloc[cuts[i] : cuts[i + 1]] for i in range(3)]
    return folder, parts, src


def test_stream_equals_batch_across_restart(spark, split_feedback):
    folder, parts, src = split_feedback
    data = os.path.join(folder, "in")
    os.makedirs(data)
    out = tempfile.mkdtemp(prefix="reelrank-out-")
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(data, f"part-{i}.parquet"), index=False)
    fs.run_interest_stream(spark, data, out, max_files=1)
    parts[2].to_parquet(os.path.join(data, "part-2.parquet"), index=False)
    streamed = fs.run_interest_stream(spark, data, out, max_files=1)
    attributed = feedback.attribute(feedback.distinct_events(jobs.Tables(spark, os.path.dirname(src)).feedback))
    batch = feedback.current_weights(attributed)
    got = streamed.select("user_id", "current").withColumnRenamed("current", "weights")
    assert same(got, batch)


def plain_lateness(frame):
    """Events by their first row, late if 72 hours behind an earlier row."""
    rows = sorted(zip(frame["received_at"], frame["sent_at"], frame["event_id"], frame["user_id"]))
    events, latest, at = {}, None, 0
    for received, sent, event, user in rows:
        while rows[at][0] < received:
            latest = max(rows[at][1], latest or rows[at][1])
            at += 1
        late = latest is not None and sent < latest - pd.Timedelta(hours=72)
        events.setdefault(event, (user, late, received))
    return events


def test_late_events_however_the_stream_is_cut(spark, odd, tmp_path):
    frame = pd.read_parquet(os.path.join(odd, "mobile_feedback.parquet"), dtype_backend="pyarrow").sort_values("received_at", kind="stable")
    expected = plain_lateness(frame)
    assert sum(late for _, late, _ in expected.values()) > 5
    data = tmp_path / "in"
    data.mkdir()
    # One event a batch at first, then a restart after each further part.
    for k, (low, high) in enumerate([(0, 1), (1, 2), (2, 500), (500, 700), (700, len(frame))]):
        frame.iloc[low:high].to_parquet(data / f"part-{k}.parquet", index=False)
        if k:
            events = fs.run_lateness(spark, str(data), str(tmp_path / "out"), max_files=1)
    assert {r.event_id: (r.user_id, r.late) for r in events.collect()} == {e: v[:2] for e, v in expected.items()}
    assert events.count() == len(expected)
    whole = jobs.feedback_dropped_job(spark, odd)
    assert same(lateness.dropped_by_user(events), whole)
    counts = {r.user_id: r for r in whole.collect()}
    for user in {v[0] for v in expected.values()}:
        late = [received for u, late, received in expected.values() if u == user and late]
        assert (counts[user].n_dropped, counts[user].n_events) == (len(late), sum(v[0] == user for v in expected.values()))
        assert (counts[user].last_dropped_at is None) == (not late)


def test_interest_stream_applies_what_is_not_late(spark, odd, tmp_path):
    source = os.path.join(odd, "mobile_feedback.parquet")
    streamed = fs.run_interest_stream(spark, source, str(tmp_path)).selectExpr("user_id", "current as weights")
    kept = lateness.read_events(spark, f"{tmp_path}/lateness").where("not late").select("event_id")
    rows = jobs.Tables(spark, odd).mobile_feedback.join(kept, "event_id", "left_semi")
    assert same(streamed, feedback.current_weights(feedback.attribute(feedback.distinct_events(rows))))


def test_latest_click_and_graduation_match_batch(spark, sf01):
    assert same(jobs.latest_click_job(spark, sf01), jobs.latest_click_batch_job(spark, sf01))
    assert same(jobs.cold_graduation_job(spark, sf01), jobs.cold_graduation_batch_job(spark, sf01))


def test_interest_stream_matches_batch(spark, sf01):
    assert same(jobs.stream_interest_job(spark, sf01), jobs.stream_interest_batch_job(spark, sf01))
    assert same(jobs.feedback_stream_job(spark, sf01), jobs.feedback_weights_batch_job(spark, sf01))


def test_cold_graduation_small_limit(spark, sf01):
    inp = jobs.Inputs(spark, sf01)
    pool = jobs.popularity.cold_pool(inp.enriched)
    out = tempfile.mkdtemp(prefix="reelrank-grad-")
    streamed = clicks.run_cold_graduation(spark, os.path.join(sf01, "exposures.parquet"), pool, out, limit=60)
    assert same(streamed, clicks.cold_graduation_batch(inp.items, pool, limit=60))


def test_exposures_in_any_order_equal_batch(spark, odd, tmp_path):
    """Old slates that arrive late, in three files with a restart after each, are neither lost nor counted twice."""
    frame = pd.read_parquet(os.path.join(odd, "exposures.parquet"), dtype_backend="pyarrow")
    inp = jobs.Inputs(spark, odd)
    pool = jobs.popularity.cold_pool(inp.enriched)
    data, cut = tmp_path / "in", len(frame) // 3 + 1
    data.mkdir()
    for k in (2, 0, 1):
        frame.iloc[k * cut : (k + 1) * cut].to_parquet(data / f"part-{k}.parquet", index=False)
        log = fs.run_exposure_log(spark, str(data), str(tmp_path / "log"))
        graduated = clicks.run_cold_graduation(spark, str(data), pool, str(tmp_path / "graduation"), limit=30)
    logged = sorted(map(tuple, log.select(inp.items.columns).collect()))
    assert logged and logged == sorted(map(tuple, inp.items.collect()))
    assert same(graduated, clicks.cold_graduation_batch(inp.items, pool, limit=30))
