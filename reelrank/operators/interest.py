"""Per-user category interest: the reactive weight update, slot quotas and profiles.

Weights live as nine doubles in category order.  The update rule (reward the
clicked category, decay the other shown ones) and the quota rule (weights to
whole feed slots with a 40% cap) exist twice with identical arithmetic: as
Spark column expressions for one-step batch jobs, and as NumPy kernels that
step many users at once inside Arrow tasks for the sequential replay.  Sums
run in category order and powers come from one shared table, so both forms
give the same last digit.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import NUM_CATEGORIES
from reelrank.functions.numeric import np_rnd, r3, rnd
from reelrank.operators.history import HORIZONS, blend_lists, blend_of, shares_of, with_shares
from reelrank.sources.workspace import ensure_importable

INITIAL_WEIGHT = 2.0
CLICK_REWARD = 0.8
DECAY_STEP = 0.2
LOW_BAND = 0.3
MID_DECAY = 0.95
LOW_DECAY = 0.999
SLOTS = 15
CAP_SHARE = 0.4

POWER_TABLE_SIZE = 64
MID_POWERS = [math.pow(MID_DECAY, k) for k in range(POWER_TABLE_SIZE)]
LOW_POWERS = [math.pow(LOW_DECAY, k) for k in range(POWER_TABLE_SIZE)]


# --- NumPy kernels ----------------------------------------------------------------


def np_row_sum(a: np.ndarray) -> np.ndarray:
    """Left-to-right sum over the nine columns (NumPy's pairwise sum differs)."""
    total = a[:, 0].astype(np.float64)
    for c in range(1, a.shape[1]):
        total = total + a[:, c]
    return total


def _np_power(base: float, table: list[float], k: np.ndarray) -> np.ndarray:
    tab = np.asarray(table)
    inside = k < len(tab)
    return np.where(inside, tab[np.minimum(k, len(tab) - 1)], np.power(base, k.astype(np.float64)))


def np_quota(w: np.ndarray, slots: int = SLOTS, cap: float = CAP_SHARE) -> np.ndarray:
    """Slot quota per category for each row of an (m, 9) weight matrix."""
    m, k = w.shape
    total = np_row_sum(w)
    q = np.floor(w / total[:, None] * slots)
    q = np.where(np_rnd(q / slots, 2) > cap, math.floor(cap * slots), q)
    left = slots - np_row_sum(q)
    order = np.argsort(-w, axis=1, kind="stable")
    place = np.empty_like(order)
    place[np.arange(m)[:, None], order] = np.arange(k)[None, :]
    q = q + (place < left[:, None])
    return q.astype(np.int32)


def np_update(
    w: np.ndarray,
    shown: np.ndarray,
    clicked: np.ndarray,
    listed: np.ndarray | None = None,
    has_click: np.ndarray | None = None,
) -> np.ndarray:
    """One feedback step.

    ``shown`` holds counts per category, ``clicked`` the 0-based clicked
    category or -1, ``listed`` marks the categories the step may change
    (all of them when replaying a history, only the shown ones live) and
    ``has_click`` whether the event had a click (default: a clicked category).
    """
    if has_click is None:
        has_click = clicked >= 0
    big = np.maximum(1.0, w - np.sqrt(np.maximum(shown, 1).astype(np.float64)) * DECAY_STEP)
    big = np.where(has_click[:, None], np_rnd(big, 3), np_rnd(big, 4))
    steps = np.floor(np.sqrt(shown.astype(np.float64))).astype(np.int64)
    mid = np_rnd(w * _np_power(MID_DECAY, MID_POWERS, steps), 4)
    low = np_rnd(w * _np_power(LOW_DECAY, LOW_POWERS, steps), 4)
    new = np.where(w > 1, big, np.where(w > LOW_BAND, mid, low))
    if listed is not None:
        new = np.where(listed, new, w)
    rows = np.nonzero(clicked >= 0)[0]
    if len(rows):
        cols = clicked[rows]
        new[rows, cols] = np_rnd(w[rows, cols] + CLICK_REWARD, 3)
    return new


# --- Spark expressions ---------------------------------------------------------


def _power(base: float, table: list[float], k: Column) -> Column:
    tab = F.array(*[F.lit(v) for v in table])
    return F.when(k < len(table), F.element_at(tab, (k + 1).cast("int"))).otherwise(
        F.pow(F.lit(base), k)
    )


def update_expr(w: Column, n: Column, is_clicked: Column, event_has_click: Column) -> Column:
    """New weight of one category given its count ``n`` of shown items.

    ``is_clicked`` marks the clicked category; categories that were not
    listed must be filtered out by the caller (they keep their weight).
    """
    big = F.greatest(F.lit(1.0), w - F.sqrt(F.greatest(n, F.lit(1)).cast("double")) * DECAY_STEP)
    big = F.when(event_has_click, rnd(big, 3)).otherwise(rnd(big, 4))
    steps = F.floor(F.sqrt(n.cast("double")))
    mid = rnd(w * _power(MID_DECAY, MID_POWERS, steps), 4)
    low = rnd(w * _power(LOW_DECAY, LOW_POWERS, steps), 4)
    decayed = F.when(w > 1, big).when(w > LOW_BAND, mid).otherwise(low)
    return F.when(is_clicked, rnd(w + CLICK_REWARD, 3)).otherwise(decayed)


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def quota_expr(weights: Column, slots: int = SLOTS, cap: float = CAP_SHARE) -> Column:
    """Nine slot quotas from a nine-weight array column (single pass over leftovers)."""
    total = array_sum(weights)
    q = F.transform(weights, lambda x: F.floor(x / total * slots).cast("int"))
    q = F.transform(
        q, lambda x: F.when(rnd(x / F.lit(float(slots)), 2) > cap, math.floor(cap * slots)).otherwise(x)
    )
    left = F.lit(slots) - F.aggregate(q, F.lit(0), lambda acc, x: acc + x)
    # place of each category in descending weight order, ties to the lower category
    idx = F.sequence(F.lit(0), F.lit(NUM_CATEGORIES - 1))

    def place(i):
        wi = F.element_at(weights, i + 1)
        return F.aggregate(
            idx,
            F.lit(0),
            lambda acc, j: acc
            + F.when(
                (F.element_at(weights, j + 1) > wi)
                | ((F.element_at(weights, j + 1) == wi) & (j < i)),
                1,
            ).otherwise(0),
        )

    return F.transform(
        idx, lambda i: F.element_at(q, i + 1) + F.when(place(i) < left, 1).otherwise(0)
    )


def normalised(weights: Column) -> Column:
    """``r3(w/sum w)`` per category; the sum runs left to right, in category order."""
    return F.transform(weights, lambda x: r3(x / array_sum(weights)))


def final_expr(weights: Column, blend: Column) -> Column:
    """``u = r3(0.6*r3(w/sum w)) + r3(0.4*blend)``, then ``r3(u/sum u)``; NULL blend is zeros.

    Written with higher-order functions so the plan stays linear in size
    when the inputs are themselves expressions.
    """
    b = F.coalesce(blend, F.array_repeat(F.lit(0.0), NUM_CATEGORIES))
    u = F.zip_with(normalised(weights), b, lambda x, y: r3(x * F.lit(0.6)) + r3(y * F.lit(0.4)))
    return F.transform(u, lambda x: r3(x / array_sum(u)))


def np_final(w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """NumPy twin of :func:`final_expr`."""
    norm = np_rnd(w / np_row_sum(w)[:, None], 3)
    u = np_rnd(norm * 0.6, 3) + np_rnd(b * 0.4, 3)
    return np_rnd(u / np_row_sum(u)[:, None], 3)


def np_top2(v: np.ndarray) -> np.ndarray:
    """1-based categories of the two largest values per row, ties to the lower."""
    return (np.argsort(-v, axis=1, kind="stable")[:, :2] + 1).astype(np.int32)


def top2_expr(vec: Column) -> Column:
    """The two highest categories (1-based) of a nine-vector, ties to the lower one."""
    ranked = F.array_sort(
        F.transform(vec, lambda x, i: F.struct((-x).alias("neg"), (i + 1).alias("category")))
    )
    return F.transform(F.slice(ranked, 1, 2), lambda s: s["category"])


def fresh_weights() -> Column:
    return F.array_repeat(F.lit(INITIAL_WEIGHT), NUM_CATEGORIES)


# --- replay over histories ----------------------------------------------------

K = NUM_CATEGORIES
REPLAY_OUT = {
    "weights_before": ("wb", T.DoubleType()),
    "quota_before": ("qb", T.IntegerType()),
    "weights_after": ("wa", T.DoubleType()),
    "quota_after": ("qa", T.IntegerType()),
}
TRACE_OUT = {"final": ("fi", T.DoubleType())}


def _flat_fields(spec: dict) -> list[T.StructField]:
    return [T.StructField(f"{p}{c}", t) for p, t in spec.values() for c in range(K)]


CHUNK_ROWS = 1 << 17


def coalesce_batches(batches, rows: int = CHUNK_ROWS):
    """Concatenate consecutive Arrow batches up to about ``rows`` rows.

    The lock-step kernels cost one Python step per event of the longest
    history in a chunk, whatever the number of users in it, so larger
    chunks amortise that cost; memory stays bounded by ``rows``.
    """
    import pandas as pd

    pending, size = [], 0
    for pdf in batches:
        pending.append(pdf)
        size += len(pdf)
        if size >= rows:
            yield pd.concat(pending, ignore_index=True)
            pending, size = [], 0
    if pending:
        yield pd.concat(pending, ignore_index=True)


def _replay_batches(slots: int, with_final: bool, chunk_rows: int, wanted: frozenset[str]):
    """mapInPandas body: rows arrive clustered by user and sorted by position.

    Users are stepped in lock-step, one event per step for all users of the
    batch; the state of the batch's last user (weights and last final vector)
    carries into the next batch, so a user longer than one Arrow batch needs
    no more memory than any other.  Vectors travel as nine scalar columns,
    which Arrow moves without per-row Python objects; only the ``wanted`` ones do.
    """

    def run(batches):
        carry_user, carry_w, carry_f = None, None, None
        for pdf in coalesce_batches(batches, chunk_rows):
            if pdf.empty:
                continue
            uid = pdf["user_id"].to_numpy()
            cat = pdf["category"].to_numpy(dtype="float64", na_value=np.nan)
            starts = np.r_[0, np.nonzero(uid[1:] != uid[:-1])[0] + 1]
            lens = np.diff(np.r_[starts, len(uid)])
            nu, n = len(starts), len(uid)
            w = np.full((nu, K), INITIAL_WEIGHT)
            last_f = np.full((nu, K), np.nan)
            if carry_user is not None and uid[0] == carry_user:
                w[0], last_f[0] = carry_w, carry_f
            quota = np_quota(w, slots)
            wb = np.empty((n, K))
            qb = np.empty((n, K), dtype=np.int32)
            wa = np.empty((n, K))
            qa = np.empty((n, K), dtype=np.int32)
            if with_final:
                blend = np.nan_to_num(
                    np.column_stack([pdf[f"_b{c}"].to_numpy(dtype="float64", na_value=np.nan) for c in range(K)])
                )
                fi = np.empty((n, K))
                prev_f = np.full((n, K), np.nan)
            for t in range(int(lens.max())):
                active = np.nonzero(lens > t)[0]
                rows = starts[active] + t
                cur = w[active]
                q = quota[active]
                c = cat[rows]
                clicked = np.where(np.isnan(c), -1, np.nan_to_num(c) - 1).astype(np.int64)
                nxt = np_update(cur, q, clicked)
                quota[active] = after = np_quota(nxt, slots)
                wb[rows], qb[rows], wa[rows], qa[rows] = cur, q, nxt, after
                w[active] = nxt
                if with_final:
                    f = np_final(nxt, blend[rows])
                    fi[rows] = f
                    prev_f[rows] = last_f[active]
                    last_f[active] = f
            carry_user, carry_w, carry_f = uid[-1], w[-1].copy(), last_f[-1].copy()
            cols = {"wb": wb, "qb": qb, "wa": wa, "qa": qa}
            if with_final:
                cols["fi"] = fi
            out = pdf.drop(columns=[c for c in pdf.columns if c.startswith("_b")])
            extra = {f"{p}{j}": m[:, j] for p, m in cols.items() if p in wanted for j in range(K)}
            if with_final:
                has_prev = ~np.isnan(prev_f[:, 0])
                top = np_top2(np.nan_to_num(prev_f))
                extra["t0"] = np.where(has_prev, top[:, 0], -1)
                extra["t1"] = np.where(has_prev, top[:, 1], -1)
            yield out.assign(**extra)

    return run


def _arrays(spec: dict) -> list[Column]:
    return [F.array(*[F.col(f"{p}{c}") for c in range(K)]).alias(name) for name, (p, _t) in spec.items()]


def _run_replay(
    base: DataFrame,
    slots: int,
    with_final: bool,
    clustered: bool,
    chunk_rows: int = CHUNK_ROWS,
    vectors: tuple[str, ...] | None = None,
) -> DataFrame:
    ensure_importable(base.sparkSession)
    spec = dict(REPLAY_OUT, **(TRACE_OUT if with_final else {}))
    if vectors is not None:
        spec = {name: spec[name] for name in vectors}
    keep = [f for f in base.schema.fields if not f.name.startswith("_b")]
    fields = keep + _flat_fields(spec)
    if with_final:
        fields += [T.StructField("t0", T.IntegerType()), T.StructField("t1", T.IntegerType())]
    if not clustered:
        base = base.repartition("user_id")
    ordered = base.sortWithinPartitions("user_id", "position")
    flat = ordered.mapInPandas(_replay_batches(slots, with_final, chunk_rows, frozenset(p for p, _ in spec.values())), T.StructType(fields))
    cols = [f.name for f in keep] + _arrays(spec)
    if with_final:
        cols.append(F.when(F.col("t0") > 0, F.array("t0", "t1")).alias("top_interests"))
    return flat.select(*cols)


def replay_interest(
    hist: DataFrame,
    slots: int = SLOTS,
    clustered: bool = False,
    chunk_rows: int = CHUNK_ROWS,
    vectors: tuple[str, ...] | None = None,
) -> DataFrame:
    """Replay every history from fresh weights; weights and quotas around each event.

    The fold is sequential per user, so users are hash-partitioned, sorted by
    position inside each partition, and stepped by a NumPy kernel.  Pass
    ``clustered=True`` when ``hist`` is already partitioned by ``user_id``, and
    ``vectors`` to get only some of the four vectors.
    """
    base = hist.select("user_id", "position", "movie_id", "category")
    return _run_replay(base, slots, with_final=False, clustered=clustered, chunk_rows=chunk_rows, vectors=vectors)


def interest_trace(
    hist: DataFrame, slots: int = SLOTS, blend_weights=None, vectors: tuple[str, ...] | None = None
) -> DataFrame:
    """Per event: replayed weights and quotas, the final vector and top interests.

    Shares come from running-count windows over a ``user_id`` partitioning
    that the replay then reuses, so the trace costs one shuffle of the
    history.  ``top_interests`` of an event are taken from the final vector
    of the event before, so an event's own click never informs its row.  With
    ``vectors``, only those of the five vectors are returned.
    """
    base = with_shares(
        hist.repartition("user_id").select("user_id", "position", "movie_id", "category")
    )
    blend = blend_of(F.col("share_10"), F.col("share_20"), F.col("share_50"), blend_weights)
    base = base.withColumn("blend", blend).select(
        "user_id", "position", "movie_id", "category", *[F.col("blend")[c].alias(f"_b{c}") for c in range(K)]
    )
    return _run_replay(base, slots, with_final=True, clustered=True, vectors=vectors)


def profile_snapshot(trace: DataFrame, hist: DataFrame, blend_weights=None) -> DataFrame:
    """The six vectors after each user's last event (what a next event would see)."""
    long = max(HORIZONS)
    w = Window.partitionBy("user_id").orderBy(F.desc("position"))
    tail = hist.withColumn("back", F.row_number().over(w)).where(F.col("back") <= long)
    cats = tail.groupBy("user_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", F.coalesce("category", F.lit(0)).alias("c")))),
            lambda s: s["c"],
        ).alias("cats")
    )
    last = trace.groupBy("user_id").agg(F.max_by("weights_after", "position").alias("current"))
    # Per-user vectors from here on: few rows, so list functions are cheap.
    prof = last.join(cats, "user_id")
    prof = prof.select(
        "user_id",
        "current",
        *[shares_of(F.col("cats"), h, F.size("cats") >= h).alias(f"share_{h}") for h in HORIZONS],
    )
    prof = prof.withColumn(
        "blend", blend_lists(F.col("share_10"), F.col("share_20"), F.col("share_50"), blend_weights)
    )
    return prof.withColumn("final", final_expr(F.col("current"), F.col("blend")))


def favourite_category(profile: DataFrame) -> DataFrame:
    """Category with the largest sum of the three shares, for users with a 50-event horizon."""
    sums = F.zip_with(
        F.zip_with(F.col("share_10"), F.col("share_20"), lambda a, b: a + b),
        F.col("share_50"),
        lambda a, b: a + b,
    )
    best = F.array_sort(
        F.transform(sums, lambda x, i: F.struct((-x).alias("neg"), (i + 1).alias("category"), x.alias("s")))
    )[0]
    return profile.where(F.col("share_50").isNotNull()).select(
        "user_id", best["category"].alias("category"), best["s"].alias("share_sum")
    )


def slot_quota_long(weights: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``user_id, weights`` to one ``(user_id, category, quota)`` row per category."""
    return weights.select(
        "user_id", F.posexplode(quota_expr(F.col("weights"), slots)).alias("i", "quota")
    ).select("user_id", (F.col("i") + 1).alias("category"), "quota")


def interest_boost(weights: DataFrame) -> DataFrame:
    """``r3(w/sum w) + 0.5`` per user and category."""
    return weights.select(
        "user_id", F.posexplode(normalised(F.col("weights"))).alias("i", "norm")
    ).select("user_id", (F.col("i") + 1).alias("category"), (F.col("norm") + 0.5).alias("boost"))


def py_quota(w: list[float], slots: int = SLOTS) -> list[int]:
    """Plain-Python statement of the quota rule, for tests and small tools."""
    return [int(x) for x in np_quota(np.asarray([w], dtype=np.float64), slots)[0]]
