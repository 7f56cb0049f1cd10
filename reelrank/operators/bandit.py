"""EXP3 arm probabilities from logged exploration rounds, and seeded arm draws."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import hash_unit

ARMS = 10
HORIZON = 20000 / 3


def default_gamma(arms: int = ARMS, horizon: float = HORIZON) -> float:
    return math.sqrt(arms * math.log(arms) / ((math.e - 1) * horizon))


def usable(log: DataFrame) -> DataFrame:
    """Rounds with a segment, a reward and a possible propensity; all others count nowhere."""
    return log.where("segment is not null and reward is not null and propensity > 0")


def exp3_policy(log: DataFrame, arms: int = ARMS, gamma: float | None = None) -> DataFrame:
    """Per segment and arm: rows, importance-weighted reward sum and EXP3 probability.

    ``log w = gamma/K * sum(reward/propensity)``; the largest ``log w`` of a
    segment is subtracted before ``exp``, then ``p = (1-gamma) w/sum(w) + gamma/K``.
    """
    gamma = default_gamma(arms) if gamma is None else gamma
    rows = usable(log)
    sums = rows.groupBy("segment", "arm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("reward") / F.col("propensity")).alias("s")
    )
    grid = rows.select("segment").distinct().select("segment", F.explode(F.sequence(F.lit(0), F.lit(arms - 1))).alias("arm"))
    full = grid.join(sums, ["segment", "arm"], "left").select(
        "segment",
        "arm",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("s", F.lit(0.0)).alias("reward_sum"),
    )
    return with_probability(full, ["segment"], arms, gamma).select("segment", "arm", "n_rows", "reward_sum", "p")


def with_probability(sums: DataFrame, by: list[str], arms: int, gamma: float) -> DataFrame:
    """Add ``p``, the arm's probability among those of its group, from ``reward_sum``."""
    group = Window.partitionBy(*by)
    logw = F.col("reward_sum") * (gamma / arms)
    with_w = sums.withColumn("_w", F.exp(logw - F.max(logw).over(group)))
    return with_w.withColumn("p", (1 - gamma) * F.col("_w") / F.sum("_w").over(group) + gamma / arms).drop("_w")


def draw_arms(log: DataFrame, policy: DataFrame, seed: int = 42) -> DataFrame:
    """One arm per user: the smallest arm whose cumulative p exceeds a seeded uniform, else the last.

    A user's segment is that of the latest usable row.
    """
    latest = usable(log).groupBy("user_id").agg(F.max_by("segment", F.struct("logged_at", "log_id")).alias("segment"))
    before = Window.partitionBy("segment").orderBy("arm").rowsBetween(Window.unboundedPreceding, 0)
    cdf = (
        policy.withColumn("cum", F.sum("p").over(before))
        .groupBy("segment")
        .agg(F.array_sort(F.collect_list(F.struct("arm", "cum"))).alias("cdf"))
    )
    return latest.join(cdf, "segment").withColumn("u", hash_unit(seed, F.col("user_id"))).select(
        "user_id",
        "segment",
        "u",
        F.coalesce(F.get(F.filter("cdf", lambda x: x["cum"] > F.col("u")), F.lit(0))["arm"], F.element_at("cdf", -1)["arm"]).alias("arm"),
    )


def policy_backtest(log: DataFrame, arms: int = ARMS, gamma: float | None = None) -> DataFrame:
    """What the learned policy would have earned each day, beside uniform draws and the best fixed arms.

    Each day's policy is learned from earlier days alone.  Rewards are weighted by the inverse
    propensity of the logged arm.  ``regret`` is what the best arm of each segment earned more, up to the day.
    Everything follows from one sum for each day, segment and arm, so the log is read once.
    """
    gamma = default_gamma(arms) if gamma is None else gamma
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86_400).cast("int"))
    sums = usable(log).groupBy(utc_day.alias("day"), "segment", "arm").agg(
        F.count("*").alias("n"), F.sum(F.col("reward") / F.col("propensity")).alias("s")
    )
    every_arm = F.explode(F.sequence(F.lit(0), F.lit(arms - 1))).alias("arm")
    full = sums.select("day", "segment").distinct().select("day", "segment", every_arm).join(sums, ["day", "segment", "arm"], "left").fillna(0, ["n", "s"])
    one_arm = Window.partitionBy("segment", "arm")
    earlier = one_arm.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    learned = with_probability(full.withColumn("reward_sum", F.coalesce(F.sum("s").over(earlier), F.lit(0.0))), ["day", "segment"], arms, gamma)
    most = F.max(F.struct("total", -F.col("arm"))).over(Window.partitionBy("segment"))
    judged = learned.withColumn("total", F.sum("s").over(one_arm)).withColumn("is_best", most == F.struct("total", -F.col("arm")))
    chances = {"exp3": F.col("p"), "uniform": F.lit(1 / arms), "best_arm": F.col("is_best").cast("double")}
    days = judged.groupBy("day").agg(F.sum("n").alias("n_rounds"), *(F.sum(q * F.col("s")).alias(policy) for policy, q in chances.items()))
    rewards = F.explode(F.array(*(F.struct(F.lit(policy).alias("policy"), F.col(policy).alias("reward")) for policy in chances)))
    so_far = Window.partitionBy("policy").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "n_rounds", "best_arm", rewards.alias("r")).select("day", "n_rounds", "best_arm", "r.*").select(
        "day",
        "policy",
        "n_rounds",
        "reward",
        (F.col("reward") / F.col("n_rounds")).alias("click_rate"),
        F.sum(F.col("best_arm") - F.col("reward")).over(so_far).alias("regret"),
    )


EXP3_POLICY_SQL = f"""
WITH r AS (
  SELECT * FROM bandit_log
  WHERE segment IS NOT NULL AND reward IS NOT NULL AND propensity IS NOT NULL AND propensity > 0
),
g AS (SELECT DISTINCT segment FROM r),
s AS (SELECT segment, arm, count(*) AS n, sum(reward / propensity) AS s FROM r GROUP BY segment, arm),
f AS (
  SELECT g.segment, CAST(t.arm AS INTEGER) AS arm, coalesce(s.n, 0) AS n_rows, coalesce(s.s, 0.0) AS reward_sum
  FROM g CROSS JOIN range(0, 10) t(arm) LEFT JOIN s ON s.segment = g.segment AND s.arm = t.arm
),
w AS (
  SELECT *, exp(reward_sum * ({default_gamma()!r}::DOUBLE / 10.0::DOUBLE)
               - max(reward_sum * ({default_gamma()!r}::DOUBLE / 10.0::DOUBLE)) OVER (PARTITION BY segment)) AS w
  FROM f
)
SELECT segment, arm, n_rows, reward_sum,
       (1.0::DOUBLE - {default_gamma()!r}::DOUBLE) * w / sum(w) OVER (PARTITION BY segment)
         + {default_gamma()!r}::DOUBLE / 10.0::DOUBLE AS p
FROM w
"""

ARM_DRAWS_SQL = f"""
WITH r AS (SELECT * FROM bandit_log WHERE segment IS NOT NULL AND reward IS NOT NULL AND propensity > 0),
l AS (SELECT user_id, arg_max(segment, (logged_at, log_id)) AS segment FROM r GROUP BY user_id),
u AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || user_id), 1, 15))::BIGINT AS DOUBLE) / 1152921504606846976.0::DOUBLE AS u FROM l
),
c AS (SELECT segment, arm, sum(p) OVER (PARTITION BY segment ORDER BY arm) AS cum FROM ({EXP3_POLICY_SQL}))
SELECT u.user_id, u.segment, u.u, coalesce(min(c.arm) FILTER (WHERE c.cum > u.u), 9) AS arm
FROM u JOIN c USING (segment) GROUP BY ALL
"""
