"""Streams that keep small per-key tables current: last clicks and cold-item graduation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import exposure as exposure_ops
from reelrank.sources.stores import path_exists
from reelrank.streaming.feedback import (
    batch_writer,
    distinct_feedback_stream,
    follow_exposures,
    log_appender,
    read_batches,
    read_log,
    read_stream,
)


def run_latest_click(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Each user's last click in (sent_at, event_id) order, kept by a streaming aggregate.

    The aggregate's state holds one row per user; a late event replaces the
    stored click only when it is later in that order.
    """
    events = distinct_feedback_stream(read_stream(spark, source, "feedback"))
    clicks = events.where(F.col("clicked_movie_id").isNotNull())
    last = F.max_by(F.struct("clicked_movie_id", "sent_at"), F.struct("sent_at", "event_id"))
    agg = clicks.groupBy("user_id").agg(last.alias("c")).select(
        "user_id", F.col("c.clicked_movie_id").alias("movie_id"), F.col("c.sent_at").alias("clicked_at")
    )
    sink = f"{out}/updates"
    query = (
        agg.writeStream.foreachBatch(batch_writer(sink))
        .outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = read_batches(spark, sink, agg.schema)
    best = F.max_by(F.struct("movie_id", "clicked_at"), "batch_id")
    return rows.groupBy("user_id").agg(best.alias("b")).select("user_id", "b.movie_id", "b.clicked_at")


def run_cold_graduation(
    spark: SparkSession, source: str, pool: DataFrame, out: str, limit: int = 100, max_files: int | None = None
) -> DataFrame:
    """Count exposures of pooled cold movies; a movie graduates when its count reaches ``limit``.

    The state is each movie's earliest exposures, as many as it lacks for ``limit``.
    The last of them is when it graduates, in whatever order slates arrive.
    """
    log, states = f"{out}/log", f"{out}/state"
    append = log_appender(log)
    lacking = pool.select("movie_id", F.greatest(limit - F.col("n"), F.lit(1)).alias("lacking"))
    order = Window.partitionBy("movie_id").orderBy("served_at", "slate_id", "position")

    def count(slates: DataFrame, batch_id: int) -> None:
        append(slates, batch_id)
        target = f"{states}/batch_id={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        new = read_log(spark, log).where(F.col("batch_id") == batch_id)
        before = read_batches(spark, states, exposure_ops.SLATE_ITEMS).where(F.col("batch_id") == batch_id - 1)
        columns = exposure_ops.SLATE_ITEMS.names
        shown = before.select(columns).union(new.select(columns)).join(lacking, "movie_id")
        first = shown.withColumn("nth", F.row_number().over(order)).where((F.col("nth") <= limit) & (F.col("nth") <= F.col("lacking")))
        first.select(columns).write.mode("overwrite").parquet(target)

    follow_exposures(spark, source, out, count, max_files)
    state = read_batches(spark, states, exposure_ops.SLATE_ITEMS)
    state = state.join(F.broadcast(state.agg(F.max("batch_id").alias("batch_id"))), "batch_id")
    counted = state.groupBy("movie_id").agg(F.count("*").alias("counted"), F.max("served_at").alias("last"))
    full = F.coalesce(F.col("counted") == F.col("lacking"), F.lit(False))
    return (
        pool.join(lacking, "movie_id")
        .join(counted, "movie_id", "left")
        .select(
            "movie_id",
            "category",
            F.col("n").alias("n_start"),
            F.when(full, F.lit(limit).cast("long")).otherwise(F.col("n") + F.coalesce("counted", F.lit(0))).alias("n_final"),
            full.alias("graduated"),
            F.when(full, F.col("last")).alias("graduated_at"),
        )
    )


def cold_graduation_batch(items: DataFrame, pool: DataFrame, limit: int = 100) -> DataFrame:
    """Batch statement of the graduation rule over a whole exposure table."""
    shown = items.join(pool.select("movie_id", "n"), "movie_id")
    w = Window.partitionBy("movie_id").orderBy("served_at", "slate_id", "position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = shown.withColumn("count", F.col("n") + F.count(F.lit(1)).over(w))
    grad = running.where(F.col("count") >= limit).groupBy("movie_id").agg(
        F.min_by("served_at", F.struct("served_at", "slate_id", "position")).alias("graduated_at")
    )
    totals = shown.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_shown"))
    return (
        pool.join(totals, "movie_id", "left")
        .join(grad, "movie_id", "left")
        .select(
            "movie_id",
            "category",
            F.col("n").alias("n_start"),
            F.when(F.col("graduated_at").isNotNull(), F.lit(limit).cast("bigint"))
            .otherwise(F.col("n") + F.coalesce("n_shown", F.lit(0)))
            .alias("n_final"),
            F.col("graduated_at").isNotNull().alias("graduated"),
            "graduated_at",
        )
    )
