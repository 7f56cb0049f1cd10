"""Which feedback events come too late for the interest stream.

An event is late if its time lies more than the allowed lateness before the latest
event time among all rows, of any user, that were received before it.  That running
maximum does not depend on how the stream is cut into batches: rows are binned by
the minute they were received, bins get the maximum of all earlier ones, and the
last minute's state goes from batch to batch through a small table.  Only the order of the
batches must be that of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources import stores

HOURS = 72
EVENTS = "event_id long, user_id long, sent_at timestamp, received_at timestamp, late boolean, repeated boolean, day date"
#: The latest event time of rows received by then; the second of two rows holds the last moment alone.
FRONTIER = "sent_at timestamp, received_at timestamp"


def latest_before(rows: DataFrame) -> DataFrame:
    """Add ``latest``: the latest ``sent_at`` of rows with a smaller ``received_at``, null for the first."""
    rows = rows.withColumn("_at", F.unix_micros("received_at")).withColumn("_bin", F.floor(F.col("_at") / 60_000_000))
    bins = rows.groupBy("_bin").agg(F.max("sent_at").alias("_max"))
    earlier = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("_bin", F.max("_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_bin").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.max("sent_at").over(within))
        .join(bins, "_bin")
        .withColumn("latest", F.greatest("_before", "_within"))
        .drop("_at", "_bin", "_before", "_within")
    )


def frontier_of(rows: DataFrame) -> DataFrame:
    """What later batches must know of ``rows``: the maximum before the last moment, and at it.

    Rows that are still to come may share the last moment and must not count those at it.
    """
    last = rows.agg(F.max("received_at")).scalar()
    before = F.col("received_at") < last
    sums = rows.groupBy(before.alias("before")).agg(F.max("sent_at").alias("sent_at"), F.max("received_at").alias("received_at"))
    return sums.select("sent_at", "received_at")


def judge(batch: DataFrame, frontier: DataFrame, known: DataFrame, hours: int = HOURS) -> DataFrame:
    """The batch's rows with ``late`` and ``repeated``: a redelivered event counts as first received.

    ``known`` holds earlier events of the days in the batch.
    """
    columns = ["event_id", "user_id", "sent_at", "received_at"]
    none = F.lit(None).cast("long")
    edge = frontier.select(none.alias("event_id"), none.alias("user_id"), "sent_at", "received_at")
    rows = latest_before(batch.select(columns).unionByName(edge)).where("event_id is not null")
    nth = F.row_number().over(Window.partitionBy("event_id").orderBy("received_at"))
    behind = F.coalesce(F.col("sent_at") < F.col("latest") - F.expr(f"interval {hours} hours"), F.lit(False))
    return (
        rows.dropDuplicates(["event_id", "received_at"])
        .withColumn("nth", nth)
        .join(known.select("event_id", F.lit(True).alias("known")), "event_id", "left")
        .withColumn("repeated", F.col("known").isNotNull() | (F.col("nth") > 1))
        .select(*columns, (behind & ~F.col("repeated")).alias("late"), "repeated", F.to_date("sent_at").alias("day"))
    )


def judging(out: str, hours: int = HOURS):
    """``foreachBatch`` body: add a batch's events to the table in ``out``, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty() or stores.finished_attempts(spark, f"{out}/events/{batch_id}"):
            return
        edges = [b for b in map(int, stores.list_dirs(spark, f"{out}/frontier")) if b < batch_id]
        frontier = spark.createDataFrame([], FRONTIER)
        if edges:
            frontier = spark.read.schema(FRONTIER).parquet(stores.finished_attempts(spark, f"{out}/frontier/{max(edges)}")[0])
        stores.write_once(frontier_of(batch.select("sent_at", "received_at").unionByName(frontier)), f"{out}/frontier/{batch_id}")
        first, last = batch.agg(F.min(F.to_date("sent_at")), F.max(F.to_date("sent_at"))).first()
        known = read_events(spark, out).where(F.col("day").between(first, last))
        stores.write_once(judge(batch, frontier, known, hours), f"{out}/events/{batch_id}")

    return write


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """All events so far, each once, with whether it was late."""
    return stores.read_parts(spark, f"{out}/events", EVENTS).where("not repeated").drop("repeated")


def read_left_out(spark: SparkSession, out: str) -> DataFrame:
    """``event_id, received_at`` of the rows that don't count: late events and redeliveries."""
    return stores.read_parts(spark, f"{out}/events", EVENTS).where("late or repeated").select("event_id", "received_at")


def dropped_by_user(events: DataFrame) -> DataFrame:
    """Per user: events, those dropped as late, and when the last of them was received."""
    return events.groupBy("user_id").agg(
        F.count("*").alias("n_events"),
        F.count_if("late").alias("n_dropped"),
        F.max(F.when(F.col("late"), F.col("received_at"))).alias("last_dropped_at"),
    )
