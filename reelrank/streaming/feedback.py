"""Structured Streaming over the feedback and exposure logs.

Feedback events are de-duplicated within the watermark, attributed to slate
categories, and folded into per-user interest weights by a stateful
operator.  The weight update does not commute, so each user's state keeps a
reorder buffer: events newer than the watermark wait there and are applied
in ``(sent_at, event_id)`` order; the published weights are always the fold
of the settled snapshot plus the buffer, so they are exact for everything
received so far.  Events that arrive too late are found beforehand
(:mod:`reelrank.streaming.lateness`), kept in a table of their own and left out here.

Sinks are written per micro-batch into a folder named by the batch id, and
a batch whose folder is complete is not written again, so a replay after a
failure writes nothing twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import NUM_CATEGORIES
from reelrank.operators import exposure as exposure_ops
from reelrank.operators import feedback as feedback_ops
from reelrank.operators.interest import INITIAL_WEIGHT, np_update
from reelrank.sources.stores import path_exists
from reelrank.sources.tables import SCHEMAS
from reelrank.sources.workspace import ensure_importable
from reelrank.streaming import lateness

K = NUM_CATEGORIES
#: An hour more than events may be late, so that the watermark never drops one that counts.
LATENESS = f"{lateness.HOURS + 1} hours"
CLICK_HISTORY = 50


def stream_source(path: str) -> str:
    """A path a file stream source accepts: folders as they are, one file as a glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(path))


def run_batches(stream: DataFrame, write, checkpoint: str) -> None:
    """Give all that ``checkpoint`` has not seen yet to ``write``, batch by batch."""
    query = (
        stream.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_lateness(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Judge all feedback that ``out`` has not seen yet; return all events so far with whether they were late."""
    run_batches(read_stream(spark, source, "feedback", max_files), lateness.judging(out), f"{out}/checkpoint")
    return lateness.read_events(spark, out)


def batch_writer(sink: str):
    """``foreachBatch`` body: each batch into ``sink/batch_id=N`` exactly once."""

    def write(df: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch_id={batch_id}"
        if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
            return
        df.write.mode("overwrite").parquet(target)

    return write


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())]))
    return spark.read.schema(schema).option("basePath", sink).parquet(f"{sink}/batch_id=*")


def distinct_feedback_stream(events: DataFrame) -> DataFrame:
    """Redelivered events dropped while their event time is within the lateness."""
    return events.withWatermark("sent_at", LATENESS).dropDuplicatesWithinWatermark(["event_id"])


# --- attribution ------------------------------------------------------------------


def run_attribution(spark: SparkSession, source: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Attributed events and the quarantine of clicks outside the slate."""
    attributed = feedback_ops.attribute(distinct_feedback_stream(read_stream(spark, source, "feedback")))
    sink, bad = f"{out}/attributed", f"{out}/quarantine"
    good_writer, bad_writer = batch_writer(sink), batch_writer(bad)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        good_writer(df, batch_id)
        bad_writer(df.where(F.col("matched") == F.lit(False)), batch_id)
        df.unpersist()

    query = (
        attributed.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = attributed.schema
    return read_batches(spark, sink, schema).drop("batch_id"), read_batches(spark, bad, schema).drop("batch_id")


# --- the stateful weight fold -------------------------------------------------------

EVENT_TYPE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("clicked_movie_id", T.LongType()),
        T.StructField("clicked_category", T.IntegerType()),
        T.StructField("matched", T.BooleanType()),
        T.StructField("shown", T.ArrayType(T.IntegerType())),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("clicks", T.ArrayType(T.IntegerType())),
        T.StructField("frontier", T.TimestampType()),
        T.StructField("buffer", T.ArrayType(EVENT_TYPE)),
        T.StructField("last_click", EVENT_TYPE),
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("current", T.ArrayType(T.DoubleType())),
        T.StructField("clicks_50", T.ArrayType(T.IntegerType())),
        T.StructField("last_click_movie_id", T.LongType()),
        T.StructField("last_click_at", T.TimestampType()),
    ]
)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA or v is pd.NaT


def apply_events(weights: np.ndarray, clicks: list, events: list[tuple]):
    """Fold events (already in order) into (weights, recent click categories)."""
    w = np.asarray(weights, dtype=np.float64).reshape(1, K).copy()
    clicks = list(clicks)
    for _eid, _ts, _click, cat, matched, shown in events:
        if not _missing(matched) and not matched:
            continue
        has_click = not _missing(matched) and bool(matched)
        k = -1 if (not has_click or _missing(cat)) else int(cat) - 1
        n = np.asarray([shown], dtype=np.int64)
        w = np_update(w, n, np.array([k]), listed=n >= 1, has_click=np.array([has_click]))
        if has_click:
            clicks.append(None if _missing(cat) else int(cat))
            clicks = clicks[-CLICK_HISTORY:]
    return w[0], clicks


def make_state_fn(session_tz: str):
    """applyInPandasWithState body; timestamps arrive naive in the session time zone."""

    def watermark_of(state):
        ms = state.getCurrentWatermarkMs()
        if ms is None or ms <= 0:
            return None
        return pd.Timestamp(ms, unit="ms", tz="UTC").tz_convert(session_tz).tz_localize(None).to_pydatetime()

    def fn(key, pdfs, state):
        (user_id,) = key
        if state.exists:
            weights, clicks, frontier, buffer, last = state.get
            weights, clicks = list(weights), list(clicks)
            buffer = [tuple(e[:5]) + (list(e[5]),) for e in buffer]
            last = None if last is None else tuple(last[:5]) + (list(last[5]),)
        else:
            weights, clicks, frontier, buffer, last = [INITIAL_WEIGHT] * K, [], None, [], None
        seen = {e[0] for e in buffer}
        for pdf in pdfs:
            for row in pdf.itertuples(index=False):
                ts = pd.Timestamp(row.sent_at).to_pydatetime()
                eid = int(row.event_id)
                if eid in seen:
                    continue
                seen.add(eid)
                event = (
                    eid,
                    ts,
                    None if _missing(row.clicked_movie_id) else int(row.clicked_movie_id),
                    None if _missing(row.clicked_category) else int(row.clicked_category),
                    None if _missing(row.matched) else bool(row.matched),
                    [int(x) for x in row.shown],
                )
                buffer.append(event)
                if event[2] is not None and (last is None or (event[1], event[0]) > (last[1], last[0])):
                    last = event
        buffer.sort(key=lambda e: (e[1], e[0]))
        watermark = watermark_of(state)
        if watermark is not None:
            settled = [e for e in buffer if e[1] < watermark]
            w, clicks = apply_events(weights, clicks, settled)
            weights = [float(x) for x in w]
            buffer = [e for e in buffer if e[1] >= watermark]
            frontier = watermark
        current, recent = apply_events(weights, clicks, buffer)
        state.update((weights, clicks, frontier, buffer, last))
        yield pd.DataFrame(
            {
                "user_id": [user_id],
                "current": [[float(x) for x in current]],
                "clicks_50": [recent],
                "last_click_movie_id": [None if last is None else last[2]],
                "last_click_at": [None if last is None else last[1]],
            }
        )

    return fn


def interest_updates(events: DataFrame) -> DataFrame:
    """Per-user interest state as a stream of updates (one row per changed user)."""
    ensure_importable(events.sparkSession)
    attributed = feedback_ops.attribute(distinct_feedback_stream(events)).select(
        "event_id", "user_id", "sent_at", "clicked_movie_id", "clicked_category", "matched", "shown"
    )
    tz = events.sparkSession.conf.get("spark.sql.session.timeZone")
    return attributed.groupBy("user_id").applyInPandasWithState(
        make_state_fn(tz), OUTPUT_SCHEMA, STATE_SCHEMA, "update", "NoTimeout"
    )


def run_interest_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the interest stream to the end of its input; return the latest row per user.

    Late events and redeliveries are found first and left out.  With the ``out`` of an
    earlier run, the stream goes on where that run stopped.
    """
    run_lateness(spark, source, f"{out}/lateness", max_files)
    left_out = lateness.read_left_out(spark, f"{out}/lateness")
    events = read_stream(spark, source, "feedback", max_files).join(left_out, ["event_id", "received_at"], "left_anti")
    run_batches(interest_updates(events), batch_writer(f"{out}/updates"), f"{out}/checkpoint")
    return latest_state(spark, f"{out}/updates")


def latest_state(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink, OUTPUT_SCHEMA)
    best = F.max_by(F.struct(*[f.name for f in OUTPUT_SCHEMA.fields if f.name != "user_id"]), "batch_id")
    return rows.groupBy("user_id").agg(best.alias("s")).select("user_id", "s.*")


# --- exposure log ----------------------------------------------------------------------


def read_log(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType([*exposure_ops.SLATE_ITEMS.fields, T.StructField("day", T.DateType())])
    return read_batches(spark, sink, schema)


def log_appender(sink: str):
    """``foreachBatch`` body: append a batch's slates to the log, whenever they were served.

    Copies of a slate carry the same time, so new slates are compared only with the
    log's days that the batch touches.  A batch that is complete is not written again.
    """

    def write(slates: DataFrame, batch_id: int) -> None:
        spark, target = slates.sparkSession, f"{sink}/batch_id={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        items = exposure_ops.slate_items(slates).withColumn("day", F.to_date("served_at"))
        first, last = items.agg(F.min("day"), F.max("day")).first()
        if first is not None:
            earlier = read_log(spark, sink).where((F.col("batch_id") != batch_id) & F.col("day").between(first, last))
            items = items.join(earlier.select("slate_id"), "slate_id", "left_anti")
        items.write.mode("overwrite").partitionBy("day").parquet(target)

    return write


def run_exposure_log(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append every served slate to the log in ``out``, one row per shown piece; a later run goes on from there."""
    follow_exposures(spark, source, out, log_appender(f"{out}/log"), max_files)
    return read_log(spark, f"{out}/log").drop("batch_id", "day")


def follow_exposures(spark: SparkSession, source: str, out: str, write, max_files: int | None = None) -> None:
    """Give all exposures that ``out`` has not seen yet to ``write``, batch by batch."""
    reader = spark.readStream.schema(SCHEMAS["exposures"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(stream_source(source))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
