"""Exact de-duplication of texts by merging sorted digest runs in a tree.

Every input partition is one run of digests.  In each round ``fan_in``
neighbouring runs meet: rows of equal digest are sorted together and merged
into one row that carries the identifier to keep and the number of copies.  The
last round leaves one row for each distinct text.  A digest is spread over as
many lanes as there are runs and shrinks in every round, so a text that makes up
a third of the corpus never meets in one task as more than ``fan_in`` rows a task.

Digests are verified: rows merge only if SHA-256, length and a second hash agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common

DIGEST = ["digest", "check", "n_bytes"]


def digests(docs: DataFrame, runs: int) -> DataFrame:
    """One narrow row for each document row, with the number of the run that it starts in."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.unhex(common.text_sha()).alias("digest"),
        F.xxhash64(text).alias("check"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        (F.spark_partition_id() % runs).alias("lane"),
    )


def merge_runs(rows: DataFrame, runs: int, fan_in: int, keep: str) -> DataFrame:
    """One row for each distinct digest: ``keep_id`` and ``group_size``.

    The identifier travels in a struct, for which Spark aggregates by sorting:
    a sorted run leaves each task, and the next round merges the runs it fetches.
    A null identifier stays only if all copies have none.
    """
    best, absent = (F.min, F.isnull) if keep == "smallest" else (F.max, F.isnotnull)
    level = rows.withColumns({"best": F.struct(absent("doc_id").alias("rank"), "doc_id"), "size": F.lit(1)})
    while True:
        level = level.groupBy(*DIGEST, "lane").agg(best("best").alias("best"), F.sum("size").alias("size"))
        if runs <= 1:
            return level.select(*DIGEST, F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"))
        runs = -(-runs // fan_in)
        level = level.withColumn("lane", F.floor(F.col("lane") / fan_in).cast("int") if runs > 1 else F.lit(0))


def find_copies(docs: DataFrame, keep: str = "smallest", runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): which document of its group of equal texts stays.

    ``keep`` is ``smallest`` or ``largest`` identifier.  Returns doc_id, keep_id,
    group_size, kept, text_sha256.  A null text equals the empty text.  Rows that
    repeat an id and its text count in ``group_size`` and are all marked kept if
    their id is; ``drop_copies`` leaves one of them.  A null id is kept only where
    no copy has an id.  An empty table gives an empty result.
    """
    rows = common.stored(digests(docs.select("doc_id", "text"), runs), "digests")
    groups = merge_runs(rows, runs, fan_in, keep).where("group_size > 1")
    same = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (
        rows.join(groups, DIGEST, "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            same.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without copies: one row for each distinct text, all columns."""
    kept = find_copies(docs, keep).where("kept")
    return common.keep_rows(docs, kept.select(common.row_key(F.col("text_sha256")).alias("row_key")))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays; of equal texts the newest (largest id) does."""
    return find_copies(common.documents(spark, folder), keep="largest")
