"""What the corpus operators share: word rules, stored intermediate tables, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources import workspace

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the files.

    Later steps read it several times, and a lost executor costs no recomputation.
    """
    path = workspace.run_dir(df.sparkSession, name)
    workspace.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(text_sha: Column) -> Column:
    """Identifies a document row by id and text, null ids included."""
    return F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), text_sha), 256))


def text_sha(text: str = "text") -> Column:
    """SHA-256 of the UTF-8 text as lowercase hex; null counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys``, each (id, text) once.

    Join and window share one partitioning, so a text is shuffled once at most.
    """
    once = Window.partitionBy("__row").orderBy("__row")
    return (
        docs.withColumn("__row", row_key(text_sha()))
        .join(keys.select(F.col("row_key").alias("__row")).distinct(), "__row", "left_semi")
        .withColumn("__nth", F.row_number().over(once))
        .where("__nth = 1")
        .select(*[docs[c] for c in docs.columns])
    )


def running_total(df: DataFrame, by: list[str], bin_: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over a row and all before it, within ``by``.

    Rows are ordered by ``bin_`` and then ``order``.  Bins are summed first and
    get their offsets from the small table of sums, so no task holds more than
    one bin, however large a group of ``by`` is.  ``by`` must hold no nulls.
    """
    keys = [*by, bin_]
    before = Window.partitionBy(*by).orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("__sum"))
        .withColumn("__before", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
        .drop("__sum")
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.join(offsets, keys)
        .withColumn(out, F.col("__before") + F.sum(value).over(within))
        .drop("__before")
    )
