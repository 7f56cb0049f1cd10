"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a seeded shuffle, repeated up to
``max_epochs`` times.  A document's virtual finish time is the number of its
source's words up to and including it, divided by the source's target.  Taking
documents by finish time until the word budget is spent serves every source in
proportion to its target at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm import common


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Share the words of all sources by weight: adds ``target`` to (source, source_size).

    Sources take ``weights`` in turn by name, null last.  A target stops at
    ``max_epochs`` times its source and the excess is shared again by weight:
    in order of allowance per weight, sources fill up while their allowance is
    below what their weight would bring.  The table has one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    ratio = Window.orderBy("full", F.asc_nulls_last("source"))
    rest = ratio.rowsBetween(0, Window.unboundedFollowing)
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn)
    table = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full", F.col("most") / F.col("weight"))
        .withColumn("all", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("left", F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("rate", F.col("left") / F.sum("weight").over(rest))
        .withColumn("place", F.row_number().over(ratio))
        .withColumn("level", F.min(F.when(F.col("full") >= F.col("rate"), F.struct("place", "rate"))).over(Window.partitionBy()))
    )
    return table.select(
        "source", "source_size", F.least("most", F.col("level.rate") * F.col("weight")).alias("target")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 7,
    bins: int = 4096,
) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size, source_size, target, taken, copies.  The budget
    is the size of the whole corpus.  A null text has size 0 and is never taken;
    a null source is a source of its own, after all others.  Rows that repeat an
    id queue one after another and are taken alike.  The order is a seeded hash
    of id and size, so a rerun takes the same documents.
    """
    rows = common.stored(
        docs.select("doc_id", "source", common.word_count("text").alias("size")).withColumns(
            {
                "queue": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                "shuffle": F.xxhash64(F.lit(seed), "doc_id", "size"),
            }
        ),
        "mix_sizes",
    )
    sizes = rows.groupBy("source", "queue").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.drop("queue"), weights, max_epochs).withColumn(
        "queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    slot = F.shiftrightunsigned("shuffle", 40) % bins
    order = ["shuffle", "doc_id"]
    queued = common.running_total(rows.withColumn("slot", slot), ["queue"], "slot", order, "size", "words")
    queued = common.stored(queued.join(targets.drop("source"), "queue"), "mix_queues")

    def finish(epoch):
        return (F.col("words") + epoch * F.col("source_size")) / F.col("target")

    place = lambda epoch: F.struct(finish(epoch).alias("at"), "queue", "shuffle", "doc_id", epoch.cast("int").alias("epoch"))
    turns = (
        queued.where("size > 0 and target > 0")
        .select("size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), place)).alias("place"))
        .withColumns({"bin": F.floor(F.col("place.at") * bins), "one": F.lit(0)})
    )
    budget = rows.agg(F.sum("size").alias("budget"))
    served = common.running_total(turns, ["one"], "bin", ["place"], "size", "served")
    last = served.join(F.broadcast(budget)).where("served <= budget").agg(F.max("place").alias("last"))
    copies = sum(
        (F.coalesce(place(F.lit(k)) <= F.col("last"), F.lit(False)).cast("long") for k in range(max_epochs)), F.lit(0)
    )
    return (
        queued.join(F.broadcast(last))
        .withColumn("copies", F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0).cast("long"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            F.coalesce("target", F.lit(0.0)).alias("target"),
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as it is taken, all columns."""
    def key(size):
        return F.struct(*(F.struct(F.isnull(c), F.coalesce(c, F.lit(other))) for c, other in (("doc_id", 0), ("source", ""))), size)

    taken = mix(docs, **options).where("copies > 0")
    taken = taken.groupBy(key(F.col("size")).alias("__key")).agg(F.max("copies").alias("__copies"))
    return (
        docs.withColumn("__key", key(common.word_count("text")))
        .join(taken, "__key")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the training mix takes of it."""
    return mix(common.documents(spark, folder)).drop("source", "copies")
