"""Fixity audit of archive replicas with hash trees.

Each replica of an archive gets a tree: records are hashed, then ranges of file
offsets, then ranges of ranges, up to one root for each file.  Two replicas are
equal where roots are.  Below unequal roots only the unequal branches are read,
down to the records that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import common

#: Bytes of a file that the lowest range covers, and ranges that a higher one covers.
RANGE_BYTES = 1 << 16
FAN_OUT = 16
NODE = ["file", "node"]


def _parent(level: int) -> Column:
    return F.floor(F.col("node") / (FAN_OUT if level else RANGE_BYTES))


def hash_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Levels of ``file, node, digest``, from the records (node: their offset) up to the files' roots.

    Records at one offset count together, whatever their order.
    """
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    leaves = records.select(
        F.coalesce("file", F.lit("")).alias("file"), F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("node"), digest.alias("digest")
    )
    own = F.concat_ws(":", F.count("*"), F.min("digest"), F.max("digest"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")))
    levels = [common.stored(leaves.groupBy(*NODE).agg(F.sha2(own, 256).alias("digest")), "fixity_records")]
    for level in range(height):
        children = F.transform(F.sort_array(F.collect_list(F.struct("node", "digest"))), lambda c: F.concat_ws(":", c["node"], c["digest"]))
        ranges = levels[-1].groupBy("file", _parent(level).alias("above")).agg(F.sha2(F.array_join(children, ","), 256).alias("digest"))
        levels.append(common.stored(ranges.withColumnRenamed("above", "node"), "fixity_ranges"))
    return levels


def differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records in which two replicas (file, offset, record) differ: ``file, offset, state``.

    ``state`` is ``changed``, ``missing`` (only ours has it) or ``extra``.  Null
    contents equal empty ones; a null file counts as ``""`` and a null offset as -1.
    Repeated records differ if their number does.  Equal or empty replicas give no rows.
    """
    size = ours.select("offset").union(theirs.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, ranges = 1, size // RANGE_BYTES
    while ranges:
        height, ranges = height + 1, ranges // FAN_OUT
    trees = hash_tree(ours, height), hash_tree(theirs, height)
    unequal = None
    for level in range(height, -1, -1):
        sides = []
        for tree, name in zip(trees, ("ours", "theirs")):
            nodes = tree[level].withColumnRenamed("digest", name)
            if unequal is not None:
                above = unequal.select("file", F.col("node").alias("above"))
                nodes = nodes.withColumn("above", _parent(level)).join(above, ["file", "above"], "left_semi").drop("above")
            sides.append(nodes)
        unequal = sides[0].join(sides[1], NODE, "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        unequal = common.stored(unequal, "fixity_unequal")
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return unequal.select("file", F.col("node").alias("offset"), state.alias("state"))
