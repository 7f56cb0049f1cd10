"""SimHash near-duplicates: fingerprints searched through a vantage-point tree.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles.  Documents link if their fingerprints differ in at most
``max_bits`` bits; linked documents form groups.

The distinct fingerprints are dealt out by a vantage-point tree.  Each level has
a vantage point ``v`` and a radius ``r``, the median distance of all fingerprints
to it.  By the triangle inequality two fingerprints within ``max_bits`` of each
other are either both within ``r + max_bits`` of ``v`` or both beyond ``r``, so
those two overlapping halves lose no pair.  Only the rim between them is in both.
A shard is one leaf; inside it, fingerprints are sorted by their distance to one
more vantage point and compared only where the distances differ by ``max_bits``
at most.  A shard returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common
from reelrank.llm.components import connected_components
from reelrank.sources import workspace

SHINGLE_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's lower-cased word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    else:
        parts, n = [b" ".join(words)], 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SHINGLE_SEED) for p in parts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, row_key, fp`` for every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", common.row_key(common.text_sha()).alias("row_key"), of("text").alias("fp"))


def _distance(fp, vantage: int):
    return F.bit_count(fp.bitwiseXOR(F.lit(vantage)))


def deal_to_shards(fps: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """``fp, leaf``: each fingerprint with every leaf of the tree that it belongs to."""
    # A half with its rim holds about 0.6 of its parent.
    depth = max(0, math.ceil(math.log(max(fps.count(), 1) / shard_rows) / -math.log(0.6)))
    if not depth:
        return fps.select("fp", F.lit(0).cast("long").alias("leaf"))
    vantages = [xxhash.xxh64_intdigest(str(level), SHINGLE_SEED) - 2**63 for level in range(depth)]
    radii = fps.agg(*(F.percentile(_distance(F.col("fp"), v), F.lit(0.5)) for v in vantages)).first()
    levels = F.array(*(F.struct(F.lit(v).alias("v"), F.lit(int(r)).alias("r")) for v, r in zip(vantages, radii)))

    def descend(leaves, level):
        d = F.bit_count(F.col("fp").bitwiseXOR(level["v"]))
        near, far = F.transform(leaves, lambda x: x * 2), F.transform(leaves, lambda x: x * 2 + 1)
        return F.when(d <= level["r"], near).when(d > level["r"] + max_bits, far).otherwise(F.concat(near, far))

    leaves = F.aggregate(levels, F.array(F.lit(0).cast("long")), descend)
    return fps.select("fp", F.explode(leaves).alias("leaf"))


def _join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions the smallest label of their group, in place."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def shard_links(fps: np.ndarray, max_bits: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within one shard, as two columns of fingerprints."""
    fps = np.unique(fps).view(np.uint64)
    d = np.bitwise_count(fps ^ fps[:1])
    order = np.argsort(d, kind="stable")
    fps, d = fps[order], d[order].astype(np.int64)
    label = np.arange(len(fps))
    for at in range(0, len(fps), block):
        rows = fps[at : at + block]
        end = np.searchsorted(d, d[min(at + block, len(fps)) - 1] + max_bits, "right")
        i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ fps[None, at:end]) <= max_bits)
        ahead = j > i
        _join_labels(label, i[ahead] + at, j[ahead] + at)
    tied = label != np.arange(len(fps))
    return fps[tied].view(np.int64), fps[label[tied]].view(np.int64)


def find_links(fps: DataFrame, max_bits: int, shard_rows: int = 2048) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``max_bits`` of one another.

    Where many fingerprints crowd around one point, distances cannot part them
    and their leaf stays large.  Such a leaf is cut into blocks, and each pair of
    blocks is a shard of its own.
    """
    most = 4 * shard_rows
    dealt = common.stored(deal_to_shards(fps, max_bits, shard_rows), "simhash_shards")
    crowded = dealt.groupBy("leaf").count().where(F.col("count") > most)
    blocks = crowded.select("leaf", F.ceil(F.col("count") * 2 / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, own).alias("x"), F.greatest(x, own).alias("y"))
    )
    shards = (
        dealt.join(blocks, "leaf", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("fp", "leaf", F.explode(pairs).alias("pair"))
    )

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(shard["fp"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return shards.groupBy("leaf", "pair").applyInPandas(links, "a long, b long")


def near_duplicate_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fp, first, size``: the group of each distinct fingerprint of ``rows``.

    ``first`` is the group's row (doc_id, row_key) with the smallest id; null ids come last.
    """
    first = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    fps = common.stored(rows.groupBy("fp").agg(F.min(first).alias("first"), F.count("*").alias("n")), "distinct_fps")
    roots = connected_components(find_links(fps.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    tied = fps.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = tied.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("size"))
    return tied.select("fp", "root").join(groups, "root").drop("root")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``component_id`` is the smallest id that links reach, the row's own included.
    Texts without words, null ones too, have fingerprint zero and link like any
    other.  Rows that repeat an id each get a row; a null id joins a group but
    names it only if all its rows have none.  An empty table gives an empty result.
    """
    workspace.ensure_importable(docs.sparkSession)
    rows = common.stored(fingerprints(docs, shingle), "fingerprints")
    groups = near_duplicate_groups(rows, max_bits).where("size > 1").select("fp", "first")
    return rows.join(groups, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group, all columns."""
    workspace.ensure_importable(docs.sparkSession)
    rows = common.stored(fingerprints(docs, shingle), "fingerprints")
    return common.keep_rows(docs, near_duplicate_groups(rows, max_bits).select("first.row_key"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it is in."""
    return near_duplicates(common.documents(spark, folder))
