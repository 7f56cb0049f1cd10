"""Repeated passages: bytes covered by a long string that also starts earlier in the corpus.

1. Every string of ``LENGTH`` bytes has one anchor: the place where its hashed
   32-byte parts are lowest.  Neighbouring strings with the same anchor form a
   snippet.  Equal strings have equal anchors, so only snippets whose anchor text
   occurs twice can repeat anything.
2. Equal snippets are settled by counting: the first stays, the others go.
3. Different snippets around the same anchor text may still share strings.  They
   are joined to a text, whose Burrows-Wheeler transform gives the common prefixes of
   neighbouring suffixes by increasing length: each round extends the known borders
   backward by one character.  It stops at ``LENGTH``; what has no border by then is
   equal for that long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common
from reelrank.sources import workspace

LENGTH = 100
PART = 32
SPREAD = LENGTH - PART + 1
#: Bytes that are searched for anchors at once; an anchor's place takes 20 bits.
BLOCK = 1 << 19
BYTE_HASH = np.random.default_rng(11).integers(0, 2**63, 256).astype(np.uint64)
PLACE = ["doc_id", "version", "start"]
SNIPPET = "key long, variant long, doc_id long, version int, start long, strings int"


def anchors(data: bytes, border: np.ndarray) -> tuple[np.ndarray, ...]:
    """First string, last string and hash of each snippet; ``border`` marks strings that leave their text."""
    h = BYTE_HASH[np.frombuffer(data, np.uint8)]
    width = 1
    while width < PART:
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15) + h[width:]
        h ^= h >> np.uint64(29)
        width *= 2
    place = np.uint64((1 << 20) - 1)
    low = (h & ~place) | (place - np.arange(len(h), dtype=np.uint64))
    width = 1
    while 2 * width <= SPREAD:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (SPREAD - width)], low[SPREAD - width :])
    at = (place - (low & place)).astype(np.int64)
    at[border] = -1
    first = np.flatnonzero(np.diff(at, prepend=-2))
    last = np.append(first[1:], len(at)) - 1
    real = at[first] >= 0
    first, last = first[real], last[real]
    return first, last, at[first], h[at[first]].view(np.int64)


def snippets(rows: Iterator[tuple[int, int, bytes]], keys_only: bool = False) -> Iterator[pd.DataFrame]:
    """Snippets of the texts (id, version, bytes), many short texts or a part of a long one at a time."""
    def cut(parts: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        data = b"".join(p[3] for p in parts)
        lengths = np.array([len(p[3]) for p in parts])
        begin = np.cumsum(lengths) - lengths
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, begin + lengths - LENGTH + 1, 1)
        np.add.at(edge, begin + lengths, -1)
        first, last, at, key = anchors(data, np.cumsum(edge)[: len(data) - LENGTH + 1] > 0)
        if keys_only:
            return pd.DataFrame({"key": key})
        own = np.searchsorted(begin, first, "right") - 1
        text = [xxhash.xxh3_64_intdigest(data[a : b + LENGTH], c - a) for a, b, c in zip(first.tolist(), last.tolist(), at.tolist())]
        ids, versions, offsets = (np.array([p[k] for p in parts], np.int64) for k in range(3))
        return pd.DataFrame({
            "key": key, "variant": np.array(text, np.uint64).view(np.int64), "doc_id": ids[own], "version": versions[own].astype(np.int32),
            "start": first - begin[own] + offsets[own], "strings": (last - first + 1).astype(np.int32),
        })

    parts, size = [], 0
    for doc_id, version, data in rows:
        for offset in range(0, max(1, len(data) - LENGTH + 1), BLOCK):
            piece = data[offset : offset + BLOCK + LENGTH - 1]
            if len(piece) < LENGTH:
                continue
            parts.append((doc_id, version, offset, piece))
            size += len(piece)
            if size > BLOCK // 2:
                yield cut(parts)
                parts, size = [], 0
    if parts:
        yield cut(parts)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order, by doubling the length that is compared."""
    rank, width = text.astype(np.int64), 1
    while True:
        behind = np.zeros(len(rank), np.int64)
        behind[:-width] = rank[width:] + 1
        both = rank * (int(behind.max(initial=0)) + 1) + behind
        order = np.argsort(both)
        both = both[order]
        rank = np.empty(len(both), np.int64)
        rank[order] = np.cumsum(np.diff(both, prepend=both[:1]) > 0)
        if len(rank) < 2 or rank[order[-1]] == len(rank) - 1 or 2 * width >= len(rank):
            return order
        width *= 2


def same_for(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``: does it share ``length`` characters with the one before?

    Borders between suffixes that differ within k characters give those for k + 1.
    The rows from one border to the next share k characters.  The first of them with
    the preceding character c maps to a row that begins with c, and there is the new
    border.  Only rows behind a border that is new in a round are looked at, so most
    are looked at a few times in all.  Rounds are for k = 1 to ``length``, breadth first.
    """
    before = text[order - 1]
    before = before.astype(np.min_scalar_type(int(before.max(initial=0))))  # small numbers sort in linear time
    by_char = np.argsort(before, kind="stable")  # the rows, by preceding character: row k is extended from by_char[k]
    first = np.flatnonzero(np.diff(before[by_char].astype(np.int64), prepend=-1))
    to, alike = np.empty((2, len(text)), np.int64)
    to[by_char] = np.arange(len(text))
    alike[by_char[1:]] = by_char[:-1]  # the last row before with the same preceding character
    alike[by_char[first]] = -1
    differs = np.zeros(len(text), bool)
    differs[first] = True
    front = first
    for _ in range(length - 1):
        if not len(front):
            break
        borders = np.append(np.flatnonzero(differs), len(text))
        sizes = borders[np.searchsorted(borders, front, "right")] - front
        border = np.repeat(front, sizes)
        row = np.arange(len(border)) + np.repeat(front - np.cumsum(sizes) + sizes, sizes)
        found = to[row[alike[row] < border]]
        front = np.sort(found[~differs[found]])
        differs[front] = True
    return ~differs


def repeated_strings(texts: list[bytes], places: pd.DataFrame) -> pd.DataFrame:
    """Those of ``texts``' strings of ``LENGTH`` that also begin at an earlier one of the ``places``.

    ``places`` has the texts' doc_id, version and start; so has the result, with the end.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(lengths) - lengths
    # Every text ends with a character of its own, so no common prefix crosses an end.
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + len(texts)
    joined[begin + lengths - 1] = np.arange(len(texts))
    order = suffix_order(joined)
    same = same_for(joined, order, LENGTH)
    group = np.cumsum(~same)
    shared = same | np.append(same[1:], False)
    order, group = order[shared], group[shared]
    own = np.searchsorted(begin, order, "right") - 1
    rows = places.iloc[own].assign(group=group)
    rows["start"] += order - begin[own]
    rows = rows[order - begin[own] + LENGTH < lengths[own]].sort_values(["group", *PLACE])
    again = rows[rows.duplicated("group")].sort_values(PLACE)[PLACE].drop_duplicates()
    run = (again["start"].diff() != 1) | (again["doc_id"].diff() != 0) | (again["version"].diff() != 0)
    spans = again.groupby(run.cumsum()).agg(doc_id=("doc_id", "first"), version=("version", "first"), start=("start", "first"), end=("start", "last"))
    spans["end"] += LENGTH
    return spans


def with_places(docs: DataFrame) -> DataFrame:
    """Add what names a text in the search: ``id``, where null comes first, and a checksum as ``version``."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), "__version": (F.crc32(text) - 2**31).cast("int"), "__bytes": text})


def later_ones(rows: DataFrame, by: list[str], end) -> DataFrame:
    """All ``rows`` but the first of each group, as spans."""
    place = F.struct(*PLACE)
    firsts = rows.groupBy(*by).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(firsts, by).where(place != F.col("first")).select(*PLACE, end.cast("long").alias("end"))


def join_counts(rows: DataFrame, counts: DataFrame, parts: int = 64, share: int = 1_000) -> DataFrame:
    """``rows`` with the columns of ``counts`` (key, n and others), one task for each part of a large group.

    Groups over a ``share``th of all rows in ``counts`` are dealt out to ``parts`` tasks.
    There are fewer than ``share`` of them, so their keys can be broadcast.  ``counts`` is read three times.
    """
    limit = (counts.agg(F.sum("n")).first()[0] or 0) // share
    large = counts.where(F.col("n") > limit).select("key", F.lit(parts).alias("__parts"))
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("__parts", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(large), "key", "left").withColumn("__part", part).drop("__parts")
    last = F.when(F.col("n") > limit, parts - 1).otherwise(0)
    return dealt.join(counts.withColumn("__part", F.explode(F.sequence(F.lit(0), last))), ["key", "__part"]).drop("__part")


def repeated_spans(docs: DataFrame, most: int = 1_000, bucket: int = 1_000, tasks: int = 20_000) -> DataFrame:
    """``doc_id, version, start, end`` of all that repeats earlier text; spans may overlap.

    An anchor text with over ``most`` different snippets, like a common line, would
    crowd one task.  Its strings are dealt out by their own hash instead.  The others
    are compared in buckets of about ``bucket`` snippets, which at most ``tasks`` tasks take one after another.
    """
    texts = with_places(docs).select(F.col("__id").alias("doc_id"), F.col("__version").alias("version"), F.col("__bytes").alias("data"))

    def search(batches: Iterator[pd.DataFrame], keys_only: bool = False) -> Iterator[pd.DataFrame]:
        return snippets((row for batch in batches for row in batch.itertuples(index=False, name=None)), keys_only)

    found = texts.mapInPandas(search, SNIPPET)
    keys = texts.mapInPandas(lambda batches: search(batches, keys_only=True), "key long")
    shared = common.stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeat_keys")
    found = common.stored(join_counts(found, shared).drop("n"), "repeat_snippets")
    copies = later_ones(found, ["key", "variant"], F.col("start") + F.col("strings") + LENGTH - 1)

    variants = found.groupBy("key", "variant").agg(F.min(F.struct(*PLACE, "strings")).alias("first"))
    mixed = common.stored(variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeat_mixed_keys")
    wanted = common.stored(join_counts(variants, mixed).select("key", F.col("n").alias("variants"), "first.*"), "repeat_variants")
    buckets = wanted.count() // bucket + 1
    by_text = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("key", "variants", "start", "strings")).alias("parts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, version, data, parts in batch.itertuples(index=False, name=None):
                for p in parts:
                    start, n = p["start"], p["strings"]
                    if p["variants"] <= most:
                        rows.append((doc_id, version, start, p["key"], 0, data[start : start + n + LENGTH - 1]))
                    else:
                        for at in range(start, start + n):
                            h = xxhash.xxh3_128_digest(data[at : at + LENGTH])
                            rows.append((doc_id, version, at, *np.frombuffer(h, np.int64).tolist(), None))
            yield pd.DataFrame(rows, columns=[*PLACE, "key", "more", "data"])

    pieces = texts.join(by_text, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
    pieces = common.stored(pieces.mapInPandas(cut, "doc_id long, version int, start long, key long, more long, data binary"), "repeat_texts")
    crowded = later_ones(pieces.where("data is null"), ["key", "more"], F.col("start") + LENGTH)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return repeated_strings(list(rows["data"]), rows[PLACE])

    # The number of tasks follows the work, which is large for few bytes, up to what a cluster can schedule.
    few = pieces.where("data is not null").withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).repartition(min(buckets, tasks), "bucket")
    return copies.union(few.groupBy("bucket").applyInPandas(compare, "doc_id long, version int, start long, end long")).union(crowded)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept binary, n_removed, n_spans`` to ``docs``: the whole ``text`` without bytes that repeat earlier ones.

    A string of ``LENGTH`` bytes is a repeat if it also starts in a document with a
    smaller id, or earlier in the same one.  Strings are judged as they are in
    ``docs``.  A null text is empty; a null id comes before all others; rows that
    repeat an id and text are one document.  Columns with these names are replaced.
    """
    workspace.ensure_importable(docs.sparkSession)
    spans = repeated_spans(docs.select("doc_id", "text")).groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version"))
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("__spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, own in zip(texts, spans):
            kept, done, n = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (() if own is None else own)):
                if start > done or not n:
                    kept.append(data[done:start])
                    n += 1
                done = max(done, end)
            kept.append(data[done:])
            rows.append((text := b"".join(kept), len(data) - len(text), n))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    joined = with_places(docs).join(spans, ["__id", "__version"], "left").withColumn("__cut", cut("__bytes", "__spans"))
    return joined.withColumns({c: F.col("__cut")[c] for c in ("kept", "n_removed", "n_spans")}).drop("__id", "__version", "__bytes", "__spans", "__cut")


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what repeats earlier text, and a digest of the rest."""
    docs = common.documents(spark, folder).select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
