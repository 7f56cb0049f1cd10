"""Byte-level BPE: texts to token ids and back.

A text is split into words by the vocabulary's pattern.  A word starts as an array
of bytes; a fold joins the neighbours whose join has the lowest rank until no join
has one.  Spark's higher-order functions fold the frequent distinct words once,
with the ranks as a literal in the plan.  Texts then look their words up.  A word
that is not among the frequent ones is folded by the same rule where it stands.
"""

from __future__ import annotations

import base64
import json
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common
from reelrank.sources import workspace

#: Contractions, letters, numbers, other marks, blanks.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
#: Texts whose tokens a Python worker holds at once.
ROWS = 256
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _literal_maps(entries: dict[str, int]) -> Column:
    """``entries`` as part of the plan, for ``_look_up``.

    Spark searches a map from end to end, so the entries are dealt into many small
    maps by a checksum of their key.
    """
    parts: list[dict[str, int]] = [{} for _ in entries]
    for key, entry in entries.items():
        parts[zlib.crc32(key.encode()) % len(parts)][key] = entry
    return F.from_json(F.lit(json.dumps(parts)), "array<map<string,int>>")


def _look_up(maps: Column, key: Column) -> Column:
    return F.get(maps, (F.crc32(key) % F.size(maps)).cast("int"))[key]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fold_merges(word: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of ``word``; its bytes are held as the Latin-1 characters of their values."""
    literal = _literal_maps({piece.decode("latin-1"): r for piece, r in ranks.items()})
    text = F.decode(F.encode(word, "utf-8"), "iso-8859-1")
    return _let(literal, lambda maps: _fold(text, lambda piece: _look_up(maps, piece)))


def _fold(text: Column, rank: Callable[[Column], Column]) -> Column:
    none = F.lit(2**31 - 1)

    def merge(state: Column, _: Column) -> Column:
        pieces = state["pieces"]

        def join(at: Column) -> Column:
            joined = F.array(F.concat(F.get(pieces, at - 1), F.get(pieces, at)))
            rest = F.slice(pieces, at + 2, F.size(pieces))
            return F.struct(F.concat(F.slice(pieces, F.lit(1), at - 1), joined, rest).alias("pieces"), F.lit(False).alias("done"))

        def step(found: Column) -> Column:
            done = F.struct(pieces.alias("pieces"), F.lit(True).alias("done"))
            lowest = F.array_position(found, F.array_min(found)).cast("int")
            return F.when(F.array_min(found) == none, done).otherwise(_let(lowest, join))

        found = F.transform(pieces, lambda piece, i: F.coalesce(rank(F.concat(piece, F.get(pieces, i + 1))), none))
        return F.when(state["done"], state).otherwise(_let(found, step))

    start = F.struct(F.split(text, "").alias("pieces"), rank(text).isNotNull().alias("done"))
    pieces = F.aggregate(F.sequence(F.lit(1), F.length(text)), start, merge, lambda state: state["pieces"])
    return F.when(rank(text).isNotNull(), F.array(rank(text))).otherwise(F.transform(pieces, rank))


def frequent_words(docs: DataFrame, ranks: dict[bytes, int], words: int = 20_000, sample_docs: int = 1_000) -> dict[str, list[int]]:
    """Token ids of at most ``words`` words that are frequent in any ``sample_docs`` texts.

    They save time only; no result depends on which words or texts they are.
    """
    texts = docs.select("text").limit(sample_docs).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    counts = texts.select(F.explode(F.regexp_extract_all("text", F.lit(SPLIT), F.lit(0))).alias("word")).groupBy("word").count()
    top = counts.where("length(word) <= 32").orderBy(F.desc("count"), "word").limit(words)
    spread = top.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return {r["word"]: r["ids"] for r in spread.select("word", fold_merges(F.col("word"), ranks).alias("ids")).toLocalIterator()}


class WordTable(dict):
    """Token ids by word, as the bytes of 32-bit numbers.

    New words are folded, and kept while there is ``room``.  A Python worker holds on
    to a table that is broadcast, so that its tasks share the words.
    """

    def __init__(self, known: dict[str, list[int]], ranks: dict[bytes, int], room: int = 300_000):
        super().__init__({word: np.array(ids, np.int32).tobytes() for word, ids in known.items()})
        self.ranks, self.room = ranks, room

    def __missing__(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        ranks = self.ranks
        if data in ranks:
            pieces = [data]
        else:
            pieces = (self.fold if len(data) <= 64 else self.fold_long)([data[i : i + 1] for i in range(len(data))])
        ids = struct.pack(f"={len(pieces)}i", *(ranks[p] for p in pieces))
        if len(self) < self.room and len(data) <= 64:
            self[word] = ids
        return ids

    def fold(self, pieces: list[bytes]) -> list[bytes]:
        """Join the first pair of lowest rank, again and again."""
        rank, none = self.ranks.get, len(self.ranks)
        found = [rank(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while found and (lowest := min(found)) < none:
            at = found.index(lowest)
            pieces[at : at + 2] = [joined := pieces[at] + pieces[at + 1]]
            del found[at]
            if at:
                found[at - 1] = rank(pieces[at - 1] + joined, none)
            if at < len(found):
                found[at] = rank(joined + pieces[at + 1], none)
        return pieces

    def fold_long(self, pieces: list[bytes]) -> list[bytes]:
        """The same, with all pairs of lowest rank in one go, so that long words take few rounds."""
        rank, none = self.ranks.get, len(self.ranks)
        while True:
            found = [rank(a + b, none) for a, b in zip(pieces, pieces[1:])]
            lowest = min(found, default=none)
            if lowest == none:
                return pieces
            joined, at = [], 0
            while at < len(pieces):
                if at < len(found) and found[at] == lowest:
                    joined.append(pieces[at] + pieces[at + 1])
                    at += 2
                else:
                    joined.append(pieces[at])
                    at += 1
            pieces = joined


def encode(docs: DataFrame, ranks_path: str, and_back: bool = False) -> DataFrame:
    """Add ``ids array<int>`` to ``docs``: the tokens of each whole ``text``, no special ones.

    A null or empty text has no tokens.  A column ``ids`` of ``docs`` is replaced.
    With ``and_back``, ``decoded binary`` is what the ids give back, as ``decode``
    finds it, from the same pass over the texts.
    """
    spark = docs.sparkSession
    workspace.ensure_importable(spark)
    ranks = read_ranks(ranks_path)
    shared = spark.sparkContext.broadcast(WordTable(frequent_words(docs, ranks), ranks))
    split = SPLIT.replace("IsWhite", "White")

    docs = docs.drop("ids", *["decoded"] * and_back)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, words = shared.value.__getitem__, regex.compile(split).findall
        pieces = {r: piece for piece, r in shared.value.ranks.items()} if and_back else {}
        for large in batches:
            for at in range(0, large.num_rows, ROWS):
                batch = large.slice(at, ROWS)
                ids = [np.frombuffer(b"".join(map(ids_of, words(t or ""))), np.int32) for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = dict(zip(batch.schema.names, batch.columns))
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                if and_back:
                    columns["decoded"] = pa.array([joined(i, pieces) for i in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = docs.withColumn("ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(tokens, schema.add("decoded", "binary") if and_back else schema)


def joined(ids: np.ndarray | None, pieces: dict[int, bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, () if ids is None else ids.tolist()))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded binary``: the joined bytes of the pieces that ``ids`` name; null ids have none."""
    workspace.ensure_importable(tokens.sparkSession)
    pieces = tokens.sparkSession.sparkContext.broadcast({r: piece for piece, r in read_ranks(ranks_path).items()})

    @F.pandas_udf("binary")
    def bytes_of(ids: pd.Series) -> pd.Series:
        return pd.Series([joined(i, pieces.value) for i in ids], dtype=object)

    return tokens.withColumn("decoded", bytes_of("ids"))


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text that they give back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = encode(common.documents(spark, folder).select("doc_id", "text"), path, and_back=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
