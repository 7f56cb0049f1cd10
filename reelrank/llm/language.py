"""Language identification by compression.

Each language has a zstandard dictionary of plain sample text.  A text is compressed
with each of them; it gets shortest with text of its own language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common
from reelrank.sources import workspace

PIECE = 1 << 15
UNKNOWN = "und"
#: Blanks instead of controls; no ASCII digits and marks.
BLANKS = b" " * 33 + bytes(range(33, 256))
MARKS = bytes(c for c in range(33, 128) if not chr(c).isalpha())


def letters_of(text: str) -> bytes:
    """The text's words in lower case; how it is laid out says nothing about its language."""
    return text.lower().encode("utf-8", "replace").translate(BLANKS, MARKS)


def train(docs: DataFrame, sample_docs: int = 400, dictionary: int = 1 << 17) -> dict[str, bytes]:
    """A dictionary of ``dictionary`` bytes for each language, from at most ``sample_docs`` rows of (text, lang) for each language.

    Rows are chosen by a hash of their text; their lines are shuffled.  Null languages and texts are left out.
    """
    order = F.xxhash64("text")
    chosen = (
        docs.where("lang is not null and text is not null")
        .groupBy("lang", F.pmod(order, F.lit(sample_docs)).alias("slot"))
        .agg(F.min(F.struct(order.alias("order"), "text")).alias("row"))
        .select("lang", "row.text")
        .toPandas()
    )
    found = {}
    for lang, texts in chosen.groupby("lang")["text"]:
        lines = sorted({letters_of(line) for text in texts for line in text.split("\n")})
        np.random.default_rng(7).shuffle(lines)
        found[lang] = b" ".join(lines)[:dictionary]
    return found


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        # Short matches count, since most words are short.
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=2, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False,
        )
        self.own = []
        for lang in self.langs:
            raw = zstandard.ZstdCompressionDict(dictionaries[lang] or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            self.own.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))

    def sizes(self, text: str) -> np.ndarray:
        """Bytes of the whole text with each dictionary; a long text goes in pieces, which all see it."""
        data = letters_of(text)
        pieces = [data[k : k + PIECE] for k in range(0, len(data), PIECE)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self.own])

    def best(self, text: str) -> tuple[str, float]:
        """The language that compresses ``text`` best, and by what share of its size the next one is longer."""
        if not self.own:
            return UNKNOWN, 0.0
        sizes = self.sizes(text)
        order = np.argsort(sizes, kind="stable")
        first = sizes[order[0]]
        second = sizes[order[1]] if len(order) > 1 else 2 * first
        return self.langs[order[0]], float(min(1.0, (second - first) / max(first, 1)))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.02) -> DataFrame:
    """Add ``lang_pred, score, rejected`` to ``docs`` by their whole ``text``.

    ``score`` is the margin between the two shortest encodings, from 0 to 1; a text
    with less than ``margin`` is ``rejected``: its language is a guess.  A text that
    is null or has no letter gets ``und``, score 0, rejected.  Equal sizes go to the
    first language by name.  Columns of ``docs`` with these names are replaced.
    """
    workspace.ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(shared.value)
        for batch in texts:
            found = [(UNKNOWN, 0.0) if t is None else compressors.best(t) for t in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return (
        docs.withColumn("__found", predict(letters))
        .withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score"), "rejected": F.col("__found.score") < margin})
        .drop("__found")
    )


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by checksum, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = common.documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", is_held_out(F.col("doc_id")))
    dictionaries = train(docs.where("not held_out").select("text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), dictionaries).drop("text")
