"""URL filters: all wildcard rules at once, as one bit-parallel automaton.

Every rule is a run of bits in a multiword mask, a bit for each place in the
rule.  Reading a character shifts all runs at once and keeps the places that the
character fits (Shift-And); places before a wildcard also keep themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host, with its subdomains, and the start of a path, like ``example.net/en/``."""

    place: str
    verdict: str

    @property
    def glob(self) -> str:
        return f"*.{self.place}**"


PLACES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))
#: Words of a host name that mark gambling, adult and spam sites.
JUNK_WORDS = ("adult", "bets", "betting", "casino", "poker", "porn", "spam", "xxx")
JUNK = tuple(f"*[.-]{word}[.:-]**" for word in JUNK_WORDS)


class Automaton:
    """Globs over UTF-8 bytes: ``*`` is any run without ``/``, ``**`` any run, ``[ab]`` one of these, else itself."""

    def __init__(self, globs: Sequence[str]):
        places: list[tuple[bytes, int]] = []  # what fits a place, and its wildcard: 0 none, 1 ``*``, 2 ``**``
        starts, self.ends = [], []
        for glob in globs:
            starts.append(len(places))
            places.append((b"", 0))
            for part in re.findall(rb"\*\*?|\[[^\]]+\]|.", glob.encode(), re.DOTALL):
                if part.startswith(b"*"):
                    places[-1] = (places[-1][0], len(part))
                else:
                    places.append((part.strip(b"[]"), 0))
            self.ends.append(len(places) - 1)
        size = -(-len(places) // 64)
        fits, stays = np.zeros((256, size * 64), bool), np.zeros((256, size * 64), bool)
        for k, (chars, wild) in enumerate(places):
            fits[list(chars), k] = True
            stays[:, k] = wild > 0
            stays[ord("/"), k] = wild == 2
        begin = np.isin(np.arange(size * 64), starts)
        pack = lambda bits: np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)
        self.fits, self.stays, self.begin = pack(fits), pack(stays), pack(begin)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text and glob: does the glob fit the whole text?"""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer(b"".join(texts), np.uint8)
        first = (np.cumsum(lengths) - lengths)[order]
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state = np.repeat(self.begin[None], len(texts), axis=0)
        for at, n in enumerate(going):  # the longer texts are in front
            char, old = chars[first[:n] + at], state[:n]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.fits[char]) | (old & self.stays[char])
        found = np.empty((len(texts), len(self.ends)), bool)
        found[order] = np.unpackbits(state.view(np.uint8), axis=1, bitorder="little")[:, self.ends]
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge(pages: DataFrame, rules: Sequence[Rule] = PLACES, junk: Sequence[str] = JUNK) -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages`` by their ``url``.

    The longest rule that fits decides; of equally long ones the first.  Where none
    fits, a URL that a ``junk`` glob fits is blocked and any other allowed, and
    ``rule`` is null.  A null, empty or malformed URL has no host and is allowed.
    Columns of ``pages`` with these names are replaced.
    """
    workspace.ensure_importable(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r.place))

    @F.pandas_udf("rule string, verdict string")
    def decide(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = Automaton([*(r.glob for r in ranked), *junk])
        names = np.array([*(r.place for r in ranked), None, None], object)
        verdicts = np.array([*(r.verdict for r in ranked), "block", "allow"], object)
        for batch in urls:
            found = automaton.matches([u.encode("utf-8", "replace") for u in batch])
            by_rule, by_junk = found[:, : len(ranked)], found[:, len(ranked) :].any(axis=1)
            best = np.column_stack([by_rule, by_junk, np.ones(len(found), bool)]).argmax(axis=1)
            yield pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("__found", decide(F.concat(F.lit("."), "host", "path")))
    return judged.withColumns({"rule": F.col("__found.rule"), "verdict": F.col("__found.verdict")}).drop("__found")


def verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path and whether a crawl may keep it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages).drop("url")
