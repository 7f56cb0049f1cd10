"""Personal data in texts: strict patterns, and a conditional random field for what they miss.

The patterns find well-formed addresses and numbers.  A linear-chain conditional
random field over the shapes of words finds the same kinds of data in looser
notation.  It is trained on a small labelled table (``personal_examples``) and tags
every word of a text, decoded by Viterbi.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common, personal_examples
from reelrank.sources import workspace

KINDS = personal_examples.KINDS
#: Outside, then the first and the later words of each kind.
TAGS = 1 + 2 * len(KINDS)
FEATURES = 1 << 14
#: Texts whose words a Python worker holds at once, and words that it scores at once.
ROWS = 256
BLOCK = 1 << 14

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: What every well-formed span holds.
MARKED = re.compile(r"[0-9@]")
#: Words that stand for a mark in addresses.
SPOKEN = ("at", "dot")
DIGITS = re.compile(r"[0-9]")
OUTLINE = str.maketrans(string.ascii_letters, "a" * 26 + "A" * 26)

Span = tuple[int, int, int]  # kind, start, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long words take no more time than others."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _byte(digits: str) -> bool:
    """Whether a number of any length is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def well_formed(text: str) -> list[Span]:
    """What the strict patterns find, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(_byte(p) for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(DIGITS.findall(m[0]))
            if least <= len(digits) <= most and (kind == 3 or personal_examples.luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _said(word: str) -> str:
    return word.strip("()[]{}<>,").lower()


def _shape(word: str) -> str:
    """Letters as a or A, digits as 9, runs of either cut after four; a spoken mark as itself."""
    if (said := _said(word)) in SPOKEN:
        return said
    word = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", re.sub(r"[A-Z]", "A", word)))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1", word)


class WordCodes(dict):
    """Hashes of a word's shape, its rough shape and what its number could be, in one number of 63 bits.

    Codes are kept while there is ``room``, as most words of a text are common ones.
    """

    def __init__(self, room: int = 200_000):
        super().__init__()
        self.room = room

    def __missing__(self, word: str) -> int:
        # Words of plain letters and marks share the code of their outline, of which there are few.
        outline = word.translate(OUTLINE) if word.isascii() and not DIGITS.search(word) and _said(word) not in SPOKEN else word
        code = self.code(word) if outline == word else self[outline]
        if len(self) < self.room and len(word) <= 64:
            self[word] = code
        return code

    @staticmethod
    def code(word: str) -> int:
        shape = _shape(word)
        digits = "".join(DIGITS.findall(word))
        parts = word.strip(".,;:()").split(".")
        valid = f"{min(len(digits), 20)} {13 <= len(digits) <= 19 and personal_examples.luhn(digits)} {len(parts) == 4 and all(p.isascii() and p.isdigit() and _byte(p) for p in parts)}"
        code = 0
        for part in (shape, re.sub(r"(.)\1+", r"\1", shape), valid):
            code = code << 21 | zlib.crc32(part.encode("utf-8", "replace")) >> 11
        return code


CODES = WordCodes()


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its shape, its neighbours' shapes and what its number could be."""
    codes = np.zeros(len(words) + 2, np.uint64)
    codes[1:-1] = np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))
    part = np.uint64((1 << 21) - 1)
    shape, rough, valid = codes >> np.uint64(42), codes >> np.uint64(21) & part, codes & part
    before, own, after = shape[:-2], rough[1:-1], shape[2:]
    columns = (shape[1:-1], own, valid[1:-1], before, after, own | before << np.uint64(21) | after << np.uint64(42))
    spread = [(c + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k << 60) for k, c in enumerate(columns)]
    return (np.stack(spread, axis=1) >> np.uint64(50)).astype(np.uint16)


@dataclass
class Chains:
    """Runs of words that are tagged together."""

    features: np.ndarray  # of all words, run after run
    first: np.ndarray
    length: np.ndarray  # of the runs, longest first

    def steps(self) -> Iterator[np.ndarray]:
        """The words at place 0, 1, ... of the runs that have one."""
        yield from _steps(self.first, self.length)


def _steps(first: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(length.max(initial=0)):
        yield first[: np.searchsorted(-length, -at, "left")] + at


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Places of the words in each run of ``text``: one run with all of them."""
    words = [m.span() for m in WORDS.finditer(text)]
    return [words] if words else []


def chains(texts: list[tuple[str, list[tuple[int, int]]]]) -> Chains:
    """Runs with their texts as chains."""
    length = np.array([len(r) for _, r in texts], np.int64)
    order = np.argsort(-length, kind="stable")
    features = [_features([t[a:b] for a, b in r]) for t, r in texts]
    first = np.cumsum(length) - length
    return Chains(np.concatenate([np.zeros((0, 6), np.uint16), *features]), first[order], length[order])


@dataclass
class Field:
    """Weights of features by tag, and of a tag after a tag."""

    emit: np.ndarray
    move: np.ndarray

    def viterbi(self, data: Chains) -> np.ndarray:
        """The likeliest tag of each word.

        Words that no stretch of other tags can win are outside, whatever those tags are.
        So the likeliest tags of all words are found from the words in doubt alone.
        """
        n = len(data.features)
        still = self.move[0, 0]
        inner = (self.move[1:, 1:] - still).max()
        edges = max(0, (self.move[0, 1:] - still).max()) + max(0, (self.move[1:, 0] - still).max()) - inner
        won = np.empty(n)
        for at in range(0, n, BLOCK):
            score = self.scores(data.features[at : at + BLOCK])
            won[at : at + BLOCK] = score[:, 1:].max(axis=1) - score[:, 0] + inner
        # The best stretch around a word: sums up to its end less the least sum before it, and likewise after it.
        sums = np.r_[0, np.cumsum(won)]
        most = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        word = np.nonzero(most + edges > -1e-6)[0]
        tags = np.zeros(n, np.int64)
        if not len(word):
            return tags
        score = self.scores(data.features[word])
        starts, ends = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        starts[data.first], ends[data.first + data.length] = True, True
        # A word in doubt goes on with the one before if that is in doubt too and of the same run.
        new = np.r_[True, (np.diff(word) > 1) | starts[word[1:]]]
        last = np.r_[new[1:], True]
        score[new & ~starts[word]] += self.move[0]
        score[last & ~ends[word + 1]] += self.move[:, 0]
        first = np.nonzero(new)[0]
        length = np.diff(np.r_[first, len(word)])
        order = np.argsort(-length, kind="stable")
        back, steps = np.zeros(score.shape, np.int8), list(_steps(first[order], length[order]))
        for before, now in zip(steps, steps[1:]):
            ways = score[before[: len(now)], :, None] + self.move
            back[now] = ways.argmax(axis=1)
            score[now] += ways.max(axis=1)
        found = score.argmax(axis=1)
        for before, now in zip(steps[-2::-1], steps[:0:-1]):
            found[before[: len(now)]] = back[now, found[now]]
        tags[word] = found
        return tags

    def scores(self, features: np.ndarray) -> np.ndarray:
        """What the features of each word say for each tag."""
        total = self.emit[features[:, 0]]
        for column in features.T[1:]:
            total += self.emit[column]
        return total

    def gradient(self, data: Chains, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of ``tags``, by the forward and backward sums."""
        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

        own = self.emit[data.features].sum(axis=1)
        ahead, behind, steps = own.copy(), np.zeros(own.shape), list(data.steps())
        for before, now in zip(steps, steps[1:]):
            ahead[now] += total(ahead[before[: len(now)], :, None] + self.move, 1)
        for before, now in zip(steps[-2::-1], steps[:0:-1]):
            behind[before[: len(now)]] = total(self.move + (own + behind)[now, None, :], 2)
        both = ahead + behind
        share = np.exp(both - total(both, 1)[:, None])
        emit, move = np.zeros(self.emit.shape), np.zeros(self.move.shape)
        share = np.eye(TAGS)[tags] - share
        for column in data.features.T:
            np.add.at(emit, column, share)
        for before, now in zip(steps, steps[1:]):
            before = before[: len(now)]
            pair = ahead[before, :, None] + self.move + (own + behind)[now, None, :]
            pair -= total(both[now], 1)[:, None, None]
            np.add.at(move, (tags[before], tags[now]), 1)
            move -= np.exp(pair).sum(axis=0)
        return emit, move


def fit(data: Chains, tags: np.ndarray, rounds: int = 60, decay: float = 0.01, rate: float = 0.3) -> Field:
    """Gradient ascent with a step size for each weight."""
    field = Field(np.zeros((FEATURES, TAGS)), np.zeros((TAGS, TAGS)))
    seen = [np.full(w.shape, 1e-6) for w in (field.emit, field.move)]
    for _ in range(rounds if len(tags) else 0):
        for weight, past, slope in zip((field.emit, field.move), seen, field.gradient(data, tags)):
            slope = slope - decay * weight
            past += slope**2
            weight += rate * slope / np.sqrt(past)
    return field


def _tags(run: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """The tag of each word of a run; a word belongs to the first span that it overlaps."""
    tags, before = [], None
    for a, b in run:
        span = next((s for s in spans if s[1] < b and a < s[2]), None)
        tags.append(0 if span is None else 1 + 2 * span[0] + (span == before))
        before = span
    return tags


def train(labelled: list[tuple[str, list[Span]]]) -> Field:
    """Fit a field on labelled texts."""
    examples, tags = [], []
    for text, spans in labelled:
        for run in runs(text):
            examples.append((text, run))
            tags += _tags(run, spans)
    data = chains(examples)
    return fit(data, np.array(tags, np.int64))


def possible(kind: int, said: str) -> bool:
    """Whether a span that the field found holds what its kind needs."""
    numbers = re.findall("[0-9]+", said)
    digits = "".join(numbers)
    return (
        re.search(r"@|\bat\b", said) is not None and re.search(r"\w.*(\.|\bdot\b)", said) is not None,
        len(numbers) == 4 and all(map(_byte, numbers)),
        13 <= len(digits) <= 19 and personal_examples.luhn(digits),
        9 <= len(digits) <= 15,
    )[kind]


def _spans(run: list[tuple[int, int]], tags: np.ndarray, text: str) -> list[Span]:
    """Tagged words as spans, without the marks around them."""
    found: list[Span] = []
    for (a, b), tag in zip(run, tags):
        if tag:
            kind, later = divmod(int(tag) - 1, 2)
            if later and found and found[-1][0] == kind and not WORDS.search(text, found[-1][2], a):
                found[-1] = (kind, found[-1][1], b)
            else:
                found.append((kind, a, b))
    trimmed = []
    for kind, a, b in found:
        a += len(text[a:b]) - len(text[a:b].lstrip(".,;:!?\"'<>[]{}"))
        b -= len(text[a:b]) - len(text[a:b].rstrip(".,;:!?\"'<>[]{}"))
        if possible(kind, text[a:b]):
            trimmed.append((kind, a, b))
    return trimmed


def find_all(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text: well-formed spans, and the further ones that the field finds beside them."""
    told = [(k, t, r) for k, t in enumerate(texts) for r in runs(t)]
    tags, at = field.viterbi(chains([(t, r) for _, t, r in told])), 0
    found = [(well_formed(t) if MARKED.search(t) else [], []) for t in texts]
    for k, text, run in told:
        base, more = found[k]
        tagged = np.nonzero(tags[at : at + len(run)])[0]
        spans = _spans([run[i] for i in tagged], tags[at + tagged], text)
        more += [s for s in spans if not any(s[1] < b and a < s[2] for _, a, b in base)]
        at += len(run)
    return found


def find(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``well_formed`` and ``loose`` to ``docs``: arrays of (kind, start, end) by kind, then start.

    Places count code points, the end is exclusive.  The whole ``text`` is read; a
    null or empty one has no spans.  Columns of ``docs`` with these names are replaced.
    """
    workspace.ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    spans = "array<struct<kind string, start int, end int>>"

    @F.pandas_udf(f"well_formed {spans}, loose {spans}")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
        for batch in texts:
            found = [f for at in range(0, len(batch), ROWS) for f in find_all([t or "" for t in batch[at : at + ROWS]], shared.value)]
            yield pd.DataFrame({"well_formed": [named(b) for b, _ in found], "loose": [named(m) for _, m in found]})

    found = docs.withColumn("__found", search("text"))
    return found.withColumns({"well_formed": F.col("__found.well_formed"), "loose": F.col("__found.loose")}).drop("__found")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts of personal data and where it stands."""
    docs = common.documents(spark, folder).select("doc_id", "text")
    found = find(docs, train(personal_examples.examples()))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("well_formed", lambda s: s["kind"] == kind)).cast("long")
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("well_formed", "loose"), place))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(F.col("well_formed")), 256).alias("base_sha256"),
        written(every).alias("spans"),
    )
