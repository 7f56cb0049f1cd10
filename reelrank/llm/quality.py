"""Quality rules: an isolation forest over rule statistics.

Each text is reduced to a few statistics that quality rules look at.  The forest
splits a sample of them at random; texts that a few splits set apart are
anomalous.  The score from which a text is rejected is calibrated on labelled
documents, so that hardly any of the good ones go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common
from reelrank.sources import workspace

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: UTF-8 bytes that don't begin a character.
CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
RULES = ["word_length", "symbols", "dup_lines", "repeated", "capitals", "marks"]


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words (a power of two) that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    ranks = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    # A window that occurs twice starts with a pair of words that does.
    if len(ids) == len(words):
        return 0
    width = 1
    while width < window:
        ranks = _ranks(ranks[:-width] << 32 | ranks[width:])
        if len(ranks) and ranks.max() == len(ranks) - 1:
            return 0
        width *= 2
    starts = (np.bincount(ranks) > 1)[ranks]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; a null text has none of anything."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    seen_lines = [line for line in data.split(b"\n") if line.strip()]
    joined = b"".join(words)
    plain = joined.translate(None, SYMBOLS)
    return (
        len(words),
        len(joined.translate(None, CONTINUATION)),
        len(joined) - len(plain),
        len(seen_lines) - len(set(seen_lines)),
        repeated_words(words),
        len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(joined) - len(joined.translate(None, b"!?=_~^\\/{}[]@+")),
    )


def rule_matrix(counts: np.ndarray) -> np.ndarray:
    """The ``RULES`` of each row of ``COUNTS``: shares, which don't grow with the text."""
    words, chars, symbols, lines, repeated, capitals, marks = counts.T.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    # Shares of rare things are bent so that the step from none to some counts most.
    bent = lambda share: share / (share + 0.1)
    return np.column_stack([chars / words, bent(symbols / words), lines / words, repeated / words, capitals / chars, bent(marks / words)])


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: at a node, rows with ``rule`` below ``at`` go to ``child``, others to the next one."""

    rule: np.ndarray
    at: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    usual: float
    threshold: float = 2.0

    def scores(self, rules: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's mean path, the higher."""
        total = np.zeros(len(rules))
        rows = np.arange(len(rules))
        for rule, at, child, path in zip(self.rule, self.at, self.child, self.path):
            node = np.zeros(len(rules), np.int64)
            for _ in range(self.depth):
                down = child[node]
                node = np.where(down > 0, down + (rules[rows, rule[node]] >= at[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.rule) / self.usual)


def usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def fit_forest(rules: np.ndarray, good: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 7) -> Forest:
    """Split samples of the ``good`` rows at random values of random columns.

    Values are drawn from the range that all ``rules`` have in the node's box.  A
    kind of junk that is common and uniform would look usual to a forest grown
    on everything; here it falls where no good row is and its path ends early.
    """
    random = np.random.default_rng(seed)
    usual = rules[good]
    size = min(rows_per_tree, len(usual))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    rule, at, child, path = (np.zeros((trees, 2 ** (depth + 1)), kind) for kind in (np.int64, float, np.int64, float))
    low, high = (rules.min(axis=0), rules.max(axis=0)) if len(rules) else (np.zeros(1), np.zeros(1))
    for tree in range(trees):
        todo, used = [(0, usual[random.choice(len(usual), size, replace=False)] if size else usual, 0, low, high)], 1
        while todo:
            node, own, level, lo, hi = todo.pop()
            wide = np.flatnonzero(hi > lo)
            if level == depth or len(own) < 2 or not len(wide):
                path[tree, node] = level + usual_path(len(own))
                continue
            rule[tree, node] = k = random.choice(wide)
            at[tree, node] = cut = random.uniform(lo[k], hi[k])
            child[tree, node] = used
            below, edge = own[:, k] < cut, np.arange(len(lo)) == k
            todo += [(used, own[below], level + 1, lo, np.where(edge, cut, hi)), (used + 1, own[~below], level + 1, np.where(edge, cut, lo), hi)]
            used += 2
    return Forest(rule, at, child, path, depth, max(usual_path(size), 1.0))


def calibrate(forest: Forest, rules: np.ndarray, good: np.ndarray, lost: float = 0.005) -> Forest:
    """Set the score from which texts go: at most the share ``lost`` of the good labelled rows has it."""
    scores = forest.scores(rules[good]) if good.any() else np.ones(1)
    cut = np.quantile(scores, 1 - lost, method="higher")
    return Forest(**{**forest.__dict__, "threshold": float(np.nextafter(cut, 2))})


def _counted(texts: pd.Series) -> np.ndarray:
    return np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, **options) -> Forest:
    """Fit and calibrate a forest on at most ``labelled_rows`` labelled documents, chosen by a hash of their id.

    Without labelled documents nothing is anomalous.
    """
    workspace.ensure_importable(docs.sparkSession)
    kind = ", ".join(f"{c} long" for c in COUNTS)

    @F.pandas_udf(kind)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_counted(texts), columns=COUNTS)

    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", counts("text").alias("c"))
    sample = rows.select("doc_id", "quality", "c.*").toPandas().sort_values(["doc_id", *COUNTS])
    rules = rule_matrix(sample[COUNTS].to_numpy())
    if not len(rules):
        return fit_forest(np.zeros((1, len(RULES))), np.ones(1, bool), trees=1)
    good = sample["quality"].to_numpy() == 1
    return calibrate(fit_forest(rules, good, **options), rules, good)


def judge(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``quality`` to ``docs``: counts of the rule statistics, anomaly ``score``, ``base_failed``, ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    windows.  Those texts go, and so do texts that score from the forest's
    threshold on.  Null and empty texts have no words and go.
    """
    workspace.ensure_importable(docs.sparkSession)
    kind = ", ".join([*(f"{c} long" for c in COUNTS), "score double"])

    @F.pandas_udf(kind)
    def rated(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            counts = _counted(batch)
            yield pd.DataFrame(counts, columns=COUNTS).assign(score=forest.scores(rule_matrix(counts)))

    q = F.col("__rated")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    verdict = F.struct("__rated.*", failed.alias("base_failed"), (~failed & (q["score"] < forest.threshold)).alias("kept"))
    return docs.withColumn("__rated", rated("text")).select(*[docs[c] for c in docs.columns], verdict.alias("__quality"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, all columns."""
    return judge(docs, train(docs, labels)).where("__quality.kept").drop("__quality")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its rule statistics and whether it is kept."""
    docs = common.documents(spark, folder).select("doc_id", "text")
    forest = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(docs, forest).select("doc_id", "__quality.*")
