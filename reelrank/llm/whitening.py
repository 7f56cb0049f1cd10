"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never built.  Each pass over the packed vectors multiplies the
centred data, and then their transpose, with a narrow block of directions.  A Chebyshev
recurrence over such passes damps the part of the spectrum below the block and lets the
rest grow.  QR makes the block orthonormal again, and Rayleigh-Ritz turns it into estimates
of components.  Rounds go on until each component's residual certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import common
from reelrank.sources import workspace

#: Bytes of one packed block of vectors.
BLOCK_BYTES = 4 << 20
Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """Components by falling variance, as columns, and what the vectors are like as a whole."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    def of(self, vector: str) -> Column:
        """The whitened vector: centred, projected on each component and divided by its deviation."""
        mean, scaled = _mean(self.sums, self.n), self.components / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def whitened(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                rows = np.array(batch.to_list(), np.float64).reshape(len(batch), len(mean))
                yield pd.Series(list((rows - mean) @ scaled))

        return whitened(vector)


def _mean(sums: list, n: int) -> np.ndarray:
    return np.array([s / n for s in sums])


def totals(vectors: DataFrame) -> tuple[int, list]:
    """Number and sums of the vectors of the commonest length; sums of integers are exact."""
    sizes = vectors.select(F.size("vector").alias("size"), F.posexplode("vector").alias("at", "value"))
    rows = sizes.groupBy("size", "at").agg(F.count("*").alias("n"), F.sum("value").alias("sum")).collect()
    if not rows:
        return 0, []
    n, size = max((r["n"], r["size"]) for r in rows)
    return n, [r["sum"] for r in sorted(rows, key=lambda r: r["at"]) if r["size"] == size]


def pack(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of length ``size`` in blocks of bytes, stored for many passes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.asarray(batch.column(0).flatten(), np.float64)
            step = max(1, BLOCK_BYTES // (8 * size)) * size
            yield pa.RecordBatch.from_arrays([pa.array([data[k : k + step].tobytes() for k in range(0, len(data), step)], pa.binary())], ["block"])

    rows = vectors.where(F.size("vector") == size).select("vector")
    return common.stored(rows.mapInArrow(blocks, "block binary"), "packed_vectors")


def covariance_product(blocks: DataFrame, mean: np.ndarray, n: int) -> Product:
    """Multiplies the vectors' covariance matrix with given columns in one pass; the last row returned holds its trace."""

    def product(columns: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(mean) + 1, columns.shape[1]))
            for batch in batches:
                for block in batch.column(0):
                    rows = np.frombuffer(block.as_buffer(), np.float64).reshape(-1, len(mean)) - mean
                    total[:-1] += rows.T @ (rows @ columns)
                    total[-1] += np.vdot(rows, rows)
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["values"])

        cells = blocks.mapInArrow(part, "values array<double>").select(F.posexplode("values").alias("at", "value"))
        sums = cells.groupBy("at").agg(F.sum("value").alias("sum")).toPandas().sort_values("at")["sum"].to_numpy()
        return sums.reshape(len(mean) + 1, -1) / n

    return product


def lowest(product: Product, block: np.ndarray, image: np.ndarray) -> float:
    """A lower bound of the spectrum, from random directions, their image and one more pass.

    It is the lowest Rayleigh-Ritz value of both together, less its residual.
    """
    second = np.linalg.qr(image)[0]
    basis, coordinates = np.linalg.qr(np.hstack([block, second]))
    image = np.hstack([image, product(second)[:-1]]) @ np.linalg.pinv(coordinates, rcond=1e-10)
    values, ways = np.linalg.eigh(basis.T @ image)
    return max(0.0, values[0] - np.linalg.norm(image @ ways[:, 0] - values[0] * (basis @ ways[:, 0])))


def principal_components(
    product: Product, size: int, count: int, extra: int = 24, degree: int = 8, tolerance: float = 1e-12, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` first components as columns, their variances and the whole variance.

    ``extra`` further directions make the wanted ones grow faster.  A component is certified
    if its residual is below ``tolerance`` times the largest variance.
    """
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(size, min(size, count + extra))))[0]
    low = None
    for _ in range(rounds):
        *image, trace = product(block)
        values, ways = np.linalg.eigh(block.T @ image)
        order = np.argsort(-values)
        values, block, image = values[order], block @ ways[:, order], image @ ways[:, order]
        residuals = np.linalg.norm(image - block * values, axis=0)[:count]
        if residuals.max() <= tolerance * values[0]:
            return block[:, :count], values[:count], float(trace[0])
        low = lowest(product, block, image) if low is None else low
        half = max((values[-1] - low) / 2, 1e-9 * values[0])
        # How fast each component grows with the degree.  One that is not yet apart from the others must not drown them.
        speed = np.arccosh(np.maximum((values[:count] - low) / half - 1, 1))
        most = (18 - np.log(residuals / values[0] + 1e-16)) / np.maximum(speed - speed[-1], 1e-9)
        block = np.linalg.qr(chebyshev(product, block, image, low + half, half, values[0], int(np.clip(most.min(), 2, degree))))[0]
    raise ArithmeticError(f"components not certified after {rounds} rounds")


def chebyshev(product: Product, block: np.ndarray, image: np.ndarray, middle: float, half: float, top: float, degree: int) -> np.ndarray:
    """``block`` under the polynomial that is small within ``half`` of ``middle``, and one at ``top``."""
    first = factor = half / (top - middle)
    before, now = block, (image - middle * block) * factor / half
    for _ in range(degree - 1):
        following = 1 / (2 / first - factor)
        before, now = now, 2 * following / half * (product(now)[:-1] - middle * now) - factor * following * before
        factor = following
    return now


def fit(vectors: DataFrame, count: int = 32) -> Whitening:
    """Whitening by the first ``count`` components of the column ``vector``.

    Rows whose vector is null or empty, or not of the commonest length, don't count.  There
    are fewer components if the vectors lie in a smaller space; without vectors
    there are none.  Equal vectors count as often as they occur.
    """
    workspace.ensure_importable(vectors.sparkSession)
    n, sums = totals(vectors)
    none = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    if not n:
        return none
    product = covariance_product(pack(vectors, len(sums)), _mean(sums, n), n)
    components, variances, trace = principal_components(product, len(sums), min(count, len(sums)))
    real = variances > 1e-11 * variances[0]
    if not real.any():
        return none
    components, variances = components[:, real], variances[real]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled)[:-1] - np.eye(len(variances))).max()
    return Whitening(n, sums, components, variances, trace, float(error))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable embedding's coordinates in the 32 first components, with the quality of the fit."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = table.where(finite).select("vec_id", steps.alias("vector"))
    found = fit(vectors)
    # The exact squared distance from the mean, times n squared; null if no long can hold it.
    apart = F.zip_with("vector", F.lit([int(s) for s in found.sums]), lambda x, s: found.n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (
        vectors.where(F.size("vector") == len(found.sums))
        .select("vec_id", deviation.alias("deviation"), F.posexplode(found.of("vector")).alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(found.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit([float(v / found.trace) for v in found.variances]), F.col("at")).alias("explained"),
            F.lit(found.identity_error).alias("identity_error"),
        )
    )
