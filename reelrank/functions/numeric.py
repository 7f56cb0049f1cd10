"""Rounding and seeded hashing shared by Spark expressions and NumPy kernels.

Interest weights are rounded inside a recurrence, so one last-digit difference
can change a feed.  Rounding is therefore defined once, as half-up on doubles,
``floor(x * 10^d + 0.5) / 10^d``, and used identically on the JVM side and in
NumPy kernels running inside Arrow tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SCALE = float(16**15)


def rnd(col: Column, digits: int) -> Column:
    """Half-up rounding of a double column to ``digits`` decimals."""
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def r3(col: Column) -> Column:
    return rnd(col, 3)


def r4(col: Column) -> Column:
    return rnd(col, 4)


def np_rnd(x, digits: int):
    """NumPy twin of :func:`rnd`; same IEEE operations, same results."""
    scale = float(10**digits)
    return np.floor(np.asarray(x, dtype=np.float64) * scale + 0.5) / scale


def hash_long(*parts) -> Column:
    """First 15 hex digits of ``md5(concat_ws(':', parts))`` as a bigint.

    Seeded, reproducible pseudo-randomness that any SQL engine with ``md5``
    can recompute; 60 bits fit a signed long.
    """
    key = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def hash_unit(*parts) -> Column:
    """:func:`hash_long` scaled into [0, 1)."""
    return hash_long(*parts).cast("double") / F.lit(HASH_SCALE)


def py_hash_long(*parts) -> int:
    """Python twin of :func:`hash_long` for tests and small helpers."""
    key = ":".join(str(p) for p in parts)
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:15], 16)
