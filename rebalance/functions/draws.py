"""Repeatable random draws.

Spark's ``rand(seed)`` and ``DataFrame.sample`` depend on how rows are spread
over partitions, so a retried task or a different partition count would give
different synthetic rows. Every random choice in this package is instead a
pure function of a seed, a purpose string and the keys of the row it belongs
to: ``uniform(seed, "gap", seed_id, round)`` is the same number wherever and
however often it is evaluated. The hash runs inside the JVM (``xxhash64``),
so draws stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 53 random bits give every double in [0, 1) on a grid of 2**-53.
_MANTISSA_BITS = 53
_SCALE = float(2**_MANTISSA_BITS)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) fixed by ``seed``, ``purpose`` and ``keys``.

    ``keys`` should identify the row (and round, where one row gives many
    draws). Integers and strings hash identically on every engine run; avoid
    doubles as keys since their text form varies.
    """
    cols = [F.lit(int(seed)), F.lit(str(purpose))]
    cols += [F.col(k) if isinstance(k, str) else k for k in keys]
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 64 - _MANTISSA_BITS)
    return bits.cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, purpose: str, n: Column | int, *keys: Column | str) -> Column:
    """A draw from {0, 1, ..., n - 1}, uniform, fixed like :func:`uniform`."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(uniform(seed, purpose, *keys) * n_col).cast("int")
