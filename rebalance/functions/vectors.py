"""Column expressions over feature vectors.

Features are either several scalar columns or one numeric array column. The
helpers here build the ``array<double>`` form used for neighbour search, test
values for finiteness, and write the interpolation ``x + g (n - x)`` as plain
arithmetic so Spark compiles it with whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def column(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite number.

    Spark orders NaN above +inf, so ``abs(x) < inf`` is false for NaN, both
    infinities and null (null compares as unknown, which filters as false).
    """
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def all_finite(cols: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & is_finite(c)
    return out


def array_all_finite(arr: Column, size: int) -> Column:
    """An array of exactly ``size`` finite values."""
    return F.coalesce(
        (F.size(arr) == F.lit(int(size)))
        & F.forall(arr, lambda v: F.coalesce(F.abs(v) < F.lit(INF), F.lit(False))),
        F.lit(False),
    )


def scalar_vector(cols: Sequence[str]) -> Column:
    """``array<double>`` of scalar feature columns; ``-0.0`` folded into ``0.0``.

    Adding ``0.0`` maps ``-0.0`` to ``0.0`` and leaves every other value as it
    is, so equal points compare equal when grouped.
    """
    return F.array(*[(column(c).cast("double") + F.lit(0.0)) for c in cols])


def array_vector(col: str) -> Column:
    """``array<double>`` of a numeric array column; ``-0.0`` folded into ``0.0``."""
    return F.transform(column(col), lambda v: v.cast("double") + F.lit(0.0))


def squared_distance(a: Column, b: Column, size: int) -> Column:
    """Sum of squared differences, added feature by feature in order.

    Unrolled into ``size`` terms so code generation applies; the left-to-right
    order is what makes the result equal, bit for bit, a fold over the pairs.
    """
    total = None
    for j in range(size):
        d = a[j] - b[j]
        term = d * d
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def euclidean(a: Column, b: Column, size: int) -> Column:
    return F.sqrt(squared_distance(a, b, size))


def interpolate_scalars(x: Column, n: Column, gap: Column, names: Sequence[str]) -> list[Column]:
    """One column per feature: ``x[j] + gap * (n[j] - x[j])``, aliased to ``names``."""
    return [(x[j] + gap * (n[j] - x[j])).alias(name) for j, name in enumerate(names)]


def interpolate_array(x: Column, n: Column, gap: Column) -> Column:
    """Element-wise ``x + gap * (n - x)`` over two equal-length arrays."""
    return F.zip_with(x, n, lambda a, b: a + gap * (b - a))
