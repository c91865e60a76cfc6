"""Class-imbalance measures and the oversampling gate.

All of them are aggregates with partial (map-side) combining, so a table of
any size is reduced to one row, or one row per group, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_RATIO = 0.3


def minority_flag(label: Column, minority: float = 1.0) -> Column:
    """True where the label equals the minority value; null labels are false."""
    return F.coalesce(label == F.lit(float(minority)), F.lit(False))


def ratio(p: Column, n: Column) -> Column:
    """p / n as double, null when n is 0."""
    return F.when(n > 0, p.cast("double") / n.cast("double"))


def gate_open(p: Column, n: Column, max_ratio: float = DEFAULT_MAX_RATIO) -> Column:
    """Oversample only while the minority is below ``max_ratio`` of the rest."""
    return (n > 0) & F.coalesce(ratio(p, n) < F.lit(float(max_ratio)), F.lit(False))


def class_counts(df: DataFrame, is_min: Column, by: Sequence[str | Column] = ()) -> DataFrame:
    """``p`` (minority rows), ``total`` and ``n`` = total - p, per ``by`` group."""
    aggs = [F.count_if(is_min).alias("p"), F.count(F.lit(1)).alias("total")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.withColumn("n", F.col("total") - F.col("p"))


def class_balance(
    df: DataFrame,
    is_min: Column,
    by: Sequence[str | Column] = (),
    max_ratio: float | None = None,
) -> DataFrame:
    """Minority count, total, majority count and their ratio.

    Null and other labels count towards the majority. With ``max_ratio`` a
    ``gate_open`` column says whether oversampling would run.
    """
    counts = class_counts(df, is_min, by)
    out = counts.withColumn("ratio", ratio(F.col("p"), F.col("n")))
    names = [b if isinstance(b, str) else None for b in by]
    cols = [F.col(b) for b in names if b] + [
        F.col("p").cast("bigint").alias("p"),
        F.col("total").cast("bigint").alias("total"),
        F.col("n").cast("bigint").alias("n"),
        F.col("ratio"),
    ]
    if max_ratio is not None:
        cols.append(gate_open(F.col("p"), F.col("n"), max_ratio).alias("gate_open"))
    return out.select(*cols)


def oversample_plan(p: Column, n: Column, usable: Column, max_ratio: float = DEFAULT_MAX_RATIO) -> list[Column]:
    """How many rows each count policy adds, as columns over (p, n, usable).

    ``factor`` is ceil((n - p) / p); the policies add n - p rows (exact),
    usable * factor (ceil) or usable * (factor + 1) (inclusive), and nothing
    while the gate is shut.
    """
    opened = gate_open(p, n, max_ratio)
    deficit = n - p
    factor = F.when(p > 0, F.ceil((n - p).cast("double") / p.cast("double"))).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return [
        p.cast("bigint").alias("p"),
        n.cast("bigint").alias("n"),
        usable.cast("bigint").alias("usable"),
        opened.alias("gate_open"),
        deficit.cast("bigint").alias("deficit"),
        factor.alias("factor"),
        F.when(opened, deficit).otherwise(zero).cast("bigint").alias("rows_exact"),
        F.when(opened, usable * factor).otherwise(zero).cast("bigint").alias("rows_ceil"),
        F.when(opened, usable * (factor + 1)).otherwise(zero).cast("bigint").alias("rows_inclusive"),
    ]
