"""Turn an input table into the table oversampling works on.

The prepared table has the label first and every feature as a nullable
double, in input order. Minority rows whose features are all finite are
*usable*: only they act as seeds or neighbours. Each usable row becomes an
*occurrence* identified by ``(_id, _copy)``: ``_id`` is the caller's id column
(or a hash of the features when there is none) and ``_copy`` numbers exact
repeats, so resent copies stay separate rows without any window over a
group of copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebalance.functions.vectors import (
    all_finite,
    array_all_finite,
    array_vector,
    column,
    is_finite,
    scalar_vector,
)

# Internal column names; a leading underscore keeps them apart from user columns.
GROUP = "_g"
ID = "_id"
COPY = "_copy"
VEC = "_v"

# Exact copies are numbered in chunks of this many rows per task.
COPY_CHUNK = 100_000
# Hash buckets that spread the different vectors of one id before ranking them.
_VECTOR_BUCKETS = 1024


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns; names the table lacks are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def feature_columns(df: DataFrame, label_col: str, exclude: Sequence[str] = ()) -> list[str]:
    """Every column except the label and ``exclude``, matched by exact name."""
    skip = {label_col, *exclude}
    return [c for c in df.columns if c not in skip]


def to_double(df: DataFrame, name: str) -> Column:
    """Cast one column to double, refusing types that have no numeric meaning.

    Numbers keep their value, booleans become 0.0 / 1.0, timestamps their epoch
    seconds and strings are parsed, malformed text giving null.
    """
    dtype = df.schema[name].dataType
    c = column(name)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return c.cast("double")
    if isinstance(dtype, T.StringType):
        return c.try_cast("double")
    if isinstance(dtype, T.TimestampType):
        return c.cast("double")
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot be used as a number")


@dataclass(frozen=True)
class TableSpec:
    """Which columns of a table are the label, the features and the row id.

    ``features`` are scalar columns; ``vector_col`` instead names one numeric
    array column holding the whole feature vector. ``id_col`` is never a
    feature; ``keep`` columns ride along on input rows (null on synthetic ones).
    """

    label_col: str = "IS_TARGET"
    minority: float = 1.0
    features: tuple[str, ...] | None = None
    vector_col: str | None = None
    id_col: str | None = None
    keep: tuple[str, ...] = field(default_factory=tuple)
    # Length of every usable ``vector_col`` value; by default the longest minority vector's.
    vector_size: int | None = None

    def resolve(self, df: DataFrame) -> TableSpec:
        """Fill in the default feature list from the table."""
        if self.label_col not in df.columns:
            raise ValueError(f"label column {self.label_col!r} not found")
        if self.vector_col is not None or self.features is not None:
            return self
        exclude = [c for c in (self.id_col, *self.keep) if c]
        return TableSpec(
            self.label_col,
            self.minority,
            tuple(feature_columns(df, self.label_col, exclude)),
            None,
            self.id_col,
            self.keep,
        )

    @property
    def feature_names(self) -> list[str]:
        if self.vector_col is not None:
            return [self.vector_col]
        return list(self.features or ())

    @property
    def output_columns(self) -> list[str]:
        head = list(self.keep) + ([self.id_col] if self.id_col else [])
        return head + [self.label_col] + self.feature_names


def prepare(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Label first, then features, all double; ``keep`` and id columns in front.

    One output row per input row. Values are not scaled.
    """
    spec = spec.resolve(df)
    cols: list[Column] = [column(c) for c in spec.keep]
    if spec.id_col:
        cols.append(column(spec.id_col))
    cols.append(to_double(df, spec.label_col).alias(spec.label_col))
    if spec.vector_col is not None:
        dtype = df.schema[spec.vector_col].dataType
        if not (isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.NumericType)):
            raise TypeError(f"column {spec.vector_col!r} must be a numeric array")
        cols.append(F.transform(column(spec.vector_col), lambda v: v.cast("double")).alias(spec.vector_col))
    else:
        cols += [to_double(df, c).alias(c) for c in spec.feature_names]
    return df.select(*cols)


def label_first(df: DataFrame, label_col: str, features: Sequence[str] | None = None) -> DataFrame:
    """Move the label in front of the features without changing types."""
    feats = list(features) if features is not None else feature_columns(df, label_col)
    return df.select(label_col, *feats)


def raw_minority(df: DataFrame, spec: TableSpec) -> Column | None:
    """The minority test on the input's own label type, which Parquet can push down.

    None when the label is text, where only the cast value can be compared.
    """
    dtype = df.schema[spec.label_col].dataType
    value = float(spec.minority)
    if isinstance(dtype, T.IntegralType):
        return column(spec.label_col) == F.lit(int(value)) if value.is_integer() else F.lit(False)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return column(spec.label_col) == F.lit(value)
    return None


def is_minority(spec: TableSpec) -> Column:
    return F.coalesce(column(spec.label_col) == F.lit(float(spec.minority)), F.lit(False))


def minority_filter(prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose label equals the minority value; null and other labels drop."""
    return prepared.filter(is_minority(spec))


def usable_condition(spec: TableSpec, vector_size: int | None = None) -> Column:
    """Minority row with every feature present and finite."""
    if spec.vector_col is not None:
        if vector_size is None:
            raise ValueError("vector_size is needed for an array feature")
        ok = array_all_finite(column(spec.vector_col), vector_size)
    else:
        ok = all_finite([column(c) for c in spec.feature_names])
    return is_minority(spec) & ok


def bad_feature_names(spec: TableSpec) -> Column:
    """Names of the features that are null, NaN or infinite, in feature order."""
    flags = [F.when(~is_finite(column(c)), F.lit(c)) for c in spec.feature_names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def minority_validation(prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per id with an unusable minority row: the bad feature names and
    that id's count of minority rows (repeats included)."""
    if not spec.id_col:
        raise ValueError("minority_validation needs an id column")
    feats = spec.feature_names
    flags = [F.max(F.when(~is_finite(column(c)), 1).otherwise(0)).alias(f"_bad{j}") for j, c in enumerate(feats)]
    per_id = minority_filter(prepared, spec).groupBy(column(spec.id_col)).agg(F.count(F.lit(1)).alias("n_rows"), *flags)
    names = F.filter(
        F.array(*[F.when(F.col(f"_bad{j}") == 1, F.lit(c)) for j, c in enumerate(feats)]),
        lambda x: x.isNotNull(),
    )
    return (
        per_id.select(column(spec.id_col), names.alias("bad_features"), F.col("n_rows"))
        .filter(F.size("bad_features") > 0)
    )


def vector_column(spec: TableSpec) -> Column:
    """The features as one ``array<double>``, ``-0.0`` folded into ``0.0``."""
    if spec.vector_col is not None:
        return array_vector(spec.vector_col)
    return scalar_vector(spec.feature_names)


def row_id(spec: TableSpec) -> Column:
    """The id used to name occurrences: the id column, or a hash of the features."""
    if spec.id_col:
        return column(spec.id_col).cast("bigint")
    return F.xxhash64(*[column(c) for c in spec.feature_names])


def occurrences(usable: DataFrame, spec: TableSpec, group: Column | None = None) -> DataFrame:
    """Usable minority rows as ``(_g, _id, _copy, _v)``, one per input row.

    ``_copy`` numbers all rows of an id ``0 .. m - 1``, whether they repeat one
    row or hold different values. Repeats are counted by a partial aggregate;
    different vectors of one id are spread over hash buckets, whose totals give
    each bucket's first number, so only vectors inside one bucket are ranked
    together. Copies are then produced in chunks spread over tasks, so even a
    row sent a million times is numbered in parallel.
    """
    g = group if group is not None else F.lit(0).cast("bigint")
    keyed = usable.select(g.alias(GROUP), row_id(spec).alias(ID), vector_column(spec).alias(VEC))
    counted = keyed.groupBy(GROUP, ID, VEC).agg(F.count(F.lit(1)).alias("_m"))
    counted = counted.withColumn("_vb", F.pmod(F.xxhash64(VEC), F.lit(_VECTOR_BUCKETS)).cast("int"))
    totals = counted.groupBy(GROUP, ID, "_vb").agg(F.sum("_m").alias("_bm"))
    before = Window.partitionBy(GROUP, ID).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_boff", F.coalesce(F.sum("_bm").over(before), F.lit(0)))
    inside = Window.partitionBy(GROUP, ID, "_vb").orderBy(VEC).rowsBetween(Window.unboundedPreceding, -1)
    based = counted.join(totals.select(GROUP, ID, "_vb", "_boff"), [GROUP, ID, "_vb"]).withColumn(
        "_base", (F.col("_boff") + F.coalesce(F.sum("_m").over(inside), F.lit(0))).cast("int")
    )
    chunked = based.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / COPY_CHUNK).cast("int")))
    ).repartition(GROUP, ID, "_chunk")
    start = F.col("_base") + F.col("_chunk") * COPY_CHUNK
    stop = F.col("_base") + F.least(F.col("_m").cast("int"), F.col("_chunk") * COPY_CHUNK + COPY_CHUNK) - 1
    return chunked.select(GROUP, ID, F.explode(F.sequence(start, stop)).alias(COPY), VEC)
