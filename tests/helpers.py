"""Small builders shared by the tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Four of Fisher's Iris rows, the minority (label 1) of the method's published example.
IRIS_MINORITY = [
    (5.1, 3.8, 1.6, 0.2),
    (4.6, 3.2, 1.4, 0.2),
    (5.3, 3.7, 1.5, 0.2),
    (5.0, 3.3, 1.4, 0.2),
]
# Rows of the other class; their values play no part in the method.
IRIS_MAJORITY = [(5.0 + i % 20 / 10, 2.0 + i % 14 / 10, 3.0 + i % 21 / 10, 1.0 + i % 8 / 10) for i in range(50)]
IRIS_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width", "IS_TARGET"]


def iris(spark: SparkSession, with_id: bool = False) -> DataFrame:
    rows = [(*r, 1) for r in IRIS_MINORITY] + [(*r, 0) for r in IRIS_MAJORITY]
    cols = list(IRIS_COLUMNS)
    if with_id:
        rows = [(i, *r) for i, r in enumerate(rows)]
        cols = ["id", *cols]
    return spark.createDataFrame(rows, cols)


def points(spark: SparkSession, minority, majority, id_col: bool = True) -> DataFrame:
    """Rows (id, x, y, IS_TARGET) from lists of (x, y) pairs."""
    rows = []
    for i, (x, y) in enumerate(minority):
        rows.append((i, x, y, 1))
    for j, (x, y) in enumerate(majority):
        rows.append((1000 + j, x, y, 0))
    df = spark.createDataFrame(rows, "id bigint, x double, y double, IS_TARGET int")
    return df if id_col else df.drop("id")


def euclid(a, b) -> float:
    total = 0.0
    for u, v in zip(a, b):
        total += (u - v) * (u - v)
    return math.sqrt(total)
