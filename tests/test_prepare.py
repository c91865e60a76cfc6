"""Preparation, casting, usability, occurrence keys, draws and text cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebalance.functions.draws import uniform
from rebalance.functions.text import normalize_label_text
from rebalance.operators import prepare as pr
from rebalance.operators.balance import class_balance, minority_flag


def test_drop_columns_ignores_missing(spark):
    df = spark.createDataFrame([(1, 2)], "CUST_NO int, x int")
    assert pr.drop_columns(df, "CUST_NO").columns == ["x"]
    assert pr.drop_columns(df, "nope").columns == ["CUST_NO", "x"]


def test_prepare_casts_and_orders(spark):
    df = spark.createDataFrame(
        [(True, 3, "2.5", 1), (False, None, "x", 0), (None, 7, None, None)],
        "flag boolean, n int, s string, IS_TARGET int",
    )
    out = pr.prepare(df, pr.TableSpec())
    assert out.columns == ["IS_TARGET", "flag", "n", "s"]
    assert [tuple(r) for r in out.collect()] == [(1.0, 1.0, 3.0, 2.5), (0.0, 0.0, None, None), (None, None, 7.0, None)]


def test_dates_are_refused_with_their_name(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 1)], "d date, IS_TARGET int")
    with pytest.raises(TypeError, match="'d'"):
        pr.prepare(df, pr.TableSpec())


def test_label_first_keeps_types(spark):
    df = spark.createDataFrame([(1, "a", 0)], "x int, y string, IS_TARGET int")
    assert pr.label_first(df, "IS_TARGET").dtypes == [("IS_TARGET", "int"), ("x", "int"), ("y", "string")]


def test_usable_rows(spark):
    rows = [(1, 1.0, 2.0), (1, float("nan"), 1.0), (1, float("inf"), 1.0), (1, None, 1.0), (0, 1.0, 1.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "IS_TARGET int, x double, y double")
    spec = pr.TableSpec()
    prepared = pr.prepare(df, spec)
    assert prepared.filter(pr.usable_condition(spec.resolve(df))).count() == 1
    assert pr.minority_filter(prepared, spec).count() == 4


def test_copies_are_numbered_without_gaps(spark):
    rows = [(7, 1.0, 1)] * 5 + [(8, 2.0, 1), (9, 3.0, 1)]
    df = spark.createDataFrame(rows, "id bigint, x double, IS_TARGET int")
    spec = pr.TableSpec(id_col="id").resolve(df)
    occ = pr.occurrences(pr.prepare(df, spec), spec).collect()
    assert sorted((r["_id"], r["_copy"]) for r in occ) == [(7, 0), (7, 1), (7, 2), (7, 3), (7, 4), (8, 0), (9, 0)]


def test_validation_lists_bad_features_in_order(spark):
    rows = [(1, None, float("nan"), 1), (1, None, float("nan"), 1), (2, 1.0, 1.0, 1), (3, float("-inf"), 1.0, 0)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, IS_TARGET int")
    spec = pr.TableSpec(id_col="id")
    out = [tuple(r) for r in pr.minority_validation(pr.prepare(df, spec), spec.resolve(df)).collect()]
    assert out == [(1, ["a", "b"], 2)]


def test_draws_are_uniform_and_repeatable(spark):
    df = spark.range(20000)
    a = df.select(uniform(1, "gap", "id").alias("u"))
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.01
    again = df.repartition(7).select("id", uniform(1, "gap", "id").alias("u"))
    assert dict(again.collect()) == dict(df.select("id", uniform(1, "gap", "id").alias("u")).collect())
    other = df.select(uniform(2, "gap", "id").alias("u")).collect()
    assert [r["u"] for r in other[:50]] != [r["u"] for r in a.collect()[:50]]


def test_segment_cleaning(spark):
    df = spark.createDataFrame([(" Mass\t",), ("MASS ",), ("mass",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_label_text("s")).collect()] == ["mass", "mass", "mass", None]


def test_class_balance_counts_null_and_other_labels_as_majority(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,), (0,)], "IS_TARGET int")
    r = class_balance(df, minority_flag(F.col("IS_TARGET")), max_ratio=0.3).first()
    assert (r["p"], r["total"], r["n"], r["ratio"], r["gate_open"]) == (2, 5, 3, 2 / 3, False)
    empty = class_balance(df.filter("IS_TARGET = 1"), minority_flag(F.col("IS_TARGET"))).first()
    assert empty["ratio"] is None
