"""Jobs that oversample groups of the customer table separately, checked by their laws."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rebalance.plans import customer
from rebalance.sources.tables import table_path

# A row is usable when every feature is present and finite.
_USABLE = " AND ".join(f"coalesce(isfinite({c}::DOUBLE), false)" for c in customer.FEATURES)


def _expected_by_month(path: str) -> dict:
    """Per snapshot date, (minority, majority, all rows) after a per-month run, from the raw table."""
    rows = duckdb.sql(
        f"""
        WITH c AS (
          SELECT snapshot_date AS d,
                 count(*) FILTER (WHERE is_target = 1) AS p,
                 count(*) FILTER (WHERE is_target IS DISTINCT FROM 1) AS n,
                 count(*) FILTER (WHERE is_target = 1 AND {_USABLE}) AS usable
          FROM '{path}' GROUP BY snapshot_date
        )
        SELECT d, CASE WHEN n > 0 AND p::DOUBLE / n < 0.3 AND usable >= 2 THEN n ELSE p END AS p_after, n
        FROM c
        """
    ).fetchall()
    return {d: (p, n, p + n) for d, p, n in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_month_is_balanced_on_its_own(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    out = customer.oversample_per_month(spark, tables)
    per_month = out.groupBy("snapshot_date").agg(
        F.count_if(F.col("is_target") == 1).alias("p"),
        F.count_if(~F.col("is_target").eqNullSafe(1)).alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )
    got = {r["snapshot_date"]: (r["p"], r["n"], r["rows"]) for r in per_month.collect()}
    assert got == _expected_by_month(table_path(tables, customer.TABLE))


def test_synthetic_rows_stay_inside_their_month(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    out = customer.oversample_per_month(spark, tables)
    source = customer.load(spark, tables).filter(F.col("is_target") == 1)
    lo_hi = source.groupBy("snapshot_date").agg(F.min("balance").alias("lo"), F.max("balance").alias("hi"))
    made = out.filter(F.col("is_target") == 1).groupBy("snapshot_date").agg(
        F.min("balance").alias("mlo"), F.max("balance").alias("mhi")
    )
    # A synthetic row lies between two minority rows of its own month, so each
    # month's minority range is unchanged by oversampling.
    joined = made.join(lo_hi, "snapshot_date", "full")
    bad = joined.filter(~(F.col("mlo").eqNullSafe(F.col("lo")) & F.col("mhi").eqNullSafe(F.col("hi"))))
    assert bad.count() == 0
