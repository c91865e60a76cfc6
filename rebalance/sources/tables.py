"""Reading the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
