"""Joining tables that hold one row per group.

A run without groups has a single one, so a join that shuffles by group would send
every row to one task. The small side is broadcast instead, whenever the number of groups is
known to be small; with more groups than that, the rows are spread over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many values, in all rows together, a table of groups is broadcast (32 MB of doubles).
BROADCAST_VALUES = 4_000_000


def join_groups(rows: DataFrame, table: DataFrame, keys: str | list[str], n_groups: int, how: str = "inner", width: int = 16) -> DataFrame:
    """Join ``table``, one row of about ``width`` values for each of ``n_groups`` groups, to ``rows``."""
    return rows.join(F.broadcast(table) if n_groups * width <= BROADCAST_VALUES else table, keys, how)
