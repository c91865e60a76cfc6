"""Joins and row numbers that stay even when one key holds a large share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebalance.session import shared_folder

# A key is heavy if it holds over this share of all rows, so at most
# 1 / HEAVY_SHARE keys are heavy, whatever the size of the table.
HEAVY_SHARE = 1 / 2000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so a lost executor loses none of it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup(rows: DataFrame, table: DataFrame, key: str, n: str, spread: str) -> DataFrame:
    """Left join of ``table``, unique in ``key``, to ``rows``, however often a key repeats.

    ``table`` counts each key's rows in its column ``n``, and should be saved,
    since it is read three times. Heavy keys, at most ``1 / HEAVY_SHARE`` of them, are
    broadcast; their rows are then dealt out by the column ``spread``
    instead of the key. Null keys match nothing.
    """
    values = [c for c in table.columns if c not in (key, n)]
    total = table.agg(F.coalesce(F.sum(n), F.lit(0))).first()[0]
    heavy = F.col(n) > max(1, total * HEAVY_SHARE)
    few = table.filter(heavy).select(F.col(key).alias("_key"), F.struct(*values).alias("_few"))
    rest = table.filter(~heavy).select(F.col(key).alias("_key"), F.lit(0).cast("bigint").alias("_deal"), F.struct(*values).alias("_rest"))
    dealt = F.when(F.col("_few").isNull() & F.col(key).isNotNull(), F.lit(0)).otherwise(F.xxhash64(spread).bitwiseOR(F.lit(1)))
    first = rows.join(F.broadcast(few), F.col(key) == F.col("_key"), "left").drop("_key").withColumn("_deal", dealt)
    # A null key would send its rows to one task: it gets a stand-in, kept from matching by _deal.
    kind = dict(table.dtypes)[key]
    stand_in = F.coalesce(F.col(key), F.lit("0").cast(kind))
    joined = first.withColumn("_own", stand_in).join(
        rest.withColumnsRenamed({"_key": "_own"}), ["_own", "_deal"], "left"
    )
    found = F.coalesce("_few", "_rest")
    return joined.select(*(F.col(c) for c in rows.columns), *(found[c].alias(c) for c in values))


def numbered(rows: DataFrame, key: str, order: list[str], to: str = "rank") -> DataFrame:
    """Number the rows of each key from 0, in no promised order, without gathering a key in one task.

    The rows of a key are dealt to about as many bins as the root of the
    largest key's size; each bin is numbered on its own, after those before it.
    ``order`` names columns that are unique together, so that a retry
    numbers alike. ``rows`` should be saved, since it is read three times.
    """
    most = rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    bins = max(1, math.isqrt(most))
    binned = rows.withColumn("_bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    sizes = binned.groupBy(key, "_bin").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(key).orderBy("_bin")) - F.col("_size")
    starts = sizes.select(key, "_bin", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_bin").orderBy(*order)) - 1
    return binned.withColumn("_row", within).join(starts, [key, "_bin"]).select(
        *rows.columns, (F.col("_before") + F.col("_row")).cast("bigint").alias(to)
    )
