"""Seeds, row counts, round expansion and interpolation.

A seed occurrence with neighbour n makes r synthetic rows ``x + g (n - x)``.
Everything here is a DataFrame transformation keyed by the seed; the number
of rows to make per seed comes from the group's counts, not from the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebalance.functions.draws import uniform
from rebalance.operators.groups import join_groups
from rebalance.operators.prepare import COPY, GROUP, ID

COUNT_POLICIES = ("exact", "ceil", "inclusive")
GAP_POLICIES = ("independent", "walk")
NEIGHBOR_POLICIES = ("per_seed", "per_row")

# Buckets used to find, without a global sort, the seeds that make one extra row.
_EXTRA_BUCKETS = 4096
# Rounds of one seed are produced in chunks of this size per task.
ROUND_CHUNK = 10_000
# A task makes about so many synthetic rows.
ROWS_PER_TASK = 150_000


def seed_sample(occ: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each occurrence with probability ``fraction``, decided by its key."""
    if fraction >= 1.0:
        return occ
    if fraction <= 0.0:
        return occ.limit(0)
    return occ.filter(uniform(seed, "sample", GROUP, ID, COPY) < F.lit(float(fraction)))


def _extra_seeds(seeds: DataFrame, quota: DataFrame, seed: int, n_groups: int) -> DataFrame:
    """Mark the ``_extra`` seeds of each group that make one more row.

    ``quota`` holds ``_g`` and ``_rem``, the number of extra rows of the group.
    The seeds with the ``_rem`` smallest draws get them. The draws are spread
    over hash buckets; bucket counts (a small table) locate the bucket where
    the quota runs out, and only that bucket is ranked row by row.
    """
    u = uniform(seed, "extra", GROUP, ID, COPY)
    drawn = seeds.withColumn("_u", u).withColumn("_ub", F.floor(F.col("_u") * _EXTRA_BUCKETS).cast("int"))
    counts = drawn.groupBy(GROUP, "_ub").agg(F.count(F.lit(1)).alias("_c"))
    wc = Window.partitionBy(GROUP).orderBy("_ub").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(wc))
    cum = join_groups(cum, quota, GROUP, n_groups)
    # Buckets wholly inside the quota, and the one bucket where it ends.
    marks = cum.select(
        GROUP,
        "_ub",
        (F.col("_cum") <= F.col("_rem")).alias("_all"),
        F.when(
            (F.col("_cum") > F.col("_rem")) & (F.col("_cum") - F.col("_c") < F.col("_rem")),
            F.col("_rem") - (F.col("_cum") - F.col("_c")),
        ).alias("_need"),
    )
    marked = drawn.join(marks, [GROUP, "_ub"], "left")
    wb = Window.partitionBy(GROUP, "_ub").orderBy("_u", ID, COPY)
    edge = marked.filter(F.col("_need").isNotNull()).withColumn("_pos", F.row_number().over(wb))
    edge = edge.select(GROUP, ID, COPY, (F.col("_pos") <= F.col("_need")).alias("_edge"))
    return (
        marked.join(edge, [GROUP, ID, COPY], "left")
        .withColumn("_extra", F.coalesce(F.col("_all"), F.lit(False)) | F.coalesce(F.col("_edge"), F.lit(False)))
        .drop("_u", "_ub", "_all", "_need", "_edge")
    )


def rows_per_seed(seeds: DataFrame, groups: DataFrame, count: str, seed: int, n_groups: int) -> DataFrame:
    """Attach ``_r``, the number of synthetic rows each seed makes.

    ``groups`` has ``_g, p, n, s`` (s = seeds) for each of ``n_groups`` groups. Policies:
    ``exact`` spreads n - p rows over the seeds, the counts differing by at
    most one; ``ceil`` gives every seed ceil((n - p) / p); ``inclusive`` one more.
    """
    if count not in COUNT_POLICIES:
        raise ValueError(f"count must be one of {COUNT_POLICIES}")
    g = groups.select(GROUP, "p", "n", "s")
    if count == "exact":
        quota = g.select(
            GROUP,
            F.when(F.col("s") > 0, F.floor((F.col("n") - F.col("p")) / F.col("s"))).otherwise(0).cast("bigint").alias("_base"),
            F.when(F.col("s") > 0, F.pmod(F.col("n") - F.col("p"), F.col("s"))).otherwise(0).cast("bigint").alias("_rem"),
        )
        marked = _extra_seeds(seeds, quota.select(GROUP, "_rem"), seed, n_groups)
        return join_groups(marked, quota.select(GROUP, "_base"), GROUP, n_groups).withColumn(
            "_r", (F.col("_base") + F.col("_extra").cast("bigint")).cast("bigint")
        ).drop("_base", "_extra")
    factor = F.ceil((F.col("n") - F.col("p")).cast("double") / F.col("p").cast("double")).cast("bigint")
    per = g.select(GROUP, (factor + (1 if count == "inclusive" else 0)).alias("_r"))
    return join_groups(seeds, per, GROUP, n_groups)


def expand_rounds(pairs: DataFrame, spread: int = 0) -> DataFrame:
    """One row per synthetic row: ``round`` = 1 .. ``_r`` for each seed.

    Rounds are made in chunks of ``ROUND_CHUNK``. With ``spread`` (for seeds
    with very many rounds, as under extreme imbalance) the chunks are
    reshuffled to so many tasks first, so one seed's rows are made by many of them.
    """
    live = pairs.filter(F.col("_r") > 0)
    chunks = live.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col("_r") - 1) / ROUND_CHUNK).cast("bigint")))
    )
    if spread:
        chunks = chunks.repartition(spread, GROUP, ID, COPY, "_chunk")
    start = F.col("_chunk") * ROUND_CHUNK + 1
    stop = F.least(F.col("_r"), F.col("_chunk") * ROUND_CHUNK + ROUND_CHUNK)
    return chunks.withColumn("round", F.explode(F.sequence(start, stop))).drop("_chunk")


def walk_gaps(spark, max_round: int, seed: int) -> DataFrame:
    """Per round t: ``gap`` = 1 - prod over i <= t of (1 - g_i), one g_i per round.

    The table has one row per round, not per row of data: as many as the rest outnumbers the
    seeds. Its running product is a sum of logarithms over that table.
    """
    rounds = spark.range(1, max(1, max_round) + 1).select(F.col("id").alias("round"))
    w = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    left = F.sum(F.log1p(-uniform(seed, "walk", "round"))).over(w)
    return rounds.select("round", (-F.expm1(left)).alias("gap"))
