"""Exact k-nearest-neighbour search among usable minority occurrences.

Input is a table of occurrences ``(_g, _id, _copy, _v)``: a group key, a
unique occurrence key and the feature vector. For every seed occurrence the
search returns its k nearest *other* occurrences of the same group, by
Euclidean distance summed feature by feature in order, ties going to the
smaller ``(_id, _copy)``.

How it scales:

1. **Twins are collapsed first.** Identical vectors become one distinct point
   with a count, found with a partial aggregate, so a vector repeated by a
   third of the rows costs one point, not a quadratic block. Its occurrences
   get each other as neighbours at distance 0.
2. **Distinct points are cut into cells** by a binary tree for each large group, a k-d
   tree: each node cuts its points at the median of the coordinate in which they vary
   most, so far points, of whatever coordinate, get cells of their own. The cuts come from
   a sample of a few points for each cell, all points are then dealt to the cells. A cell is split by hash
   into tiles of at most ``tile_rows`` points, so no task outgrows its memory, whatever the skew.
3. **Pass 1** searches each point's own tile. Its k-th distance there is an
   upper bound ``r`` on the true k-th distance.
4. **Pass 2** visits only the cells whose points' bounds, over all coordinates, come within ``r`` of the seed.
   A point within farther bounds is farther than ``r``,
   so the search stays exact while skipping most tiles. Each tile meets all
   seeds that visit it at once, in lots of a few thousand, so a tile is sent once for each
   lot and not once for every other tile. A NumPy kernel computes the distances
   over Arrow batches, emitting only each seed's local top k within ``r``.
5. The candidates are merged with a per-seed ``row_number`` that Spark turns
   into a partial and a final group limit, so at most k rows per seed and task
   cross the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from rebalance.functions.draws import uniform
from rebalance.functions.vectors import euclidean
from rebalance.operators.groups import join_groups
from rebalance.operators.prepare import COPY, GROUP, ID, VEC
from rebalance.session import materialize
from rebalance.operators.tiles import CELL_SCHEMA, PAIR_SCHEMA, VISIT_SCHEMA, Trees, cell_kernel, cross_tile_kernel, grow_trees, self_tile_kernel, visit_kernel

DEFAULT_TILE_ROWS = 1024
# The cuts between cells come from about so many points for each cell,
CELL_SAMPLE = 16
# and from at most so many values in all (64 MB), the only ones that reach the driver. With more points than that allows for, cells hold several tiles.
SAMPLE_VALUES = 8_000_000
# A further level of cells is added only when every level still splits its
# cells at least this many ways; shallower cells keep leaves near a full tile,
# which gives tighter first-pass bounds and fewer stages on small groups.
MIN_SPLIT = 8
# About so many of the seeds that visit a tile are compared with it at once.
SEED_ROWS = 4096
# All pairs of a group are made by pairs of so many tiles, or of more where a tile would pass so many points.
PAIR_TILES = 16
PAIR_TILE_ROWS = 65_536
# The second pass has a task for about so many points. Its tasks are long for the little that they read, so their number can't follow from that.
POINTS_PER_TASK = 16_384

# --------------------------------------------------------------------------
# Spark plan.
# --------------------------------------------------------------------------


def _vector_size(points: DataFrame) -> int:
    row = points.agg(F.max(F.size(VEC)).alias("d")).first()
    return int(row["d"] or 0)


def _layout(points: DataFrame, tile_rows: int) -> tuple[dict[int, int], int]:
    """Sizes of the groups that don't fit in one tile, and the largest multiplicity; one job."""
    per_group = points.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_nd"), F.max("_m").alias("_mm"))
    large = F.collect_list(F.when(F.col("_nd") > tile_rows, F.struct(GROUP, "_nd")))
    row = per_group.agg(large.alias("large"), F.max("_mm").alias("max_m")).first()
    return {int(r[GROUP]): int(r["_nd"]) for r in row["large"]}, int(row["max_m"] or 0)


def _keep(df: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Compute a reused intermediate once; a lost block is rebuilt from lineage.

    The intermediate is added to ``held`` so that it can be released once the
    search result has been materialised.
    """
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    held.append(out)
    return out


def _axis_count(target: int, n_coords: int, max_axes: int) -> int:
    """Levels of cells for ``target`` leaves: each level splits at least MIN_SPLIT ways."""
    if target <= 1:
        return 1
    levels = 1
    while levels < min(max_axes, n_coords) and MIN_SPLIT ** (levels + 1) <= target:
        levels += 1
    return levels


def _trees(points: DataFrame, large: dict[int, int], d: int, tile_rows: int) -> Trees:
    """Cuts between the cells of each large group, from a sample of its points that is the same on every run."""
    most = max(1, SAMPLE_VALUES // (CELL_SAMPLE * max(1, d)))
    total = sum(large.values())
    # Cells differ in size, so they are planned to fill a tile by three quarters at most.
    rows = max(0.75 * tile_rows, total / most)
    levels = {g: max(0, math.ceil(math.log2(n / rows))) for g, n in large.items()}
    share = CELL_SAMPLE * sum(2**level for level in levels.values()) / total
    if share < 1:
        points = points.filter(uniform(1, "cells", ID, COPY) < share)
    sample = points.select(GROUP, VEC).toArrow()
    vectors = sample.column(VEC).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(sample.num_rows, -1) if sample.num_rows else np.zeros((0, d))
    return grow_trees(sample.column(GROUP).to_numpy(), vectors, levels)


def vector_knn(
    distinct: DataFrame,
    k: int,
    tile_rows: int = DEFAULT_TILE_ROWS,
    band: bool = True,
    large: dict[int, int] | None = None,
    radius_scale: float = 1.0,
    size: int | None = None,
    held: list[DataFrame] | None = None,
    between: bool = False,
    visits: list[DataFrame] | None = None,
) -> DataFrame:
    """k nearest other distinct points of every seed point.

    ``distinct`` has ``_g, _id, _copy, _v, _seed`` with one row per distinct
    vector. Returns ``_g, s_id, s_copy, n_id, n_copy, _dist`` (unranked, at most
    k rows per seed). With ``band`` (and ``radius_scale`` 1) the search is
    exact: a cell is skipped only when the bounds of its points lie farther from the seed
    than the seed's first-pass bound. ``radius_scale`` below 1 shrinks that
    radius for an approximate, cheaper search. ``large`` has the sizes of the groups with more than ``tile_rows``
    points and ``size`` the length of the vectors, when already known.
    Persisted intermediates are appended to ``held``; the caller releases them
    after materialising the result. With ``between`` only points that are not seeds
    count as neighbours. The tiles, and the pairs of different tiles that the search compares, are appended to ``visits``.
    """
    if held is None:
        held = []
    if large is None:
        large, _ = _layout(distinct.withColumn("_m", F.lit(1)), tile_rows)
    points = distinct.select(GROUP, ID, COPY, VEC, "_seed")
    if not large:
        # Every group fits in one tile: the first pass sees every pair.
        if visits is not None:
            visits.append(points.select(GROUP).distinct())
        return points.groupBy(GROUP).applyInArrow(self_tile_kernel(k, between), PAIR_SCHEMA)

    d = size if size is not None else _vector_size(distinct)
    others = points.filter("NOT _seed") if between else points
    trees = _trees(others, large, d, tile_rows)
    celled = _keep(points.mapInArrow(cell_kernel(trees), CELL_SCHEMA), held)
    neighbour = ~F.col("_seed") if between else F.lit(True)
    bounds = [f(F.when(neighbour, F.col(VEC)[j])) for f in (F.min, F.max) for j in range(d)]
    sizes = _keep(celled.filter("_cell >= 0").groupBy("_cell").agg(F.count(F.lit(1)).alias("_nc"), F.array(*bounds).alias("_box")), held)
    found = sizes.toArrow()
    boxes = found.column("_box").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2, d)
    parts = -(-found.column("_nc").to_numpy() // tile_rows)
    low, high = np.nan_to_num(boxes[:, 0], nan=np.inf, posinf=np.inf), np.nan_to_num(boxes[:, 1], nan=-np.inf, neginf=-np.inf)
    trees.bound(found.column("_cell").to_numpy(), low, high, parts)
    split, tile = int((parts > 1).sum()), F.lit(0)
    if split:
        several = sizes.filter(F.col("_nc") > tile_rows).select("_cell", F.ceil(F.col("_nc") / tile_rows).alias("_parts"))
        celled = join_groups(celled, several, "_cell", split, "left", width=2)
        tile = F.pmod(F.xxhash64(ID, COPY), F.coalesce("_parts", F.lit(1))).cast("int")
    tiles = celled.select(GROUP, ID, COPY, VEC, "_seed", "_cell", tile.alias("_t"))

    # Pass 1: each tile against itself.
    first = _keep(tiles.groupBy(GROUP, "_cell", "_t").applyInArrow(self_tile_kernel(k, between), PAIR_SCHEMA), held)
    if visits is not None:
        visits.append(tiles.select(GROUP, "_cell", "_t").distinct())

    # Upper bound on each seed's k-th distance; infinite if its tile had too few points.
    bound = first.groupBy(GROUP, "s_id", "s_copy").agg(
        F.count(F.lit(1)).alias("_found"), F.max("_dist").alias("_kth")
    )
    tasks = 1 + sum(large.values()) // POINTS_PER_TASK
    seeds = tiles.filter("_seed AND _cell >= 0").repartition(tasks, GROUP, ID, COPY).join(
        bound.withColumnRenamed("s_id", ID).withColumnRenamed("s_copy", COPY), [GROUP, ID, COPY], "left"
    )
    inf = F.lit(float("inf"))
    limit = F.when(F.col("_found") >= F.lit(k), F.col("_kth")).otherwise(inf)
    r = limit if band else inf
    # Rounding slack, so that no point within the bound is lost to a last-bit difference.
    radius = r * F.lit(float(radius_scale)) * F.lit(1.0 + 1e-9) + F.lit(1e-300)
    reach = seeds.select(GROUP, ID, COPY, VEC, "_cell", "_t", radius.alias("_rad"), limit.alias("_limit"))
    wanted = reach.mapInArrow(visit_kernel(trees), VISIT_SCHEMA)
    if visits is not None:
        visits.append(wanted.select(GROUP, "_sc", "_st", "_cc", "_ct").distinct())
    # Seeds are dealt into lots by the tile they visit; a tile that many visit meets several lots.
    tile_keys = [GROUP, "_cc", "_ct"]
    lots = _keep(
        wanted.groupBy(*tile_keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(SEED_ROWS)).cast("int").alias("_lots")), held
    )
    n_tiles = int(parts.sum())
    lot_keys = [*tile_keys, "_lot"]
    left = (
        join_groups(wanted, lots, tile_keys, n_tiles)
        .withColumn("_lot", F.pmod(F.xxhash64(ID, COPY), F.col("_lots")).cast("int"))
        .select(*lot_keys, ID, COPY, VEC, "_limit")
    )
    # Fresh aliases: seeds come from the same tiles.
    visited = (tiles.filter("NOT _seed") if between else tiles).select(
        F.col("_cell").alias("_cc"), F.col("_t").alias("_ct"), *[F.col(c).alias(c) for c in (GROUP, ID, COPY, VEC)]
    )
    right = (
        join_groups(visited, lots, tile_keys, n_tiles)
        .withColumn("_lot", F.explode(F.sequence(F.lit(0), F.col("_lots") - 1)))
        .select(*lot_keys, ID, COPY, VEC)
    )
    second = (
        left.repartition(tasks, *lot_keys)
        .groupBy(*lot_keys)
        .cogroup(right.groupBy(*lot_keys))
        .applyInArrow(cross_tile_kernel(k), PAIR_SCHEMA)
    )
    merged = first.unionByName(second)
    w = Window.partitionBy(GROUP, "s_id", "s_copy").orderBy("_dist", "n_id", "n_copy")
    return merged.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def knn(
    points: DataFrame,
    k: int,
    tile_rows: int = DEFAULT_TILE_ROWS,
    band: bool = True,
    radius_scale: float = 1.0,
    size: int | None = None,
) -> DataFrame:
    """k nearest other occurrences of each seed occurrence, ranked.

    ``points``: ``_g, _id, _copy, _v`` and an optional boolean ``_seed`` (all
    points are seeds when it is absent). Returns
    ``_g, s_id, s_copy, rank, n_id, n_copy, _dist``, with ``rank`` 1 .. k, where
    k is capped at the group's number of other occurrences.

    The result is materialised (checkpointed where the cluster names a
    checkpoint folder) and the search's own cached intermediates are released,
    so repeated searches in one session do not accumulate cached blocks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if "_seed" not in points.columns:
        points = points.withColumn("_seed", F.lit(True))
    points = points.select(GROUP, ID, COPY, VEC, F.col("_seed").cast("boolean").alias("_seed"))

    # Distinct vectors, named by their smallest occurrence key.
    held: list[DataFrame] = []
    distinct = _keep(points.groupBy(GROUP, VEC).agg(*_smallest_key(), F.max("_seed").alias("_seed"), F.count(F.lit(1)).alias("_m")), held)
    large, max_m = _layout(distinct, tile_rows)
    near = vector_knn(distinct, k, tile_rows, band, large, radius_scale, size, held)
    rank_w = Window.partitionBy(GROUP, "s_id", "s_copy").orderBy("_dist", "n_id", "n_copy")
    if max_m == 1:
        # No vector repeats: each distinct point is one occurrence, named by its own key.
        ranked = near.withColumn("rank", F.row_number().over(rank_w)).filter(F.col("rank") <= k)
        return _release(ranked.select(GROUP, "s_id", "s_copy", "rank", "n_id", "n_copy", "_dist"), held)

    # Only repeated vectors have occurrences under other keys than their own. Up to k + 1 of them
    # with the smallest keys are enough to fill any neighbour list from that vector, whatever its number of copies.
    twins = _twins(points, distinct, [GROUP, VEC], held)
    wr = Window.partitionBy(GROUP, "v_id", "v_copy").orderBy("n_id", "n_copy")
    reps = twins.drop("_seed").withColumn("_rn", F.row_number().over(wr)).filter(F.col("_rn") <= k + 1).drop("_rn")

    # Candidates of each seed vector: its own copies at 0, and the copies of its nearest vectors.
    own = reps.join(
        distinct.filter("_seed AND _m > 1").select(GROUP, F.col(ID).alias("v_id"), F.col(COPY).alias("v_copy")),
        [GROUP, "v_id", "v_copy"],
    ).select(
        GROUP, F.col("v_id").alias("s_vid"), F.col("v_copy").alias("s_vcopy"), "n_id", "n_copy",
        F.lit(0.0).alias("_dist"),
    )
    reps_of_neighbour = reps.select(
        GROUP, F.col("v_id").alias("n_id"), F.col("v_copy").alias("n_copy"),
        F.col("n_id").alias("r_id"), F.col("n_copy").alias("r_copy"),
    )
    other = near.join(reps_of_neighbour, [GROUP, "n_id", "n_copy"], "left").select(
        GROUP, F.col("s_id").alias("s_vid"), F.col("s_copy").alias("s_vcopy"),
        F.coalesce("r_id", "n_id").alias("n_id"), F.coalesce("r_copy", "n_copy").alias("n_copy"), "_dist",
    )
    cands = own.unionByName(other)

    seed_occ = _seed_occurrences(distinct, twins).withColumnRenamed("v_id", "s_vid").withColumnRenamed("v_copy", "s_vcopy")
    joined = seed_occ.join(cands, [GROUP, "s_vid", "s_vcopy"]).filter(
        (F.col("n_id") != F.col("s_id")) | (F.col("n_copy") != F.col("s_copy"))
    )
    w = Window.partitionBy(GROUP, "s_id", "s_copy").orderBy("_dist", "n_id", "n_copy")
    ranked = (
        joined.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(GROUP, "s_id", "s_copy", "rank", "n_id", "n_copy", "_dist")
    )
    return _release(ranked, held)


def visited_tiles(points: DataFrame, k: int, tile_rows: int = DEFAULT_TILE_ROWS, band: bool = True, size: int | None = None) -> DataFrame:
    """How much of all pairs of tiles :func:`knn` compares on these points: one row.

    ``tiles``, ``all_pairs`` (ordered pairs of tiles of one group, each with itself included), ``visited_pairs``,
    and ``share``, visited by all, null without points. The second pass is planned but not run.
    """
    held: list[DataFrame] = []
    distinct = _keep(points.groupBy(GROUP, VEC).agg(*_smallest_key()).withColumn("_seed", F.lit(True)), held)
    visits: list[DataFrame] = []
    vector_knn(distinct, k, tile_rows, band, size=size, held=held, visits=visits)
    tiles = visits[0].groupBy(GROUP).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("bigint")
    counts = tiles.agg(F.coalesce(F.sum("n"), zero).alias("tiles"), F.coalesce(F.sum(F.col("n") * F.col("n")), zero).alias("all_pairs"))
    others = visits[1].agg(F.count(F.lit(1)).alias("others")) if len(visits) > 1 else counts.select(zero.alias("others"))
    visited = F.col("tiles") + F.col("others")
    return _release(counts.crossJoin(others).select("tiles", "all_pairs", visited.alias("visited_pairs"), F.try_divide(visited, F.col("all_pairs")).alias("share")), held)


def knn_between(points: DataFrame, k: int, tile_rows: int = DEFAULT_TILE_ROWS, size: int | None = None) -> DataFrame:
    """k nearest occurrences of another kind, for every seed occurrence, ranked.

    ``points``: ``_g, _id, _copy, _v`` and ``_seed``; only rows that are not seeds are
    neighbours. Returns what :func:`knn` does. Like there, equal vectors of a kind are searched
    once, and tiles too far from a seed are never compared with it. Vectors of seeds may hold nulls: distances are
    then taken over the other values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    held: list[DataFrame] = []
    distinct = _keep(points.groupBy(GROUP, VEC, "_seed").agg(*_smallest_key(), F.count(F.lit(1)).alias("_m")), held)
    near = vector_knn(distinct, k, tile_rows, size=size, held=held, between=True)
    twins = _twins(points, distinct, [GROUP, VEC, "_seed"], held)
    # k occurrences of a vector are enough to fill any neighbour list.
    first = Window.partitionBy(GROUP, "v_id", "v_copy").orderBy("n_id", "n_copy")
    reps = twins.filter("NOT _seed").withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") <= k).select(
        GROUP, F.col("v_id").alias("n_id"), F.col("v_copy").alias("n_copy"), F.col("n_id").alias("r_id"), F.col("n_copy").alias("r_copy")
    )
    order_by = Window.partitionBy(GROUP, "s_id", "s_copy").orderBy("_dist", "r_id", "r_copy")
    near = near.join(reps, [GROUP, "n_id", "n_copy"], "left").withColumns({"r_id": F.coalesce("r_id", "n_id"), "r_copy": F.coalesce("r_copy", "n_copy")})
    best = near.withColumn("rank", F.row_number().over(order_by)).filter(F.col("rank") <= k)
    best = best.select(GROUP, F.col("s_id").alias("v_id"), F.col("s_copy").alias("v_copy"), "rank", F.col("r_id").alias("n_id"), F.col("r_copy").alias("n_copy"), "_dist")
    ranked = _seed_occurrences(distinct, twins).join(best, [GROUP, "v_id", "v_copy"])
    return _release(ranked.select(GROUP, "s_id", "s_copy", "rank", "n_id", "n_copy", "_dist"), held)


def _smallest_key() -> list[F.Column]:
    """The smallest ``(_id, _copy)`` of a group.

    Ordered by one number, as Spark aggregates numbers by hash but pairs by sorting all rows.
    """
    order = F.col(ID).cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + F.col(COPY).cast("decimal(10,0)")
    return [F.min(ID).alias(ID), F.min_by(COPY, order).alias(COPY)]


def _twins(points: DataFrame, distinct: DataFrame, keys: list[str], held: list[DataFrame]) -> DataFrame:
    """Occurrences ``n_id, n_copy`` of the vectors that repeat, under the key ``v_id, v_copy`` of their vector."""
    repeated = distinct.filter("_m > 1").select(*keys, F.col(ID).alias("v_id"), F.col(COPY).alias("v_copy"))
    return _keep(points.join(repeated, keys).select(GROUP, "_seed", "v_id", "v_copy", F.col(ID).alias("n_id"), F.col(COPY).alias("n_copy")), held)


def _seed_occurrences(distinct: DataFrame, twins: DataFrame) -> DataFrame:
    """Every seed occurrence with the key of its vector, which is its own where the vector occurs once."""
    single = distinct.filter("_seed AND _m = 1").select(GROUP, F.col(ID).alias("s_id"), F.col(COPY).alias("s_copy"), F.col(ID).alias("v_id"), F.col(COPY).alias("v_copy"))
    return single.unionByName(twins.filter("_seed").select(GROUP, F.col("n_id").alias("s_id"), F.col("n_copy").alias("s_copy"), "v_id", "v_copy"))


def _release(result: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Materialise the result, then drop the intermediates it was built from."""
    out = materialize(result)
    for df in held:
        df.unpersist()
    return out


def _pair_sides(points: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
    """The points as first and as second of a pair, each dealt out to every pair of tiles ``_ta, _tb`` that it is compared in.

    A group of ``p`` tiles sends each point ``p`` times, so it has just enough tiles to keep many tasks busy, or to fit one in memory.
    """
    sizes = points.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_n"))
    tiles = F.least(F.ceil(F.col("_n") / F.lit(tile_rows)), F.lit(PAIR_TILES))
    parts = F.greatest(tiles, F.ceil(F.col("_n") / F.lit(PAIR_TILE_ROWS))).cast("int")
    sized = join_groups(points, sizes, GROUP, sizes.count()).withColumn("_parts", parts)
    tiled = sized.withColumn("_t", F.pmod(F.xxhash64(ID, COPY), F.col("_parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    first = tiled.select(GROUP, F.col(ID).alias("s_id"), F.col(COPY).alias("s_copy"), F.col(VEC).alias("_a"), F.col("_t").alias("_ta"), others.alias("_tb"))
    second = tiled.select(GROUP, F.col(ID).alias("n_id"), F.col(COPY).alias("n_copy"), F.col(VEC).alias("_bv"), F.col("_t").alias("_tb"), others.alias("_ta"))
    return first, second


def pairwise_distance(points: DataFrame, tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Distance of every ordered pair of different occurrences in a group.

    The output itself has one row per pair, so the work is quadratic by
    definition; it is spread over pairs of hash tiles, so that no task has to hold more
    than one tile of at most about :data:`PAIR_TILE_ROWS` points, and the distance is an unrolled
    JVM expression. Groups of up to ``tile_rows`` points are one tile.
    """
    a, b = _pair_sides(points, tile_rows)
    return (
        a.join(b, [GROUP, "_ta", "_tb"])
        .filter((F.col("s_id") != F.col("n_id")) | (F.col("s_copy") != F.col("n_copy")))
        .select(GROUP, "s_id", "s_copy", "n_id", "n_copy", euclidean(F.col("_a"), F.col("_bv"), _vector_size(points)).alias("_dist"))
    )
