"""Exact neighbour search: golden distances, brute force, ties, twins, pruning paths."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import IRIS_MINORITY, euclid, points
from rebalance.operators import neighbors as nb
from rebalance.operators.prepare import TableSpec, occurrences, prepare, usable_condition
from rebalance.operators.tiles import _Screen, local_topk

XY = TableSpec("IS_TARGET", 1.0, ("x", "y"), None, "id")

# Pairwise distances of the four Iris minority rows, as the original method's
# trace prints them (rows named by their features).
GOLDEN = {
    ((5.0, 3.3, 1.4, 0.2), (5.3, 3.7, 1.5, 0.2)): 0.5099019513592786,
    ((5.0, 3.3, 1.4, 0.2), (4.6, 3.2, 1.4, 0.2)): 0.4123105625617663,
    ((5.0, 3.3, 1.4, 0.2), (5.1, 3.8, 1.6, 0.2)): 0.5477225575051662,
    ((5.3, 3.7, 1.5, 0.2), (4.6, 3.2, 1.4, 0.2)): 0.8660254037844388,
    ((5.3, 3.7, 1.5, 0.2), (5.1, 3.8, 1.6, 0.2)): 0.24494897427831785,
    ((4.6, 3.2, 1.4, 0.2), (5.1, 3.8, 1.6, 0.2)): 0.8062257748298548,
}


def _occ(spark, df, spec=XY):
    prepared = prepare(df, spec)
    return occurrences(prepared.filter(usable_condition(spec)), spec)


def _brute(rows, k):
    """k nearest other rows by (distance, id, copy) for each (id, copy, vector)."""
    out = {}
    for i, (a_id, a_copy, a) in enumerate(rows):
        cands = sorted(
            (euclid(a, b), b_id, b_copy) for j, (b_id, b_copy, b) in enumerate(rows) if j != i
        )
        out[(a_id, a_copy)] = cands[:k]
    return out


def _as_lists(df):
    got = {}
    for r in df.orderBy("s_id", "s_copy", "rank").collect():
        got.setdefault((r["s_id"], r["s_copy"]), []).append((r["_dist"], r["n_id"], r["n_copy"]))
    return got


def test_golden_iris_distances(spark):
    rows = [(i, *v, 1) for i, v in enumerate(IRIS_MINORITY)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, d double, IS_TARGET int")
    spec = TableSpec("IS_TARGET", 1.0, ("a", "b", "c", "d"), None, "id")
    pairs = nb.pairwise_distance(_occ(spark, df, spec)).collect()
    by_id = dict(enumerate(IRIS_MINORITY))
    for r in pairs:
        key = (by_id[r["s_id"]], by_id[r["n_id"]])
        want = GOLDEN.get(key, GOLDEN.get((key[1], key[0])))
        assert r["_dist"] == want
    assert len(pairs) == 12


def test_iris_neighbour_order(spark):
    rows = [(i, *v, 1) for i, v in enumerate(IRIS_MINORITY)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, d double, IS_TARGET int")
    spec = TableSpec("IS_TARGET", 1.0, ("a", "b", "c", "d"), None, "id")
    got = _as_lists(nb.knn(_occ(spark, df, spec), 3, size=4))
    order = {s: [n for _, n, _ in v] for (s, _), v in got.items()}
    # (5.0, 3.3, ...) is row 3 here; its neighbours nearest first are rows 1, 2, 0 of the input.
    assert order[3] == [1, 2, 0]
    assert order[2] == [0, 3, 1]
    assert order[1] == [3, 0, 2]
    assert order[0] == [2, 3, 1]


@pytest.mark.parametrize("tile_rows", [3, 7, 1024])
def test_knn_matches_brute_force_with_ties_and_twins(spark, tile_rows):
    rng = random.Random(7)
    minority = [(float(rng.randint(0, 6)), float(rng.randint(0, 6))) for _ in range(40)]
    minority += [minority[0], minority[0], minority[5]]  # twins at distance 0
    df = points(spark, minority, [(0.0, 0.0)] * 10)
    # Resent copies: the same row twice.
    df = df.unionByName(df.filter(F.col("id") < 3))
    occ = _occ(spark, df)
    got = _as_lists(nb.knn(occ, 3, tile_rows=tile_rows, size=2))
    rows = [(r[0], r[1], list(r[2])) for r in occ.select("_id", "_copy", "_v").collect()]
    want = _brute(rows, 3)
    assert got == {k: [(d, i, c) for d, i, c in v] for k, v in want.items()}


def test_band_and_full_search_agree(spark):
    rng = np.random.default_rng(3)
    minority = [(float(x), float(y)) for x, y in rng.normal(size=(300, 2)) * [1000.0, 1.0]]
    occ = _occ(spark, points(spark, minority, [(0.0, 0.0)] * 2000))
    banded = _as_lists(nb.knn(occ, 3, tile_rows=16, size=2))
    full = _as_lists(nb.knn(occ, 3, tile_rows=16, band=False, size=2))
    assert banded == full


@pytest.mark.parametrize(
    "tiles, coords, levels",
    [(1, 12, 1), (11, 12, 1), (63, 12, 1), (64, 12, 2), (511, 12, 2), (512, 12, 3), (10**6, 12, 3), (10**6, 2, 2), (10**6, 1, 1)],
)
def test_cell_levels_split_at_least_eight_ways(tiles, coords, levels):
    assert nb._axis_count(tiles, coords, 3) == levels


def test_three_levels_of_cells_match_brute_force(spark, monkeypatch):
    # 400 points over three coordinates of different spread, with twins and a
    # far outlier; tiles of 4 points give 100 leaves, and a minimum split of 4
    # turns them into three cell levels, as much larger groups would get.
    monkeypatch.setattr(nb, "MIN_SPLIT", 4)
    assert nb._axis_count(100, 3, 3) == 3
    rng = np.random.default_rng(11)
    xyz = [tuple(float(v) for v in row) for row in np.round(rng.normal(size=(400, 3)) * [50.0, 5.0, 1.0], 1)]
    xyz += [xyz[0], xyz[0], (1e6, 0.0, 0.0)]
    rows = [(i, x, y, z, 1) for i, (x, y, z) in enumerate(xyz)] + [(5000 + j, 0.0, 0.0, 0.0, 0) for j in range(5)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, z double, IS_TARGET int")
    spec = TableSpec("IS_TARGET", 1.0, ("x", "y", "z"), None, "id")
    occ = _occ(spark, df, spec)
    got = _as_lists(nb.knn(occ, 3, tile_rows=4, size=3))
    want = _brute([(r[0], r[1], list(r[2])) for r in occ.select("_id", "_copy", "_v").collect()], 3)
    assert got == want


def test_k_larger_than_minority(spark):
    df = points(spark, [(0.0, 0.0), (1.0, 0.0), (5.0, 5.0)], [(9.0, 9.0)] * 20)
    got = _as_lists(nb.knn(_occ(spark, df), 5, size=2))
    assert {len(v) for v in got.values()} == {2}


def test_ties_go_to_the_smaller_id(spark):
    square = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0)]
    got = _as_lists(nb.knn(_occ(spark, points(spark, square, [(5.0, 5.0)] * 20)), 1, size=2))
    # Each corner has two neighbours at distance 1; the smaller id wins.
    assert {s: v[0][1] for (s, _), v in got.items()} == {0: 1, 1: 0, 2: 0, 3: 1}


def test_far_points_are_still_neighbours(spark):
    df = points(spark, [(0.0, 0.0), (1e10, 0.0), (0.0, 1e10)], [(1.0, 1.0)] * 20)
    got = _as_lists(nb.knn(_occ(spark, df), 1, size=2))
    assert got[(1, 0)][0][1] in (0,)


def test_seeds_only_search_the_whole_minority(spark):
    df = points(spark, [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (10.0, 0.0)], [(5.0, 5.0)] * 20)
    occ = _occ(spark, df).withColumn("_seed", F.col("_id") == 3)
    got = _as_lists(nb.knn(occ, 2, size=2))
    assert list(got) == [(3, 0)]
    assert [n for _, n, _ in got[(3, 0)]] == [2, 1]


def test_approximate_search_returns_k_true_distances(spark):
    rng = np.random.default_rng(11)
    minority = [(float(x), float(y)) for x, y in rng.normal(size=(400, 2))]
    occ = _occ(spark, points(spark, minority, [(0.0, 0.0)] * 3000))
    approx = _as_lists(nb.knn(occ, 3, tile_rows=32, radius_scale=0.5, size=2))
    exact = _as_lists(nb.knn(occ, 3, tile_rows=32, size=2))
    vec = {(r["_id"], r["_copy"]): r["_v"] for r in occ.collect()}
    good = total = 0
    for key, lst in approx.items():
        assert len(lst) == 3 and len({(i, c) for _, i, c in lst}) == 3
        kth = exact[key][-1][0]
        for d, i, c in lst:
            assert d == euclid(vec[key], vec[(i, c)])
            good += d <= kth
            total += 1
    assert good / total >= 0.9


def test_kernel_sums_in_feature_order():
    a = np.array([[0.1, 0.2, 0.3]])
    b = np.array([[0.4, 0.9, 1.7], [0.1, 0.2, 0.3]])
    ids = np.array([0, 1], dtype=np.int64)
    r, c, d = local_topk(a, b, 2, ids[:1], np.zeros(1, np.int32), ids, np.zeros(2, np.int32), False)
    expect = ((0.1 - 0.4) * (0.1 - 0.4) + (0.2 - 0.9) * (0.2 - 0.9)) + (0.3 - 1.7) * (0.3 - 1.7)
    assert list(c) == [1, 0]
    assert d[1] == np.sqrt(expect)


def test_screen_keeps_the_nearest_and_little_else():
    r = np.random.default_rng(3)
    points = r.normal(size=(300, 12)) * 10.0 ** r.integers(-3, 6, size=12)
    screen = _Screen(points, points)
    assert screen.usable
    rows, cols = screen.near(slice(0, 300), 3, np.eye(300, dtype=bool))
    exact = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(exact, np.inf)
    kept = set(zip(rows.tolist(), cols.tolist()))
    assert all((i, int(j)) in kept for i in range(300) for j in np.argsort(exact[i])[:3])
    assert len(kept) < 4 * 300
    assert not _Screen(np.array([[np.nan]]), points[:, :1]).usable


def test_pairwise_is_symmetric_and_complete(spark):
    df = points(spark, [(float(i), float(i * i % 7)) for i in range(9)], [(0.0, 0.0)] * 40)
    pairs = {(r["s_id"], r["n_id"]): r["_dist"] for r in nb.pairwise_distance(_occ(spark, df), tile_rows=2).collect()}
    assert len(pairs) == 9 * 8
    for (a, b), d in pairs.items():
        assert pairs[(b, a)] == d
    assert all((a, b) in pairs for a, b in itertools.permutations(range(9), 2))


def test_all_pairs_send_a_point_a_bounded_number_of_times(spark):
    occ = _occ(spark, points(spark, [(float(i), 0.0) for i in range(100)], []))
    for side in nb._pair_sides(occ, tile_rows=2):
        assert side.count() == 100 * nb.PAIR_TILES


@pytest.mark.parametrize("tile_rows", [10_000, 8])
def test_neighbours_of_the_other_kind(spark, tile_rows):
    r = random.Random(4)
    rows = [(i, i % 2, [float(r.randrange(40)), float(r.randrange(40))], r.random() < 0.2) for i in range(300)]
    df = spark.createDataFrame([(0, i, c, v, s) for i, c, v, s in rows], "_g bigint, _id bigint, _copy int, _v array<double>, _seed boolean")
    others = [(i, c, v) for i, c, v, s in rows if not s]
    expected = {(i, c): sorted((euclid(v, w), j, d) for j, d, w in others)[:3] for i, c, v, s in rows if s}
    assert _as_lists(nb.knn_between(df, 3, tile_rows=tile_rows)) == expected
    assert nb.knn_between(df.filter("_seed"), 3).count() == 0


def test_visited_tiles(spark):
    r = random.Random(5)
    rows = [(0, i, 0, [r.gauss(0, 100), r.gauss(0, 1)]) for i in range(600)]
    df = spark.createDataFrame(rows, "_g bigint, _id bigint, _copy int, _v array<double>")
    every, banded = (nb.visited_tiles(df, 3, tile_rows=30, band=band).first() for band in (False, True))
    assert every["visited_pairs"] == every["all_pairs"] == every["tiles"] ** 2 and every["share"] == 1
    assert banded["all_pairs"] == every["all_pairs"] and banded["tiles"] <= banded["visited_pairs"] < 0.3 * banded["all_pairs"]
    assert tuple(nb.visited_tiles(df.limit(0), 3, size=2).first()) == (0, 0, 0, None)


def _spread(spark, n, seed):
    """Points at random in four dimensions, as rows and as a table; every fifth is a seed."""
    rng = random.Random(seed)
    rows = [(i, 0, [rng.random() for _ in range(4)]) for i in range(n)]
    df = spark.createDataFrame([(0, *r, r[0] % 5 == 0) for r in rows], "_g bigint, _id bigint, _copy int, _v array<double>, _seed boolean")
    return rows, df


def test_a_tile_is_sent_once_to_all_seeds_that_visit_it(spark, monkeypatch):
    sent, kernel = spark.sparkContext.accumulator(0), nb.cross_tile_kernel

    def counted(k):
        run = kernel(k)

        def count(left, right):
            sent.add(right.num_rows)
            return run(left, right)

        return count

    monkeypatch.setattr(nb, "cross_tile_kernel", counted)
    rows, df = _spread(spark, 400, 1)
    assert _as_lists(nb.knn(df.drop("_seed"), 3, tile_rows=16)) == _brute(rows, 3)
    assert 0 < sent.value <= 400  # one copy of each point, not one for each other tile


def test_seeds_in_several_lots_find_the_nearest_of_the_other_kind(spark, monkeypatch):
    monkeypatch.setattr(nb, "SEED_ROWS", 7)
    rows, df = _spread(spark, 400, 2)
    others = [r for r in rows if r[0] % 5]
    expected = {(i, c): sorted((euclid(v, w), j, d) for j, d, w in others)[:3] for i, c, v in rows if i % 5 == 0}
    assert _as_lists(nb.knn_between(df, 3, tile_rows=16)) == expected


def test_cells_cut_every_coordinate_that_matters(spark):
    # Five long-tailed coordinates of one scale: cuts along a few of them would leave most tiles near each point.
    rng = np.random.default_rng(6)
    rows = [(0, i, 0, [float(x) for x in v]) for i, v in enumerate(np.exp(rng.normal(4, 1, size=(8000, 5))))]
    df = spark.createDataFrame(rows, "_g bigint, _id bigint, _copy int, _v array<double>")
    assert nb.visited_tiles(df, 3, tile_rows=64, size=5).first()["share"] < 0.4


def test_keys_of_equal_vectors_and_ids_stay_the_smallest(spark):
    rows = [(0, i, c, [float(i % 2)]) for i in (-3, -2, 5, 6) for c in (2, 0, 1)]
    df = spark.createDataFrame(rows, "_g bigint, _id bigint, _copy int, _v array<double>")
    keys = df.groupBy("_v").agg(*nb._smallest_key()).collect()
    assert {(r["_v"][0], r["_id"], r["_copy"]) for r in keys} == {(0.0, -2, 0), (1.0, -3, 0)}
