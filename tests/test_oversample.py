"""The oversampling job: row counts, laws of the synthetic rows, policies and edge cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import IRIS_COLUMNS, euclid, iris, points
from rebalance.operators.prepare import TableSpec
from rebalance.plans.oversample import Options, OversampleError, Oversampler, oversample

FEATS = IRIS_COLUMNS[:4]


def _sorted(rows):
    """Rows in a fixed order; nulls sort first."""
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def _counts(out, label="IS_TARGET"):
    return Counter(r[label] for r in out.select(label).collect())


@pytest.mark.parametrize("count,added", [("exact", 46), ("ceil", 48), ("inclusive", 52)])
def test_iris_row_counts(spark, count, added):
    out = oversample(iris(spark), count=count)
    assert out.count() == 54 + added
    assert out.columns == ["IS_TARGET", *FEATS]
    assert all(t == "double" for _, t in out.dtypes)
    # Every minority row has petal width 0.2, so every synthetic one does too.
    assert {r["petal_width"] for r in out.filter("IS_TARGET = 1").collect()} == {0.2}


def test_as_coded_mode_gives_52_rows(spark):
    out = Oversampler(iris(spark), TableSpec(), Options(count="inclusive", gap="walk"))
    assert out.synthetic.count() == 52


def test_prepared_rows_survive_unchanged(spark):
    src = iris(spark)
    run = Oversampler(src, TableSpec())
    prepared = run.prepared.collect()
    out = run.result.collect()
    assert Counter(prepared) - Counter(out) == Counter()


def test_synthetic_points_lie_on_their_segment(spark):
    run = Oversampler(iris(spark, with_id=True), TableSpec(id_col="id"), Options(provenance=True))
    rows = run.result.collect()
    vec = {r["id"]: [r[c] for c in FEATS] for r in rows if r["id"] is not None}
    syn = [r for r in rows if r["is_synthetic"]]
    assert len(syn) == 46
    for r in syn:
        x, n, g = vec[r["seed_id"]], vec[r["neighbor_id"]], r["gap"]
        assert 0.0 <= g < 1.0
        assert r["IS_TARGET"] == 1.0
        assert [r[c] for c in FEATS] == [a + g * (b - a) for a, b in zip(x, n)]
        assert r["seed_id"] != r["neighbor_id"]
    per_seed = Counter(r["seed_id"] for r in syn)
    assert max(per_seed.values()) - min(per_seed.values()) <= 1
    # One neighbour per seed by default.
    assert all(len({r["neighbor_id"] for r in syn if r["seed_id"] == s}) == 1 for s in per_seed)


def test_walk_never_moves_away_from_the_neighbour(spark):
    run = Oversampler(
        points(spark, [(0.0, 0.0), (10.0, 10.0)], [(50.0, 50.0)] * 200),
        TableSpec(id_col="id"),
        Options(gap="walk", provenance=True),
    )
    syn = [r for r in run.result.collect() if r["is_synthetic"]]
    assert len(syn) == 198
    for seed in (0, 1):
        mine = sorted((r for r in syn if r["seed_id"] == seed), key=lambda r: r["round"])
        target = (10.0, 10.0) if seed == 0 else (0.0, 0.0)
        dist = [euclid((r["x"], r["y"]), target) for r in mine]
        assert all(b <= a for a, b in zip(dist, dist[1:]))
        assert [r["round"] for r in mine] == list(range(1, len(mine) + 1))


def test_independent_gaps_give_distinct_points(spark):
    out = oversample(points(spark, [(0.0, 0.0), (10.0, 10.0)], [(50.0, 50.0)] * 200), id_col="id")
    syn = out.filter(F.col("id").isNull()).collect()
    assert len(syn) == 198
    assert len({(r["x"], r["y"]) for r in syn}) == 198


@pytest.mark.parametrize("n,added", [(10, 0), (11, {"exact": 8, "ceil": 9, "inclusive": 12})])
def test_gate_edges(spark, n, added):
    df = points(spark, [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)], [(9.0, 9.0)] * n)
    for count in ("exact", "ceil", "inclusive"):
        want = added if isinstance(added, int) else added[count]
        assert oversample(df, id_col="id", count=count).count() == 3 + n + want


def test_neighbour_per_row_uses_several_neighbours(spark):
    minority = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)]
    df = points(spark, minority, [(9.0, 9.0)] * 500)
    run = Oversampler(df, TableSpec(id_col="id"), Options(neighbor="per_row", provenance=True))
    syn = [r for r in run.result.collect() if r["is_synthetic"]]
    assert len(syn) == 495
    assert len({r["neighbor_id"] for r in syn if r["seed_id"] == 0}) == 3
    one = Oversampler(df, TableSpec(id_col="id"), Options(provenance=True))
    syn1 = [r for r in one.result.collect() if r["is_synthetic"]]
    assert len({r["neighbor_id"] for r in syn1 if r["seed_id"] == 0}) == 1


def test_partial_and_empty_seed_share(spark):
    df = points(spark, [(float(i), float(i % 3)) for i in range(40)], [(99.0, 99.0)] * 400)
    half = Oversampler(df, TableSpec(id_col="id"), Options(fraction=0.5))
    s = half.seeds.count()
    assert 0 < s < 40
    assert half.synthetic.count() == 360
    ceil = Oversampler(df, TableSpec(id_col="id"), Options(fraction=0.5, count="ceil"))
    assert ceil.synthetic.count() == s * 9
    none = Oversampler(df, TableSpec(id_col="id"), Options(fraction=0.0))
    assert none.synthetic.count() == 0
    assert none.result.count() == 440


def test_invalid_minority_feature(spark):
    rows = [(0, 0.0, 0.0, 1), (1, 1.0, 1.0, 1), (2, float("nan"), 1.0, 1), (3, None, 2.0, 1)]
    rows += [(10 + i, 5.0, None if i == 0 else 5.0, 0) for i in range(30)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, IS_TARGET int")
    with pytest.raises(OversampleError, match="non-finite"):
        oversample(df, id_col="id").count()
    out = oversample(df, id_col="id", on_invalid="skip")
    # The bad rows stay in the output and count in P, but make no rows; the null majority row passes.
    assert out.count() == 34 + 26
    assert out.filter("id = 2").count() == 1 and out.filter("id = 10").count() == 1


def test_string_feature_that_is_not_a_number(spark):
    df = spark.createDataFrame(
        [(0, "1.5", 1), (1, "x", 1), (2, "2.5", 1)] + [(10 + i, "3", 0) for i in range(20)],
        "id bigint, v string, IS_TARGET int",
    )
    out = oversample(df, id_col="id", on_invalid="skip")
    assert out.filter("id = 1").first()["v"] is None
    assert out.count() == 23 + 17


def test_too_few_minority_rows(spark):
    for minority in ([], [(0.0, 0.0)]):
        df = points(spark, minority, [(5.0, 5.0)] * 20)
        with pytest.raises(OversampleError, match="fewer than two"):
            oversample(df, id_col="id").count()


def test_no_majority_passes_through(spark):
    df = points(spark, [(0.0, 0.0), (1.0, 1.0)], [])
    assert oversample(df, id_col="id").count() == 2
    empty = spark.createDataFrame([], "x double, IS_TARGET int")
    assert oversample(empty).count() == 0


def test_other_labels_count_as_majority(spark):
    rows = [(0.0, 1), (1.0, 1), (2.0, 1)] + [(5.0, None)] * 5 + [(6.0, 2)] * 6
    df = spark.createDataFrame(rows, "x double, IS_TARGET int")
    assert oversample(df).count() == 14 + 8


def test_awkward_column_names_are_features(spark):
    df = spark.createDataFrame(
        [(float(i), float(i), 1) for i in range(3)] + [(9.0, 9.0, 0)] * 20,
        "IS_TARGET_OLD double, `a.b` double, IS_TARGET int",
    )
    out = oversample(df)
    assert out.columns == ["IS_TARGET", "IS_TARGET_OLD", "a.b"]
    assert out.count() == 23 + 17


def test_integer_features_become_fractions(spark):
    df = spark.createDataFrame([(0, 1), (10, 1), (20, 1)] + [(99, 0)] * 30, "x int, IS_TARGET int")
    out = oversample(df)
    assert dict(out.dtypes)["x"] == "double"
    values = [r["x"] for r in out.collect()]
    assert any(v != math.floor(v) for v in values)


def test_same_output_for_any_partitioning(spark):
    base = iris(spark, with_id=True)
    results = []
    for parts in (1, 3, 8):
        shuffled = base.repartition(parts, "sepal_width").orderBy(F.rand(parts))
        results.append(_sorted(oversample(shuffled, id_col="id").collect()))
    assert results[0] == results[1] == results[2]


def test_same_output_without_an_id(spark):
    base = iris(spark)
    one = _sorted(oversample(base.repartition(1)).collect())
    many = _sorted(oversample(base.repartition(7).orderBy(F.rand(3))).collect())
    assert one == many


def test_grouped_runs_never_mix_groups(spark):
    a = [(float(i), 0.0) for i in range(5)]
    b = [(100.0 + i, 100.0) for i in range(5)]
    df = points(spark, a + b, [(50.0, 50.0)] * 60).withColumn(
        "grp", F.when(F.col("x") >= 100, "b").when(F.col("id") >= 1000, F.when(F.col("id") % 2 == 0, "a").otherwise("b")).otherwise("a")
    )
    run = Oversampler(df, TableSpec(id_col="id"), Options(), group_cols=("grp",))
    out = run.result.filter(F.col("id").isNull()).collect()
    assert len(out) == 2 * (30 - 5)
    for r in out:
        assert (r["x"] < 50) == (r["grp"] == "a")


def test_report_counts(spark):
    run = Oversampler(iris(spark), TableSpec())
    r = run.report.first().asDict()
    assert r == {
        "minority_rows": 4, "usable_rows": 4, "seed_rows": 4,
        "synthetic_rows": 46, "output_rows": 100, "minority_after": 50,
    }


@pytest.mark.parametrize("neighbor", ["per_seed", "per_row"])
def test_synthetic_rows_are_never_shuffled(spark, neighbor):
    df = points(spark, [(float(i), float(i * i % 7)) for i in range(9)], [(0.0, 0.0)] * 60)
    run = Oversampler(df, TableSpec("IS_TARGET", 1.0, ("x", "y"), None, "id"), Options(neighbor=neighbor))
    plan = run.points._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Generate explode(sequence")]  # what happens to the rows once there is one for each round
    assert "Join" not in above and "Aggregate" not in above and "Repartition" not in above
    assert run.points.count() == 51


def test_many_tasks_make_the_rows_of_a_few_seeds(spark, monkeypatch):
    monkeypatch.setattr("rebalance.plans.oversample.ROWS_PER_TASK", 100)
    run = Oversampler(points(spark, [(i * 1.5, i % 7 * 1.0) for i in range(40)], [(0.0, 0.0)] * 1240), TableSpec(id_col="id"))
    tasks = run.points.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 1200 and len(tasks) > 6
