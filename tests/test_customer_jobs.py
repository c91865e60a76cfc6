"""Every customer job against the laws its result must keep, over the small extract."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rebalance.operators.prepare import TableSpec, occurrences
from rebalance.plans import customer, shared
from rebalance.plans.oversample import OversampleError, Options, Oversampler


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def counts(spark, folder):
    """Minority rows, other rows, and usable minority vectors by customer."""
    row = customer.class_balance(spark, folder).first()
    vectors = {(r["cust_no"], tuple(r["features"])) for r in customer.minority_vectors(spark, folder).collect()}
    return row["p"], row["n"], vectors, customer.minority_vectors(spark, folder).count()


def test_strict_run_names_the_missing_features(spark, folder):
    with pytest.raises(OversampleError, match="missing or non-finite features"):
        customer.oversample_strict(spark, folder)


@pytest.mark.parametrize(
    "job, added",
    [
        ("oversample", lambda p, n, u: n - p),
        ("oversample_walk_gap", lambda p, n, u: n - p),
        ("oversample_neighbor_per_row", lambda p, n, u: n - p),
        ("oversample_half_seeds", lambda p, n, u: n - p),
        ("oversample_count_ceil", lambda p, n, u: u * math.ceil((n - p) / p)),
        ("oversample_count_inclusive", lambda p, n, u: u * (math.ceil((n - p) / p) + 1)),
        ("oversample_as_coded", lambda p, n, u: u * (math.ceil((n - p) / p) + 1)),
    ],
)
def test_rows_added(spark, folder, counts, job, added):
    p, n, _, usable = counts
    out = getattr(customer, job)(spark, folder)
    found = {r["is_target"]: r["count"] for r in out.groupBy("is_target").count().collect()}
    assert found[1.0] == p + added(p, n, usable) and sum(found.values()) == p + n + added(p, n, usable)


def test_made_rows_lie_between_their_seed_and_neighbour(spark, folder, counts):
    p, n, vectors, usable = counts
    by_customer = {}
    for number, vector in vectors:
        by_customer.setdefault(number, []).append(vector)
    rows = customer.interpolate(spark, folder).collect()
    assert len(rows) == n - p
    per_seed = Counter(r["seed_cust_no"] for r in rows)
    assert all(0 <= r["gap"] < 1 for r in rows) and len(per_seed) == len(by_customer)
    for r in rows[::50]:
        ends = [(a, b) for a in by_customer[r["seed_cust_no"]] for b in by_customer[r["neighbor_cust_no"]]]
        assert any(all(math.isclose(f, x + r["gap"] * (y - x), rel_tol=1e-9, abs_tol=1e-9) for f, x, y in zip(r["features"], a, b)) for a, b in ends)


def test_stages_do_not_depend_on_the_gate(spark, scratch):
    """With more minority rows than others no run would start, but its stages still answer."""
    names = customer.FEATURES
    rows = [(i, int(i < 60), *(float((i * 7 + j) % 23) for j in range(len(names)))) for i in range(90)]
    schema = "cust_no bigint, is_target int, " + ", ".join(f"{c} double" for c in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/cust_features.parquet")
    assert 0 < customer.seed_sample(spark, scratch).count() < 60
    picks = customer.neighbor_pick(spark, scratch).collect()
    assert len(picks) == 60 and {r["rank"] for r in picks} == {1, 2, 3}
    attached = customer.neighbor_attach(spark, scratch).collect()
    features = {r[0]: list(r[2:]) for r in rows}
    assert len(attached) == 60
    assert all(r["seed_features"] == features[r["seed_cust_no"]] and r["neighbor_features"] == features[r["neighbor_cust_no"]] for r in attached)


def test_neighbours_too_far_for_a_double_still_count(spark):
    rows = [(i, v, 1) for i, v in enumerate([0.0, 1e200, -1e200])] + [(10 + i, float(i), 0) for i in range(20)]
    df = spark.createDataFrame(rows, "id bigint, x double, IS_TARGET int")
    assert Oversampler(df, TableSpec(id_col="id"), Options()).result.count() == 40


@pytest.mark.parametrize("job, k", [("oversample_embeddings", None), ("knn_join_embeddings", 3), ("topk_neighbors", 10)])
def test_vectors_of_another_length_are_left_out(spark, scratch, job, k):
    rows = [(i, int(i < 12), [float((i * j) % 7) for j in range(64)]) for i in range(80)]
    rows += [(100, 1, [1.0] * 70), (101, 1, [1.0] * 3)]
    spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = getattr(shared, job)(spark, scratch)
    assert found.count() == (82 + 68 - 14 if k is None else 12 * k)


def test_no_join_shuffles_by_the_group_alone(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = customer.oversampler(spark, folder, neighbor="per_row")
        for table in (run.occurrences, run.picks, run.seed_rows, run.rounds, run.synthetic):
            plan = table._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"(SortMerge|ShuffledHash)Join[^\[]*\[_g#\d+L?\], ", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_training_rows_leave_test_customers_out(spark, folder):
    split = customer.evaluation_split(spark, folder)
    assert split.count() > 0
    out = customer.oversample_train_split(spark, folder)
    label = next(c for c in out.columns if c.lower() == "is_target")
    found = {r[label]: r["count"] for r in out.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    assert found[1.0] == found[0.0]


@pytest.mark.parametrize(
    "job", ["oversample_customer_balance", "oversample_toxic_labels", "oversample_event_errors"]
)
def test_shared_tables_come_out_level(spark, folder, job):
    out = getattr(shared, job)(spark, folder)
    label = "toxic" if "toxic" in job else "label"
    row = out.agg(F.count_if(F.col(label) == 1).alias("p"), F.count("*").alias("all")).first()
    assert 2 * row["p"] == row["all"]


def test_provenance_and_report(spark, folder, counts):
    p, n, _, usable = counts
    rows = customer.oversample_with_provenance(spark, folder).groupBy("is_synthetic").count().collect()
    assert {r["is_synthetic"]: r["count"] for r in rows} == {False: p + n, True: n - p}
    ranges = customer.feature_range_report(spark, folder).collect()
    assert len(ranges) == len(customer.FEATURES)


def test_rounds_and_synthetic_rows(spark, folder, counts):
    p, n, vectors, _ = counts
    rounds = customer.round_expand(spark, folder).collect()
    assert len(rounds) == n - p
    of_seed = {}
    for r in rounds:
        of_seed.setdefault((r["seed_cust_no"], r["neighbor_cust_no"]), []).append(r["round"])
    assert all(min(found) == 1 for found in of_seed.values())
    made = customer.synthetic_table(spark, folder)
    assert made.columns == [customer.LABEL, *customer.FEATURES]
    lows, highs = (tuple(map(f, zip(*(v for _, v in vectors)))) for f in (min, max))
    rows = made.collect()
    assert len(rows) == n - p and all(r[0] == 1.0 for r in rows)
    assert all(a - 1e-6 <= x <= b + 1e-6 for r in rows for a, x, b in zip(lows, r[1:], highs))


def test_walking_rows_close_in_on_their_neighbour(spark, folder):
    rows = customer.interpolate_walk(spark, folder).collect()
    gap = {}
    for r in rows:
        assert gap.setdefault(r["round"], r["gap"]) == r["gap"]  # one gap for all seeds of a round
    gaps = [gap[r] for r in sorted(gap)]
    assert sorted(gap) == list(range(1, len(gap) + 1)) and gaps == sorted(gaps) and 0 <= gaps[0] and gaps[-1] <= 1


def test_near_and_nearest_neighbours(spark, folder):
    exact = {(r["seed_cust_no"], r["rank"]): r["distance"] for r in customer.knn_join(spark, folder).collect()}
    near = customer.approx_knn_join(spark, folder).collect()
    assert {(r["seed_cust_no"], r["rank"]) for r in near} == set(exact)
    assert all(r["distance"] >= exact[r["seed_cust_no"], r["rank"]] for r in near)
    found = {r["q"]: r["distance"] for r in customer.nearest_distance_quantiles(spark, folder).collect()}
    assert list(found) == [0.5, 0.9, 0.99] and found[0.5] <= found[0.9] <= found[0.99]
    assert set(found.values()) <= {d for (_, rank), d in exact.items() if rank == 1}


def test_segments_are_balanced_apart(spark, folder, counts):
    p, n, _, _ = counts
    out = customer.oversample_per_segment(spark, folder)
    found = {r["segment"]: (r["p"], r["n"]) for r in out.groupBy("segment").agg(F.count_if(F.col("is_target") == 1).alias("p"), F.count_if(~F.coalesce(F.col("is_target") == 1, F.lit(False))).alias("n")).collect()}
    before = {r["segment"]: (r["p"], r["n"]) for r in customer.class_balance_by_segment(spark, folder).collect()}
    assert set(found) == set(before)
    for segment, (p, n) in before.items():
        assert found[segment] in ((p, n), (n, n))
    assert any(found[s] != before[s] for s in before)
