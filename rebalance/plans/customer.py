"""Jobs over the bank's customer training extract (``cust_features``).

Each public function takes a session and the folder holding the tables and
returns a DataFrame. Jobs that search neighbours compute and materialise the
neighbour table when called; everything after it stays lazy. The extract has one row per customer snapshot,
resent copies included; the label is ``is_target`` (1 = target event, the
rare class) and the twelve features run from ``age`` to ``has_mortgage``.
``cust_no`` identifies rows and is never a feature.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebalance.functions.draws import uniform, uniform_int
from rebalance.functions.text import normalize_label_text
from rebalance.functions.vectors import all_finite, interpolate_scalars, is_finite, scalar_vector
from rebalance.operators import neighbors as nb
from rebalance.operators.balance import class_balance as balance_of
from rebalance.operators.balance import minority_flag, oversample_plan as plan_columns
from rebalance.operators.drift import drift
from rebalance.operators.prepare import (
    COPY,
    GROUP,
    ID,
    VEC,
    TableSpec,
    drop_columns,
    minority_filter,
    minority_validation as validation_of,
    occurrences as occurrences_of,
    prepare,
    usable_condition,
)
from rebalance.operators.synthesis import seed_sample as sample_of
from rebalance.plans.oversample import Options, Oversampler
from rebalance.session import materialize, shared_folder
from rebalance.sources.csv import read_csv, write_csv
from rebalance.sources.tables import read_table

TABLE = "cust_features"
LABEL = "is_target"
ID_COL = "cust_no"
# The feature columns of the extract, in table order.
FEATURES = (
    "age",
    "tenure_months",
    "n_products",
    "balance",
    "income",
    "card_spend_3m",
    "utilization",
    "logins_30d",
    "days_since_last_txn",
    "credit_score",
    "complaints_12m",
    "has_mortgage",
)
# Share of customers held out for testing, and the seed of every draw.
TEST_SHARE = 0.2
SEED = 1

SPEC = TableSpec(LABEL, 1.0, FEATURES, None, ID_COL)
PREPARED_SPEC = TableSpec(LABEL, 1.0, FEATURES, None, None)


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def oversampler(spark: SparkSession, tables_dir: str, **options) -> Oversampler:
    """The customer oversampling run; unusable minority rows are skipped by default."""
    options.setdefault("on_invalid", "skip")
    return Oversampler(load(spark, tables_dir), SPEC, Options(**options))


def _without_id(df: DataFrame) -> DataFrame:
    return df.drop(ID_COL)


# -- preparation ------------------------------------------------------------


def drop_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract without ``cust_no``; dropping a missing column changes nothing."""
    return drop_columns(load(spark, tables_dir), ID_COL)


def prepared_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label first, then the twelve features, all double, one row per input row."""
    return prepare(load(spark, tables_dir), PREPARED_SPEC)


def minority_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with label 1, repeats kept."""
    return minority_filter(prepared_table(spark, tables_dir), PREPARED_SPEC)


def minority_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a minority row that has a missing or non-finite feature."""
    return validation_of(prepare(load(spark, tables_dir), SPEC), SPEC)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepare(load(spark, tables_dir), SPEC)
    return prepared.filter(usable_condition(SPEC))


def minority_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable minority rows as (cust_no, features list), repeats kept."""
    return _usable(spark, tables_dir).select(ID_COL, F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def _occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable minority occurrences, computed once for the searches that reuse them."""
    return materialize(occurrences_of(_usable(spark, tables_dir), SPEC))


def seed_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """A repeatable sample of usable minority rows; each copy is decided on its own."""
    kept = sample_of(_occurrences(spark, tables_dir), fraction, SEED)
    return kept.select(F.col(ID).alias(ID_COL), F.col(VEC).alias("features"))


# -- balance ----------------------------------------------------------------


def _is_min() -> F.Column:
    return minority_flag(F.col(LABEL))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minority count p, total, n = total - p (null labels in n) and p / n."""
    return balance_of(load(spark, tables_dir), _is_min())


def oversample_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the gate opens and how many rows each count policy would add."""
    df = prepare(load(spark, tables_dir), PREPARED_SPEC)
    counts = df.agg(
        F.count_if(_is_min()).alias("p"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(usable_condition(PREPARED_SPEC)).alias("usable"),
    )
    return counts.select(*plan_columns(F.col("p"), F.col("total") - F.col("p"), F.col("usable")))


def class_balance_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of the oversampled extract: p equals n once the gate has opened."""
    out = oversampler(spark, tables_dir).result
    return balance_of(out, _is_min())


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of one oversampling run (fraction 1.0, exact count)."""
    return oversampler(spark, tables_dir).report


def class_balance_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance per branch, with name and region; branches without rows show zeros."""
    counts = load(spark, tables_dir).groupBy("branch_id").agg(
        F.count_if(_is_min()).alias("p"), F.count(F.lit(1)).alias("total")
    )
    branches = read_table(spark, tables_dir, "branches").select("branch_id", "branch_name", "region")
    joined = branches.join(counts, "branch_id", "left")
    p = F.coalesce(F.col("p"), F.lit(0)).cast("bigint")
    n = (F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("p"), F.lit(0))).cast("bigint")
    out = joined.select("branch_id", "branch_name", "region", p.alias("p"), n.alias("n"))
    ratio = F.when(F.col("n") > 0, F.col("p") / F.col("n"))
    return out.withColumn("ratio", ratio).withColumn(
        "gate_open", (F.col("n") > 0) & F.coalesce(F.col("ratio") < 0.3, F.lit(False))
    )


def class_balance_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance per branch region; every region of the branch list appears."""
    by_branch = class_balance_by_branch(spark, tables_dir)
    out = by_branch.groupBy("region").agg(F.sum("p").cast("bigint").alias("p"), F.sum("n").cast("bigint").alias("n"))
    return out.withColumn("ratio", F.when(F.col("n") > 0, F.col("p") / F.col("n")))


def class_balance_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance per cleaned segment (trimmed of any white space, lower case)."""
    df = load(spark, tables_dir).withColumn("segment", normalize_label_text("segment"))
    return balance_of(df, _is_min(), by=["segment"]).drop("total")


def class_balance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance per snapshot month; late rows count under their snapshot."""
    return balance_of(load(spark, tables_dir), _is_min(), by=["snapshot_date"]).drop("total")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's customers differ, feature by feature, from those of all earlier months."""
    customers = load(spark, tables_dir).dropDuplicates([ID_COL])
    return drift(customers, "snapshot_date", FEATURES)


# -- neighbours -------------------------------------------------------------


def _named_pairs(df: DataFrame, with_rank: bool = True) -> DataFrame:
    cols = [F.col("s_id").alias("seed_cust_no")]
    if with_rank:
        cols.append(F.col("rank").cast("int").alias("rank"))
    cols += [F.col("n_id").alias("neighbor_cust_no"), F.col("_dist").alias("distance")]
    return df.select(*cols)


def knn_join(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Exact k nearest usable minority occurrences of every usable occurrence."""
    return _named_pairs(nb.knn(_occurrences(spark, tables_dir), k, size=len(FEATURES)))


def approx_knn_join(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """k near neighbours from a search radius half the exact one.

    Returns exactly k neighbours with their true distances. Cells are visited
    only within half the first-pass bound, so a true neighbour farther out in
    another cell can be missed; most seeds find theirs in their own tile.
    """
    return _named_pairs(nb.knn(_occurrences(spark, tables_dir), k, radius_scale=0.5, size=len(FEATURES)))


def knn_band_stats(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """How many pairs of tiles the exact search compares, against all: a share near one means that new data can't be pruned."""
    return nb.visited_tiles(_occurrences(spark, tables_dir), k, size=len(FEATURES))


def pairwise_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every ordered pair of different usable minority occurrences."""
    return _named_pairs(nb.pairwise_distance(_occurrences(spark, tables_dir)), with_rank=False)


def nearest_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of each occurrence's nearest-neighbour distance."""
    nearest = nb.knn(_occurrences(spark, tables_dir), 1, size=len(FEATURES))
    qs = [0.5, 0.9, 0.99]
    row = nearest.agg(F.percentile_approx("_dist", qs, 10_000).alias("_q"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("distance"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.distance").alias("distance"))


def minority_overlap(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """How far each usable minority customer stands among the majority.

    ``majority_neighbors`` counts majority customers among the k nearest others of either class, where minority
    customers come first at equal distance. A customer with only such neighbours is a poor seed: synthetic
    rows made from it land among the other class. Two exact searches, one within the minority and one from it to the majority,
    give each customer's k nearest of each class.
    """
    usable = complete_rows(load(spark, tables_dir)).dropDuplicates([ID_COL])
    in_minority = F.coalesce(F.col(LABEL) == 1, F.lit(False))
    points = materialize(usable.select(
        F.lit(0).cast("bigint").alias(GROUP), F.col(ID_COL).alias(ID), F.lit(0).alias(COPY), scalar_vector(FEATURES).alias(VEC), in_minority.alias("_seed")
    ))
    seeds = points.filter("_seed")
    same = nb.knn(seeds, k, size=len(FEATURES)).select("s_id", "_dist", F.lit(0).alias("majority"))
    other = nb.knn_between(points, k, size=len(FEATURES)).select("s_id", "_dist", F.lit(1).alias("majority"))
    near = same.unionByName(other)
    nearest = Window.partitionBy("s_id").orderBy("_dist", "majority")
    found = near.withColumn("place", F.row_number().over(nearest)).groupBy("s_id").agg(
        F.sum(F.when(F.col("place") <= k, F.col("majority"))).cast("int").alias("majority_neighbors"),
        F.min(F.when(F.col("majority") == 0, F.col("_dist"))).alias("nearest_minority"),
        F.min(F.when(F.col("majority") == 1, F.col("_dist"))).alias("nearest_majority"),
    )
    # A customer without any other has no neighbours to count.
    return seeds.select(F.col(ID).alias(ID_COL)).join(found.withColumnRenamed("s_id", ID_COL), ID_COL, "left").select(
        ID_COL, F.coalesce("majority_neighbors", F.lit(0)).alias("majority_neighbors"), "nearest_minority", "nearest_majority"
    )


def fill_missing_features(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Every customer once, missing features filled from the k most similar customers that have all of them.

    Similarity is Euclidean distance over the features that the customer has; the label plays no part. A filled value is the
    mean over these neighbours. ``missing_features`` names what was filled. Without any complete customer, values stay null.
    """
    customers = load(spark, tables_dir).dropDuplicates([ID_COL])
    number = lambda c: F.col(c).cast("double") + F.lit(0.0)
    values = F.array(*(F.when(is_finite(number(c)), number(c)) for c in FEATURES))
    missing = F.array_compact(F.array(*(F.when(~is_finite(number(c)), F.lit(c)) for c in FEATURES)))
    rows = materialize(customers.select(ID_COL, LABEL, values.alias("_has"), missing.alias("missing_features")))
    points = rows.select(
        F.lit(0).cast("bigint").alias(GROUP), F.col(ID_COL).alias(ID), F.lit(0).alias(COPY), F.col("_has").alias(VEC), (F.size("missing_features") > 0).alias("_seed")
    )
    near = nb.knn_between(points, k, size=len(FEATURES)).select("s_id", "rank", F.col("n_id").alias(ID_COL))
    found = near.join(rows.select(ID_COL, "_has"), ID_COL).groupBy("s_id").agg(F.sort_array(F.collect_list(F.struct("rank", "_has"))).alias("_near"))

    def mean(j: int) -> F.Column:
        given = F.transform("_near", lambda n: n["_has"][j])
        total = F.aggregate(given, F.lit(0.0), lambda done, v: done + v)
        # Rounding must not carry the mean of equal values past them.
        return F.greatest(F.least(total / F.size(given), F.array_max(given)), F.array_min(given))

    filled = rows.join(found.withColumnRenamed("s_id", ID_COL), ID_COL, "left")
    return filled.select(ID_COL, LABEL, *(F.coalesce(F.col("_has")[j], mean(j)).alias(c) for j, c in enumerate(FEATURES)), "missing_features")


def minority_twin_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors held by two or more usable minority occurrences."""
    occ = _usable(spark, tables_dir).select(
        ID_COL, F.array(*[(F.col(c) + F.lit(0.0)) for c in FEATURES]).alias("features")
    )
    grouped = occ.groupBy("features").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set(ID_COL)).alias("cust_nos")
    )
    return grouped.filter(F.col("n_rows") >= 2)


def _picks(occ: DataFrame, k: int = 3) -> DataFrame:
    """One of each occurrence's k nearest others, drawn uniformly; whether the gate is open plays no part."""
    most = max(1, min(k, occ.count() - 1))
    rank = 1 + uniform_int(SEED, "pick", F.lit(most), GROUP, "s_id", "s_copy")
    return nb.knn(occ, k, size=len(FEATURES)).filter(F.col("rank") == rank)


def neighbor_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One of each usable minority row's three nearest, drawn uniformly."""
    return _named_pairs(_picks(_occurrences(spark, tables_dir)))


def neighbor_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable minority row's features with those of its picked neighbour."""
    occ = _occurrences(spark, tables_dir)
    seed = occ.select(F.col(ID).alias("s_id"), F.col(COPY).alias("s_copy"), F.col(VEC).alias("seed_features"))
    other = occ.select(F.col(ID).alias("n_id"), F.col(COPY).alias("n_copy"), F.col(VEC).alias("neighbor_features"))
    rows = _picks(occ).join(seed, ["s_id", "s_copy"]).join(other, ["n_id", "n_copy"])
    return rows.select(
        F.col("s_id").alias("seed_cust_no"), "seed_features",
        F.col("n_id").alias("neighbor_cust_no"), "neighbor_features",
    )


# -- synthesis --------------------------------------------------------------


def round_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per synthetic row to make: seed, neighbour and round 1 .. r."""
    o = oversampler(spark, tables_dir)
    if not o.gate_is_open:
        return spark.createDataFrame([], "seed_cust_no bigint, neighbor_cust_no bigint, round int")
    return o.rounds.select(
        F.col("s_id").alias("seed_cust_no"), F.col("n_id").alias("neighbor_cust_no"), F.col("round").cast("int")
    )


def _points(o: Oversampler, spark: SparkSession) -> DataFrame:
    if not o.gate_is_open:
        return spark.createDataFrame(
            [], "seed_cust_no bigint, neighbor_cust_no bigint, round int, gap double, features array<double>"
        )
    p = o.points
    return p.select(
        F.col("s_id").alias("seed_cust_no"), F.col("n_id").alias("neighbor_cust_no"),
        F.col("round").cast("int"), F.col("gap"),
        F.array(*interpolate_scalars(F.col("_x"), F.col("_n"), F.col("gap"), FEATURES)).alias("features"),
    )


def interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic points with their own random gap, and where they came from."""
    return _points(oversampler(spark, tables_dir), spark)


def interpolate_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walking interpolation: each round moves the last point towards the neighbour."""
    return _points(oversampler(spark, tables_dir, count="inclusive", gap="walk"), spark)


def synthetic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the synthetic rows, in the prepared columns."""
    return _without_id(oversampler(spark, tables_dir).synthetic)


# -- whole runs -------------------------------------------------------------


def oversample(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Prepared rows plus N - P synthetic minority rows (unusable rows skipped)."""
    return _without_id(oversampler(spark, tables_dir, **options).result)


def oversample_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`oversample`, but fails when any minority row is unusable."""
    return oversample(spark, tables_dir, on_invalid="error")


def oversample_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ceil + 1 rounds per seed and walking gaps, as the method was first coded."""
    return oversample(spark, tables_dir, count="inclusive", gap="walk")


def oversample_count_ceil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented count: ceil((N - P) / P) rows per seed."""
    return oversample(spark, tables_dir, count="ceil")


def oversample_count_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coded loop count, ceil((N - P) / P) + 1 rows per seed, independent gaps."""
    return oversample(spark, tables_dir, count="inclusive")


def oversample_walk_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact balance with walking gaps shared by all seeds in a round."""
    return oversample(spark, tables_dir, gap="walk")


def oversample_neighbor_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each synthetic row draws its own neighbour among the seed's k nearest."""
    return oversample(spark, tables_dir, neighbor="per_row")


def oversample_half_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact balance from a random half of the usable rows as seeds."""
    return oversample(spark, tables_dir, fraction=0.5)


def oversample_with_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every output row marked original or synthetic, with seed, neighbour, round, gap."""
    return _without_id(oversampler(spark, tables_dir, provenance=True).result)


def oversample_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned segment oversampled on its own; segments never mix."""
    df = load(spark, tables_dir).withColumn("segment", normalize_label_text("segment"))
    o = Oversampler(df, SPEC, Options(on_invalid="skip", too_few="skip"), group_cols=("segment",))
    return _without_id(o.result)


def oversample_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot month oversampled on its own, as the period stream does in batches.

    A month is balanced only when its own gate opens and it has at least two
    usable minority rows; months never lend each other neighbours, and the
    synthetic rows carry their month's snapshot date.
    """
    options = Options(on_invalid="skip", too_few="skip")
    o = Oversampler(load(spark, tables_dir), SPEC, options, group_cols=("snapshot_date",))
    return _without_id(o.result)


def feature_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: min, max and mean of usable minority rows before and after oversampling."""
    o = oversampler(spark, tables_dir)
    before = _usable(spark, tables_dir).select(*FEATURES).withColumn("_after", F.lit(False))
    added = o.synthetic.select(*FEATURES).withColumn("_after", F.lit(True))
    both = before.withColumn("_before", F.lit(True)).unionByName(added.withColumn("_before", F.lit(False)))
    long = both.unpivot(["_before", "_after"], list(FEATURES), "feature", "value")
    b, a = F.col("_before"), F.lit(True)
    stats = long.groupBy("feature").agg(
        F.min(F.when(b, F.col("value"))).alias("min_before"),
        F.max(F.when(b, F.col("value"))).alias("max_before"),
        F.avg(F.when(b, F.col("value"))).alias("mean_before"),
        F.min(F.when(a, F.col("value"))).alias("min_after"),
        F.max(F.when(a, F.col("value"))).alias("max_after"),
        F.avg(F.when(a, F.col("value"))).alias("mean_after"),
    )
    return stats


# -- training data and scoring ---------------------------------------------


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows whose twelve features are all present and finite: ``cust_no``, the label as it is, and the features as double."""
    rows = df.select(ID_COL, LABEL, *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return rows.filter(all_finite([F.col(c) for c in FEATURES]))


def labelled_customers(df: DataFrame) -> DataFrame:
    """Distinct customers with label 0 or 1 (their rows are copies)."""
    return (
        df.filter(F.col(LABEL).isin(0, 1))
        .groupBy(ID_COL)
        .agg(F.first(LABEL).cast("int").alias(LABEL))
    )


def split_column(seed: int = SEED, sample: int | None = None) -> F.Column:
    """'test' with probability :data:`TEST_SHARE` per customer, else 'train'."""
    keys = [ID_COL] if sample is None else [F.lit(int(sample)), ID_COL]
    return F.when(uniform(seed, "split", *keys) < F.lit(TEST_SHARE), F.lit("test")).otherwise(F.lit("train"))


def evaluation_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each labelled customer in 'train' or 'test', fixed by the seed for any partitioning."""
    return labelled_customers(load(spark, tables_dir)).withColumn("split", split_column(seed))


def oversample_train_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A balanced training set: customers split first, only training rows oversampled."""
    df = load(spark, tables_dir).filter(F.col(LABEL).isin(0, 1))
    train = df.filter(split_column(seed) == "train")
    o = Oversampler(train, SPEC, Options(on_invalid="skip", seed=seed))
    return o.result


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared table written as CSV with a header, then read back unchanged."""
    prepared = prepared_table(spark, tables_dir)
    target = out_dir or _fresh_output(spark, "csv_round_trip")
    write_csv(prepared, target)
    return read_csv(spark, target, schema=prepared.schema)


def _fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's checkpoint folder for one run's output."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
