"""Oversampling jobs over general-purpose tables.

Each table has its own minority rule and features:

* ``embeddings``: label 1 is the minority; the feature is the 64-value
  embedding; ``vec_id`` identifies rows.
* ``customer``: overdrawn accounts (``c_acctbal < 0``) against the rest;
  features balance and nation key.
* ``labels`` joined to ``documents``: toxic documents; features length and
  quality label.
* ``events``: error events; features value and user id.
* ``orders``: status ``F``; feature total price. Its minority is too large
  for the gate, so the job returns the prepared rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebalance.operators import neighbors as nb
from rebalance.operators.balance import class_balance
from rebalance.operators.prepare import TableSpec, occurrences, prepare, usable_condition
from rebalance.plans.oversample import Options, Oversampler
from rebalance.session import materialize
from rebalance.sources.tables import read_table

EMBEDDING_SPEC = TableSpec("label", 1.0, None, "embedding", "vec_id", vector_size=64)


def _labelled(df: DataFrame, rule: Column, name: str = "label") -> DataFrame:
    """Adds ``name`` = 1.0 where ``rule`` holds, else 0.0 (null included)."""
    return df.withColumn(name, F.when(F.coalesce(rule, F.lit(False)), 1.0).otherwise(0.0))


# -- embeddings -------------------------------------------------------------


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")


def oversample_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance embeddings: label 1 grows to match all other labels together."""
    o = Oversampler(embeddings(spark, tables_dir), EMBEDDING_SPEC, Options(on_invalid="skip"))
    return o.result


def _embedding_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepare(embeddings(spark, tables_dir), EMBEDDING_SPEC)
    return materialize(occurrences(prepared.filter(usable_condition(EMBEDDING_SPEC, EMBEDDING_SPEC.vector_size)), EMBEDDING_SPEC))


def embedding_neighbors(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    """k nearest other minority embeddings of each minority embedding, ties to the smaller id."""
    pairs = nb.knn(_embedding_occurrences(spark, tables_dir), k, size=EMBEDDING_SPEC.vector_size)
    return pairs.select(
        F.col("s_id").alias("seed_id"), F.col("rank").cast("int"), F.col("n_id").alias("neighbor_id"),
        F.col("_dist").alias("distance"),
    )


def knn_join_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbour search of the flagship job: three nearest per minority embedding."""
    return embedding_neighbors(spark, tables_dir, 3)


def topk_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest minority embeddings of every minority embedding, ranked."""
    return embedding_neighbors(spark, tables_dir, 10)


# -- customer, documents, events, orders -------------------------------------


def customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "customer")
    return _labelled(df, F.col("c_acctbal") < 0).select("c_custkey", "label", "c_acctbal", "c_nationkey")


def oversample_customer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance customers so overdrawn accounts match the others in number."""
    spec = TableSpec("label", 1.0, ("c_acctbal", "c_nationkey"), None, "c_custkey")
    return Oversampler(customer_table(spark, tables_dir), spec, Options(on_invalid="skip")).result


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "n_chars")
    return labels.join(docs, "doc_id").select("doc_id", "toxic", "n_chars", "quality")


def oversample_toxic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance labelled documents so toxic ones match the rest."""
    spec = TableSpec("toxic", 1.0, ("n_chars", "quality"), None, "doc_id")
    return Oversampler(toxic_documents(spark, tables_dir), spec, Options(on_invalid="skip")).result


def error_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "events")
    return _labelled(df, F.col("event_type") == "error").select("event_id", "label", "value", "user_id")


EVENT_SPEC = TableSpec("label", 1.0, ("value", "user_id"), None, "event_id")


def oversample_event_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance events so error events match all other events."""
    return Oversampler(error_events(spark, tables_dir), EVENT_SPEC, Options(on_invalid="skip")).result


def knn_join_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three nearest error events of each error event, by value and user id."""
    prepared = prepare(error_events(spark, tables_dir), EVENT_SPEC)
    occ = materialize(occurrences(prepared.filter(usable_condition(EVENT_SPEC)), EVENT_SPEC))
    pairs = nb.knn(occ, 3, size=2)
    return pairs.select(
        F.col("s_id").alias("event_id"), F.col("rank").cast("int"), F.col("n_id").alias("neighbor_event_id"),
        F.col("_dist").alias("distance"),
    )


def orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "orders")
    return _labelled(df, F.col("o_orderstatus") == "F").select("label", "o_totalprice")


def imbalance_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oversample orders of status F only if the gate opens; else the prepared rows."""
    spec = TableSpec("label", 1.0, ("o_totalprice",), None, None)
    return Oversampler(orders_table(spark, tables_dir), spec, Options(on_invalid="skip")).result


def shared_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of five tables under their minority rules, with the gate decision."""
    rules = [
        ("embeddings", "embeddings", F.col("label") == 1),
        ("customer", "customer", F.col("c_acctbal") < 0),
        ("labels", "labels", F.col("toxic") == 1),
        ("events", "events", F.col("event_type") == "error"),
        ("orders", "orders", F.col("o_orderstatus") == "F"),
    ]
    parts = [
        class_balance(read_table(spark, tables_dir, table), F.coalesce(rule, F.lit(False)), max_ratio=0.3)
        .select(F.lit(name).alias("table_name"), "p", "n", "ratio", "gate_open")
        for name, table, rule in rules
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

