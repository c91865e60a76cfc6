"""Corpus jobs over the ``documents`` and ``pages`` tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebalance.llm import bpe, decontaminate, packing, pii, quality, simhash, suffix_dedup, toxicity, urls, warc
from rebalance.session import shared_folder
from rebalance.sources.tables import read_table

# Addresses that are decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC = 0.3  # documents with this score or more count as toxic


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(docs, bpe.vocabulary_path(None)).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, bpe.vocabulary_path(None), 2048)
    return packing.pack(pieces, 2048).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the base rules and by its divergence from its language."""
    return quality.judge(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts of the proven kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    proven = pii.named(F.filter(spans, lambda s: s["kind"].isin(*pii.PROVEN)))
    return pii.find(docs).select(
        "doc_id", *map(count, pii.PROVEN), F.sha2(proven, 256).alias("base_sha256"), pii.named(spans).alias("spans")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its path template."""
    return urls.judge(read_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. A quarter of the ids is held out of training, to measure it by."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back. The archives stay in the checkpoint folder."""
    archives = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    warc.write(warc.records(read_table(spark, folder, "pages")), archives)
    return warc.read(spark, archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier document holds."""
    rows = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"), length=50)
    return rows.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that also stand in a benchmark item, ten or more in a row, and the items found."""
    found = decontaminate.find(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    names = F.array_join(F.transform("items", lambda i: i.cast("string")), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "longest",
    )
