"""Prepare a corpus for training: drop toxic documents and near-duplicates, cut repeated passages, mask personal data, pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns of
``documents``; the last returns each document's place in training sequences. ``run`` applies them
in order. Every stage's result is written as Parquet, in the session's checkpoint
folder, and read again for the next, so a lost executor never sets a run back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebalance.llm import bpe, packing, pii, simhash, suffix_dedup, toxicity
from rebalance.llm.jobs import TOXIC
from rebalance.session import shared_folder
from rebalance.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't take for toxic."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    toxic = toxicity.score(docs, model).filter(F.col("score") >= TOXIC).select(F.col("id").alias("doc_id"))
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. Rows that share an id stay or go together."""
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    others = groups.filter(F.col("component") < F.col("id")).select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; the text of some is then empty."""
    # The other columns go along with the texts, so no text is shuffled to join them again.
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    rows = docs.select("doc_id", "text", F.struct(others.alias("others"), F.col("text").isNull().alias("no_text")).alias("row"))
    kept = suffix_dedup.remove_repeats(rows, length=50, whole_characters=True, keep_col="row")
    text = F.when(~F.col("row.no_text"), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return kept.select(*(new.get(c, F.col("row.others")[c]).alias(c) for c in docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    spans = max(docs.columns, key=len) + "_spans"  # no column has this name
    masked = pii.mask(pii.find(docs, to=spans), spans=spans)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(docs, bpe.vocabulary_path(None), 2048)
    return packing.pack(pieces, 2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    results = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
