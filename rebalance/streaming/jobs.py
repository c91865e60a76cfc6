"""Streaming jobs: the same measures, kept current as files arrive.

Every job reads a folder as a file stream and records its progress in a
checkpoint folder, so a stopped job resumes at the first unprocessed file.
Sinks are idempotent: aggregates are rewritten whole on each micro-batch,
and appended rows go to a folder named by the batch id, overwritten if the
batch is replayed after a failure. Either way a restart neither loses nor
repeats rows.

Each job returns the running :class:`StreamingQuery`; with ``once=True`` it
processes what has arrived and stops (``trigger(availableNow=True)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rebalance.operators.balance import minority_flag
from rebalance.operators.evaluate import confusion
from rebalance.operators.prepare import TableSpec, bad_feature_names, usable_condition
from rebalance.plans.oversample import Options, Oversampler
from rebalance.sources.csv import parse_lines, quarantine


# A micro-batch takes up to so many of the files that wait. Each batch has fixed costs, such as planning, its tasks and its
# progress record, so that with few files in each a long queue would cost far more than its rows.
MAX_FILES = 1000


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Rows of one micro-batch, under a folder of their own; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows appended by :func:`_write_batch`, without the batch column."""
    return spark.read.parquet(folder).drop("batch")


# -- extract files ----------------------------------------------------------


def extract_lines_stream(spark: SparkSession, landing: str, max_files: int = MAX_FILES) -> DataFrame:
    """Lines of delivered files with their ``file_name``, the ``file`` and the ``block`` of it that they were read from.

    Large files are split over tasks. The file source never reads a path it has seen before.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", max_files).load(landing)
    meta = F.col("_metadata")
    return lines.select(meta["file_name"].alias("file_name"), meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from lines read in file order, such as a batch of :func:`extract_lines_stream`.

    A line's number is its place within its block, after the line counts of the file's earlier blocks.
    """
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file", "block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    starts = blocks.select("file", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(starts, ["file", "block"]).select("file_name", (F.col("_place") + F.col("_shift")).cast("int").alias("line_no"), "line")


def ingest_extracts(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine_folder: str,
    checkpoint: str,
    header: Sequence[str],
    integer_cols: Sequence[str] = (),
    once: bool = False,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Parse arriving extract files into a typed table; wrong-width lines go to quarantine.

    A batch takes up to ``max_files`` files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).persist()
        _write_batch(parse_lines(lines, header, integer_cols), table, batch_id)
        _write_batch(quarantine(lines, header), quarantine_folder, batch_id)
        lines.unpersist()

    stream = extract_lines_stream(spark, landing, max_files)
    return _start(stream.writeStream.foreachBatch(handle), checkpoint, once)


# -- customer rows ----------------------------------------------------------


def _rows_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int = MAX_FILES) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


def class_balance_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    label_col: str,
    output: str,
    checkpoint: str,
    once: bool = False,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Running p and total over all rows so far; the output holds the latest totals."""
    rows = _rows_stream(spark, landing, schema, max_files)
    totals = rows.agg(
        F.count_if(minority_flag(F.col(label_col))).alias("p"), F.count(F.lit(1)).alias("total")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, once)


def balance_from_totals(totals: DataFrame) -> DataFrame:
    """p, total, n and ratio from the running totals."""
    n = (F.col("total") - F.col("p")).cast("bigint")
    return totals.select(
        F.col("p").cast("bigint").alias("p"), F.col("total").cast("bigint").alias("total"), n.alias("n")
    ).withColumn("ratio", F.when(F.col("n") > 0, F.col("p") / F.col("n")))


def quarantine_minority_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    spec: TableSpec,
    table: str,
    checkpoint: str,
    once: bool = False,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Append each arriving minority row with a missing or non-finite feature to ``table``."""
    rows = _rows_stream(spark, landing, schema, max_files)
    cast = rows.select(
        F.col(spec.id_col),
        F.col(spec.label_col).cast("double").alias(spec.label_col),
        *[F.col(c).cast("double").alias(c) for c in spec.feature_names],
    )
    flagged = cast.filter(minority_flag(F.col(spec.label_col)) & ~usable_condition(spec))
    out = flagged.select(F.col(spec.id_col), bad_feature_names(spec).alias("bad_features"))
    writer = out.writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, once)


def quarantine_summary(quarantined: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Per id: the bad feature names (feature order) and the number of flagged rows."""
    flags = [F.max(F.array_contains("bad_features", c).cast("int")).alias(f"_b{j}") for j, c in enumerate(features)]
    per_id = quarantined.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_rows"), *flags)
    names = F.filter(
        F.array(*[F.when(F.col(f"_b{j}") == 1, F.lit(c)) for j, c in enumerate(features)]),
        lambda x: x.isNotNull(),
    )
    return per_id.select(id_col, names.alias("bad_features"), F.col("n_rows").cast("bigint"))


# -- scores -----------------------------------------------------------------


def score_confusion_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    labels: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    output: str,
    checkpoint: str,
    threshold: float = 0.5,
    once: bool = False,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Confusion counts per group over arriving scores; a repeated row counts once.

    Repeats are dropped on ``keys``; the keys seen so far live in the
    streaming state store (for large inputs configure the RocksDB provider,
    ``spark.sql.streaming.stateStore.providerClass``). Labels come from the
    fixed ``labels`` table (``keys[0]`` and ``label``).
    """
    rows = _rows_stream(spark, landing, schema, max_files).filter(F.col("score").isNotNull())
    unique = rows.dropDuplicates(list(keys))
    # Labels grow with the customers, so they are never gathered to be broadcast.
    scored = unique.join(labels.hint("merge"), keys[0])
    counts = confusion(scored, by, threshold)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, once)


# -- oversampling as snapshots arrive ------------------------------------------


def period_rows(spark: SparkSession, rows_table: str, schema: T.StructType, period_col: str, periods: Sequence) -> DataFrame:
    """All rows so far of some periods, from a folder partitioned by batch and period; only their files are read."""
    wanted = F.col(period_col).isin([p for p in periods if p is not None])
    if None in periods:
        wanted = wanted | F.col(period_col).isNull()
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(stored).parquet(rows_table).filter(wanted).select(schema.names)


def oversample_by_period_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    spec: TableSpec,
    period_col: str,
    rows_table: str,
    output: str,
    checkpoint: str,
    options: Options | None = None,
    once: bool = False,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Keep an oversampled copy of every period (e.g. snapshot month) current.

    Each micro-batch of up to ``max_files`` files appends its rows to ``rows_table`` (partitioned by
    period), then oversamples only the periods it touched, from all their
    rows so far, and replaces those periods in ``output``. Late rows simply
    refresh their period; the files of other periods are not read.
    """
    opts = options or Options(on_invalid="skip", too_few="skip")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").partitionBy(period_col).parquet(f"{rows_table.rstrip('/')}/batch={batch_id}")
        touched = [r[0] for r in batch.select(period_col).distinct().collect()]
        batch.unpersist()
        current = period_rows(spark, rows_table, schema, period_col, touched)
        result = Oversampler(current, spec, opts, group_cols=(period_col,)).result
        (
            result.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(period_col)
            .parquet(output)
        )

    rows = _rows_stream(spark, landing, schema, max_files)
    return _start(rows.writeStream.foreachBatch(handle), checkpoint, once)
