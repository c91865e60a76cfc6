"""Streaming jobs: files arrive in two batches with a stop in between; nothing is lost or repeated."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from rebalance.operators.prepare import TableSpec
from rebalance.streaming import jobs

HEADER = ["ID", "x", "T"]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    landing, table, bad, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "bad", "ckpt"))
    head = ",".join(HEADER)
    first = [head, "1,2.5,0", "2,NA,1", "3,1,2,3"]
    second = [head, "4,7,0\r", head, "5,8,1"]

    def run():
        jobs.ingest_extracts(spark, landing, table, bad, ckpt, HEADER, ("ID",), once=True).awaitTermination()

    _write(landing, "a.csv", first)
    run()
    _write(landing, "b.csv", second)
    _write(landing, "a.csv", first)  # the same file delivered again
    run()
    run()  # a restart with nothing new changes nothing
    got = sorted(tuple(r) for r in jobs.read_batches(spark, table).collect())
    assert got == [("a.csv", 2, 1, 2.5, 0.0), ("a.csv", 3, 2, None, 1.0), ("b.csv", 2, 4, 7.0, 0.0), ("b.csv", 4, 5, 8.0, 1.0)]
    assert [tuple(r) for r in jobs.read_batches(spark, bad).collect()] == [("a.csv", 4, "3,1,2,3", 4)]


def test_lines_keep_their_numbers_when_files_are_split(spark, scratch):
    landing, table, bad, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "bad", "ckpt"))
    for name, size in (("a.csv", 400), ("b.csv", 90)):
        _write(landing, name, [",".join(HEADER), *(f"{i},{i}.5,{i % 2}" if i % 50 else "" for i in range(2, size))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        jobs.ingest_extracts(spark, landing, table, bad, ckpt, HEADER, ("ID",), once=True, max_files=2).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = jobs.read_batches(spark, table).collect()
    assert len(rows) == 398 - 7 + 88 - 1 and all(r["line_no"] == r["ID"] for r in rows)
    assert sorted(r["line_no"] for r in jobs.read_batches(spark, bad).collect()) == [50, 50, 100, 150, 200, 250, 300, 350]


def _rows(spark, start, n):
    data = [(start + i, float(i % 5), 1 if i % 4 == 0 else (None if i % 7 == 0 else 0)) for i in range(n)]
    return spark.createDataFrame(data, "id bigint, x double, IS_TARGET int")


def test_class_balance_stream_counts_every_row_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    a, b = _rows(spark, 0, 40), _rows(spark, 40, 30)
    schema = a.schema

    def run():
        jobs.class_balance_stream(spark, landing, schema, "IS_TARGET", out, ckpt, once=True).awaitTermination()

    a.write.mode("append").parquet(landing)
    run()
    b.write.mode("append").parquet(landing)
    run()
    r = jobs.balance_from_totals(spark.read.parquet(out)).first()
    both = a.unionByName(b)
    p = both.filter("IS_TARGET = 1").count()
    assert (r["p"], r["total"], r["n"]) == (p, 70, 70 - p)


def test_quarantine_stream(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    rows = [(1, None, 1), (1, None, 1), (2, 1.0, 1), (3, float("nan"), 0), (4, float("inf"), 1)]
    df = spark.createDataFrame(rows, "id bigint, x double, IS_TARGET int")
    spec = TableSpec("IS_TARGET", 1.0, ("x",), None, "id")
    df.limit(2).write.mode("append").parquet(landing)
    jobs.quarantine_minority_stream(spark, landing, df.schema, spec, table, ckpt, once=True).awaitTermination()
    df.filter("id > 1").write.mode("append").parquet(landing)
    jobs.quarantine_minority_stream(spark, landing, df.schema, spec, table, ckpt, once=True).awaitTermination()
    got = sorted(tuple(r) for r in jobs.quarantine_summary(spark.read.parquet(table), "id", ["x"]).collect())
    assert got == [(1, ["x"], 2), (4, ["x"], 1)]


def test_score_stream_drops_repeats_arriving_later(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    schema = "cust_no bigint, model_name string, sample_no int, score double"
    first = spark.createDataFrame([(1, "m", 1, 0.9), (2, "m", 1, 0.1), (3, "m", 1, None)], schema)
    later = spark.createDataFrame([(1, "m", 1, 0.9), (4, "m", 1, 0.7)], schema)
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0)], "cust_no bigint, label int")

    def run():
        jobs.score_confusion_stream(
            spark, landing, first.schema, labels, ["cust_no", "model_name", "sample_no"], ["model_name", "sample_no"],
            out, ckpt, once=True,
        ).awaitTermination()

    first.write.mode("append").parquet(landing)
    run()
    later.write.mode("append").parquet(landing)
    run()
    r = spark.read.parquet(out).first()
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (1, 0, 1, 1)


def test_period_stream_refreshes_touched_periods(spark, scratch):
    landing, rows, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "rows", "out", "ckpt"))
    data = [(i, float(i), 1 if i < 4 else 0, "2025-01" if i % 2 == 0 else "2025-02") for i in range(60)]
    df = spark.createDataFrame(data, "id bigint, x double, IS_TARGET int, period string")
    spec = TableSpec("IS_TARGET", 1.0, ("x",), None, "id")

    def run():
        jobs.oversample_by_period_stream(spark, landing, df.schema, spec, "period", rows, out, ckpt, once=True).awaitTermination()

    df.filter("id < 30").write.mode("append").parquet(landing)
    run()
    df.filter("id >= 30").write.mode("append").parquet(landing)
    run()
    result = spark.read.parquet(out)
    per = {r["period"]: r["count"] for r in result.groupBy("period").count().collect()}
    # Each period: 30 rows, 2 minority, so 26 synthetic rows are added to each.
    assert per == {"2025-01": 56, "2025-02": 56}
    assert result.filter(F.col("id").isNull() & (F.col("IS_TARGET") != 1.0)).count() == 0
    january = jobs.period_rows(spark, rows, df.schema, "period", ["2025-01"])
    assert january.count() == 30 and january.schema == df.schema
    plan = january._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*period#\d+ = 2025-01\)", plan)  # no other period's files are read


def test_files_that_wait_share_a_batch(spark, scratch):
    landing, lines = os.path.join(scratch, "landing"), os.path.join(scratch, "lines")
    df = _rows(spark, 0, 40).withColumn("period", F.lit("2025-01"))
    df.repartition(5).write.parquet(landing)
    for i in range(5):
        _write(lines, f"{i}.csv", [",".join(HEADER), f"{i},1,0"])
    spec = TableSpec("IS_TARGET", 1.0, ("x",), None, "id")
    scores = spark.createDataFrame([(i, "m", 0.5) for i in range(10)], "id bigint, m string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "id bigint, label int")
    scores.repartition(5).write.parquet(os.path.join(scratch, "scores"))
    to = lambda name: os.path.join(scratch, name)
    queries = [
        jobs.ingest_extracts(spark, lines, to("t"), to("q"), to("c1"), HEADER, ("ID",), once=True),
        jobs.class_balance_stream(spark, landing, df.schema, "IS_TARGET", to("b"), to("c2"), once=True),
        jobs.quarantine_minority_stream(spark, landing, df.schema, spec, to("m"), to("c3"), once=True),
        jobs.score_confusion_stream(spark, to("scores"), scores.schema, labels, ["id", "m"], ["m"], to("s"), to("c4"), once=True),
        jobs.oversample_by_period_stream(spark, landing, df.schema, spec, "period", to("r"), to("o"), to("c5"), once=True),
    ]
    for query in queries:
        query.awaitTermination()
        assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert jobs.read_batches(spark, to("t")).count() == 5


def test_labels_of_scores_are_not_broadcast(spark, scratch):
    scores = spark.createDataFrame([(1, "a", 1, 0.9), (2, "a", 1, 0.2), (2, "a", 1, 0.2)], "cust_no bigint, model_name string, sample_no int, score double")
    scores.write.parquet(f"{scratch}/landing")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "cust_no bigint, label int")
    keys = ["cust_no", "model_name", "sample_no"]
    query = jobs.score_confusion_stream(
        spark, f"{scratch}/landing", scores.schema, labels, keys, keys[1:], f"{scratch}/out", f"{scratch}/checkpoint", once=True
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [(r["tp"], r["tn"]) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1, 1)]
