"""WARC archives as an exact round trip, and the corpus pipeline over odd rows. All pages are made up."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timezone

import pytest

import corpus_pipeline
from rebalance.llm import warc


def _page():
    """A page full of what could be mistaken for records."""
    kind = random.random()
    if kind < 0.1:
        return None
    if kind < 0.3:
        return "same page " * 20
    traps = ["é", "x", warc.MAGIC, "\r\n\r\n", "<p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"]
    return "".join(random.choice(traps) for _ in range(random.randrange(0, 60))) + "y" * random.choice([0, 0, 3000])


@pytest.mark.parametrize("split", ["700", "5000", "128m"])
def test_archives_at_any_split(spark, scratch, split):
    random.seed(3)
    pages = {i: _page() for i in range(60)}
    rows = [(i, f"http://x.test/{i}\r\n{warc.MAGIC}", html, "x") for i, html in pages.items()]
    docs = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    settings = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        warc.write(warc.records(docs), f"{scratch}/archive")
        found = {r["id"]: r for r in warc.read(spark, f"{scratch}/archive").collect()}
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    first = {}
    for i, html in pages.items():
        payload = (html or "").encode()
        revisit = len(payload) >= 100 and first.setdefault(payload, i) != i
        r = found.pop(i)
        assert r["type"] == ("revisit" if revisit else "response") and r["refers_to"] == (first[payload] if revisit else None)
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert r["payload"] == (None if revisit else html or "")
    assert not found


def test_records_have_the_headers_that_the_format_requires(spark):
    rows = [(i, "http://x.test/", "same page " * 20) for i in (1, 2, 2)] + [(3, None, None)]
    date = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    found = warc.records(spark.createDataFrame(rows, "page_id bigint, url string, html string"), date=date).collect()
    assert len(found) == 4
    for r in found:
        head = dict(line.split(": ", 1) for line in r["record"].partition(warc.END)[0].split("\r\n")[1:])
        assert {"WARC-Record-ID", "WARC-Type", "Content-Length"} <= set(head) and head["WARC-Date"] == "2026-03-01T12:00:00Z"
        assert (head["WARC-Type"] == "revisit") == (r["id"] == 2) == ("WARC-Profile" in head)


def test_no_pages(spark, scratch):
    docs = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write(warc.records(docs), f"{scratch}/archive")
    assert warc.read(spark, f"{scratch}/archive").count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_the_columns(spark, scratch, odd_docs, no_docs, empty):
    spark.createDataFrame([(1, 1, 0), (None, 1, 1), (3, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = start = no_docs if empty else odd_docs
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        out.write.parquet(f"{scratch}/{name}")
        out = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert out.columns == start.columns and dict(out.dtypes) == dict(start.dtypes)
            docs = out
    ids = {r["doc_id"] for r in docs.collect()}
    assert ids == (set() if empty else {1, 2, 5, 6, 9, None})
    assert {r["doc_id"] for r in out.select("doc_id").collect()} == ids
