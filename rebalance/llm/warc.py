"""Writing and reading WARC archives in parallel, at any split.

An archive is plain WARC/1.1: each record ends with an empty line, and the next begins with
the magic ``WARC/1.1``. Spark cuts a file into splits that begin anywhere, and
a page may hold the magic itself. So a task first takes every magic in its split for
a candidate record, reads its length, and emits where its successor would
begin. Only what can be reached from the start of the file is a record:

1. Within a split, candidates are followed by pointer jumping to the first successor
   beyond the split. So each split has few links to other splits.
2. These links are followed from the start of each file, doubling the distance each round.
3. Each split then knows its first true record, and reads its records from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebalance.llm.skew import lookup, saved

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"  # between headers and payload, and after the payload
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the format's name for such revisits
LENGTH = re.compile(rb"(?:^|\r\n)Content-Length: *([0-9]+)(?:\r\n|$)", re.IGNORECASE)


def records(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", shared_from: int = 100, date: datetime | None = None) -> DataFrame:
    """A WARC record for each row, as ``id`` and ``record``, without the magic's line end or the closing empty line.

    Of rows with equal payloads of at least ``shared_from`` bytes, the one with the smallest id is a response, the others are
    revisits that refer to it and carry no payload. A null payload is empty; line breaks in addresses become spaces. ``date`` is when the pages were
    fetched, by default now. Repeated rows get a record each, and without pages there are none.
    """
    fetched = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    long_enough = F.col("size") >= shared_from
    first = saved(rows.filter(long_enough).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    rows = lookup(rows, first, "digest", "n", "id")
    revisit = long_enough & (F.col("first") < F.col("id"))
    revisit = F.coalesce(revisit, F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    line = lambda header, value: F.concat(F.lit(f"\r\n{header}: "), value.cast("string"))
    head = F.concat(
        F.lit(MAGIC.strip()),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        line("WARC-Date", F.lit(fetched)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("X-Payload-Length", F.col("size")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", name(F.col("first"))))).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
    )
    return rows.select("id", F.concat(head, F.lit(END), F.when(revisit, "").otherwise(F.col("payload"))).alias("record"))


def write(records: DataFrame, folder: str) -> None:
    """Write records to archives in a new folder, one for each partition.

    Spark's own writer puts the files in place, so a task that is repeated leaves no second copy.
    """
    records.select("record").write.text(folder, lineSep=END)




def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[bytes]]]:
    """The texts between magics of each split, with the split's other columns."""
    now, texts = None, []
    for batch in batches:
        others = [c for c in batch.schema.names if c != "value"]
        for i, text in enumerate(batch.column("value")):
            row = {c: batch.column(c)[i].as_py() for c in others}
            if row != now:
                if now is not None:
                    yield now, texts
                now, texts = row, []
            texts.append(text.as_py())
    if now is not None:
        yield now, texts


def _successor(text: bytes, at: int) -> int:
    """Where the record after the one at ``at`` begins; -1 if this is no record."""
    head = text.find(END.encode())
    length = LENGTH.search(text[:head]) if head >= 0 else None
    return at + head + 2 * len(END) + int(length[1]) + len(MAGIC) if length else -1


def _places(texts: list[bytes]) -> np.ndarray:
    """Where each text begins, counted from the split's first."""
    return np.cumsum([0, *(len(t) + len(MAGIC) for t in texts)])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate record of a split: the last one on its chain within the split, and that one's successor."""
    for split, texts in _splits(batches):
        at = _places(texts)
        here = at[:-1]
        after = np.array([_successor(t, int(p)) for t, p in zip(texts, here)], np.int64)
        to = np.searchsorted(here, after)
        inside = (to < len(here)) & (here[np.minimum(to, len(here) - 1)] == after)
        last = np.where(inside, to, np.arange(len(here)))
        while (last != (on := last[last])).any():
            last = on
        n = len(here)
        yield pa.RecordBatch.from_pydict({
            "file": [split["file"]] * n, "block": pa.array([split["block"]] * n, pa.int64()), "bytes": pa.array([int(at[-1])] * n, pa.int64()),
            "at": pa.array(here), "last": pa.array(here[last]), "next": pa.array(after[last]),
        })


def _reachable(archives: DataFrame) -> tuple[DataFrame, bool]:
    """For each split: where it begins, its first true record, and the record that is open before it.

    Also tells whether any record goes on in a later split than it began in.
    """
    found = saved(archives.mapInArrow(_candidates, "file string, block bigint, bytes bigint, at bigint, last bigint, next bigint"))
    in_file = Window.partitionBy("file").orderBy("block")
    before = F.sum("bytes").over(in_file) - F.col("bytes")
    splits = saved(found.select("file", "block", "bytes").distinct().select("file", "block", before.alias("start")))
    shift = lambda c: F.when(F.col(c) >= 0, F.col(c) + F.col("start")).alias(c)
    links = saved(found.join(splits, ["file", "block"]).select("file", "block", "start", shift("at"), shift("last"), shift("next")))
    # Only links that another split points to, or that begin a file, can matter from here on.
    begins = F.col("at") == len(MAGIC)
    aims = links.select("file", F.col("next").alias("at")).filter("at is not null").distinct()
    hops = saved(links.join(aims, ["file", "at"], "left_semi").unionByName(links.filter(begins)).select("file", "at", "next").distinct())
    reached = hops.filter(begins).select("file", "at")
    most = splits.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for _ in range(max(0, most - 1).bit_length()):
        on = reached.join(hops, ["file", "at"]).select("file", F.col("next").alias("at")).filter("at is not null")
        reached = saved(reached.unionAll(on).distinct())
        further = hops.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        hops = saved(hops.join(further, ["file", "next"]).select("file", "at", F.col("then").alias("next")))
    first = reached.join(links, ["file", "at"]).groupBy("file", "block").agg(F.min("at").alias("first"), F.max("last").alias("last"))
    open_before = F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    plan = saved(splits.join(first, ["file", "block"], "left").select("file", "block", "start", "first", open_before.alias("open")))
    goes_on = F.col("open").isNotNull() & (F.col("first").isNull() | (F.col("first") > F.col("start")))
    return plan, not plan.filter(goes_on).isEmpty()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each split, whole or as far as it holds them."""
    magic = MAGIC.encode()
    for split, texts in _splits(batches):
        at = _places(texts) + split["start"]
        end = len(texts)
        first = end if split["first"] is None else int(np.searchsorted(at, split["first"]))
        cuts, i = [], first
        while i < end:
            cuts.append(i)
            i = int(np.searchsorted(at, max(_successor(texts[i], int(at[i])), int(at[i]) + 1)))
        parts = [(split["open"], 0, first)] if first and split["open"] is not None else []
        parts += [(int(at[a]), a, min(b, end)) for a, b in zip(cuts, [*cuts[1:], end])]
        whole = [a >= first and _successor(texts[a], int(at[a])) <= at[-1] for _, a, _ in parts]
        for k in range(0, len(parts), 256):
            some = parts[k : k + 256]
            yield pa.RecordBatch.from_pydict({
                "file": [split["file"]] * len(some), "record": pa.array([r for r, _, _ in some], pa.int64()),
                "part": pa.array([int(at[a]) for _, a, _ in some], pa.int64()), "whole": pa.array(whole[k : k + 256], pa.bool_()),
                "data": pa.array([magic.join(texts[a:b]) for _, a, b in some], pa.binary()),
            })


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``.

    Returns ``file``, ``record`` (its place there), ``id``, ``type``, ``refers_to``, ``payload``, ``payload_bytes`` and
    ``payload_digest``. A revisit has no payload of its own; its length and digest are those its headers give. What follows a
    damaged record is out of reach from the start of the file and left out.
    """
    text = spark.read.text(folder, lineSep=MAGIC)
    archives = text.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    plan, some_go_on = _reachable(archives)
    # One row for each split, of which Spark's scheduler holds a list on the driver anyway.
    placed = archives.join(F.broadcast(plan), ["file", "block"])
    parts = placed.mapInArrow(_records, "file string, record bigint, part bigint, whole boolean, data binary")
    found = parts.filter("whole").select("file", "record", "data")
    if some_go_on:
        pieces = parts.filter("not whole").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("part", "data"))).alias("parts"))
        joined = F.array_join(F.transform("parts", lambda p: p["data"].cast("string")), MAGIC)
        found = found.unionAll(pieces.select("file", "record", joined.cast("binary")))
    data = F.col("data").cast("string")
    head = F.substring_index(data, END, 1)
    found = found.withColumn("head", head).withColumn("body", F.substring(data, F.length("head") + len(END) + 1, F.length(data)))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(field(name), "^<urn:page:(.*)>$", 1).try_cast("bigint")
    found = found.withColumn("payload", F.substring("body", F.lit(1), F.length("body") - len(END))).withColumn("type", field("WARC-Type"))
    own = F.col("type") != "revisit"
    return found.select(
        "file", "record", page("WARC-Record-ID").alias("id"), "type", page("WARC-Refers-To").alias("refers_to"),
        F.when(own, F.col("payload")).alias("payload"),
        F.when(own, F.octet_length("payload")).otherwise(field("X-Payload-Length").try_cast("bigint")).cast("bigint").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.replace(field("WARC-Payload-Digest"), F.lit("sha256:"), F.lit(""))).alias("payload_digest"),
    )
