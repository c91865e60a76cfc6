"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set, so similar documents have fingerprints that differ in few bits.
Fingerprints at most ``distance`` bits apart are linked, and linked documents
form groups.

The search for links is exact. Of ``distance + 1`` parts of the 64 bits, two
linked fingerprints agree in one at least, so fingerprints are dealt out by the value
of each part, and large buckets once more by parts of the other bits. The fingerprints of a bucket are sorted by their rank in the Gray code, where
neighbours differ in few bits, and a tree is built over them: an upper node
keeps the bits that all fingerprints below share. A search adds up the differences
from the top and leaves out all groups that exceed the distance, and those that are
linked already (after Tang et al., Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce, 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebalance.llm.components import components
from rebalance.llm.skew import lookup, saved

SEED = 42
FANOUT = 8
# Pairs of a fingerprint and a tree node looked at together.
FRONTIER = 2_000_000
# Fingerprints in a bucket before it is dealt out again, and how often that is done at most. After three deals the
# fingerprints of a bucket agree in 31 of 64 bits, so most are linked, and linked groups are left out of a search.
BUCKET, DEALS = 4096, 3


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a text; zero if it has no words.

    Words are cut at ASCII white space and lower-cased in A to Z. A text of fewer words than
    a shingle has is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    parts = [joined[s:e] for s, e in zip(starts, ends[shingle - 1 :])] or [joined]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.dtype("<u8"), len(parts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(parts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of every document; null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "fingerprint": pa.array(out.view(np.int64))})

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Where each number stands in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items one label, the smallest."""
    while len(a):
        x, y = label[a], label[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label[:] = up


def link(bucket: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first item of those it is linked to within its bucket.

    ``bucket`` and ``prints`` are sorted by bucket and Gray rank.
    """
    n = len(prints)
    label = np.arange(n)
    near = np.flatnonzero((bucket[1:] == bucket[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= distance))
    _merge(label, near, near + 1)
    # Level 0 holds the fingerprints; a node above keeps the bits that all of its FANOUT children share.
    value, shared = [prints], [np.full(n, ~np.uint64(0))]
    while len(value[-1]) > 1:
        at = np.arange(0, len(value[-1]), FANOUT)
        ones = np.bitwise_and.reduceat(value[-1] & shared[-1], at)
        zeros = np.bitwise_and.reduceat(~value[-1] & shared[-1], at)
        value.append(ones)
        shared.append(ones | zeros)
    first = np.searchsorted(bucket, bucket, "left")
    last = np.searchsorted(bucket, bucket, "right") - 1
    # A search starts at the level where one or two nodes span the bucket.
    top = np.zeros(n, np.int64)
    for level in range(1, len(value)):
        top += last - first >= FANOUT ** (level - 1)
    todo = np.flatnonzero(last > first)
    todo = todo[np.argsort(top[todo], kind="stable")]
    while len(todo):
        level = int(top[todo[0]])
        same = int(np.searchsorted(top[todo], level, "right"))
        step = min(same, max(1, FRONTIER // FANOUT ** max(0, level)))
        asked, todo = todo[:step], todo[step:]
        low, high = first[asked] // FANOUT**level, last[asked] // FANOUT**level
        q, node = np.concatenate([asked, asked[high > low]]), np.concatenate([low, high[high > low]])
        apart = np.bitwise_count((prints[q] ^ value[level][node]) & shared[level][node])
        uniform = _uniform(label, level)
        while True:
            span = FANOUT**level
            keep = (apart <= distance) & ((node + 1) * span > q) & (uniform[level][node] != label[q])
            q, node, apart = q[keep], node[keep], apart[keep]
            if not level or not len(q):
                break
            level -= 1
            new = shared[level + 1][node]
            q, apart, new = (np.repeat(x, FANOUT) for x in (q, apart, new))
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            real = node < len(value[level])
            q, node, apart, new = q[real], node[real], apart[real], new[real]
            apart = apart + np.bitwise_count((prints[q] ^ value[level][node]) & shared[level][node] & ~new)
        linked = bucket[q] == bucket[node]
        _merge(label, q[linked], node[linked])
    return label


def _uniform(label: np.ndarray, levels: int) -> list[np.ndarray]:
    """By level, the label that all items below a node have, or -1."""
    out = [label.copy()]
    for _ in range(levels):
        at = np.arange(0, len(out[-1]), FANOUT)
        low, high = np.minimum.reduceat(out[-1], at), np.maximum.reduceat(out[-1], at)
        out.append(np.where(low == high, low, -1))
    return out


def _parts(distance: int, within: int = (1 << 64) - 1) -> list[int]:
    """Masks that cut the bits of ``within`` into ``distance + 1`` parts of about equal size."""
    bits = [1 << i for i in range(64) if within >> i & 1]
    cut = [len(bits) * k // (distance + 1) for k in range(distance + 2)]
    return [sum(bits[a:b]) for a, b in zip(cut, cut[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _deals(distance: int) -> list[list[list[int]]]:
    """By deal and place, the masks that deal a fingerprint out. A place stands for the bits that earlier deals compared."""
    agreed, deals = [0], []
    for _ in range(DEALS):
        deals.append([_parts(distance, ~bits & (1 << 64) - 1) for bits in agreed])
        agreed = [bits | mask for bits, masks in zip(agreed, deals[-1]) for mask in masks]
    return deals


def _buckets(prints: DataFrame, distance: int, most: int) -> DataFrame:
    """``node``, ``fingerprint`` and ``bucket``, so that two fingerprints at most ``distance`` bits apart share a bucket.

    Buckets of over ``most`` fingerprints are dealt out again, by parts of the bits that they don't agree on.
    """
    rows, done = prints.select("node", "fingerprint", F.lit(0).alias("place"), F.lit(0).cast("bigint").alias("bucket")), []
    for deal in _deals(distance):
        masks = F.get(F.lit([[_signed(m) for m in masks] for masks in deal]), F.col("place"))
        below = lambda mask, k: F.struct(
            (F.col("place") * (distance + 1) + k).cast("int").alias("place"), F.xxhash64("bucket", k, F.col("fingerprint").bitwiseAND(mask)).alias("bucket")
        )
        dealt = rows.select("node", "fingerprint", F.inline(F.transform(masks, below)))
        sizes = saved(dealt.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > most))
        done.append(dealt)
        if sizes.isEmpty():
            break
        sized = lookup(dealt, sizes.withColumn("large", F.lit(True)), "bucket", "n", "node")
        done[-1] = sized.filter("large IS NULL").drop("large")
        rows = saved(sized.filter("large").drop("large"))
    else:
        done.append(rows)
    return reduce(DataFrame.unionByName, done).select("node", "fingerprint", "bucket")


def links(prints: DataFrame, distance: int, most: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``distance`` bits apart.

    ``prints`` holds distinct fingerprints with a ``node`` number each. Not every close pair is
    listed, but each is connected.
    """
    rows = saved(_buckets(prints, distance, most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        node, prints, bucket = (table.column(c).to_numpy() for c in ("node", "fingerprint", "bucket"))
        prints = prints.view(np.uint64)
        order = np.lexsort((gray_rank(prints), bucket))
        node = node[order]
        label = link(bucket[order], prints[order], distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_pydict({"a": pa.array(node[linked]), "b": pa.array(node[label[linked]])})

    # About a quarter of a million rows of 24 bytes in a task.
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // 250_000)
    return rows.repartition(tasks, "bucket").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint and group of every document.

    Returns ``id``, ``fingerprint`` (a signed number) and ``component``, the smallest id that links
    lead to, itself included. Documents with equal fingerprints, which
    takes in those without words, are linked like any others. An empty table stays empty.
    """
    prints = saved(fingerprints(docs, shingle, id_col=id_col, text_col=text_col))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("n")))
    groups = components(links(distinct.select("node", "fingerprint"), distance))
    table = saved(distinct.join(groups, "node", "left").select("fingerprint", "n", F.coalesce("component", "node").alias("component")))
    return lookup(prints, table, "fingerprint", "n", "id")
