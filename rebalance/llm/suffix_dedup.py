"""Removing passages that repeat across documents.

A byte goes if a string of ``length`` bytes that covers it also begins in a document with a smaller
id. Strings are judged on the input, and equal strings are found wherever they begin.

Every string of ``length`` bytes has a key, the smallest hash among its shorter parts. Strings in a row mostly
have the same key, so a text falls into a few pieces by key, and equal strings always lie in pieces
of one key. The work then runs in these steps:

1. Documents are put together in blocks of some megabytes.
2. Keys that occur in one document only are sorted out; just the keys travel.
3. The pieces of the others go to the bucket of their key. Each bucket builds a run-length index (see
   :mod:`rebalance.llm.run_index`) over what repeats in its pieces and streams that through it, to find the first document of every string.
   Pieces of heavy keys, such as those around a phrase that many documents hold, would be too much for one bucket: their
   strings are dealt out one by one instead, by a hash of the whole string.
4. What is found goes back to the blocks, which cut it out.

Copies of a piece within a block are sent once, so a passage that
millions of documents share reaches its bucket once for each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rebalance.llm.run_index import build, first_owners
from rebalance.llm.skew import saved

LENGTH = 50
PART = 16  # bytes of a part that is hashed for the key, a multiple of 8
BLOCK_BYTES = 4_000_000
BUCKET_KEYS = 150_000  # keys, of all blocks together, that one bucket gets
HEAVY_STRINGS = 2  # a key is heavy if its distinct pieces, summed over blocks, hold more strings than that for each of these keys
STRINGS = 7  # single strings that a bucket gets at most on average, for each key that others get
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]  # odd numbers that spread bits


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents sorted by id, their texts end to end with a byte between, compressed."""

    def block(rows: list[tuple[int | None, bytes, object]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: NO_ID if r[0] is None else r[0])
        text = b"\0".join([*(t for _, t, _ in rows), b""])
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([[i for i, _, _ in rows]], pa.list_(pa.int64())), "sizes": pa.array([[len(t) for _, t, _ in rows]], pa.list_(pa.int64())),
            "text": pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary()), "rows": pa.array([[r for _, _, r in rows]], pa.list_(kept_type)),
        })

    rows, size = [], 0
    for batch in batches:
        kept_type = batch.schema.field("row").type
        for i, text, row in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("row").to_pylist()):
            rows.append((i, text.as_py() or b"", row))
            size += len(rows[-1][1])
            if size >= BLOCK_BYTES:
                yield block(rows)
                rows, size = [], 0
    if rows:
        yield block(rows)


class Block:
    """One block's texts, cut into pieces by key."""

    def __init__(self, ids: list[int | None], sizes: list[int], text: bytes, length: int):
        self.ids, self.sizes = ids, np.array(sizes, np.int64)
        self.order = np.array([NO_ID if i is None else i for i in ids], np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.data = pa.decompress(text, decompressed_size=int(self.sizes.sum()) + len(ids), codec="zstd", asbytes=True)
        self.text = np.frombuffer(self.data, np.uint8)
        self.length = length

    def cut(self) -> None:
        """Find the pieces: ``key``, ``begin``, ``end`` and ``doc`` of each."""
        n = len(self.text) - self.length  # strings, and the last is followed by the byte after its text
        empty = np.zeros(0, np.int64)
        self.key, self.begin, self.end, self.doc = empty.astype(np.uint64), empty, empty, empty
        if n <= 0:
            return
        eight = np.ndarray((len(self.text) - 7,), "<u8", self.data, strides=(1,))
        parts = len(eight) - PART + 8
        h = np.zeros(parts, np.uint64)
        for at in range(0, PART, 8):
            h += eight[at : at + parts]
            h *= _MIX[0]
            h ^= h >> np.uint64(32)
        h *= _MIX[1]
        h ^= h >> np.uint64(31)
        span, parts = 1, self.length - PART + 1
        while span < parts:
            by = min(span, parts - span)
            h = np.minimum(h[:-by], h[by:])
            span += by
        h = h[:n]
        # Strings may not cross into the next document.
        inside = np.ones(n, bool)
        for start, size in zip(self.starts.tolist(), self.sizes.tolist()):
            inside[max(start, start + size - self.length + 1) : start + size + 1] = False
        fresh = np.flatnonzero(inside & ((np.diff(h, prepend=h[0]) != 0) | ~np.concatenate([[False], inside[:-1]])))
        stop = np.flatnonzero(~inside)
        bound = np.append(stop, n)[np.searchsorted(stop, fresh)] if len(fresh) else empty
        self.key, self.begin = h[fresh], fresh
        self.end = np.minimum(np.append(fresh[1:], n)[: len(fresh)], bound) + self.length - 1
        self.doc = np.searchsorted(self.starts, fresh, "right") - 1

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys in order, and whether two documents of the block share each."""
        order = np.lexsort((self.order[self.doc], self.key))
        key, doc = self.key[order], self.order[self.doc][order]
        first = np.flatnonzero(np.diff(key, prepend=key[0] + np.uint64(1)) != 0) if len(key) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(key)) - 1
        return key[first], doc[first] != doc[last] if len(key) else np.zeros(0, bool)

    def counts(self, key: np.ndarray) -> np.ndarray:
        """How many strings the block's distinct pieces hold of each key from :meth:`keys`."""
        which = np.searchsorted(key, self.key)
        n = np.bincount(which, minlength=len(key))
        many = np.flatnonzero(n[which] > 4)  # few pieces are counted with their copies
        distinct = {self.data[a:b]: k for a, b, k in zip(self.begin[many].tolist(), self.end[many].tolist(), which[many].tolist())}
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) - self.length + 1
        strings = np.bincount(np.fromiter(distinct.values(), np.int64, len(distinct)), sizes, len(key))
        return np.minimum(np.where(n > 4, strings, np.bincount(which, self.end - self.begin - self.length + 1, len(key))), np.iinfo(np.uint32).max)

    def strings(self, pieces: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct strings of these pieces, the first document of each and how many places it has there.

        Then those places, string by string, and the places of strings that an earlier document of the block holds.
        """
        n = (self.end - self.begin)[pieces] - self.length + 1
        at, owner = _ragged(self.begin[pieces], n), np.repeat(self.order[self.doc[pieces]], n)
        ids: dict[bytes, int] = {}
        same = np.array([ids.setdefault(self.data[a : a + self.length], len(ids)) for a in at.tolist()], np.int64)
        owners = owner[np.unique(same, return_index=True)[1]]  # the texts are in order of their documents
        later = owner > owners[same]
        mine = same[~later]
        return list(ids), owners, np.bincount(mine, minlength=len(ids)), at[~later][np.argsort(mine, kind="stable")], at[later]

    def copies(self, pieces: np.ndarray) -> np.ndarray:
        """Which of these pieces an earlier document of the block holds as well."""
        begin, end, owner = self.begin[pieces], self.end[pieces], self.order[self.doc[pieces]]
        first: dict[bytes, int] = {}
        data = self.data
        return np.array([first.setdefault(data[a:b], o) < o for a, b, o in zip(begin.tolist(), end.tolist(), owner.tolist())], bool)


def _ragged(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each row, ``size`` of them, end to end."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def _repeated(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of the texts that hold every string of ``length`` bytes that occurs more than once."""
    n = len(text) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h, span = text.astype(np.uint64) + np.uint64(1), 1
    while span < length:
        by = min(span, length - span)
        h = h[:-by] * _MIX[0] + h[by:]
        h ^= h >> np.uint64(32)
        span += by
    h *= _MIX[1]
    ends = np.cumsum(sizes)
    inside = np.ones(n, bool)
    crossing = _ragged(np.maximum(ends - length + 1, ends - sizes), np.minimum(sizes, length - 1))
    inside[crossing[crossing < n]] = False
    places = np.flatnonzero(inside)
    h = h[places]
    order = np.argsort(h)
    h = h[order]
    same = np.flatnonzero(h[1:] == h[:-1])
    again = np.zeros(n, bool)
    again[places[order[same]]] = again[places[order[same + 1]]] = True
    again = np.flatnonzero(again)
    # Strings that overlap or touch within a text make up one stretch.
    which = np.searchsorted(ends, again, "right")
    new = np.flatnonzero((np.diff(again, prepend=-length - 1) > length) | (np.diff(which, prepend=-1) != 0))
    return again[new], again[np.append(new[1:], len(again))[: len(new)] - 1] + length


def _by_bucket(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by bucket, and the first row and number of each bucket."""
    bucket = (key >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    at = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)) != 0)
    return order, at, bucket[order][at].astype(np.int64)


def _of_blocks(length: int, run: Callable[[Block, dict], Iterator[dict]], types: dict) -> Callable:
    """A function over Arrow batches that runs ``run`` on each block."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                for out in run(Block(row["ids"], row["sizes"], row["text"], length), row):
                    yield pa.RecordBatch.from_pydict({c: pa.array(out[c], t) for c, t in types.items()})

    return over


def _shared_keys(most: int) -> Callable[[pa.Table], pa.Table]:
    """Of a bucket's keys, which each block shares with another, and which have over ``most`` strings."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), "<u8") for k in table.column("keys")]
        counts = np.concatenate([np.frombuffer(zstandard.decompress(c.as_py()), "<u4") for c in table.column("counts")])
        _, place, n = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        cut = np.cumsum([len(k) for k in keys])[:-1]
        bits = lambda x: pa.array([np.packbits(s).tobytes() if s.any() else None for s in np.split(x[place], cut)], pa.binary())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "shared": bits(n > 1), "heavy": bits(np.bincount(place, counts) > most)})

    return run


def _ranges(table: pa.Table, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> pa.Table:
    """Ranges of bytes, packed for each row's block."""
    order = np.argsort(rows, kind="stable")
    cut = np.searchsorted(rows[order], np.arange(1, table.num_rows))
    pack = lambda x: pa.array([p.astype("<i8").tobytes() for p in np.split(x[order], cut)], pa.binary())
    return pa.table({"block": table.column("block"), "lows": pack(lows), "highs": pack(highs)})


def _search_strings(table: pa.Table, length: int) -> pa.Table:
    """Of a bucket's single strings, the places of those that a document with a smaller id holds as well."""
    read = lambda c: [np.frombuffer(zstandard.decompress(x.as_py()), "<i8") for x in table.column(c)]
    owners_of, size, begin = read("owners"), np.concatenate(read("sizes")), np.concatenate(read("begins"))
    owner, row = np.concatenate(owners_of), np.repeat(np.arange(table.num_rows), [len(x) for x in owners_of])
    ids: dict[bytes, int] = {}
    texts = (zstandard.decompress(x.as_py()) for x in table.column("pieces"))
    same = np.array([ids.setdefault(text[a : a + length], len(ids)) for text in texts for a in range(0, len(text), length)], np.int64)
    first = np.full(len(ids), NO_ID)
    np.minimum.at(first, same, owner)
    gone = np.repeat(owner > first[same], size)
    return _ranges(table, np.repeat(row, size)[gone], begin[gone], begin[gone] + length)


def _search(length: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Of a bucket's pieces, the parts whose strings begin in a document with a smaller id. 

    Buckets from ``buckets`` on hold single strings; those below 0 hold ranges that a block found by itself.
    """

    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            own = lambda c: pa.array([zstandard.decompress(x.as_py()) for x in table.column(c)], pa.binary())
            return pa.table({"block": table.column("block"), "lows": own("begins"), "highs": own("sizes")})
        if table.column("bucket")[0].as_py() >= buckets:
            return _search_strings(table, length)
        read = lambda c, t: [np.frombuffer(zstandard.decompress(x.as_py()), t) for x in table.column(c)]
        owners_of = read("owners", "<i8")
        owner, size, begin = np.concatenate(owners_of), *(np.concatenate(read(c, "<i8")) for c in ("sizes", "begins"))
        row = np.repeat(np.arange(table.num_rows), [len(x) for x in owners_of])
        text = np.concatenate(read("pieces", np.uint8))
        # Pieces in order of their documents. Equal ones are indexed once, for the first.
        at = np.cumsum(size) - size
        data = text.tobytes()
        order = np.argsort(owner, kind="stable")
        ids: dict[bytes, int] = {}
        same = np.empty(len(owner), np.int64)
        once = []
        for i, a, b in zip(order.tolist(), at[order].tolist(), (at + size)[order].tolist()):
            same[i] = k = ids.setdefault(data[a:b], len(ids))
            if k == len(once):
                once.append(i)
        once = np.array(once)
        sizes, owners = size[once], owner[once]
        joined = text[_ragged(at[once], sizes)]
        ends = np.cumsum(sizes)
        # Most strings occur once. Only stretches of the others, a superset told by hashes, are indexed.
        low, high = _repeated(joined, sizes, length)
        first = np.repeat(owners, sizes)
        if len(low):
            of = np.searchsorted(ends, low, "right")
            found = first_owners(build(joined[_ragged(low, high - low)], high - low, owners[of], length), high - low)
            inside = _ragged(low, high - low)
            whole = np.repeat(high, high - low) - inside >= length
            first[inside[whole]] = found[whole]
        left = np.repeat(ends, sizes) - np.arange(len(first))
        hit = np.flatnonzero((first < np.repeat(owners, sizes)) & (left >= length))
        # Strings that overlap or touch within a piece become one range.
        which = np.searchsorted(ends, hit, "right")
        new = np.flatnonzero((np.diff(hit, prepend=-length - 1) > length) | (np.diff(which, prepend=-1) != 0))
        low, high = hit[new], hit[np.append(new[1:], len(hit))[: len(new)] - 1] + length
        piece = which[new]
        per_piece = np.bincount(piece, minlength=len(once))
        # A copy in a later document goes whole; one in the first document as far as its strings were found.
        whole = owner > owners[same]
        n = np.where(whole, 0, per_piece[same])
        pick = _ragged((np.cumsum(per_piece) - per_piece)[same], n)
        shift = np.repeat(begin - (ends - sizes)[same], n)
        rows = np.concatenate([row[whole], np.repeat(row, n)])
        lows = np.concatenate([begin[whole], low[pick] + shift])
        highs = np.concatenate([(begin + size)[whole], high[pick] + shift])
        return _ranges(table, rows, lows, highs)

    return run


def _deal_pieces(docs: DataFrame, id_col: str, text_col: str, length: int, bucket_keys: int, keep_col: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """The blocks of all documents, their pieces dealt to buckets, and the first bucket of single strings."""
    kept = F.col(keep_col) if keep_col else F.lit(None).cast("boolean")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"), kept.alias("row"))
    blocks = rows.mapInArrow(_blocks, T.StructType.fromDDL("ids array<bigint>, sizes array<bigint>, text binary").add("rows", T.ArrayType(rows.schema["row"].dataType)))
    blocks = saved(blocks.withColumn("block", F.monotonically_increasing_id()))
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    buckets = max(1, 2 * total // (length - PART + 1) // bucket_keys)
    string_buckets = 1 + total // (STRINGS * bucket_keys)

    def emit_keys(block: Block, row: dict) -> Iterator[dict]:
        block.cut()
        key, _ = block.keys()
        order, at, bucket = _by_bucket(key, buckets)
        if len(at):
            counts = [zstandard.compress(n.astype("<u4").tobytes()) for n in np.split(block.counts(key)[order], at[1:])]
            yield {"block": [row["block"]] * len(at), "bucket": bucket, "keys": [k.tobytes() for k in np.split(key[order], at[1:])], "counts": counts}

    types = {"block": pa.int64(), "bucket": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
    keys = blocks.mapInArrow(_of_blocks(length, emit_keys, types), "block bigint, bucket bigint, keys binary, counts binary")
    shared = keys.groupBy("bucket").applyInArrow(_shared_keys(bucket_keys * HEAVY_STRINGS), "block bigint, bucket bigint, shared binary, heavy binary")
    marks = shared.groupBy("block").agg(F.collect_list(F.struct("bucket", "shared", "heavy")).alias("marks"))

    pack_all = lambda xs: [zstandard.compress(x.astype("<i8").tobytes()) for x in xs]

    def emit_strings(block: Block, number: int, pieces: np.ndarray) -> Iterator[dict]:
        texts, owner, size, places, known = block.strings(pieces)
        if len(known):  # an earlier document of the block has them; those that overlap or touch become one range
            new = np.flatnonzero(np.diff(known, prepend=-length - 1) > length)
            last = known[np.append(new[1:], len(known)) - 1]
            yield {"block": [number], "bucket": [-1 - number], "owners": [None], "sizes": pack_all([last + length]), "begins": pack_all([known[new]]), "pieces": [None]}
        if texts:
            bucket = np.array([zlib.crc32(t) for t in texts], np.int64) % string_buckets
            order = np.argsort(bucket, kind="stable")
            at = np.flatnonzero(np.diff(bucket[order], prepend=-1) != 0)
            split = np.split(order, at[1:])
            first = np.cumsum(size) - size
            yield {
                "block": [number] * len(at), "bucket": buckets + bucket[order][at], "owners": pack_all(owner[p] for p in split), "sizes": pack_all(size[p] for p in split),
                "begins": pack_all(places[_ragged(first[p], size[p])] for p in split), "pieces": [zstandard.compress(b"".join(texts[i] for i in p.tolist())) for p in split],
            }

    def emit_pieces(block: Block, row: dict) -> Iterator[dict]:
        block.cut()
        key, common = block.keys()
        order, at, bucket = _by_bucket(key, buckets)
        marked = {m["bucket"]: m for m in row["marks"] or []}
        heavy = np.zeros(len(key), bool)
        for b, rows in zip(bucket.tolist(), np.split(order, at[1:]) if len(at) else []):
            for flags, c in ((common, "shared"), (heavy, "heavy")):
                if marked[b][c] is not None:
                    flags[rows] |= np.unpackbits(np.frombuffer(marked[b][c], np.uint8), count=len(rows)).astype(bool)
        use = np.flatnonzero(common[np.searchsorted(key, block.key)]) if len(key) else np.zeros(0, np.int64)
        # Copies of a piece in later documents of the block needn't travel: they go whole, see remove_repeats().
        sent = use[~block.copies(use)]
        if heavy.any():
            single = heavy[np.searchsorted(key, block.key[sent])]
            yield from emit_strings(block, row["block"], sent[single])
            sent = sent[~single]
        order, at, bucket = _by_bucket(block.key[sent], buckets)
        begin, size, owner = block.begin[sent], (block.end - block.begin)[sent], block.order[block.doc[sent]]
        pack = lambda x: pack_all(np.split(x[order], at[1:]))
        if len(at):
            pieces = [zstandard.compress(block.text[_ragged(begin[p], size[p])].tobytes()) for p in np.split(order, at[1:])]
            yield {"block": [row["block"]] * len(at), "bucket": bucket, "owners": pack(owner), "sizes": pack(size), "begins": pack(begin), "pieces": pieces}

    types = {"block": pa.int64(), "bucket": pa.int64()} | {c: pa.binary() for c in ("owners", "sizes", "begins", "pieces")}
    pieces = blocks.join(marks, "block", "left").mapInArrow(
        _of_blocks(length, emit_pieces, types), "block bigint, bucket bigint, owners binary, sizes binary, begins binary, pieces binary"
    )
    return blocks, pieces, buckets


def _find_repeats(docs: DataFrame, *, id_col: str, text_col: str, length: int, bucket_keys: int, keep_col: str | None) -> tuple[DataFrame, DataFrame]:
    """The blocks of all documents, and for each block the ranges of bytes to remove, as packed numbers."""
    blocks, pieces, buckets = _deal_pieces(docs, id_col, text_col, length, bucket_keys, keep_col)
    found = pieces.groupBy("bucket").applyInArrow(_search(length, buckets), "block bigint, lows binary, highs binary")
    return blocks, found.groupBy("block").agg(F.collect_list(F.struct("lows", "highs")).alias("ranges"))


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, whole_characters: bool = False, bucket_keys: int = BUCKET_KEYS, keep_col: str | None = None) -> DataFrame:
    """Cut repeated passages out of every document.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept``, the bytes that remain, and ``row``, which
    holds the column ``keep_col`` of the document, so that no join has to bring its other columns back. With
    ``whole_characters`` only characters that are covered in full go, so that ``kept`` stays text. Null texts count as
    empty, rows with one id do not remove each other's text, and those without an id count as last. ``bucket_keys`` sets
    how much one task gets at a time, not what is found.
    """
    blocks, ranges = _find_repeats(docs, id_col=id_col, text_col=text_col, length=length, bucket_keys=bucket_keys, keep_col=keep_col)
    row_type = blocks.schema["rows"].dataType.elementType

    def remove(block: Block, row: dict) -> Iterator[dict]:
        block.cut()
        key, common = block.keys()
        pieces = np.flatnonzero(common[np.searchsorted(key, block.key)]) if len(key) else np.zeros(0, np.int64)
        pieces = pieces[block.copies(pieces)]
        read = lambda c: [np.frombuffer(r[c], "<i8") for r in row["ranges"] or []]
        lows, highs = np.concatenate([block.begin[pieces], *read("lows")]), np.concatenate([block.end[pieces], *read("highs")])
        n = len(block.text)
        gone = np.cumsum(np.bincount(lows, minlength=n + 1) - np.bincount(highs, minlength=n + 1))[:n] > 0
        if whole_characters:
            starts = np.flatnonzero((block.text & 0xC0) != 0x80)
            if len(starts) and starts[0] == 0:
                gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff(starts, append=n))
        removed, spans, kept = [], [], []
        for a, b in zip(block.starts.tolist(), (block.starts + block.sizes).tolist()):
            mine = gone[a:b]
            removed.append(int(mine.sum()))
            spans.append(int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum()))
            kept.append(block.text[a:b][~mine].tobytes() if removed[-1] else block.data[a:b])
        for i in range(0, len(kept), 256):
            part = slice(i, i + 256)
            yield {"row": row["rows"][part], "id": block.ids[part], "n_bytes": block.sizes[part], "n_removed": removed[part], "n_spans": spans[part], "kept": kept[part]}

    types = {c: pa.int64() for c in ("id", "n_bytes", "n_removed", "n_spans")} | {"kept": pa.binary(), "row": to_arrow_type(row_type)}
    return blocks.join(ranges, "block", "left").mapInArrow(
        _of_blocks(length, remove, types), T.StructType.fromDDL("id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").add("row", row_type)
    )
