"""Packing documents into training sequences of a fixed number of tokens, by best-two-fit.

A sequence is filled greedily with the longest pieces that still fit. Then its
smallest piece is replaced by two unpacked ones, if a pair fits the gap
that this opens more tightly.

Pieces of one length are interchangeable, so the packing is worked out on the
number of pieces of each length alone: at most ``capacity`` numbers, however
many documents there are. A filled sequence is repeated as long as its lengths
last, which gives a plan of a few thousand lines. The documents then take
their places in the plan in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebalance.llm.bpe import _lists, _small, codec
from rebalance.llm.skew import numbered, saved

SEPARATOR = 0  # the id after each document


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[s]`` pieces of each length ``s``, ``counts`` being of length ``capacity + 1``.

    Returns lines (length, first, last, sequence, offset): pieces ``first`` to
    ``last - 1`` of that length go to the sequences from ``sequence`` on, one
    each, at ``offset``.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    used = np.zeros_like(left)
    lines, sequence = [], 0
    while left.any():
        content = _fill(left, capacity)
        need = Counter(content)
        # The choice stays the same while every length it looked at lasts.
        times = max(1, min(int(left[s]) // n for s, n in need.items()))
        offset = 0
        for s in sorted(content, reverse=True):
            lines.append((s, int(used[s]), int(used[s]) + times, sequence, offset))
            used[s] += times
            left[s] -= times
            offset += s
        sequence += times
    return lines


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one sequence: greedy, then two for its smallest."""
    left = left.copy()
    content, gap = [], capacity
    while gap and len(fits := np.flatnonzero(left[: gap + 1])):
        s = int(fits[-1])
        n = min(int(left[s]), gap // s)
        content += [s] * n
        left[s] -= n
        gap -= s * n
    if not gap or not content:
        return content
    smallest = content[-1]
    room = gap + smallest
    have = np.flatnonzero(left[: room + 1])
    if len(have):
        # For each length, the longest other one that fits beside it.
        longest = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(room + 1), 0))
        other = longest[room - have]
        twin = (other == have) & (left[have] < 2)
        other[twin] = longest[np.maximum(have[twin] - 1, 0)]
        total = np.where(other > 0, have + other, 0)
        best = int(total.argmax())
        if total[best] > smallest:
            return [*content[:-1], int(have[best]), int(other[best])]
    return content


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, *, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, ended by ``SEPARATOR``, into pieces of at most ``capacity`` ids.

    Only longer documents are cut. All their pieces are full but the first,
    which takes what is left over. Null counts as the empty text, which still
    gives one piece: the separator. Returns ``id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if asked for, the ``ids``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(vocabulary)
        for batch in batches:
            for part in _small(batch):
                row, piece, start, ids = [], [], [], []
                for i, found in enumerate(c.encode_all([t or "" for t in part.column("text").to_pylist()])):
                    full = np.append(found, np.uint32(SEPARATOR)).astype("<u4")
                    first = len(full) % capacity or capacity
                    for k, at in enumerate([0, *range(first, len(full), capacity)]):
                        row.append(i)
                        piece.append(k)
                        start.append(at)
                        ids.append(full[at : at + capacity] if k else full[:first])
                columns = {
                    "id": part.column("id").take(pa.array(row, pa.int64())),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns | ({"ids": _lists(ids)} if with_ids else {}))

    kind = rows.schema["id"].dataType.simpleString()
    more = ", ids array<int>" if with_ids else ""
    return rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{more}")


def pack(pieces: DataFrame, capacity: int = 2048, *, order: tuple[str, ...] = ("id", "piece")) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, without gaps from 0.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its columns are kept,
    and ``order`` names some that are unique together. An empty table
    stays empty.
    """
    pieces = saved(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    lines = np.array(plan(counts, capacity), np.int64).reshape(-1, 5)
    lines = lines[np.lexsort((lines[:, 1], lines[:, 0]))]
    ranked = numbered(pieces, "length", list(order), "_rank")
    # Places of a length are sorted by their first rank; ranks stay below 2 ** 48.
    keys = (lines[:, 0] << 48) + lines[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            line = lines[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            columns = {c: batch.column(c) for c in batch.schema.names if c != "_rank"}
            yield pa.RecordBatch.from_pydict(
                columns | {"sequence_id": pa.array(line[:, 3] + rank - line[:, 1]), "offset": pa.array(line[:, 4])}
            )

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)
