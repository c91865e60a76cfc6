"""Byte-level BPE encoding and decoding over Arrow batches.

A byte-level tokenizer first cuts a text with its split pattern, which always
cuts before a space that a visible character follows, and merges bytes only
between cuts. The encoder below uses that: it cuts a text at those spaces, hands
each distinct word to the ``tokenizers`` library once per Python worker, and puts
the text's ids together from the stored results with NumPy. Texts are read whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words kept per worker, and the longest word kept (characters).
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64


def vocabulary_path(folder: str | None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_table() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes texts to ids and decodes ids to bytes; one per Python worker.

    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._pieces: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        data, starts, sizes = self.pieces()
        self.spaced = (sizes > 0) & (data[np.minimum(starts, len(data) - 1)] == ord(" "))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, joined by spaces, and append their ids to the store.

        Each word stands with the space before it, and has no other: an id that
        begins with a space begins the next word.
        """
        joined = [" " + " ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
        ids = np.concatenate([np.array(x, np.uint32) for x in self._whole(joined)])
        first, end = len(self.known), self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), np.uint32)])
        if first + len(words) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(len(words) + 1, len(self.starts)), np.int64)])
        self.ids[self.used : end] = ids
        self.starts[first : first + len(words)] = self.used + np.flatnonzero(self.spaced[ids])
        self.starts[first + len(words)] = end
        self.known.update(zip(words, range(first, first + len(words))))
        self.used = end

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        cut = [t.split(" ") for t in texts]
        new = set().union(*(c[1:] for c in cut)).difference(self.known)
        # Runs of white space are cut in another way, and long words seldom repeat:
        # texts with either, and those of one word, are encoded as they are.
        odd = {w for w in new if not w or len(w) > CACHED_LENGTH or w[0].isspace()}
        if new := list(new - odd):
            self._learn(new)
        whole = [i for i, c in enumerate(cut) if len(c) == 1 or odd and not odd.isdisjoint(c[1:])]
        skip = set(whole)
        heads = [i for i, c in enumerate(cut) if i not in skip and c[0]]
        encoded = dict(zip([*whole, *heads], map(np.uint32, self._whole([texts[i] for i in whole] + [cut[i][0] for i in heads]))))
        words = [w for i, c in enumerate(cut) if i not in skip for w in c[1:]]
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        begin = self.starts[at]
        ends = np.cumsum(self.starts[at + 1] - begin)
        sizes = np.diff(ends, prepend=0)
        ids = self.ids[np.repeat(begin - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        out, word, used = [], 0, 0
        for i, c in enumerate(cut):
            if i in skip:
                out.append(encoded[i])
                continue
            word += len(c) - 1
            end = int(ends[word - 1])
            out.append(np.concatenate([encoded[i], ids[used:end]]) if c[0] else ids[used:end])
            used = end
        return out

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of every id end to end, with each id's start and size."""
        if self._pieces is None:
            table = byte_table()
            model = json.loads(self.tokenizer.to_str())
            added = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
            size = max([*model["model"]["vocab"].values(), *added]) + 1
            parts = [b""] * size
            for token, i in model["model"]["vocab"].items():
                parts[i] = added[i] if i in added else bytes(table[c] for c in token)
            sizes = np.fromiter(map(len, parts), np.int64, size)
            self._pieces = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes
        return self._pieces

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes the ids stand for; a character split over ids comes back whole."""
        data, starts, sizes = self.pieces()
        n = sizes[ids]
        before = np.cumsum(n) - n
        return data[np.repeat(starts[ids] - before, n) + np.arange(int(n.sum()))].tobytes()

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Character spans [start, end) of the ids in ``text``.

        A byte belongs to the character it is part of, so the ids that share a
        split character all cover that character.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        n = self.pieces()[2][ids]
        end = np.cumsum(n)
        return character[end - n], character[end - 1] + 1


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """This worker's codec for a vocabulary file."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Token ids of every text: ``id``, ``ids`` and, if asked for, ``starts`` and ``ends``.

    Null and empty texts give empty lists. Repeated rows are encoded each on
    their own; other columns are left out, so their names cannot clash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    more = ", starts array<int>, ends array<int>" if offsets else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(vocabulary)
        for batch in batches:
            for part in _small(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = c.encode_all(texts)
                columns = {"id": part.column("id"), "ids": _lists(ids)}
                if offsets:
                    spans = [c.offsets(t, x) for t, x in zip(texts, ids)]
                    columns |= {"starts": _lists([a for a, _ in spans]), "ends": _lists([b for _, b in spans])}
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>{more}")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The bytes behind each list of ids: ``id`` and ``bytes``. A null list gives no bytes."""
    rows = encoded.select("id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(vocabulary)
        for batch in batches:
            out = [c.decode(np.array(x or [], np.int64)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "bytes": pa.array(out, pa.binary())})

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bytes binary")


def round_trip(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and report digests of both.

    Returns ``id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``. Null counts as the empty text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(vocabulary)
        for batch in batches:
            for part in _small(batch):
                n, ids_digest, text_digest = [], [], []
                for ids in c.encode_all([t or "" for t in part.column("text").to_pylist()]):
                    n.append(len(ids))
                    ids_digest.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    text_digest.append(hashlib.sha256(c.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column("id"), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": ids_digest, "decoded_sha256": text_digest}
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32))


def _small(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that a worker holds the ids of few texts at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
