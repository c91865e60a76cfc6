"""The BPE codec against both tokenizer libraries, and packing against the rules of a packing."""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from rebalance.llm import bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", " ", "  ", " a", "a ", "two  spaces\n\n and lines \n", "a\x1cb \x85  x", "<|endoftext|> is text", "don't 'sx ''s",
    "漢字😀 " * 20, "x" * 3000 + " y", "1²३٣ ½", "﻿a​ b　 c", "é́ ́a b",
]


@pytest.fixture(scope="module")
def reference(vocabulary):
    with open(vocabulary.replace(".json", ".tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_and_decode_to_the_text(vocabulary, reference):
    codec = bpe.Codec(vocabulary)
    for texts in (TEXTS, TEXTS[::-1]):  # the second time, words are known
        for text, ids in zip(texts, codec.encode_all(texts)):
            assert list(ids) == reference.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_words_are_forgotten_when_there_are_too_many(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 3)
    codec = bpe.Codec(vocabulary)
    for text in ("one two three four five", "six seven one two", "two six nine"):
        assert list(codec.encode(text)) == reference.encode_ordinary(text)


def test_offsets_of_split_characters(vocabulary):
    codec = bpe.Codec(vocabulary)
    text = "漢 a"
    starts, ends = codec.offsets(text, codec.encode(text))
    assert starts[0] == 0 and ends[-1] == len(text)
    assert {text[a:b] for a, b in zip(starts, ends)} == {"漢", " a"}


def test_tables_with_odd_rows(spark, odd_docs, no_docs, vocabulary):
    encoded = bpe.encode(odd_docs, vocabulary, offsets=True)
    decoded = {r["id"]: bytes(r["bytes"]) for r in bpe.decode(encoded, vocabulary).collect()}
    assert decoded == {r["doc_id"]: (r["text"] or "").encode() for r in odd_docs.collect()}
    assert bpe.round_trip(odd_docs, vocabulary).count() == odd_docs.count()
    assert bpe.round_trip(no_docs, vocabulary).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_plan_places_every_piece_once(seed):
    random = np.random.default_rng(seed)
    capacity = int(random.integers(5, 60))
    counts = np.bincount(random.integers(1, capacity + 1, int(random.integers(1, 3000))), minlength=capacity + 1)
    filled, seen = defaultdict(int), defaultdict(list)
    for length, first, last, sequence, offset in sorted(packing.plan(counts, capacity), key=lambda x: x[4]):
        seen[length] += range(first, last)
        for i in range(last - first):
            assert filled[sequence + i] == offset
            filled[sequence + i] += length
    assert all(sorted(seen[s]) == list(range(n)) for s, n in enumerate(counts) if n)
    assert max(filled.values()) <= capacity


def test_two_pieces_replace_the_smallest():
    # Greedy takes 6 and 3 and leaves a gap of 1; 2 and 2 fill the gap that 3 leaves.
    counts = np.zeros(11, int)
    counts[[6, 3]] = 1
    counts[2] = 2
    first = [length for length, _, _, sequence, _ in packing.plan(counts, 10) if sequence == 0]
    assert sorted(first) == [2, 2, 6]


def test_packed_documents(odd_docs, no_docs, vocabulary):
    pieces = packing.token_pieces(odd_docs, vocabulary, 256, with_ids=True)
    assert {r["length"] for r in pieces.filter("piece > 0").collect()} == {256}
    rows = packing.pack(pieces, 256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["id"]].append(r["piece"])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(documents) == 9
    assert packing.pack(packing.token_pieces(no_docs, vocabulary, 256), 256).count() == 0
