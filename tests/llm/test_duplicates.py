"""Near-duplicates, repeated passages and components against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from rebalance.llm import run_index, simhash, suffix_dedup
from rebalance.llm.components import components


def _groups(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            low = min(label[j] for j in range(n) if linked(i, j))
            changed |= low != label[i]
            label[i] = low
    return label


@pytest.mark.parametrize("seed", range(6))
def test_links_join_all_close_fingerprints(seed):
    r = np.random.default_rng(seed)
    n = 150
    prints = r.integers(0, 2**63, 6, dtype=np.uint64)[r.integers(0, 6, n)]
    for _ in range(6):
        prints = prints ^ np.where(r.random(n) < 0.6, np.uint64(1) << r.integers(0, 64, n).astype(np.uint64), np.uint64(0))
    bucket = r.integers(0, 3, n)
    order = np.lexsort((simhash.gray_rank(prints), bucket))
    bucket, prints = bucket[order], prints[order]
    found = simhash.link(bucket, prints, 4)
    wanted = _groups(n, lambda i, j: bucket[i] == bucket[j] and int(prints[i] ^ prints[j]).bit_count() <= 4)
    assert [list(found).index(x) for x in found] == [wanted.index(x) for x in wanted]


@pytest.mark.parametrize("most", [5, 40, 4096])
def test_large_buckets_are_dealt_out_without_losing_links(spark, most):
    r = np.random.default_rng(most)
    prints = r.integers(0, 2**63, 5, dtype=np.uint64)[r.integers(0, 5, 300)]
    for _ in range(7):
        prints = prints ^ np.where(r.random(300) < 0.7, np.uint64(1) << r.integers(0, 64, 300).astype(np.uint64), np.uint64(0))
    prints = np.unique(prints)
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node bigint, fingerprint bigint")
    wanted = _groups(len(prints), lambda i, j: int(prints[i] ^ prints[j]).bit_count() <= 4)
    found = {x["node"]: x["component"] for x in components(simhash.links(rows, 4, most)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == wanted and 5 < len(set(wanted)) < len(prints)


def test_near_duplicates(spark, odd_docs, no_docs):
    random.seed(1)
    texts = []
    for _ in range(12):
        words = [f"w{random.randrange(5000)}" for _ in range(300)]
        for edits in range(4):
            texts.append(" ".join(words))
            words[random.randrange(300)] = "changed"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [simhash.fingerprint(t.encode()) for t in texts]
    wanted = _groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    found = {r["id"]: r["component"] for r in simhash.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == wanted and len(set(wanted)) < len(texts)
    odd = {r["id"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert odd[7]["component"] == 1 and odd[3]["component"] == 2 == odd[4]["component"] and odd[3]["fingerprint"] == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("seed", range(30))
def test_index_finds_the_first_owner(seed):
    r = np.random.default_rng(seed)
    length, base = int(r.choice([7, 13, 20, 50])), r.integers(0, int(r.choice([1, 2, 4])), 300).astype(np.uint8)
    texts = []
    for _ in range(int(r.integers(1, 12))):
        begin = int(r.integers(0, 150))
        texts.append(base[begin : begin + int(r.integers(length, length + 60))].copy())
        texts[-1][r.integers(0, length)] = r.integers(0, 4)
    owners, sizes = np.sort(r.integers(0, 6, len(texts))), np.array([len(t) for t in texts])
    first = {}
    for text, owner in zip(texts, owners):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length].tobytes(), owner)
    found = run_index.first_owners(run_index.build(np.concatenate(texts), sizes, owners, length), sizes)
    for text, end in zip(texts, np.cumsum(sizes)):
        for i in range(len(text) - length + 1):
            assert found[end - len(text) + i] == first[text[i : i + length].tobytes()]


def _without_repeats(rows, length=50):
    """Brute force: (id, text) to the bytes that stay."""
    first = {}
    for i, text in rows:
        for k in range(len(text) - length + 1):
            s = text[k : k + length]
            first[s] = min(i, first.get(s, i))
    out = []
    for i, text in rows:
        gone = set()
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < i:
                gone.update(range(k, k + length))
        out.append((i, bytes(c for k, c in enumerate(text) if k not in gone)))
    return out


@pytest.mark.parametrize("block_bytes", [2000, 4_000_000])
def test_repeated_passages(spark, monkeypatch, block_bytes):
    random.seed(block_bytes)
    letters = ["a", "b", "ß", "漢", " ", "\0"]
    pool = ["".join(random.choices(letters, k=random.randrange(20, 120))) for _ in range(25)]
    rows = [(i // 2 * 2 if i % 9 == 0 else i, "".join(random.choices(pool, k=random.randrange(0, 6))) + "z" * random.randrange(0, 90)) for i in range(80)]
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = suffix_dedup.remove_repeats(docs).collect()
    assert sorted((r["id"], bytes(r["kept"])) for r in found) == sorted(_without_repeats([(i, t.encode()) for i, t in rows]))
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in found)
    for r in suffix_dedup.remove_repeats(docs, whole_characters=True).collect():
        bytes(r["kept"]).decode()


@pytest.mark.parametrize("partitions", [1, 5])
def test_phrase_in_most_documents_is_dealt_out(spark, partitions):
    random.seed(partitions)
    some = lambda n: "".join(random.choices("abcdefghij", k=n))
    phrase, licence = some(30), some(90)
    rows = [(i // 2 if i % 7 == 0 else i, some(60) + random.choice([phrase, licence, licence * 2]) + some(60)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(partitions)
    found = suffix_dedup.remove_repeats(docs, bucket_keys=200).collect()
    assert sorted((r["id"], bytes(r["kept"])) for r in found) == sorted(_without_repeats([(i, t.encode()) for i, t in rows]))
    # No bucket gets a piece from most of the documents.
    _, pieces, first_of_strings = suffix_dedup._deal_pieces(docs, "doc_id", "text", 50, 200)
    sent = [(r["bucket"], len(zstandard.decompress(r["owners"])) // 8) for r in pieces.filter("bucket >= 0").collect()]
    most = Counter()
    for bucket, n in sent:
        most[bucket] += n
    assert max(n for b, n in most.items() if b < first_of_strings) < 200
    assert max(n for b, n in most.items() if b >= first_of_strings) < 200 * suffix_dedup.STRINGS


def test_repeats_of_odd_rows(odd_docs, no_docs):
    found = {r["id"]: r for r in suffix_dedup.remove_repeats(odd_docs).collect()}
    assert found[7]["kept"] == b"" and found[1]["n_removed"] == 0 and found[9]["n_removed"] == 0 and found[2]["n_bytes"] == 0
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_long_runs_of_one_character_are_dealt_out(spark):
    rows = [(i, f"{i:05d}" + "-" * (3000 + i) + f"{i:05d}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    found = suffix_dedup.remove_repeats(docs, bucket_keys=5000, keep_col="text").collect()
    assert sorted((r["id"], bytes(r["kept"])) for r in found) == _without_repeats([(i, t.encode()) for i, t in rows])
    assert all(r["row"] == rows[r["id"]][1] for r in found)
    _, pieces, first_of_strings = suffix_dedup._deal_pieces(docs, "doc_id", "text", 50, 5000)
    sent = [(r["bucket"], sum(np.frombuffer(zstandard.decompress(r["sizes"]), "<i8"))) for r in pieces.filter("bucket >= 0").collect()]
    assert max((n for b, n in sent if b < first_of_strings), default=0) < 5000 * suffix_dedup.HEAVY_STRINGS
