"""Benchmark passages in documents against a search of every window in every document. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from rebalance.llm import decontaminate


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _search(texts, items, window):
    out = []
    for text in texts:
        words, hit, found, longest = _words(text), set(), set(), 0
        for name, item in items:
            item = _words(item)
            need = min(window, len(item))
            for s in range(len(item) - need + 1 if need else 0):
                for p in range(len(words) - need + 1):
                    n = 0
                    while s + n < len(item) and p + n < len(words) and item[s + n] == words[p + n]:
                        n += 1
                    if n >= need:
                        found.add(name)
                        hit.update(range(p, p + need))
                        longest = max(longest, n)
        out.append((len(words), len(hit), sorted(found, key=lambda x: (x is None, str(x))), longest))
    return out


def _random_text(r, letters, most):
    return " ".join(r.choice(letters) for _ in range(r.randrange(most)))


def _rows(found):
    rows = sorted(found.collect(), key=lambda r: r["id"])
    for r in rows:
        assert (r["place"] is None) == (r["longest"] == 0)
    return [(r["n_words"], sum(s["end"] - s["begin"] for s in r["spans"]), r["items"], r["longest"]) for r in rows]


@pytest.mark.parametrize("seed", range(60))
def test_windows_and_longest_matches(seed):
    r = random.Random(seed)
    window, letters = r.choice([1, 2, 3, 5, 10]), "ABCDEFGH"[: r.choice([2, 3, 8])]
    texts = [_random_text(r, letters, 60) for _ in range(8)]
    items = [(r.randrange(5), _random_text(r, letters, 25)) for _ in range(5)]
    held = decontaminate.Items([(name, text.encode()) for name, text in items], window)
    before = [{"spans": [], "items": [], "longest": 0, "place": None}] * len(texts)
    found = decontaminate._judge([held.numbers(t.encode()) for t in texts], held, before)
    got = [(f["n_words"], sum(e - b for b, e in f["spans"]), sorted(f["found"]), f["longest"]) for f in found]
    assert got == _search(texts, items, window)


@pytest.mark.parametrize("block_chars", [10**9, 60])
def test_items_in_one_block_or_several(spark, block_chars):
    r = random.Random(5)
    texts = [_random_text(r, "ABC", 80) for _ in range(30)] + ["", None, "Ünïcödé-漢字 x", "a.b,c\x00a b c"]
    items = [(i % 9, _random_text(r, "ABC", 20)) for i in range(10)] + [(20, None), (21, "漢字 X"), (None, "a b c a b"), (22, ", .")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    assert _rows(decontaminate.find(docs, bench, window=5, block_chars=block_chars)) == _search(texts, items, 5)


def test_affected_documents_go_and_others_keep_all_columns(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(1, "on the mat and looked at the rain outside for a while"), (2, None)], "item_id int, text string")
    kept = decontaminate.remove(odd_docs, bench)
    assert kept.columns == odd_docs.columns
    assert sorted(kept.toPandas()["doc_id"].fillna(-1)) == [-1, 2, 3, 4, 5, 6, 9]
    assert decontaminate.find(no_docs, bench).count() == 0
    assert decontaminate.remove(odd_docs, bench.limit(0)).count() == odd_docs.count()


def test_texts_larger_than_a_slice_or_a_shard(monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE_BYTES", 7)
    text = "one two, three-four five sixseveneightnine ten"
    assert [w for part in decontaminate.word_slices(text.encode()) for w in part] == [w.encode() for w in _words(text)]
