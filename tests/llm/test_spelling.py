"""Spelling variants against a comparison of every pair of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from rebalance.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts, shortest, least, ratio):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def _found(df):
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in df.collect()}


def test_every_pair_of_near_words_counts_once(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abÉ") for _ in range(r.randrange(1, 6))) for _ in range(1500)]
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "aab1aab-AAB ×÷", "aaaaa " * 3]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = _found(spelling.variants(docs, shortest=2, least=2, ratio=2))
    assert got == _expected(texts, 2, 2, 2)
    assert any(form for _, _, form, _, _ in got.values())


def test_forms_are_followed_to_the_last(spark):
    texts = ["banana " * 625, "bananna " * 125, "banannna " * 25, "banannnna " * 5, "cherries " * 5]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = _found(spelling.variants(docs))
    assert got == _expected(texts, 6, 5, 5)
    assert got["banannnna"][2:] == ("banannna", 25, "banana")


def test_odd_documents(spark, odd_docs, no_docs):
    texts = [r["text"] for r in odd_docs.select("text").collect()]
    assert _found(spelling.variants(odd_docs, least=1)) == _expected(texts, 6, 1, 5)
    assert spelling.variants(no_docs).count() == 0


def test_long_words(spark):
    long = ["".join("abc"[i * i % 3] for i in range(n)) for n in (61, 62, 63, 64, 65, 66, 67, 200)]
    words = long + [w[:30] + "z" + w[31:] for w in long] + [w + w[-1] for w in long] + [w[1:] for w in long]
    texts = [" ".join(words), " ".join(long), "x" * 200_000, "x" * 200_001]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = _found(spelling.variants(docs, least=1, ratio=2))
    assert got.pop("x" * 200_000) == (1, 1, None, None, "x" * 200_000) and got.pop("x" * 200_001)[1] == 1
    assert got == _expected(texts[:2], 6, 1, 2)
