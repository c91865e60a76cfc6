"""Quality, personal data, fingerprints, addresses and toxicity. All texts and numbers are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebalance.llm import pii, quality, toxicity, urls, winnowing

PROVEN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _proven(text: str) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PROVEN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and _luhn(digits)) or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), rank, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_proven_spans_match_a_plain_search(spark):
    random.seed(5)
    parts = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "255.256.1.1", "0010.1.1.1", "4539 1488 0343 6467", "4539148803436467", "-", " ", "+1 (555) 010-9999", "+", "7", "é漢😀", "x.y-z", "\n"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 14))) for _ in range(400)]
    rows = pii.find(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    for r in rows:
        assert [(s["start"], s["end"], s["kind"]) for s in r["spans"] if s["kind"] in PROVEN] == _proven(r["text"])


def test_checks_and_context_add_spans(spark):
    texts = {
        "account": "Transfer to GB82 WEST 1234 5698 7654 32 today.",
        "wrong sum": "Transfer to GB82 WEST 1234 5698 7654 33 today.",
        "call": "Please call 555-010-9999 now",
        "no word": "The part is 555-010-9999 now",
    }
    found = {r["id"]: pii.mask(r_df).first()["text"] for r, r_df in ((r, pii.find(spark.createDataFrame([(r["id"], r["text"])], "id string, text string"))) for r in spark.createDataFrame(list(texts.items()), "id string, text string").collect())}
    assert found["account"] == "Transfer to <IBAN> today." and found["call"] == "Please call <LOCAL_PHONE> now"
    assert found["wrong sum"] == texts["wrong sum"] and found["no word"] == texts["no word"]


def test_many_spans_in_one_text(spark):
    # Made-up addresses and numbers, with letters outside the basic plane to shift places.
    parts = [f"\U0001F600 user{i}@mail.example, call 555-010-{i:04d} or +1 555 010 {i:04d}" for i in range(700)]
    text = " ".join(parts)
    found = pii.find(spark.createDataFrame([(1, text)], "id int, text string"))
    spans = found.first()["spans"]
    assert [(s["start"], s["end"], s["kind"]) for s in spans if s["kind"] in PROVEN] == _proven(text)
    local = [text[s["start"] : s["end"]] for s in spans if s["kind"] == "local_phone"]
    assert local == [f"555-010-{i:04d}" for i in range(700)]
    assert pii.mask(found).first()["text"] == " ".join(["\U0001F600 <EMAIL>, call <LOCAL_PHONE> or <PHONE>"] * 700)


def test_overlapping_spans_are_masked_as_one(spark):
    docs = spark.createDataFrame([(1, "see 10.0.0.1@mail.example now")], "id int, text string")
    found = pii.find(docs)
    assert [s["kind"] for s in found.first()["spans"]] == ["email", "ip"]
    assert pii.mask(found).first()["text"] == "see <EMAIL> now"


def test_personal_data_in_odd_rows(spark, odd_docs, no_docs):
    runs = spark.createDataFrame([(1, "1-" * 60_000), (2, "a" * 200_000 + "@"), (3, "1." * 60_000), (4, "+1" * 50_000)], "doc_id bigint, text string")
    assert pii.mask(pii.find(runs)).count() == 4
    rows = pii.mask(pii.find(odd_docs)).collect()
    assert len(rows) == odd_docs.count() and all(not r["spans"] for r in rows)
    assert pii.find(no_docs).count() == 0


def _base(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_a_plain_count(spark, odd_docs, no_docs):
    random.seed(2)
    texts = ["".join(random.choices(["the ", "a", " ", "\n", "b c d e f g h i ", "# ", "é ", "|\t"], k=random.randrange(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality.judge(docs).collect():
        assert tuple(r[c] for c in names) == _base(texts[r["id"]])
    odd = quality.judge(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r["kept"] for r in odd if r["n_words"] == 0)
    assert quality.judge(no_docs).count() == 0


def test_text_unlike_its_language_is_dropped(spark):
    random.seed(3)
    words = quality.COMMON["en"] * 2 + ["house", "river", "morning", "walk", "quiet", "under"]
    prose = [" ".join(random.choices(words, k=200)) for _ in range(60)]
    junk = [" ".join(w + "$$$" for w in random.choices(words, k=200)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id int, text string, lang string")
    kept = {r["id"] for r in quality.judge(docs).filter("kept").collect()}
    assert kept == set(range(60))


def test_short_junk_is_dropped(spark):
    random.seed(9)
    words = quality.COMMON["en"] * 2 + ["house", "river", "morning", "walk", "quiet", "under"]
    prose = [" ".join(random.choices(words, k=60)) for _ in range(100)]
    junk = [" ".join(w + " |" * (i % 2) for i, w in enumerate(random.choices(words, k=40))) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id int, text string, lang string")
    assert {r["id"] for r in quality.judge(docs).filter("kept").collect()} == set(range(100))


def test_rare_languages_are_checked_too(spark):
    random.seed(8)
    words = ["talo", "joki", "aamu", "ja", "on", "se"]
    rare = [" ".join(random.choices(words, k=200)) for _ in range(8)] + [" ".join(w + "$$$" for w in random.choices(words, k=200))]
    common = " ".join(random.choices(quality.COMMON["en"], k=60))
    docs = spark.range(30_000).select("id", F.lit(common).alias("text"), F.lit("en").alias("lang"))
    docs = docs.union(spark.createDataFrame([(-i, t, "fi") for i, t in enumerate(rare, 1)], "id bigint, text string, lang string"))
    found = quality.judge(docs, id_col="id").filter("id < 0").collect()
    assert {r["id"]: r["kept"] for r in found} == {-i: i < 9 for i in range(1, 10)}


def test_distance_of_histograms(spark):
    row = spark.range(1).select(
        quality.distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("far"),
        quality.distance(F.array(F.lit(0.5), F.lit(0.5)), F.array(F.lit(0.5), F.lit(0.5))).alias("same"),
    ).first()
    assert row["far"] == pytest.approx(1) and row["same"] == 0


def test_winnowing_chooses_the_rightmost_smallest(spark):
    random.seed(4)
    texts = [" ".join(random.choices("abc", k=n)) for n in range(0, 40)]
    rows = winnowing.winnow(spark.createDataFrame([(t,) for t in texts], "text string"), k=2, window=4)
    rows = rows.select("text", winnowing.places(F.col("fingerprint")).alias("at"), F.transform(F.col("fingerprint"), lambda x: F.shiftright(x, 27)).alias("hash")).collect()
    value = {}
    for r in rows:  # equal grams have equal hashes
        words = r["text"].split()
        for at, h in zip(r["at"], r["hash"]):
            assert value.setdefault(tuple(words[at : at + 2]), h) == h
    for r in rows:
        words = r["text"].split()
        grams = [tuple(words[i : i + 2]) for i in range(max(len(words) - 1, min(1, len(words))))]
        for i in range(max(1, len(grams) - 3) if grams else 0):
            window = range(i, min(i + 4, len(grams)))
            chosen = [j for j in window if j in r["at"]]
            assert chosen  # the guarantee: no window without a choice
            known = [(value[grams[j]], -j) for j in window if grams[j] in value]
            assert -min(known)[1] in r["at"]


def test_short_texts_and_scripts_without_spaces(spark, odd_docs, no_docs):
    pairs = [("the quick brown fox jumps over it", "the quick brown fox jumps far up"), ("漢字仮名交文日本語表記" * 8, "漢字仮名交文日本語表記" * 6 + "別"), ("", " "), ("ab", "ab")]
    rows = spark.createDataFrame(pairs, "text string, other string")
    rows = winnowing.winnow(winnowing.winnow(rows, short=200), "other", "other_fingerprint", short=200)
    near = [r[0] for r in rows.select(winnowing.likeness(winnowing.hashes(F.col("fingerprint")), winnowing.hashes(F.col("other_fingerprint")))).collect()]
    assert 0.3 < near[0] < 1 and 0.3 < near[1] < 1 and near[2:] == [1, 1]
    assert winnowing.winnow(odd_docs, short=200).count() == odd_docs.count() and winnowing.winnow(no_docs).count() == 0


def test_addresses(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    wanted = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://net?x://y": ("net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(wanted)], "page_id int, url string, host string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge(pages, rules).collect()}
    assert [found[i] for i in range(len(wanted))] == list(wanted.values())
    assert urls.judge(pages.limit(0), rules).count() == 0


def test_templates_with_bad_labels_are_rejected(spark):
    rows = [f"http://shop.test/{a}/{i}" for a in ("bad", "worse", "unknown") for i in range(60)] + [f"http://shop.test/rare{a}/{i}" for a in "abc" for i in range(2)]
    rows += [f"http://news.test/{a}/{i}.html" for a in ("x", "y") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    found = urls.judge(pages, {"shop.test/bad/": "block", "shop.test/worse/": "block", "news.test/x/": "allow"}).withColumn("branch", F.split("path", "/")[1])
    blocked = {r["branch"] for r in found.filter("verdict = 'block'").select("branch").distinct().collect()}
    assert blocked == {"bad", "worse", "rarea", "rareb", "rarec"}  # not what has no labels but pages enough
    assert found.filter("verdict = 'block'").select("template").distinct().count() == 1


def test_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    rows = [f"http://{host}.test/{a}/{i}" for host, n in (("small", 6), ("large", 90)) for a in ("de", "en", "fr") for i in range(n)]
    rows += [f"http://large.test/it/{i}" for i in range(3)] + [f"http://good.test/{i}" for i in range(90)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    found = urls.judge(pages, {"small.test/de/": "block", "large.test/de/": "block", "good.test/": "allow"})
    assert found.filter("verdict = 'block'").select(F.split("path", "/")[1]).distinct().collect() == [("de",)]


def test_rules_that_only_block_leave_other_pages_alone(spark):
    rows = [f"http://{host}/{a}/{i}" for host in ("a.net", "b.org", "c.org") for a in ("de", "en") for i in range(40)] + [None, "http://d.net", "x"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    found = urls.judge(pages, {"net/": "block", "c.org/de/": "block"})
    blocked = {(r["host"], r["path"].split("/")[1] if r["path"] else "") for r in found.filter("verdict = 'block'").collect()}
    assert blocked == {("a.net", "de"), ("a.net", "en"), ("c.org", "de")} and found.count() == len(rows)


def test_labelled_addresses_reject_a_template_of_long_paths(spark):
    path = "all/new/1/x/y"
    shop = [f"http://shop.test/{a}/{path}/{b}/{i}" for a in ("toys", "books") for b in ("spam", "good") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate([*shop, *shop[:3], "http://shop.test/" + "y/" * 3000])), "page_id int, url string")
    known = [(f"http://shop.test/toys/{path}/{b}/{i}", b == "spam") for b in ("spam", "good") for i in range(1000, 1060)] + [(None, True), ("http://shop.test/", None)]
    found = urls.judge(pages, {}, spark.createDataFrame(known, "url string, bad boolean"))
    assert {r["path"].rsplit("/", 1)[0] for r in found.filter("verdict = 'block'").collect()} == {f"/toys/{path}/spam"}
    assert found.count() == len(shop) + 4


def test_toxicity_finds_unseen_misspellings(spark, odd_docs, no_docs):
    random.seed(7)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "ra", "po"]
    def text(*insults):
        words = ["".join(random.choices(syllables, k=3)) for _ in range(60)]
        for w in insults:
            words[random.randrange(60)] = w
        return " ".join(words)

    bad = ["grumblefoot", "wretchling", "snotgoblin"]
    rows = [(i, text(*random.choices(bad, k=2)) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(800)]
    docs, labels = spark.createDataFrame(rows, "doc_id int, text string, label int"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id int, toxic int")
    model = toxicity.fit(docs, labels)
    score = model.scorer()
    assert np.mean([score(text("grumblefoott", "wretchlings")) > 0.3 for _ in range(50)]) > 0.9
    assert np.mean([score(text()) > 0.3 for _ in range(50)]) < 0.1
    scores = toxicity.score(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels)).count() == 0


def test_toxicity_trains_on_a_bounded_sample(spark):
    texts = [f"one one two three four only{i}" for i in range(150)] + [" ".join(f"long{j}" for j in range(200)), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(151)] + [(3, 1), (4, None)], "doc_id int, toxic int")
    found = toxicity.gather(toxicity.bags(docs, labels), most_pairs=500, most_words=3)
    assert len(found.labels) == 100 and set(found.total) == {6}  # the long text alone has over a hundredth of the bound
    assert found.known == [b"four", b"one", b"three"]  # equally common, so by name
    assert sorted(zip(found.doc, found.word, found.times)) == [(d, w, 1 + (w == 1)) for d in range(100) for w in range(3)]
