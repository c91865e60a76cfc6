"""Grouping spelling variants: each word's near words, and the common form that it is taken for.

Two words are near if one inserted, deleted or replaced character tells them apart. They are found through a permuterm
index: every word is marked at its end, and all rotations of it are sorted. Rotations that agree but for their last
character are a prefix range, and hold the words that differ in that one character; the word that lacks the character
is the prefix itself. A range has at most one word for each character of the alphabet, however large the vocabulary. It is
scanned once, and tells each of its words how many others there are and which is the most frequent, so pairs of words are
never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebalance.llm.skew import saved

LETTERS = "A-Za-zÀ-ÿ"
END = "$"  # marks a word's end; no word has it
LONG = 64
PRIME, BASE = (1 << 127) - 1, int.from_bytes(b"rotated letters")
COUNTED_WORDS = 500_000  # distinct words that a task counts before it passes them on


def word_counts(docs: DataFrame, *, text_col: str = "text", shortest: int = 6) -> DataFrame:
    """How often each run of at least ``shortest`` letters occurs: ``word`` (A to Z lower-cased) and ``n``."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(words: Counter) -> pa.RecordBatch:
        lower = [w.encode().lower().decode() for w in words]  # bytes: only A to Z change
        return pa.RecordBatch.from_pydict({"word": lower, "n": pa.array(words.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                words.update(run_of_letters.findall(text.as_py() or ""))
                if len(words) > COUNTED_WORDS:
                    yield counted(words)
                    words = Counter()
        if words:
            yield counted(words)

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _long_prefixes(words: DataFrame) -> DataFrame:
    """The entries of words with ``LONG`` letters or more.

    Rotations of very long words would take a square of their length. Prefixes of over ``LONG`` characters are therefore given by a
    fingerprint (``x * BASE ** length + y`` for ``x`` followed by ``y``), which follows from one rotation to the next.
    """

    def prefixes(word: str) -> Iterator[tuple[str, bool, bool]]:
        codes = [ord(c) + 1 for c in word]
        whole = 0
        for c in codes:
            whole = (whole * BASE + c) % PRIME
        inverse, power, head, before = pow(BASE, -1, PRIME), pow(BASE, len(codes), PRIME), 0, 0
        left, size = 1, len(word)
        yield f"{whole * BASE % PRIME:x}", False, False
        for i, c in enumerate(codes):
            longer = (head * BASE + c) % PRIME
            power = power * inverse % PRIME
            after = (whole - longer * power) * BASE  # the letters after this one, and the end
            if size > LONG:
                skipped = f"{(after * left + head) % PRIME:x}"
            else:
                skipped = word[i + 1 :] + END + word[:i]
            yield skipped, True, c != before
            left = left * BASE % PRIME
            yield f"{(after * left + longer) % PRIME:x}", False, False
            head, before = longer, c

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, n, word in zip(*(batch.column(c).to_pylist() for c in ("number", "n", "word"))):
                for part in batched(prefixes(word), 10_000):
                    prefix, skips, may_lack = zip(*part)
                    yield pa.RecordBatch.from_pydict({
                        "number": [number] * len(part), "n": [n] * len(part), "prefix": prefix, "skips": skips, "may_lack": may_lack,
                    })

    return words.mapInArrow(run, "number bigint, n bigint, prefix string, skips boolean, may_lack boolean")


def _prefixes(words: DataFrame) -> DataFrame:
    """Every rotation as the prefix that it is, and as the one without its last character."""
    marked = F.concat("word", F.lit(END))
    turns = F.sequence(F.lit(1), F.length(marked))
    rotations = F.transform(turns, lambda i: F.concat(F.substr(marked, i + 1), F.substr(marked, F.lit(1), i)))
    rows = words.filter(F.length("word") < LONG).select("number", "n", F.explode(rotations).alias("rotation"))
    last = F.substring("rotation", -1, 1)
    # Of a doubled letter, either may be missing: only the first is counted, so that no pair counts twice.
    first_of_run = last != F.substring("rotation", -2, 1)
    skips = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("prefix"), F.lit(True).alias("skips"), first_of_run.alias("may_lack"))
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit(False).alias("skips"), F.lit(False).alias("may_lack"))
    short = rows.select("number", "n", F.inline(F.when(last == END, F.array(whole)).otherwise(F.array(whole, skips))))
    return short.unionByName(_long_prefixes(words.filter(F.length("word") >= LONG)))


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: its ``number``, ``n_near``, and ``near``, the ``number`` and ``n`` of the most frequent.

    ``words`` has distinct words with a ``number`` and ``n`` each. Ties go to the smallest number.
    """
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda c: F.count_if(c).over(group)
    entry = F.struct("number", "n")
    scanned = _prefixes(words).select(
        "number",
        F.when(F.col("skips"), total(F.col("skips")) - 1 + F.when(F.col("may_lack"), total(~F.col("skips"))).otherwise(0))
        .otherwise(total(F.col("may_lack"))).alias("n_near"),
        F.nth_value(entry, 1).over(ranked).alias("one"), F.nth_value(entry, 2).over(ranked).alias("two"),
    )
    near = F.when(F.col("one.number") == F.col("number"), F.col("two")).otherwise(F.col("one"))
    best = F.max_by(near, F.struct(near["n"], -near["number"])).alias("near")
    return scanned.filter("n_near > 0").groupBy("number").agg(F.sum("n_near").alias("n_near"), best)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``number`` to the last: ``number`` and ``root``. Each round doubles the steps taken."""
    now = saved(forms.select("number", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not now.filter("moved").isEmpty():
        further = now.select(F.col("number").alias("root"), F.col("root").alias("next"))
        now = saved(now.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return now.select("number", "root")


def variants(docs: DataFrame, *, text_col: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of at least ``shortest`` letters and ``least`` occurrences, with the form that it is a variant of.

    A word's ``form`` is its most frequent near word (ties: the first in code-point order), if that is at least ``ratio`` times as
    frequent; else null. Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n``, and ``root``, the last form that following forms
    leads to, or the word itself. Null and empty texts have no words, repeated rows count each time, and a corpus without
    words gives no rows.
    """
    words = word_counts(docs, text_col=text_col, shortest=shortest).filter(F.col("n") >= least)
    # Numbers that are in the words' order stand for them, so that rotations needn't carry their word.
    words = saved(words.repartitionByRange("word").sortWithinPartitions("word").withColumn("number", F.monotonically_increasing_id()))
    near = saved(near_words(words))
    forms = near.join(words.select("number", "n"), "number").filter(F.col("near.n") >= ratio * F.col("n")).select("number", F.col("near.number").alias("form"))
    links = forms.join(_roots(forms), "number")
    name = lambda c: words.select(F.col("number").alias(c), F.col("word").alias(f"{c}_word"), F.col("n").alias(f"{c}_n"))
    links = links.join(name("form"), "form").join(name("root"), "root").select("number", "form_word", "form_n", "root_word")
    return words.join(near.select("number", "n_near"), "number", "left").join(links, "number", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.col("form_word").alias("form"), "form_n", F.coalesce("root_word", "word").alias("root")
    )
