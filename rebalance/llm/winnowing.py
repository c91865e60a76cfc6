"""Document fingerprints by winnowing, in Spark expressions.

Every run of ``k`` words is hashed. Of each ``window`` hashes in a row the smallest is
chosen, the rightmost of equal ones, so neighbouring windows mostly choose the same.
Texts that share a run of ``k + window - 1`` words or more always share a
chosen hash (Schleimer et al., Winnowing, 2003).

A chosen hash and its place are kept in one number: 36 bits of the hash, then
27 bits that fall as the place grows. The smallest number is then the choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 27  # a text of two gigabytes has fewer words
LAST_PLACE = (1 << PLACE_BITS) - 1


def winnow(docs: DataFrame, text_col: str = "text", to: str = "fingerprint", *, k: int = 3, window: int = 4, short: int = 0) -> DataFrame:
    """Add the chosen hashes of each text, in order, as numbers that :func:`hashes` and :func:`places` read.

    Words are cut at ASCII white space. A text of fewer than ``k`` words has one hash, of all of them; null, and
    texts without words, have none. All columns of ``docs`` are kept.

    Texts of fewer than ``short`` characters have too few words to tell how much of them is the same. They, and with ``short``
    above 0 also those whose words are longer than 30 characters on average, as in scripts without spaces, are cut into runs of
    four characters instead, one from each character on.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    if short:
        characters = F.array_remove(F.split(text, ""), "")
        few = (F.size("_words") > 0) & ((F.length(text) < short) | (F.size("_words") * 30 < F.length(text)))
        rows = rows.withColumn("_letters", F.when(few, characters))
        runs = F.transform("_letters", lambda c, i: F.concat_ws("", c, *(F.get("_letters", i + j) for j in range(1, 4))))
        rows = rows.withColumn("_words", F.coalesce(runs, "_words")).drop("_letters")
    gram = lambda w, i: F.xxhash64(w, *(F.get("_words", i + j) for j in range(1, k)))
    number = lambda w, i: F.shiftleft(gram(w, i).bitwiseAND(F.lit((1 << 36) - 1)), PLACE_BITS) + (LAST_PLACE - i)
    some = F.least(F.size("_words"), F.lit(1))
    rows = rows.withColumn("_n", F.greatest(F.size("_words") - (k - 1), some))
    rows = rows.withColumn("_least", F.slice(F.transform("_words", number), F.lit(1), F.col("_n")))
    # The smallest of the next 2, 4, ... numbers; least() skips the nulls after the end.
    span = 1
    while span < window:
        by = min(span, window - span)
        rows = rows.withColumn("_least", F.transform("_least", lambda x, i: F.least(x, F.get("_least", i + by))))
        span += by
    chosen = F.array_distinct(F.slice("_least", F.lit(1), F.greatest(F.col("_n") - (window - 1), some)))
    return rows.withColumn(to, chosen).drop("_words", "_n", "_least")


def hashes(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS)))


def places(fingerprint: Column) -> Column:
    """The word, from 0, at which each chosen hash begins."""
    return F.transform(fingerprint, lambda x: (LAST_PLACE - x.bitwiseAND(F.lit(LAST_PLACE))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two lists from :func:`hashes`; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both))
