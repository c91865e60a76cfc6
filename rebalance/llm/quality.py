"""Rules that keep or drop documents by the shape of their text, in Spark expressions.

Base rules count words, symbols, repeated lines and repeated passages. The
divergence rule compares two histograms of a document with those of its
language: how often each class of characters occurs, and how often each of the
language's most common words does. Text that is no prose of its language stands
far from both. The distance is the Jensen-Shannon distance, from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebalance.llm.skew import lookup, saved

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8  # words of a passage that counts as repeated
# Common words of each language, for the histogram.
COMMON = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
# Classes of characters; what is in none of them is counted as one more.
CLASSES = {"lower": "[^a-z]+", "upper": "[^A-Z]+", "digit": "[^0-9]+", "stop": "[^.,;:!?'\"()-]+", "symbol": r"[^#*$%&|<>@=+~^_/\\{}\[\]]+"}


def _count(values: Column, value: Column) -> Column:
    return F.size(values) - F.size(F.array_remove(values, value))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, by the logarithm to base 2."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    both = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(both / 2, F.lit(0.0)))


def measures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every whole text; null counts as the empty text.

    Returns ``id``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``classes`` and ``common`` (null for a language without a word list).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACE + "+"), "")).withColumn("n_words", F.size("words"))
    # The hash of the eight words from each place on, by way of those of two and four.
    ahead = lambda c, by: lambda x, i: F.xxhash64(x, F.get(F.col(c), i + by))
    rows = rows.withColumn("two", F.transform("words", ahead("words", 1)))
    rows = rows.withColumn("four", F.transform("two", ahead("two", 2)))
    rows = rows.withColumn("eight", F.slice(F.transform("four", ahead("four", 4)), F.lit(1), F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("lines", lines)
    classes = [F.length(F.regexp_replace("text", others, "")) for others in CLASSES.values()]
    rows = rows.withColumns({"word_chars": F.length(F.array_join("words", "")), "n_chars": F.length("text"), "_classes": F.array(*classes)})
    spaces = F.col("n_chars") - F.col("word_chars")
    seen = F.aggregate("_classes", F.lit(0), lambda a, x: a + x)
    common = F.create_map(*(x for lang, words in COMMON.items() for x in (F.lit(lang), F.lit(words))))
    common = F.transform(F.element_at(common, F.col("lang")), lambda w: _count(F.col("words"), w))
    return rows.withColumn("_common", common).select(
        "id",
        "lang",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("word_chars").cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated(F.col("eight")).cast("bigint").alias("n_repeat_words"),
        _shares(F.concat("_classes", F.array(spaces, F.greatest(F.col("n_chars") - seen - spaces, F.lit(0))))).alias("classes"),
        _shares(F.concat("_common", F.array(F.col("n_words") - F.aggregate("_common", F.lit(0), lambda a, x: a + x)))).alias("common"),
    )


def _repeated(windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` holds a hash for each place."""
    let = lambda value, then: F.element_at(F.transform(F.array(value), then), 1)

    def places(in_order: Column) -> Column:
        """Where the repeated windows are: equal ones are neighbours once sorted."""
        same = lambda x, i: (F.get(in_order, i - 1)["h"] == x["h"]) | (F.get(in_order, i + 1)["h"] == x["h"])
        return F.array_sort(F.transform(F.filter(in_order, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    # A window adds the words that the next repeated one doesn't hold; least() skips the null after the last.
    fresh = lambda at: F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - p))
    in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = F.aggregate(let(let(in_order, places), fresh), F.lit(0), lambda a, x: a + x)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def judge(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", min_words: int = 50, max_distance: float = 0.19, chance: float = 1.7) -> DataFrame:
    """Judge every document: the counts of :func:`measures`, ``base_failed``, two distances and ``kept``.

    A language's reference is the median of each share over its documents of at least
    ``min_words`` words, so a part of junk doesn't sway it. A document is dropped if the root mean square of its two
    distances exceeds both ``max_distance`` and ``chance / sqrt(n_words)``: chance alone moves a short text's histogram away, for
    clean texts by about 1.07 / sqrt(n_words) in the middle, and rarely by over 1.7 / sqrt(n_words). Shorter documents say too little for a comparison and are judged by the base
    rules alone. A null language is one of its own. An empty table stays empty.
    """
    found = saved(measures(docs, id_col=id_col, text_col=text_col, lang_col=lang_col)).withColumn("lang", F.coalesce("lang", F.lit("")))
    long_enough = F.col("n_words") >= min_words
    middle = lambda c, n: F.array(*(F.coalesce(F.percentile_approx(F.when(long_enough, F.get(c, F.lit(i))), 0.5, 1000), F.lit(0.0)) for i in range(n)))
    references = found.groupBy("lang").agg(F.count("*").alias("_n"), middle("classes", len(CLASSES) + 2).alias("_classes"), middle("common", 11).alias("_common"))
    references = saved(references.select("lang", "_n", _shares(F.col("_classes")).alias("_classes"), _shares(F.col("_common")).alias("_common")))
    apart = lambda mine, reference: F.when(long_enough, distance(F.col(mine), F.col(reference)))
    judged = lookup(found, references, "lang", "_n", "id").withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "class_distance": apart("classes", "_classes"),
        "common_distance": apart("common", "_common"),
    })
    both = F.sqrt((F.col("class_distance") ** 2 + F.coalesce("common_distance", "class_distance") ** 2) / 2)
    far = F.coalesce(both > F.greatest(F.lit(max_distance), chance / F.sqrt("n_words")), F.lit(False))
    return judged.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "common_distance",
    )
