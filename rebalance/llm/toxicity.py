"""Toxic documents, found by a small text classifier that is trained here.

A word's vector is the mean of the vectors of its character n-grams, and a document's is
the mean over its words; a linear softmax turns it into the odds of the two labels.
Vectors and softmax are trained together. Since misspellings share most n-grams with the
word meant, they are found without having been seen in training.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebalance.llm.skew import saved

BUCKETS = 1 << 17  # n-grams are hashed to so many vectors
SIZES = (3, 4, 5)  # characters of an n-gram
# Words without any pull that count in every mean, so that one odd word doesn't decide on a short text.
EMPTY_WORDS = 30
CACHED_WORDS = 1_000_000
STRIP = b".,;:!?\"'()[]{}|#$%&*<>"


def words(text: str | bytes | None) -> list[bytes]:
    """Lower-cased words without the marks around them; long ones are cut into parts of 40 bytes."""
    data = text.encode() if isinstance(text, str) else text or b""
    found = [w for w in (w.strip(STRIP) for w in data.lower().split()) if w]
    if max(map(len, found), default=0) > 40:
        found = [w[i : i + 40] for w in found for i in range(0, len(w), 40)]
    return found


def grams(word: bytes) -> list[int]:
    """The buckets of a word's n-grams, its ends marked, and of the word itself."""
    marked = b"<" + word + b">"
    parts = {marked[i : i + n] for n in SIZES for i in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(p) % BUCKETS for p in parts]


@dataclass(frozen=True)
class Model:
    """What training leaves: each n-gram's pull towards label 1, and the bias.

    The softmax is linear in the mean vector, so a vector is only needed for its product with the weights.
    """

    pull: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | bytes | None], float]:
        """A function from a whole text to the probability of label 1, which remembers words."""
        pull, known = self.pull.tolist(), {}

        def word(w: bytes) -> float:
            ids = grams(w)
            known[w] = value = sum(pull[i] for i in ids) / len(ids)
            return value

        def score(text: str | bytes | None) -> float:
            if len(known) > CACHED_WORDS:
                known.clear()
            found = words(text)
            odds = self.bias + sum(known[w] if w in known else word(w) for w in found) / (len(found) + EMPTY_WORDS)
            return 1 / (1 + math.exp(-min(30.0, max(-30.0, odds))))

        return score


@dataclass(frozen=True)
class Sample:
    """Labelled texts as counts of words: text ``doc[i]`` holds ``known[word[i]]`` ``times[i]`` times.

    ``doc`` ascends. ``total`` and ``labels`` have an entry for each text, with all its words counted.
    """

    known: list[bytes]
    doc: np.ndarray
    word: np.ndarray
    times: np.ndarray
    total: np.ndarray
    labels: np.ndarray


def train(sample: Sample, *, size: int = 4, epochs: int = 100, rate: float = 0.05, seed: int = 1) -> Model:
    """Fit vectors and softmax to labelled texts by gradient steps over all of them (Adam).

    Without both labels every document gets the share of label 1.
    """
    known, labels, doc, word = sample.known, sample.labels, sample.doc, sample.word
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2 or not len(word):
        return Model(np.zeros(BUCKETS), bias)
    total = sample.total + EMPTY_WORDS
    share_of = (sample.times / total[doc]).astype(np.float32)
    ids, n_grams = array("i"), np.empty(len(known), np.int64)
    for i, w in enumerate(known):
        found = grams(w)
        n_grams[i] = len(found)
        ids.extend(found)
    gram, place = np.unique(np.frombuffer(ids, np.int32), return_inverse=True)
    # Sums by document, word and n-gram run over columns sorted by each.
    by_word, by_gram = np.argsort(word, kind="stable"), np.argsort(place, kind="stable")
    owner = np.repeat(np.arange(len(known)), n_grams)[by_gram]
    at = lambda keys: np.flatnonzero(np.diff(keys, prepend=-1))
    doc_at, word_at, gram_at, own_at = at(doc), at(word[by_word]), at(place[by_gram]), np.cumsum(n_grams) - n_grams
    docs, doc_by_word, share_by_word = doc[doc_at], doc[by_word], share_of[by_word]
    inverse = (1 / n_grams).astype(np.float32)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (size, len(gram))).astype(np.float32)
    weights = random.normal(0, 1, (2, size)).astype(np.float32)
    offset = np.array([[0], [bias]], np.float32)
    truth = np.eye(2, dtype=np.float32)[:, labels.astype(int)]
    scale = np.float32(np.sqrt(total.mean()) * 4)  # means over many words are small
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, weights, offset)]
    # The long arrays are filled anew in each step, as fresh memory costs more than the sums.
    long, wide = np.empty((size, len(place)), np.float32), np.empty((size, len(word)), np.float32)
    pick = lambda values, at, to: np.take(values, at, axis=1, out=to, mode="clip")
    for step in range(1, epochs + 1):
        word_vectors = np.add.reduceat(pick(vectors, place, long), own_at, axis=1) * inverse
        mean = np.zeros((size, len(labels)), np.float32)
        mean[:, docs] = np.add.reduceat(np.multiply(pick(word_vectors, word, wide), share_of, out=wide), doc_at, axis=1) * scale
        odds = weights @ mean + offset
        p = np.exp(odds - odds.max(0))
        error = (p / p.sum(0) - truth) / len(labels)
        to_mean = (weights.T @ error) * scale
        to_word = np.add.reduceat(np.multiply(pick(to_mean, doc_by_word, wide), share_by_word, out=wide), word_at, axis=1) * inverse
        to_gram = np.add.reduceat(pick(to_word, owner, long), gram_at, axis=1)
        slopes = (to_gram, error @ mean.T, error.sum(1, keepdims=True))
        for value, slope, (m, v) in zip((vectors, weights, offset), slopes, state):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    pull = np.zeros(BUCKETS)
    pull[gram] = (weights[1] - weights[0]) @ vectors * scale
    return Model(pull, float(offset[1, 0] - offset[0, 0]))


def bags(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = 7000) -> DataFrame:
    """The distinct words of up to ``most`` labelled documents, chosen by a hash of their ids, and how often each occurs.

    Returns ``doc`` (a hash), ``label``, ``total`` and ``words`` (a list of ``word`` and ``times``). Rows that share an id and a label count once.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).distinct()
    few = known.orderBy(F.xxhash64("_id"), "_id", "label").limit(most)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(few), "_id").groupBy("_id", "label").agg(F.min("text").alias("text"))
    schema = "doc bigint, label int, total bigint, words array<struct<word: binary, times: int>>"
    kind = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(words(t.as_py())) for t in batch.column("text")]
            pairs = [[{"word": w, "times": n} for w, n in c.items()] for c in found]
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "label": batch.column("label"),
                "total": pa.array([c.total() for c in found], pa.int64()), "words": pa.array(pairs, kind),
            })

    return saved(rows.select(F.xxhash64("_id", "label").alias("doc"), "label", "text").mapInArrow(run, schema))


def gather(found: DataFrame, *, most_pairs: int = 3_000_000, most_words: int = 100_000, least_texts: int = 3) -> Sample:
    """What training needs of ``bags``, with bounds on its size.

    Texts are taken in the order of ``doc`` until they have ``most_pairs`` distinct words together; those with over a hundredth of that alone
    are passed over. Of their words, those in at least ``least_texts`` texts are learnt, up to the ``most_words`` most common.
    """
    size = F.size("words")
    texts = found.filter(size <= most_pairs // 100).select("doc", "label", "total", size.alias("size")).orderBy("doc").toArrow()
    doc, labels, total, sizes = (texts.column(c).to_numpy() for c in ("doc", "label", "total", "size"))
    n = int(np.searchsorted(np.cumsum(sizes), most_pairs, "right"))
    doc, labels, total = doc[:n], labels[:n], total[:n]
    if not n:
        return Sample([], *(np.zeros(0, np.int64) for _ in range(5)))
    taken = found.filter((size <= most_pairs // 100) & (F.col("doc") <= int(doc[-1])))
    pairs = taken.select("doc", F.inline("words")).withColumn("key", F.xxhash64("word"))
    common = pairs.groupBy("word", "key").agg(F.count("*").alias("n")).filter(F.col("n") >= least_texts)
    known = common.orderBy(F.desc("n"), "word").limit(most_words).select("word", "key").toArrow()
    keys = known.column("key").to_numpy()
    by_key = np.argsort(keys)
    rows = pairs.select("doc", "key", "times").toArrow()
    of, key, times = (rows.column(c).to_numpy() for c in ("doc", "key", "times"))
    real = np.isin(key, keys)
    of, word, times = np.searchsorted(doc, of[real]), by_key[np.searchsorted(keys, key[real], sorter=by_key)], times[real]
    order = np.lexsort((word, of))
    return Sample(known.column("word").to_pylist(), of[order], word[order], times[order], total, labels)


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = 7000, **options) -> Model:
    """Train on the documents that ``labels`` names: all of them, or ``most``. Executors count their words; no text reaches the driver.

    Null labels are left out; a null text counts as empty. Without labelled documents every score is near zero.
    """
    return train(gather(bags(docs, labels, id_col=id_col, text_col=text_col, label_col=label_col, most=most)), **options)


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability of label 1, of every whole text; null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = shared.value.scorer()
        for batch in batches:
            scores = [score_text(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "score": pa.array(scores, pa.float64())})

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
