"""Finding benchmark passages in a training corpus.

The corpus is cut into shards of some megabytes, and each gets a suffix array over its words. Every suffix of every
benchmark item is looked up in it by binary search, all of them at once: a search narrows its range of the array
word by word until no document goes on like the item, which gives the longest verbatim match and its places. A
document is contaminated if it holds a window of an item, that is ``window`` words in a row, or a whole item that is shorter.

The array is sorted only as far as the search needs: first by one word, then by two, four and so on, each time only
the places that an item has matched so far. Places that no item matches stay as they are, which is most of a corpus.

Words are runs of letters, digits and characters beyond ASCII; A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rebalance.llm.skew import saved

WINDOW = 10
SHARD_BYTES = 8_000_000
SLICE_BYTES = 1_000_000  # of a text, so that few words exist as objects at a time
BLOCK_CHARS = 50_000_000  # of the items, looked up in one pass over the corpus
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    text = text.translate(_WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Items:
    """Benchmark items as numbers, one for each distinct word, with a zero after every item."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.known: dict[bytes, int] = {}
        words, owners, needed = [], [], []
        self.names = [name for name, _ in items]
        for owner, (_, text) in enumerate(items):
            ids = [self.known.setdefault(w, len(self.known) + 1) for part in word_slices(text) for w in part]
            words += [*ids, 0]
            owners += [owner] * (len(ids) + 1)
            # How many words a match from here needs to count: a window, or the whole of a shorter item.
            whole = [len(ids)] + [0] * len(ids) if len(ids) < window else [window] * (len(ids) - window + 1) + [0] * window
            needed += whole
        self.words, self.owners, self.needed = (np.array(x, np.int64) for x in (words, owners, needed))

    def numbers(self, text: bytes) -> np.ndarray:
        """A text's words as the items' numbers; words that no item has are 0."""
        parts = [np.fromiter(map(self.known.get, words, repeat(0)), np.int32, len(words)) for words in word_slices(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _bound(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, ahead: int, word: np.ndarray) -> np.ndarray:
    """For each range of the array, sorted by the word ``ahead``, the first place whose word isn't below ``word``."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = text[order[middle] + ahead] < word[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def search(text: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Look up every suffix of the items in ``text``, numbers with a zero after each document.

    Returns the suffix array, for every suffix of the items the range of the array that matches the words it needs to count
    (empty if none does), and for every place of ``text`` the longest match that counts.
    """
    places = np.flatnonzero(text)
    order = places[np.argsort(text[places])]
    first = text[order]
    begins = np.flatnonzero(np.diff(first, prepend=0))
    rank = np.zeros(len(text) + 1, np.int64)  # one more than the first row of the places that are equal so far
    rank[order] = np.repeat(begins + 1, np.diff(begins, append=len(order)))
    words, needed = items.words, items.needed
    low = np.searchsorted(first, words, "left")
    high = np.where(words > 0, np.searchsorted(first, words, "right"), low)
    counts_low, counts_high = np.zeros_like(low), np.zeros_like(low)
    longest = np.zeros(len(text), np.int64)

    def note(live: np.ndarray, length: int) -> None:
        counts = live[needed[live] == length]
        counts_low[counts], counts_high[counts] = low[counts], high[counts]
        enough = live[(needed[live] > 0) & (needed[live] <= length)]
        if len(enough):  # ranges of one length are the same or apart
            enough = enough[np.unique(low[enough], return_index=True)[1]]
            longest[order[_ranges(low[enough], high[enough])]] = length

    live = np.flatnonzero(low < high)
    note(live, 1)
    depth = 1
    while len(live := live[words[live + depth] > 0]):
        covered = np.cumsum(np.bincount(low[live], minlength=len(order) + 1) - np.bincount(high[live], minlength=len(order) + 1))
        rows = np.flatnonzero(covered[:-1])
        tied = order[rows]
        both = rank[tied] * (len(order) + 1) + rank[tied + depth]
        again = np.argsort(both)
        both, tied = both[again], tied[again]
        order[rows] = tied
        begins = np.flatnonzero(np.diff(both, prepend=-1))
        rank[tied] = np.repeat(rows[begins] + 1, np.diff(begins, append=len(tied)))
        for ahead in range(depth, 2 * depth):
            word = words[live + ahead]
            live, word = live[word > 0], word[word > 0]
            start = _bound(text, order, low[live], high[live], ahead, word)
            end = _bound(text, order, start, high[live], ahead, word + 1)
            found = start < end
            live = live[found]
            low[live], high[live] = start[found], end[found]
            note(live, ahead + 1)
        depth *= 2
    return order, counts_low, counts_high, longest


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The rows of all ranges, end to end."""
    size = high - low
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def _judge(texts: list[np.ndarray], items: Items, before: list[dict]) -> list[dict]:
    """What each document holds of the items; ``before`` has what earlier items were found in it."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(texts), np.int32)
    for start, t in zip(starts.tolist(), texts):
        text[start : start + len(t)] = t
    order, counts_low, counts_high, best = search(text, items)
    out = [{"n_words": int(n), "spans": [], "found": set(b["items"]), "longest": b["longest"], "place": b["place"]} for n, b in zip(sizes, before)]
    counts = np.flatnonzero(counts_low < counts_high)
    # Suffixes of several items often match the same places, which then need to be visited once.
    at, group = np.unique(counts_low[counts] * (items.needed.max() + 1) + items.needed[counts], return_index=True, return_inverse=True)[1:] if len(counts) else (counts, counts)
    owners: list[set[int]] = [set() for _ in at]
    for g, owner in zip(group.tolist(), items.owners[counts].tolist()):
        owners[g].add(owner)
    kinds: dict[frozenset, int] = {}
    kind = np.array([kinds.setdefault(frozenset(o), len(kinds)) for o in owners], np.int64)
    each = counts[at]
    place, size = order[_ranges(counts_low[each], counts_high[each])], counts_high[each] - counts_low[each]
    edge = np.bincount(place, minlength=len(text) + 1) - np.bincount(place + np.repeat(items.needed[each], size), minlength=len(text) + 1)
    for i, b in enumerate(before):
        for begin, end in b["spans"]:
            edge[starts[i] + begin] += 1
            edge[starts[i] + end] -= 1
    hit = np.cumsum(edge) > 0
    turn = np.flatnonzero(np.diff(hit, prepend=False))
    begin, end = turn[::2], turn[1::2]
    doc_of = lambda p: np.searchsorted(starts, p, "right") - 1
    for i, b, e in zip(doc_of(begin).tolist(), begin.tolist(), end.tolist()):
        out[i]["spans"].append((b - int(starts[i]), e - int(starts[i])))
    sets = list(kinds)
    for pair in np.unique(doc_of(place) * max(1, len(sets)) + np.repeat(kind, size)).tolist():
        out[pair // len(sets)]["found"].update(items.names[o] for o in sets[pair % len(sets)])
    # The longest match that counts, at the first of its places.
    some = np.flatnonzero(best)
    some = some[np.lexsort((some, -best[some], doc_of(some)))]
    docs, first = np.unique(doc_of(some), return_index=True)
    for i, p in zip(docs.tolist(), some[first].tolist()):
        if best[p] > out[i]["longest"]:
            out[i]["longest"], out[i]["place"] = int(best[p]), int(p - starts[i])
    return out


def _look_up(rows: DataFrame, items: DataFrame, window: int, last: bool) -> DataFrame:
    """One pass over the corpus with one block of items, which ``BLOCK_CHARS`` bounds."""
    held = [(r["item"], bytes(r["words"] or b"")) for r in items.collect()]
    shared = rows.sparkSession.sparkContext.broadcast(Items(held, window))
    item_type = to_arrow_type(items.schema["item"].dataType)
    keep = ["id", *(() if last else ("text",))]
    types = {
        "n_words": pa.int64(), "spans": pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(item_type), "longest": pa.int64(), "place": pa.int64(),
    }

    def shard(parts: list[pa.RecordBatch], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        none = {"spans": [], "items": [], "longest": 0, "place": None}
        before = [none] * len(texts)
        if "spans" in table.column_names:
            before = [r | {"spans": [(s["begin"], s["end"]) for s in r["spans"]]} for r in table.select(list(none)).to_pylist()]
        found = _judge(texts, shared.value, before)
        for f in found:
            f["items"] = sorted(f.pop("found"), key=lambda x: (x is None, str(x)))
        new = pa.table({c: pa.array([f[c] for f in found], t) for c, t in types.items()})
        out = table.select(keep)
        for c in types:
            out = out.append_column(c, new.column(c))
        yield from out.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, texts, size = [], [], 0
        for batch in batches:
            begin = 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                texts.append(shared.value.numbers(text))
                size += len(text)
                if size >= SHARD_BYTES:
                    yield from shard([*parts, batch.slice(begin, i + 1 - begin)], texts)
                    parts, texts, size, begin = [], [], 0, i + 1
            if begin < batch.num_rows:
                parts.append(batch.slice(begin))
        if texts:
            yield from shard(parts, texts)

    kept = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    item = items.schema["item"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"{kept}, n_words bigint, spans array<struct<begin:bigint,end:bigint>>, items array<{item}>, longest bigint, place bigint"
    )


def find(
    docs: DataFrame, items: DataFrame, *, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """What every document holds of the benchmark ``items``.

    Returns for each row of ``docs``: ``id``, ``n_words``, ``spans`` (runs of words that lie in a window, begin and end
    counted in words), ``items`` (the distinct ids of those found, in order as text), ``longest`` (words of the longest
    verbatim match that counts, 0 if none) and ``place`` (its first word). Null and empty texts have no words, and neither
    finds anything nor is found. Items that share an id count as one; those without an id are found too and are listed as
    null. Repeated documents are judged each on their own.

    All items together are broadcast where they have up to ``block_chars`` characters; more are dealt to blocks of about that
    size, and each block takes a pass over the corpus.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("words"))
    chars = wanted.agg(F.coalesce(F.sum(F.length("words")), F.lit(0))).first()[0]
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        mine = wanted.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        rows = _look_up(rows, mine, window, last=block == blocks - 1)
        if block < blocks - 1:
            rows = saved(rows.drop("n_words"))
    return rows


def remove(docs: DataFrame, items: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return find(rows, items, id_col="row", **options).filter(F.size("items") == 0).select("id.*")
