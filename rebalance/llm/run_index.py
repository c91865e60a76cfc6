"""A run-length index over short texts, to find strings they share.

The index is a Burrows-Wheeler transform in runs: neighbouring rows with the same
character before them and the same first ``length`` bytes. For each run it keeps a sample: where the row
of the character before leads, and the first document with these bytes. Texts that repeat
each other give long runs, so the index stays small where a suffix array would not
(after Gagie et al., Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space, 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 7  # bytes that one sort key holds, beside the number of bytes left


def _first_keys(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The first bytes of every suffix, and how many there are, as numbers that sort alike."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64) & ~np.uint64(0xFF) | np.uint64(STEP)
    short = np.flatnonzero(left < STEP)
    beyond = (np.uint64(8) * (8 - left[short]).astype(np.uint64))
    keys[short] = keys[short] >> beyond << beyond | left[short].astype(np.uint64)
    return keys


def _sort_suffixes(text: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all suffixes in order, those of equal suffixes by place; and a rank pair that tells the first ``length`` bytes.

    ``left`` is the number of bytes from each place to its text's end, at which a suffix ends.
    """
    n = len(text)
    keys = _first_keys(text, left)
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(begins, append=n)
    rank = np.empty(n, np.int32)
    rank[order] = np.repeat(begins, sizes)
    places = np.flatnonzero(np.repeat(sizes > 1, sizes))  # rows of suffixes that are equal so far
    span, first = STEP, None
    while True:
        if span <= length < 2 * span:  # two ranks, overlapping, tell the first bytes
            second = np.where(left > length - span, rank[np.minimum(np.arange(n) + length - span, n - 1)], -1)
            first = rank.copy(), second
        tied = order[places]
        if first is not None and not (left[tied] > span).any():
            break
        if len(tied):
            # Equal suffixes are sorted by what follows: the rank of the suffix further on.
            ahead = np.where(left[tied] > span, rank[np.minimum(tied + span, n - 1)] + 1, 0)
            both = rank[tied].astype(np.int64) * (n + 1) + ahead
            again = np.argsort(both)
            both, tied = both[again], tied[again]
            order[places] = tied
            begins = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
            sizes = np.diff(begins, append=len(places))
            rank[tied] = np.repeat(places[begins], sizes)
            places = places[np.repeat(sizes > 1, sizes)]
        span *= 2
    tied = order[places]
    order[places] = tied[np.argsort(rank[tied].astype(np.int64) * n + tied)]
    return order, *first


@dataclass(frozen=True)
class RunIndex:
    """Runs of the transform, in order of their first rows."""

    begins: np.ndarray  # the run's first row
    run_of: np.ndarray  # for each row, how many runs begin before or at it, less one
    leads_to: np.ndarray  # the row of the suffix that is longer by the character before
    first_owner: np.ndarray  # the smallest owner of the run's first bytes
    entries: np.ndarray  # for each text, the row of its last byte


def build(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> RunIndex:
    """Index texts that lie end to end in ``text``; ``owners`` gives each text's document."""
    ends = np.cumsum(sizes)
    n = len(text)
    left = np.repeat(ends, sizes) - np.arange(n)
    order, one, two = _sort_suffixes(text, left, length)
    row = np.empty(n, np.int32)
    row[order] = np.arange(n)
    before = np.concatenate([[-1], text[:-1]]).astype(np.int16)
    before[ends - sizes] = -1  # a text's first byte has none before it
    change = lambda x: np.concatenate([[True], x[1:] != x[:-1]])
    context = change(one[order]) | change(two[order])
    contexts = np.flatnonzero(context)
    smallest = np.minimum.reduceat(np.repeat(owners, sizes)[order], contexts)
    begins = np.flatnonzero(context | change(before[order]))
    starts = np.zeros(n, np.int32)
    starts[begins] = 1
    return RunIndex(begins, np.cumsum(starts, dtype=np.int32) - 1, row[order[begins] - 1], smallest[np.searchsorted(contexts, begins, "right") - 1], row[ends - 1])


def first_owners(index: RunIndex, sizes: np.ndarray) -> np.ndarray:
    """For each place of the texts, the smallest owner of the bytes that begin there.

    All texts are streamed backwards at once, from the entry of each: a row's run gives the answer and the next row.
    """
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, index.first_owner.dtype)
    by_size = np.argsort(-sizes, kind="stable")
    row, place, size = index.entries[by_size], ends[by_size] - 1, sizes[by_size]
    active = len(size)
    for step in range(1, int(size[0]) + 1 if len(size) else 1):
        run = index.run_of[row[:active]]
        out[place[:active]] = index.first_owner[run]
        active = int(np.searchsorted(-size, -step, "left"))
        row = index.leads_to[run[:active]] + row[:active] - index.begins[run[:active]]
        place = place[:active] - 1
    return out
