"""The trie of conversations against one built from whole texts. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from rebalance.llm import conversations

TURNS = "conv_id bigint, turn int, role string, text string"
FORKS = "conv_id bigint, source bigint, head int"


def _trie(rows, forks):
    """Nodes of the trie; rows of one conversation have different turn numbers."""
    stored = defaultdict(list)
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        if c is not None:
            stored[c].append((role or "", text or ""))
    plans = {c: (None, 0) for c in stored} | {c: (source, max(head or 0, 0)) for c, source, head in forks if c is not None}
    whole = {c: tuple(stored.get(source, [])[:head] + stored.get(c, [])[head:]) for c, (source, head) in plans.items()}
    nodes = defaultdict(list)
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            nodes[whole[c][:depth]].append(c)
    children = Counter(n[:-1] for n in nodes if n)
    saves, leaves = Counter(), Counter()
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            saves[node[:depth]] += (len(members) - 1) * (len(node[-1][1]) if node else 0)  # the root has no text
            leaves[node[:depth]] += node not in children
    return sorted(
        (m[0], len(n), nodes[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saves[n],
         hashlib.sha256(",".join(str(c) for c in m if whole[c] == n).encode()).hexdigest())
        for n, m in nodes.items()
    )


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _made_up(seed, n=60):
    r = random.Random(seed)
    rows = [(c, t if t else None, r.choice(["user", "assistant", None]), r.choice(["yes", "no", "", None])) for c in range(n) for t in range(r.randrange(1, 7))]
    forks = [(c, r.randrange(-3, n + 3), r.choice([0, 1, 2, 5, None, -1])) for c in range(0, n + 5, 2)]
    return rows, forks + [(None, 1, 2)]


@pytest.mark.parametrize("seed", range(3))
def test_forks_and_stored_conversations(spark, seed):
    rows, forks = _made_up(seed)
    found = conversations.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "x")], TURNS), spark.createDataFrame(forks, FORKS))
    assert _rows(found) == _trie(rows, forks)


def test_conversation_over_many_tasks_and_many_copies(spark):
    long = [(7, t, "user", f"turn {t % 3}") for t in range(700)]
    copies = [(c, 0, "user", "hello") for c in range(8, 5000, 2)]
    found = conversations.prefix_trie(spark.createDataFrame(long + copies, TURNS))
    assert _rows(found) == _trie(long + copies, [])


def test_sequences_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    first = conversations._base
    tried = []

    def base(attempt):
        tried.append(attempt)
        return 1 if attempt == 0 else first(attempt)  # with base 1, turns may change places

    monkeypatch.setattr(conversations, "_base", base)
    rows = [(1, 1, "user", "a"), (1, 2, "user", "b"), (2, 1, "user", "b"), (2, 2, "user", "a")]
    assert _rows(conversations.prefix_trie(spark.createDataFrame(rows, TURNS))) == _trie(rows, [])
    assert tried == [0, 1]


def test_turns_of_one_number_and_empty_tables(spark):
    rows = [(1, None, "user", "a"), (1, None, "user", "b"), (2, None, "user", "b"), (2, None, "user", "a"), (2, None, "user", "a")]
    found = conversations.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {r["depth"]: r["n_convs"] for r in found if r["depth"] < 1} == {0: 2} and max(r["depth"] for r in found) == 3
    assert conversations.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
