"""A trie of conversations by the turns they begin with, to see what a cache of prefixes would save.

Conversations may be forks: the first turns of another conversation, followed by turns of their own. Their texts are never put
together. Every stored turn is hashed once, and a sequence of turns has the product of their hashes as its fingerprint: a number
``x * BASE ** length + y`` for ``x`` followed by ``y``, modulo a prime. Products are associative, so the fingerprint of a fork's
prefix follows from those of the stored conversations that it consists of.

Prefixes with one fingerprint make up a node. They are proven equal through the stored turns they refer to: if all prefixes of
every node are equally long and end with equal turns, then by induction they are equal from the start. If not, two sequences
share a fingerprint by chance, and the trie is built again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebalance.llm.scan import running
from rebalance.llm.skew import lookup, saved

PRIME = (1 << 127) - 1
NEIGHBOURS = 4096  # conversations whose ids are listed together for a digest, at most


def _base(attempt: int) -> int:
    return int.from_bytes(hashlib.sha256(f"base {attempt}".encode()).digest()) % PRIME


def _number(value: bytes | None) -> int:
    return int.from_bytes(value or b"") % PRIME


def _bytes(value: int) -> bytes:
    return value.to_bytes(16)


def _turn(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn's role and text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32)))


def _stored(turns: DataFrame, base: int) -> DataFrame:
    """Every stored turn with its place in the conversation, from 1, and the fingerprint of the turns up to it."""
    return running(
        turns, "conv", ["turn", "last"], "last",
        element=lambda digest: (1, _number(digest)),
        combine=lambda x, y: (x[0] + y[0], (x[1] * (base if y[0] == 1 else pow(base, y[0], PRIME)) + y[1]) % PRIME),
        zero=(0, 0), result=lambda x: (x[0], _bytes(x[1])), to={"place": "bigint", "print": "binary"},
    )


def _prefixes(stored: DataFrame, forks: DataFrame, base: int) -> DataFrame:
    """Every prefix of every conversation: ``conv``, ``depth``, ``print``, and ``last`` and ``chars`` of its last turn."""
    head = stored.select(F.col("conv").alias("source"), F.col("place").alias("depth"), "print", "last", "chars")
    heads = forks.filter("head > 0").join(head, "source").filter("depth <= head").select("conv", "depth", "print", "last", "chars")
    taken = heads.groupBy("conv").agg(F.max("depth").alias("taken"), F.max_by("print", "depth").alias("before"))
    left_out = stored.join(forks.filter("head > 0"), "conv").filter("place = head").select("conv", F.col("print").alias("instead_of"))
    plan = forks.select("conv", "head").join(taken, "conv", "left").join(left_out, "conv", "left")
    own = stored.join(plan, "conv").filter("place > head").select(
        "conv", (F.col("place") - F.col("head")).alias("more"), F.coalesce("taken", F.lit(0)).alias("taken"), "before", "instead_of", "print", "last", "chars"
    )

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the fingerprint of what comes before in place of that of the turns left out."""
        for batch in batches:
            new = []
            for before, instead_of, print_, more in zip(*(batch.column(c).to_pylist() for c in ("before", "instead_of", "print", "more"))):
                change = _number(before) - _number(instead_of)
                new.append(_bytes((_number(print_) + change * pow(base, more, PRIME)) % PRIME) if change else print_)
            depth = [a + b for a, b in zip(batch.column("taken").to_pylist(), batch.column("more").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "conv": batch.column("conv"), "depth": pa.array(depth, pa.int64()), "print": pa.array(new, pa.binary()), "last": batch.column("last"), "chars": batch.column("chars"),
            })

    tails = own.mapInArrow(exchange, "conv bigint, depth bigint, print binary, last binary, chars bigint")
    top = forks.select("conv", F.lit(0).cast("bigint").alias("depth"), F.lit(_bytes(0)).alias("print"), F.lit(b"").alias("last"), F.lit(0).cast("bigint").alias("chars"))
    return top.unionByName(heads).unionByName(tails)


def _with_parents(nodes: DataFrame, base: int) -> DataFrame:
    """Add ``parent``, the fingerprint without the last turn; null for the root."""
    inverse = pow(base, -1, PRIME)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "last")))
            parents = [_bytes((_number(p) - _number(last)) * inverse % PRIME) if depth else None for depth, p, last in rows]
            yield batch.append_column("parent", pa.array(parents, pa.binary()))

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(run, f"{kept}, parent binary")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in order and joined by commas.

    Neighbouring ids are joined first; a node's parts then pass by one after the other, however many they are.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("print", F.floor(F.col("conv") / NEIGHBOURS).alias("part")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("print").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    digest.update(b",")
                else:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"print": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if now is not None:
            yield pa.RecordBatch.from_pydict({"print": pa.array([now], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    return parts.repartition("print").sortWithinPartitions("print", "part").mapInArrow(run, "print binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, forks: DataFrame | None = None, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation begins with, the empty one included.

    ``forks`` has ``conv_id``, ``source`` and ``head``: the conversation consists of the first ``head`` turns of ``source`` (all, if
    it has fewer), and of its own stored turns after its first ``head``. Each ``conv_id`` may stand there once; conversations that
    do not are as stored. Turns are ordered by ``turn``, null first; those with the same number by a digest of their content. A null role or text is empty;
    turns and forks without a conversation are left out. Without conversations there are no rows.

    Returns ``conv_id``, the smallest that begins with the sequence; ``depth``, its number of turns; ``parent_conv_id``, that of the
    sequence without its last turn (null for the empty one); ``n_convs`` that begin with it; ``n_children``; ``n_leaves`` below it, or itself; ``saved_chars``,
    which is summed over all sequences from it on, the characters of the last turn times the conversations but one that share it;
    and ``ends_sha256`` of the ids of the conversations that consist of it alone.
    """
    stored_turns = saved(turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), _turn(F.col(role_col), F.col(text_col)).alias("last"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("bigint").alias("chars"),
    ))
    plain = stored_turns.select("conv").distinct()
    if forks is None:
        everyone = plain.select("conv", F.col("conv").alias("source"), F.lit(0).cast("bigint").alias("head"))
    else:
        given = forks.filter("conv_id is not null").select(
            F.col("conv_id").cast("bigint").alias("conv"), F.col("source").cast("bigint"), F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("bigint").alias("head")
        )
        everyone = plain.join(given, "conv", "full").select("conv", "source", F.coalesce("head", F.lit(0).cast("bigint")).alias("head"))
    everyone = saved(everyone)
    for attempt in count():
        base = _base(attempt)
        prefixes = saved(_prefixes(saved(_stored(stored_turns, base)), everyone, base))
        both = lambda c: (F.min(c).alias(c), F.max(c).alias(f"{c}_too"))
        nodes = saved(prefixes.groupBy("print").agg(F.min("conv").alias("conv"), F.count("*").alias("n"), *both("depth"), *both("last"), F.max("chars").alias("chars")))
        if nodes.filter("depth <> depth_too or last <> last_too").isEmpty():
            break
    nodes = saved(_with_parents(nodes.drop("depth_too", "last_too"), base).withColumn("saves", (F.col("n") - 1) * F.col("chars")))

    children = nodes.groupBy(F.col("parent").alias("print")).agg(F.count("*").alias("children"))
    counted = saved(nodes.join(children, "print", "left"))
    inner = saved(counted.filter("children > 0").select(F.col("print").alias("parent"), F.col("conv").alias("parent_conv"), "children"))
    counted = saved(lookup(counted, inner, "parent", "children", "print"))

    # The nodes that a conversation is the first of are a chain down to its end. So what a conversation's nodes save
    # counts for all nodes on its way but those of the chain, which only have what is below them.
    chains = counted.groupBy("conv").agg(F.sum("saves").alias("saves"), F.count_if(F.col("children").isNull()).alias("leaves")).filter("saves > 0 or leaves > 0")
    below = prefixes.select("print", "conv").join(chains, "conv").groupBy("print").agg(F.sum("saves").alias("all_saves"), F.sum("leaves").alias("leaves"))
    chained = running(
        counted.select("conv", "depth", "print", "saves"), "conv", ["depth"], "saves",
        element=lambda x: x, combine=lambda x, y: x + y, zero=0, result=lambda x: (x,), to={"so_far": "bigint"},
    )
    above = chained.select("print", (F.col("so_far") - F.col("saves")).alias("above"))
    ends = prefixes.groupBy("conv").agg(F.max_by("print", "depth").alias("print"))
    return counted.join(below, "print").join(above, "print").join(_digests(ends), "print", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.coalesce("children", F.lit(0).cast("bigint")).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("all_saves") - F.col("above")).alias("saved_chars"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
