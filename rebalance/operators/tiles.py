"""Cells of nearby points, and the distance kernel for one tile pair, run inside Spark tasks over Arrow batches.

The module depends only on NumPy and PyArrow and is shipped to executors by
value, so tasks need nothing of this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Column names shared with the Spark plan.
GROUP, ID, COPY, VEC = "_g", "_id", "_copy", "_v"
PAIR_SCHEMA = "_g long, s_id long, s_copy int, n_id long, n_copy int, _dist double"

CELL_SCHEMA = "_g long, _id long, _copy int, _v array<double>, _seed boolean, _cell long"
VISIT_SCHEMA = "_g long, _sc long, _st int, _cc long, _ct int, _id long, _copy int, _v array<double>, _limit double"
# So many pairs of a seed and a part of the space are looked at together.
VISIT_ROWS = 50_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(table: pa.Table, col: str) -> np.ndarray:
    arr = table.column(col).combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(n, len(flat) // n)


@dataclass
class Trees:
    """One binary tree for each large group; a node cuts its part of the space in two along one coordinate.

    ``child`` is a node's lower half, followed by its upper half, or -1 for a leaf, which is a cell. ``low`` and ``high``
    bound the points in a node, and ``parts`` is the number of tiles of a leaf.
    """

    groups: np.ndarray
    roots: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    parts: np.ndarray | None = None

    def root_of(self, groups: np.ndarray) -> np.ndarray:
        """The root of each row's group, or -1 for a group without a tree."""
        if not len(self.groups):
            return np.full(len(groups), -1)
        at = np.minimum(np.searchsorted(self.groups, groups), len(self.groups) - 1)
        return np.where(self.groups[at] == groups, self.roots[at], -1)

    def bound(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray, parts: np.ndarray) -> None:
        """Take the bounds of the points in each cell; a node's bounds hold those of its halves."""
        n = len(self.axis)
        self.low, self.high = np.full((n, low.shape[1]), np.inf), np.full((n, low.shape[1]), -np.inf)
        self.parts = np.zeros(n, np.int64)
        self.low[cells], self.high[cells], self.parts[cells] = low, high, parts
        for node in np.flatnonzero(self.child >= 0)[::-1]:  # halves come after their node
            c = self.child[node]
            self.low[node] = np.minimum(self.low[c], self.low[c + 1])
            self.high[node] = np.maximum(self.high[c], self.high[c + 1])


def grow_trees(groups: np.ndarray, points: np.ndarray, levels: dict[int, int]) -> Trees:
    """Cut each group of ``levels`` so often in halves, at the median of the coordinate in which a part's points vary most."""
    order = np.argsort(groups, kind="stable")
    groups, points = groups[order], points[order]
    names = np.array(sorted(levels), np.int64)
    roots, axis, cut, child = [], [], [], []

    def leaf() -> int:
        axis.append(0)
        cut.append(0.0)
        child.append(-1)
        return len(axis) - 1

    for g in names:
        roots.append(leaf())
        stack = [(roots[-1], points[np.searchsorted(groups, g) : np.searchsorted(groups, g, side="right")], levels[int(g)])]
        while stack:
            node, rows, left = stack.pop()
            if left == 0 or len(rows) < 2:
                continue
            with np.errstate(over="ignore", invalid="ignore"):
                spread = np.nan_to_num(rows.var(axis=0), nan=np.inf)
            a = int(np.argmax(spread))
            x = rows[:, a]
            middle = (len(x) - 1) // 2
            at = np.partition(x, middle)[middle]
            if not (x > at).any():
                if not (x < at).any():
                    continue
                at = x[x < at].max()
            axis[node], cut[node], child[node] = a, at, leaf()
            leaf()
            stack += [(child[node], rows[x <= at], left - 1), (child[node] + 1, rows[x > at], left - 1)]
    return Trees(names, np.array(roots, np.int64), np.array(axis, np.int64), np.array(cut), np.array(child, np.int64))


def cell_kernel(trees: Trees):
    """Adds ``_cell``, the leaf that a point lies in; -1 in a group without a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            node = trees.root_of(table.column(GROUP).to_numpy())
            inner = np.flatnonzero((node >= 0) & (trees.child[node] >= 0)) if len(trees.axis) else np.zeros(0, np.int64)
            vecs = _matrix(table, VEC) if len(inner) else None
            while len(inner):
                at = node[inner]
                node[inner] = trees.child[at] + (vecs[inner, trees.axis[at]] > trees.cut[at])
                inner = inner[trees.child[node[inner]] >= 0]
            yield from table.append_column("_cell", pa.array(node, pa.int64())).to_batches()

    return run


def visit_kernel(trees: Trees):
    """The tiles, other than its own, that can hold a point within ``_rad`` of a seed: one row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if table.num_rows == 0:
                continue
            vecs, radius = _matrix(table, VEC), table.column("_rad").to_numpy()
            home, tile = table.column("_cell").to_numpy(), table.column("_t").to_numpy()
            node = trees.root_of(table.column(GROUP).to_numpy())
            rows = np.flatnonzero(node >= 0)
            stack = [(rows, node[rows])]
            while stack:
                rows, node = stack.pop()
                if len(rows) > VISIT_ROWS:
                    half = len(rows) // 2
                    stack += [(rows[:half], node[:half]), (rows[half:], node[half:])]
                    continue
                x = vecs[rows]
                with np.errstate(over="ignore"):
                    # A seed without a value on a coordinate is near all values there.
                    gap = np.nan_to_num(np.maximum(np.maximum(trees.low[node] - x, x - trees.high[node]), 0.0), nan=0.0, posinf=np.inf)
                    near = np.sqrt((gap * gap).sum(axis=1)) <= radius[rows]
                rows, node = rows[near], node[near]
                inner = trees.child[node] >= 0
                if inner.any():
                    halves = trees.child[node[inner]]
                    stack.append((np.repeat(rows[inner], 2), np.column_stack([halves, halves + 1]).ravel()))
                rows, cells = rows[~inner], node[~inner]
                parts = trees.parts[cells]
                first = np.cumsum(parts) - parts
                rows, cells = np.repeat(rows, parts), np.repeat(cells, parts)
                part = np.arange(len(rows)) - np.repeat(first, parts)
                other = (cells != home[rows]) | (part != tile[rows])
                rows, cells, part = rows[other], cells[other], part[other]
                for start in range(0, len(rows), VISIT_ROWS):
                    some = slice(start, start + VISIT_ROWS)
                    seeds = table.take(pa.array(rows[some]))
                    columns = [seeds.column(GROUP), seeds.column("_cell"), seeds.column("_t"), pa.array(cells[some], pa.int64()), pa.array(part[some], pa.int32()), *(seeds.column(c) for c in (ID, COPY, VEC, "_limit"))]
                    yield from pa.table(columns, names=[GROUP, "_sc", "_st", "_cc", "_ct", ID, COPY, VEC, "_limit"]).to_batches()

    return run


def _keys(table: pa.Table, id_col: str, copy_col: str) -> tuple[np.ndarray, np.ndarray]:
    return (
        table.column(id_col).to_numpy().astype(np.int64, copy=False),
        table.column(copy_col).to_numpy().astype(np.int32, copy=False),
    )


def _empty_pairs() -> pa.Table:
    return pa.table(
        {
            "_g": pa.array([], pa.int64()),
            "s_id": pa.array([], pa.int64()),
            "s_copy": pa.array([], pa.int32()),
            "n_id": pa.array([], pa.int64()),
            "n_copy": pa.array([], pa.int32()),
            "_dist": pa.array([], pa.float64()),
        }
    )


class _Screen:
    """Finds the few candidates that can be among a seed's k nearest, from products of the centred vectors.

    These give squared distances up to a rounding error, for which ``slack`` allows. ``usable`` is false where values are missing or too large.
    """

    def __init__(self, seeds: np.ndarray, cands: np.ndarray):
        with np.errstate(over="ignore", invalid="ignore"):
            centre = cands.mean(axis=0)
            self.seeds, others = seeds - centre, cands - centre
            self.squares = (others * others).sum(axis=1)
            size = (self.seeds * self.seeds).sum(axis=1) + self.squares.max()
        self.usable = bool((size < 1e300).all())
        self.others = np.ascontiguousarray(-2.0 * others.T)
        self.slack = 32 * (seeds.shape[1] + 4) * np.finfo(np.float64).eps * size + 1e-300

    def near(self, block: slice, kk: int, same: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a seed in ``block`` and a candidate; a seed's own square is the same for all candidates and left out."""
        rough = self.seeds[block] @ self.others
        rough += self.squares
        if same is not None:
            rough[same] = np.inf
        kth = np.partition(rough, kk - 1, axis=1)[:, kk - 1]
        return np.nonzero(rough <= (kth + self.slack[block])[:, None])


def local_topk(
    seeds: np.ndarray,
    cands: np.ndarray,
    k: int,
    s_id: np.ndarray,
    s_copy: np.ndarray,
    c_id: np.ndarray,
    c_copy: np.ndarray,
    exclude_same_key: bool,
    block_cells: int = 262_144,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indices (seed row, candidate row) and distances of each seed's k nearest.

    Squared differences are added one feature at a time, left to right, which
    is the same order, and so the same rounding, as a fold in SQL. A seed's missing
    values (NaN) add nothing. Among equal
    distances the smaller candidate key wins. Seeds are processed in blocks of
    about ``block_cells`` distances, computed in place to stay in cache. Where a screen leaves
    few candidates, only their distances are computed.
    """
    n_s, n_c = seeds.shape[0], cands.shape[0]
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    if n_s == 0 or n_c == 0 or k <= 0:
        return empty
    d = seeds.shape[1]
    seeds_t = np.ascontiguousarray(seeds.T)
    cands_t = np.ascontiguousarray(cands.T)
    missing = np.isnan(seeds_t)
    kk = min(k, n_c)
    screen = _Screen(seeds, cands) if kk < n_c else None
    step = max(1, block_cells // n_c)
    out_r, out_c, out_d = [], [], []
    for start in range(0, n_s, step):
        stop = min(n_s, start + step)
        same = None
        if exclude_same_key:
            same = (s_id[start:stop, None] == c_id[None, :]) & (s_copy[start:stop, None] == c_copy[None, :])
        rows = None
        if screen is not None and screen.usable:
            rows, cols = screen.near(slice(start, stop), kk, same)
        if rows is not None and len(rows) <= (stop - start) * n_c // 16:
            vals = np.zeros(len(rows))
            for j in range(d):
                diff = seeds_t[j, start:stop][rows] - cands_t[j][cols]
                vals += diff * diff
            np.sqrt(vals, out=vals)
            if same is not None:
                vals[same[rows, cols]] = np.nan
        else:
            dist = np.empty((stop - start, n_c))
            diff = np.empty_like(dist)
            np.subtract(seeds_t[0, start:stop, None], cands_t[0][None, :], out=dist)
            np.multiply(dist, dist, out=dist)
            dist[missing[0, start:stop]] = 0.0
            for j in range(1, d):
                np.subtract(seeds_t[j, start:stop, None], cands_t[j][None, :], out=diff)
                np.multiply(diff, diff, out=diff)
                diff[missing[j, start:stop]] = 0.0
                np.add(dist, diff, out=dist)
            np.sqrt(dist, out=dist)
            if same is not None:
                dist[same] = np.nan  # sorts last; a distance too large for a double is infinite and stays
            if kk < n_c:
                kth = np.partition(dist, kk - 1, axis=1)[:, kk - 1]
                rows, cols = np.nonzero(dist <= kth[:, None])
            else:
                rows, cols = np.nonzero(np.ones(dist.shape, dtype=bool))
            vals = dist[rows, cols]
        others = ~np.isnan(vals)
        rows, cols, vals = rows[others], cols[others], vals[others]
        order = np.lexsort((c_copy[cols], c_id[cols], vals, rows))
        rows, cols, vals = rows[order], cols[order], vals[order]
        if len(rows):
            starts = np.r_[0, np.flatnonzero(np.diff(rows)) + 1]
            lengths = np.diff(np.r_[starts, len(rows)])
            pos = np.arange(len(rows)) - np.repeat(starts, lengths)
            keep = pos < kk
            out_r.append(rows[keep] + start)
            out_c.append(cols[keep])
            out_d.append(vals[keep])
    if not out_r:
        return empty
    return np.concatenate(out_r), np.concatenate(out_c), np.concatenate(out_d)


def _pairs_table(g: int, s_id, s_copy, n_id, n_copy, dist) -> pa.Table:
    n = len(dist)
    return pa.table(
        {
            "_g": pa.array(np.full(n, g, np.int64)),
            "s_id": pa.array(s_id, pa.int64()),
            "s_copy": pa.array(s_copy, pa.int32()),
            "n_id": pa.array(n_id, pa.int64()),
            "n_copy": pa.array(n_copy, pa.int32()),
            "_dist": pa.array(dist, pa.float64()),
        }
    )


def self_tile_kernel(k: int, between: bool = False):
    """Top k among the points of one tile, or with ``between`` among those that aren't seeds, for the tile's seed points."""

    def run(table: pa.Table) -> pa.Table:
        if table.num_rows == 0:
            return _empty_pairs()
        g = int(table.column(GROUP)[0].as_py())
        vecs = _matrix(table, VEC)
        ids, copies = _keys(table, ID, COPY)
        is_seed = table.column("_seed").to_numpy(zero_copy_only=False).astype(bool)
        seeds = np.flatnonzero(is_seed)
        if between:
            others = np.flatnonzero(~is_seed)
            r, c, dist = local_topk(
                vecs[seeds], vecs[others], k, ids[seeds], copies[seeds], ids[others], copies[others], exclude_same_key=False
            )
            return _pairs_table(g, ids[seeds][r], copies[seeds][r], ids[others][c], copies[others][c], dist)
        r, c, dist = local_topk(
            vecs[seeds], vecs, k, ids[seeds], copies[seeds], ids, copies, exclude_same_key=True
        )
        return _pairs_table(g, ids[seeds][r], copies[seeds][r], ids[c], copies[c], dist)

    return run


def cross_tile_kernel(k: int):
    """Top k of the left (seed) points among the right (candidate) points, no farther than each seed's ``_limit``."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return _empty_pairs()
        g = int(left.column(GROUP)[0].as_py())
        s_vec, c_vec = _matrix(left, VEC), _matrix(right, VEC)
        s_id, s_copy = _keys(left, ID, COPY)
        c_id, c_copy = _keys(right, ID, COPY)
        r, c, dist = local_topk(s_vec, c_vec, k, s_id, s_copy, c_id, c_copy, exclude_same_key=True)
        near = dist <= left.column("_limit").to_numpy()[r]
        r, c, dist = r[near], c[near], dist[near]
        return _pairs_table(g, s_id[r], s_copy[r], c_id[c], c_copy[c], dist)

    return run
