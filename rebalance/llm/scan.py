"""Running totals over ordered rows, for groups that may be too large for one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from rebalance.llm.skew import saved


def running(
    rows: DataFrame, group: str, order: list[str], value: str, *,
    element: Callable[[Any], Any], combine: Callable[[Any, Any], Any], zero: Any, result: Callable[[Any], tuple], to: dict[str, str],
) -> DataFrame:
    """Add to every row the total of its group so far, the row included.

    ``element`` turns the column ``value`` into what is totalled, ``combine`` adds two totals (associative, ``zero`` changes nothing),
    and ``result`` turns a total into the new columns ``to``, a name and type for each. ``group`` may not be null; rows of a group
    follow ``order``.

    Rows are sorted over all tasks, and a group goes on from one task to the next. Each task first totals its last group;
    the totals to start from, one for each task, are put together on the driver.
    """
    rows = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order))

    def last_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        total = zero
        for batch in batches:
            groups = batch.column(group).to_pylist()
            if not groups:
                continue
            first = groups[0] if first is None else first
            begin = groups.index(groups[-1]) if groups[-1] != last else 0
            total = total if groups[-1] == last else zero
            last = groups[-1]
            for v in batch.column(value).slice(begin).to_pylist():
                total = combine(total, element(v))
        if last is not None:
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "first": pa.array([first], group_type), "last": pa.array([last], group_type), "total": [pickle.dumps(total)],
            })

    group_type, name = to_arrow_type(rows.schema[group].dataType), rows.schema[group].dataType.simpleString()
    ends = rows.select(group, value).mapInArrow(last_group, f"part bigint, first {name}, last {name}, total binary").collect()
    starts, last, total = {}, None, zero
    for end in sorted(ends, key=lambda e: e["part"]):
        starts[end["part"]] = total if end["first"] == last else zero
        own = pickle.loads(end["total"])
        total = combine(starts[end["part"]], own) if end["first"] == end["last"] else own
        last = end["last"]
    shared = rows.sparkSession.sparkContext.broadcast({part: s for part, s in starts.items() if s != zero})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, zero
        for batch in batches:
            new = []
            for g, v in zip(batch.column(group).to_pylist(), batch.column(value).to_pylist()):
                if g != last:
                    total = zero if last is not None else shared.value.get(TaskContext.get().partitionId(), zero)
                    last = g
                total = combine(total, element(v))
                new.append(result(total))
            columns = dict(zip(batch.schema.names, batch.columns))
            for i, (c, t) in enumerate(new_types.items()):
                columns[c] = pa.array([x[i] for x in new], t)
            yield pa.RecordBatch.from_pydict(columns)

    more = ", ".join(f"{c} {t}" for c, t in to.items())
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    new_types = {c: {"bigint": pa.int64(), "binary": pa.binary()}[t] for c, t in to.items()}
    return rows.mapInArrow(add, f"{kept}, {more}")
