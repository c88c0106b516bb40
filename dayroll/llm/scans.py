"""Running values along sorted groups that may be of any size.

A window function gives a whole group to one task.  Here rows are sorted over
all tasks by ranges, so a large group spreads over several of them.  Each task
works on its own rows, and what one has to hand on to the next is a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayroll.llm.storage import stored


def whole_partitions(
    function: Callable[[pa.Table], pa.Table]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: apply ``function`` to all rows of a partition at once, if there are any."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield from function(pa.Table.from_batches(batches)).combine_chunks().to_batches()

    return apply


def scan_groups(
    rows: DataFrame, group: list[str], order: list[str | Column], xor: tuple[str, ...] = (), ahead: tuple[str, ...] = ()
) -> DataFrame:
    """Number the rows of each group and look back and ahead in it.

    ``rows`` must hold whole numbers only, but for columns that only ``order``
    reads; those are dropped.  Adds ``place`` (from 1), and for each column of
    ``xor`` the exclusive or of its values up to the row (``xor_<column>``),
    for each of ``ahead`` the value of the next row (``ahead_<column>``, null
    in the last).  The result is stored.
    """
    numbers = [c for c, kind in rows.dtypes if kind in ("bigint", "int")]
    rows = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).select(*numbers)

    def scan(table: pa.Table) -> pa.Table:
        from pyspark import TaskContext

        n = table.num_rows
        starts = np.zeros(n, bool)
        starts[0] = True
        for name in group:
            values = table.column(name).to_numpy()
            starts[1:] |= values[1:] != values[:-1]
        at = np.arange(n)
        first = np.maximum.accumulate(np.where(starts, at, 0))  # of each row's group
        last = np.append(starts[1:], True)
        out = {name: table.column(name) for name in numbers}
        out["place"] = pa.array(at - first + 1)
        for name in xor:
            values = table.column(name).to_numpy()
            sums = np.bitwise_xor.accumulate(values)
            out[f"xor_{name}"] = pa.array(sums ^ (sums ^ values)[first])
        for name in ahead:
            values = table.column(name).to_numpy()
            out[f"ahead_{name}"] = pa.array(np.append(values[1:], 0), mask=last)
        out["_part"] = pa.array(np.full(n, TaskContext.get().partitionId()))
        out["_opens"] = pa.array(first == 0)
        out["_edge"] = pa.array((at == 0) | (at == n - 1))
        out["_end"] = pa.array(at == n - 1)
        return pa.table(out)

    added = ["place", *(f"xor_{c}" for c in xor), *(f"ahead_{c}" for c in ahead), "_part"]
    schema = ", ".join(f"`{c}` bigint" for c in numbers + added) + ", _opens boolean, _edge boolean, _end boolean"
    widened = rows.select(*(F.col(c).cast("bigint") for c in numbers))
    table = stored(widened.mapInArrow(whole_partitions(scan), schema), "scan")

    # One or two rows of each task come to the driver.
    edges = table.where("_edge").orderBy("_part", "_end").collect()
    before, after = {}, {}
    for row, following in zip(edges, edges[1:]):
        if row._end and all(row[c] == following[c] for c in group):
            place, *sums = before.get(row._part, [0] * (1 + len(xor))) if row._opens else [0] * (1 + len(xor))
            before[following._part] = [row.place + place, *(row[f"xor_{c}"] ^ s for c, s in zip(xor, sums))]
            after[row._part] = [following[c] for c in ahead]
    if before:
        spark = rows.sparkSession
        names = ["_part", "_place", *(f"_{c}" for c in xor)]
        back = spark.createDataFrame([(p, *v) for p, v in before.items()], ", ".join(f"`{c}` bigint" for c in names))
        back = back.withColumn("_opens", F.lit(True))
        table = table.join(F.broadcast(back), ["_part", "_opens"], "left").withColumns({
            "place": F.col("place") + F.coalesce("_place", F.lit(0)),
            **{f"xor_{c}": F.col(f"xor_{c}").bitwiseXOR(F.coalesce(f"_{c}", F.lit(0))) for c in xor},
        }).drop(*names[1:])
        if ahead:
            names = ["_part", *(f"_{c}" for c in ahead)]
            forth = spark.createDataFrame([(p, *v) for p, v in after.items()], ", ".join(f"`{c}` bigint" for c in names))
            table = table.join(F.broadcast(forth.withColumn("_end", F.lit(True))), ["_part", "_end"], "left").withColumns(
                {f"ahead_{c}": F.coalesce(f"ahead_{c}", f"_{c}") for c in ahead}
            ).drop(*names[1:])
    return table.drop("_part", "_opens", "_edge", "_end")
