"""Links between rows that share a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a bucket that one step compares at once.  Larger buckets are split.
BLOCK_ROWS = 4096


def in_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of every bucket with company, arranged so that each pair meets in one block.

    ``rows`` has ``bucket`` (long) and ``id``.  A bucket of up to ``block_rows``
    rows stays one block.  A larger one is cut into parts, and a row goes to a
    block for each part that it has to meet.  ``side`` is null where all rows of a
    block are to be compared, else only rows of different sides are.  The result
    is partitioned and sorted by ``bucket``.
    """
    sizes = rows.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / block_rows)
    own = F.pmod(F.xxhash64("id", "bucket"), parts)
    split = (
        rows.join(sizes, "bucket")
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    )
    block = F.xxhash64("bucket", F.least("_own", "_other"), F.greatest("_own", "_other"))
    return (
        split.withColumn("side", F.when(F.col("_own") != F.col("_other"), F.col("_own") > F.col("_other")).cast("int"))
        .withColumn("bucket", F.when(F.col("count") <= block_rows, F.col("bucket")).otherwise(block))
        .drop("count", "_own", "_other")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold blocks from first to last row, and where in them blocks start.

    The last number is the table's length.
    """
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table):
        keys = table["bucket"].to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        keys = batch["bucket"].to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if rest and (last or rest[0]["bucket"][0].as_py() != keys[-1]):
            yield cut(pa.Table.from_batches([*rest, batch.slice(0, last)]))
            rest = []
        elif last:
            yield cut(pa.Table.from_batches([batch.slice(0, last)]))
        rest.append(batch.slice(last))
    if rest:
        yield cut(pa.Table.from_batches(rest))


def _unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows the same parent: the first row of their group."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def groups_in_blocks(cuts: np.ndarray, side: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row, the first row of its group within its block.

    ``close(i, j)`` tells which pairs are linked.  Rows that other links have
    already brought together aren't compared again, so a block of near copies
    takes about one comparison for each row.
    """
    sizes = np.diff(cuts)
    block = np.repeat(np.arange(len(sizes)), sizes)
    end, parent = cuts[1:][block], np.arange(cuts[-1])
    active, step = parent.copy(), 1
    while len(active := active[active + step < end[active]]):
        i, j = active, active + step
        apart = (parent[i] != parent[j]) & ((side[i] < 0) | (side[i] != side[j]))
        i, j = i[apart], j[apart]
        linked = close(i, j)
        _unite(parent, i[linked], j[linked])
        if step & (step - 1) == 0:
            groups = np.bincount(block, parent == np.arange(len(parent)), len(sizes))
            active = active[groups[block[active]] > 1]
        step += 1
    return parent


def linked_pairs(blocks: DataFrame, close: Callable[[pa.Table], Callable]) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that connect all linked rows of each block.

    ``close(table)`` gives the test for pairs of rows of a table.  A block of n
    rows gives fewer than n pairs.
    """

    def link(batches):
        for table, cuts in whole_blocks(batches):
            side = table["side"].fill_null(-1).to_numpy()
            parent = groups_in_blocks(cuts, side, close(table))
            ids, later = table["id"].to_numpy(), np.flatnonzero(parent != np.arange(len(parent)))
            yield pa.RecordBatch.from_pydict({"a": ids[later], "b": ids[parent[later]]})

    return blocks.mapInArrow(link, "a long, b long")
