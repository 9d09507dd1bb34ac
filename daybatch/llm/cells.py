"""A set of queries against all rows, dealt into cells of bounded size.

Queries are dealt into blocks and rows into shares.  A cell is one block with one share: a
task that first reads its queries, then streams its rows past them.  Copies grow with the
number of blocks and shares, not with the number of pairs, and no pair is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Queries that one task holds, and rows that it streams at most (both on average).
BLOCK_QUERIES = 8_192
SHARE_ROWS = 1 << 20
# Cells a core should get at least, so that a slow one does not hold up the rest.
CELLS_PER_CORE = 2


def in_cells(queries: DataFrame, rows: DataFrame, group: str | None = None) -> DataFrame:
    """The columns of both tables and ``is_row``, one cell per partition, queries before rows.

    With ``group``, a column of both, each group of a cell comes with its own queries first.
    Both tables have a ``vec_id`` and should be stored ones, since they are counted here."""
    blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    shares = max(1, ceil(rows.count() / SHARE_ROWS), ceil(CELLS_PER_CORE * cores / blocks))

    def dealt(df: DataFrame, is_row: bool, own: int, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        copies = df.withColumn("_mine", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        block, share = ("_other", "_mine") if is_row else ("_mine", "_other")
        cell = F.col(block) * shares + F.col(share)
        return copies.withColumn("_cell", cell).withColumn("is_row", F.lit(is_row)).drop("_mine", "_other")

    both = dealt(queries, False, blocks, shares).unionByName(dealt(rows, True, shares, blocks), allowMissingColumns=True)
    order = [c for c in (group, "is_row") if c]
    return both.repartitionById(blocks * shares, "_cell").sortWithinPartitions(*order).drop("_cell")


def _runs(batches: Iterator[pa.RecordBatch], group: str | None) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    for batch in batches:
        if not batch.num_rows:
            continue
        is_row = batch["is_row"].to_numpy(zero_copy_only=False)
        names = batch[group].to_numpy(zero_copy_only=False) if group else np.zeros(len(is_row), int)
        starts = np.flatnonzero((is_row[1:] != is_row[:-1]) | (names[1:] != names[:-1])) + 1
        for start, end in zip([0, *starts], [*starts, len(is_row)]):
            yield names[start], bool(is_row[start]), batch.slice(start, end - start)


def met(batches: Iterator[pa.RecordBatch], group: str | None = None) -> Iterator[tuple[pa.Table, Iterator[pa.RecordBatch]]]:
    """The queries of each group of a cell, with the batches of rows that they meet."""
    for _, runs in groupby(_runs(batches, group), key=lambda run: run[0]):
        queries = None
        for is_row, part in groupby(runs, key=lambda run: run[1]):
            if not is_row:
                queries = pa.Table.from_batches([batch for _, _, batch in part]).combine_chunks()
            elif queries is not None:
                yield queries, (batch for _, _, batch in part)
