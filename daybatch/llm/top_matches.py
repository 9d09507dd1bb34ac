"""Exact top-k search by inner product, with score bounds that spare most of the work.

Every component of a vector is a term, and the rows of a block form one posting list per
term.  A list's smallest and largest value bound what the term can add to a query's score.
The terms that together cannot lift a row to the query's k-th best score so far are not
essential.  Only the essential lists are traversed; the other terms are probed from the
strongest to the weakest, and only for rows whose bound still competes.  Each task keeps the
best matches of its share of the rows, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybatch.llm.cells import in_cells, met
from daybatch.llm.tables import staged, text_table
from daybatch.llm.vectors import matrix, whole_vectors

# Rows per posting list: short ones have tighter bounds and raise the k-th best score early.
LIST_ROWS = 2_048
SCALE = 1_024


def competing_rows(query: np.ndarray, lists: np.ndarray, low: np.ndarray, high: np.ndarray, least: int | None):
    """``(rows, scores)`` of a block of posting lists (terms x rows) that reach ``least``; all rows
    if that is None.  ``low`` and ``high`` are the smallest and largest value of each list."""
    if least is None:
        return np.arange(lists.shape[1]), query @ lists
    bounds = np.where(query > 0, query * high, query * low)
    terms = np.argsort(bounds, kind="stable")
    reach = np.cumsum(bounds[terms])
    weak = np.flatnonzero(reach < least)
    others, essential = np.split(terms, [weak[-1] + 1 if len(weak) else 0])
    rest = int(bounds[others].sum())
    scores = query[essential] @ lists[essential]
    rows = np.flatnonzero(scores + rest >= least)
    scores = scores[rows]
    for term in others[::-1]:
        if not len(rows):
            break
        rest -= int(bounds[term])
        scores = scores + query[term] * lists[term, rows]
        competes = scores + rest >= least
        rows, scores = rows[competes], scores[competes]
    return rows, scores


def _searcher(k: int, group: str | None):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, parts in met(batches, group):
            weights = matrix(queries["components"].combine_chunks())
            names = queries["vec_id"].to_numpy()
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(names)
            for part in parts:
                for start in range(0, part.num_rows, LIST_ROWS):
                    rows = part.slice(start, LIST_ROWS)
                    ids = rows["vec_id"].to_numpy()
                    lists = np.ascontiguousarray(matrix(rows["components"], weights.shape[1]).T)
                    low, high = lists.min(axis=1), lists.max(axis=1)
                    for i, query in enumerate(weights):
                        scores, found = best[i]
                        at, new = competing_rows(query, lists, low, high, scores[-1] if len(scores) == k else None)
                        other = ids[at] != names[i]
                        if other.any():
                            scores, found = np.append(scores, new[other]), np.append(found, ids[at][other])
                            top = np.lexsort((found, -scores))[:k]
                            best[i] = scores[top], found[top]
            yield pa.record_batch(
                [
                    np.repeat(names, [len(scores) for scores, _ in best]),
                    np.concatenate([found for _, found in best]),
                    np.concatenate([scores for scores, _ in best]),
                ],
                ["query_id", "vec_id", "score"],
            )

    return search


def top_matches(queries: DataFrame, rows: DataFrame, k: int, group: str | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product per query.

    Both tables have a unique ``vec_id`` and whole-number ``components``; a component that one
    of two vectors lacks counts as zero.  A row is no match of the query with its own id.  Ties
    go to the smaller ``vec_id``.  Fewer rows than ``k`` are all returned.  With ``group``, a
    column of both tables without nulls, only rows of the query's own group are matched.  Scores
    must fit 64 bits."""
    columns = ["vec_id", "components", *([group] if group else [])]
    cells = in_cells(queries.select(columns), rows.select(columns), group)
    found = cells.mapInArrow(_searcher(k, group), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` best matches of each vector whose id is divisible by ``every``, among all others."""
    rows = staged(whole_vectors(text_table(spark, tables_dir, "embeddings"), SCALE), "whole-vectors")
    return top_matches(rows.where(F.col("vec_id") % every == 0), rows, k)
