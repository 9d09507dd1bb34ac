"""Tables of embedding vectors as whole-number components, and exact work on them in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Whole numbers below this are exact as doubles, for which matrix products are fastest.
EXACT_DOUBLE = 1 << 53


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component x, or null if the vector is null or holds a null,
    NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def whole_vectors(rows: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id, components`` and the named columns of all usable rows of ``rows(vec_id, embedding)``.

    Rows are left out if the id, a named column or the vector is null, or if the vector holds a
    null or non-finite component.  Of rows that repeat an id, the one with the smallest values
    counts.  Other columns are ignored."""
    taken = rows.select("vec_id", *columns, whole_components(F.col("embedding"), scale).alias("components")).dropna()
    values = [*columns, "components"]
    return taken.groupBy("vec_id").agg(F.min(F.struct(*values)).alias("v")).select("vec_id", *[f"v.{c}" for c in values])


def matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """One row per list, ``width`` columns (by default those of the longest list).  Missing
    components are zero, further ones are left out."""
    lengths = lists.value_lengths().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    values = lists.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), values.dtype)
    row = np.repeat(np.arange(len(lists)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``left`` with every row of ``right``."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < EXACT_DOUBLE:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def best_per_group(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores of each group (ties: smaller id), best first, group by group."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(order) else ordered
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < k]
