"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Each positive of an anchor accepts negatives within a window of scores below its own.  The
windows of one anchor overlap.  Their upper limits cut the scores into disjoint slots, and
every task keeps only the best negatives of each slot.  A window starts at the upper end of a
slot, so its answer is the best of that slot and all lower ones: one small list per anchor
serves all of its positives, and each negative is kept and moved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from daybatch.llm.cells import in_cells, met
from daybatch.llm.tables import staged
from daybatch.llm.top_matches import top_matches
from daybatch.llm.vectors import best_per_group, inner_products, matrix, whole_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of the positive's score.
WINDOW = (30, 90)
# Scores computed at a time, and negatives gathered before the best of each slot are taken.
BLOCK_SCORES = 1 << 22
GATHERED = 1 << 18


class _Slots:
    """The best negatives of every slot of a block of anchors."""

    def __init__(self, positives: np.ndarray, k: int, window: tuple[int, int]):
        self.k, self.slots = k, positives.shape[1] + 1
        self.upper = positives * window[1] // 100
        lower = -(-positives * window[0] // 100)
        none = np.iinfo(np.int64)
        self.least = np.where(lower <= self.upper, lower, none.max).min(axis=1, initial=none.max)
        self.entry = np.full(len(positives) * self.slots, none.min)
        self.kept = [np.empty((3, 0), np.int64)]

    def add(self, start: int, scores: np.ndarray, other: np.ndarray, ids: np.ndarray) -> None:
        part = slice(start, start + len(scores))
        anchor, row = np.nonzero(other & (scores <= self.upper[part, :1]) & (scores >= self.least[part, None]))
        score, anchor = scores[anchor, row], anchor + start
        slot = anchor * self.slots + (self.upper[anchor] >= score[:, None]).sum(axis=1)
        enters = score >= self.entry[slot]
        self.kept.append(np.array([slot[enters], score[enters], ids[row[enters]]]))
        if sum(part.shape[1] for part in self.kept[1:]) > GATHERED:
            self.best()

    def best(self) -> np.ndarray:
        """Slot (numbered over all anchors), score and id of the best negatives so far."""
        slot, score, ids = found = np.concatenate(self.kept, axis=1)
        slot, score, ids = found = found[:, best_per_group(slot, score, ids, self.k)]
        last = np.arange(self.k - 1, len(slot))
        full = last[slot[last] == slot[last - self.k + 1]]
        self.entry[slot[full]] = score[full]
        self.kept = [found]
        return found


def _slotted(k: int, window: tuple[int, int]):
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, parts in met(batches):
            vectors = matrix(anchors["components"].combine_chunks())
            labels, names = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
            # An anchor with fewer positives repeats its last one: the slots between are empty.
            scores = anchors["positive_scores"].to_pylist()
            most = max(map(len, scores))
            slots = _Slots(np.array([s + s[-1:] * (most - len(s)) for s in scores], np.int64), k, window)
            for part in parts:
                rows, ids = matrix(part["components"], vectors.shape[1]), part["vec_id"].to_numpy()
                step = max(1, BLOCK_SCORES // len(rows))
                for start in range(0, len(vectors), step):
                    other = labels[start : start + step, None] != part["label"].to_numpy()
                    slots.add(start, inner_products(vectors[start : start + step], rows), other, ids)
            slot, score, ids = slots.best()
            yield pa.record_batch(
                [names[slot // slots.slots], (slot % slots.slots).astype(np.int32), ids, score],
                ["anchor_id", "slot", "negative_id", "negative_score"],
            )

    return mine


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; ``anchors`` holds the ``vec_id`` of some of them.
    Scores are inner products of the components times ``scale``, rounded down.  The positives of
    an anchor are its best other rows of the same label.  For each, the best rows of other labels
    are returned whose score lies within ``window``, in percent of the positive's score.  Ties go
    to the smaller id.  Anchors without positives, and positives without negatives in their
    window, have no rows.  Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; of rows that repeat an id, the one with the smallest values does."""
    known = staged(whole_vectors(rows.withColumn("label", F.col("label").cast("long")), scale, "label"), "labelled-vectors")
    chosen = staged(known.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    near = staged(top_matches(chosen, known, positives, "label"), "positives")
    ranked = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    limits = near.groupBy(F.col("query_id").alias("vec_id")).agg(ranked.alias("positive_scores"))
    sought = staged(chosen.join(limits, "vec_id"), "anchors-with-positives")

    schema = "anchor_id long, slot int, negative_id long, negative_score long"
    found = in_cells(sought, known).mapInArrow(_slotted(negatives, window), schema)
    first = [F.desc("negative_score"), "negative_id"]
    in_slot = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(*first))
    slots = found.withColumn("rank", in_slot).where(F.col("rank") <= negatives).drop("rank")

    # The positive of rank r has the r-th highest upper limit: its window starts with slot r.
    wanted = near.select(
        F.col("query_id").alias("anchor_id"), F.col("rank").alias("from_slot"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
    )
    merged = slots.join(wanted, "anchor_id").where("slot >= from_slot")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*first))
    return (
        merged.where(100 * F.col("negative_score") >= window[0] * F.col("positive_score"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
