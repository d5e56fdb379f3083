"""Hard negatives: rows of another label that score high against an anchor, but clearly below a positive.

Each positive of an anchor opens a window of allowed scores below its own.
The windows of one anchor overlap, so their upper limits, highest first, cut
the scores into disjoint slots.  Every task keeps the best rows of each slot
only, and these are merged across tasks.  Read from the highest slot down, the
slots make one descending list, and each window's answer starts where the list
passes its upper limit.

Anchors are the queries: they are met by all rows, in blocks of bounded size.
Two passes over the rows serve a block, one for the positives and one for the
slots that these define.  Scores are inner products of whole numbers, so they
don't depend on the order in which they are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize

BLOCK = 16_384  # anchors met in one pass, on average
_CHUNK = 512  # anchors scored against a batch at a time
_LONGEST = 2.0 ** 52  # squared length up to which scores are exact


def _usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and whole-number ``vector`` of the rows that take part."""
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite
                      ).select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
                               vector.alias("vector")).where(squares <= _LONGEST)


class _Best:
    """The best ``keep`` rows in each slot of some anchors, over any number of batches."""

    def __init__(self, anchors: pd.DataFrame, keep: int, same_label: bool):
        self._ids, self._labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self._vectors = np.stack(anchors["vector"].to_numpy())
        self._longest = np.sqrt((self._vectors ** 2).sum(axis=1).max())
        # Highest slot first; a slot holds scores up to its upper limit and above the next one's.
        self._upper = np.stack(anchors["upper"].to_numpy()).astype(np.float64)
        self._lower = np.stack(anchors["lower"].to_numpy()).astype(np.float64)
        self._keep, self._same = keep, same_label
        self._worst = np.full(self._upper.shape, np.iinfo(np.int64).max)  # id of the last kept row
        self.found = np.empty((4, 0), dtype=np.int64)  # anchor, slot, minus score, id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if vectors.shape[1] != self._vectors.shape[1]:
            return
        most = self._longest * np.sqrt((vectors ** 2).sum(axis=1).max())
        kind = np.float32 if most < 2 ** 24 else np.float64  # exact for whole numbers so small
        scores = self._vectors.astype(kind) @ vectors.astype(kind).T
        alike = self._labels[:, None] == labels
        least = self._lower.min(axis=1)[:, None]
        anchor, row = np.nonzero((scores >= least) & (alike if self._same else ~alike))
        score = scores[anchor, row].astype(np.float64)
        slot = (score[:, None] <= self._upper[anchor]).sum(axis=1) - 1
        lower = self._lower[anchor, slot]
        good = (slot >= 0) & (ids[row] != self._ids[anchor]) & (
            (score > lower) | (score == lower) & (ids[row] <= self._worst[anchor, slot]))
        new = np.stack([anchor[good], slot[good], -score[good].astype(np.int64), ids[row[good]]])
        if not new.shape[1]:
            return
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        group = found[0] * self._upper.shape[1] + found[1]
        first = np.searchsorted(group, group)
        place = np.arange(len(group)) - first
        self.found = found[:, place < self._keep]
        anchor, slot, minus, row_id = found[:, place == self._keep - 1]  # full slots take better rows only
        self._lower[anchor, slot], self._worst[anchor, slot] = -minus, row_id


def _best_rows(rows: DataFrame, anchors: pd.DataFrame, keep: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``slot``, ``score`` and ``id`` of the best ``keep`` rows in each slot of each anchor."""
    chunks = [part.iloc[i:i + _CHUNK] for _, part in anchors.groupby(anchors["vector"].map(len))
              for i in range(0, len(part), _CHUNK)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [_Best(chunk, keep, same_label) for chunk in chunks]
        for batch in batches:
            for _, some in batch.groupby(batch["vector"].map(len)):
                parts = some["id"].to_numpy(), some["label"].to_numpy(), np.stack(some["vector"].to_numpy())
                for one in best:
                    one.add(*parts)
        for chunk, one in zip(chunks, best):
            anchor, slot, minus, row_id = one.found
            yield pd.DataFrame({"anchor_id": chunk["id"].to_numpy()[anchor], "slot": slot, "score": -minus, "id": row_id})

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (rows.mapInPandas(scan, "anchor_id long, slot int, score long, id long")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep))


def _block_negatives(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int,
                     window: tuple[int, int]) -> DataFrame:
    spark = rows.sparkSession
    free = anchors.assign(upper=[[np.inf]] * len(anchors), lower=[[-np.inf]] * len(anchors))
    near = _best_rows(rows, free, positives, same_label=True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).toPandas()  # few per anchor
    low, high = window
    near = near.sort_values(["anchor_id", "positive_score"], ascending=[True, False])
    near["upper"], near["lower"] = near["positive_score"] * high // 100, -(near["positive_score"] * -low // 100)
    limits = near.groupby("anchor_id")[["upper", "lower"]].agg(
        lambda s: [*s.astype(float), *[-np.inf] * (positives - len(s))])
    limits["lower"] = [[np.inf if u == -np.inf else x for u, x in zip(*both)] for both in zip(limits["upper"], limits["lower"])]
    asked = anchors.merge(limits, left_on="id", right_index=True)
    schema = "anchor_id long, positive_id long, positive_score long, upper long, lower long"
    windows = spark.createDataFrame(near, schema) if len(near) else spark.createDataFrame([], schema)
    slots = _best_rows(rows, asked, negatives, same_label=False) if len(asked) else spark.createDataFrame(
        [], "anchor_id long, slot int, score long, id long")
    # At most positives x negatives rows an anchor.
    merged = slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("id").alias("id")))).alias("below"))
    suffix = F.slice(F.filter("below", lambda r: -r["minus"] <= F.col("upper")), 1, negatives)
    return windows.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score",
        F.posexplode(F.filter(suffix, lambda r: -r["minus"] >= F.col("lower"))).alias("place", "row")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("row.id").alias("negative_id"),
        "positive_score", (-F.col("row.minus")).alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, block: int = BLOCK) -> DataFrame:
    """The best negatives for each of an anchor's best positives.

    Vectors are multiplied by ``scale`` and rounded down, and a score is the
    inner product of two of them.  An anchor's positives are the ``positives``
    rows of its label with the highest scores, equal ones by id.  For each, the
    first ``negatives`` rows of other labels are returned whose scores lie within
    ``window`` percent of the positive's, both ends included.  A positive with a
    negative score has no such rows.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ids and labels are whole numbers.  Rows with a null id, label, vector or
    component, a component that is not finite, or a scaled length above 2**26
    take no part; nor do rows whose vectors are longer or shorter than the
    anchor's.  No row is its own positive; other rows count as often as they
    occur.  Of anchors that share an id, the one with the least label and vector
    asks.  An empty table gives an empty result.
    """
    anchors = materialize(_usable(rows.where(is_anchor), id_col, label_col, vector_col, scale).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))
    blocks = max(1, -(-anchors.count() // block))
    usable = _usable(rows, id_col, label_col, vector_col, scale)
    answers = []
    for k in range(blocks):  # ids hash evenly, so a block holds about as many anchors as allowed
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toPandas()
        if len(asked) or not answers:
            answers.append(_block_negatives(usable, asked, positives, negatives, window))
    return reduce(DataFrame.unionByName, answers)
