"""Hard negatives: rows of another label that score almost as high for an anchor
as one of its own label.

Scores are exact inner products of whole numbers, several candidates at a time.
All components are first shifted to be positive. Then those of several
candidates are packed side by side into one wide integer, in fields so wide that
no sum runs over into the next. Multiplying the packed integers by an anchor's
components and adding up gives the candidates' products at once, each in its
field. What the shift added is taken off again, so the scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import best, matrix, meet, whole_numbers
from shelfwise.session import checkpoint_dir

#: Bits of a packed integer; a double holds as many exactly, and multiplies fastest.
WIDE = 53
#: Anchors scored at a time.
BATCH = 256


class Packed:
    """Candidates (rows of a matrix), packed for products with any of ``anchors``."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        self.count, self.shift = len(rows), -min(int(rows.min()), int(anchors.min()), 0)
        largest = max(int(rows.max()), int(anchors.max())) + self.shift
        self.bits = max(1, (rows.shape[1] * largest ** 2).bit_length())
        self.fields = max(1, WIDE // self.bits)
        # too large for a double: one candidate at a time, exact as long as its score fits 64 bits
        self.dtype = np.float64 if self.bits <= WIDE else np.int64
        shifted = np.zeros((-(-self.count // self.fields) * self.fields, rows.shape[1]), np.int64)
        shifted[:self.count] = rows + self.shift
        places = np.int64(1) << (np.arange(self.fields) * self.bits)
        packed = (shifted.reshape(-1, self.fields, rows.shape[1]) * places[:, None]).sum(axis=1)
        self.packed = packed.T.astype(self.dtype)
        self.added = self.shift * (rows + self.shift).sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor with each candidate."""
        wide = ((anchors + self.shift).astype(self.dtype) @ self.packed).astype(np.int64)
        if self.fields > 1:
            mask = (np.int64(1) << np.int64(self.bits)) - 1
            wide = np.stack([wide >> (self.bits * i) & mask for i in range(self.fields)], axis=2)
        products = wide.reshape(len(anchors), -1)[:, :self.count]
        return products - self.added - self.shift * anchors.sum(axis=1)[:, None]


def _scored(sought: pa.Table, held: pa.Table):
    """Each anchor's place, its scores, and the candidates' ids and labels."""
    anchors, rows = matrix(sought), matrix(held)
    packed = Packed(rows, anchors)
    for start in range(0, len(anchors), BATCH):
        yield from enumerate(packed.scores(anchors[start:start + BATCH]), start)


def _table(names: tuple, parts: list) -> dict:
    columns = zip(*parts) if parts else ([np.zeros(0, np.int64)] for _ in names)
    return {name: np.concatenate(list(column)) for name, column in zip(names, columns)}


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows that the column ``is_anchor`` selects, and their
    positives the ``positives`` other rows of the same ``label`` that score
    highest. For each, the ``negatives`` highest scoring rows of other labels are
    returned whose score is at most the positive's and at least
    ``least_percent`` of it. A score is the inner product of components
    floor(scale * x); ties go to the smaller vec_id.

    Rows without an id, label or vector, or with a null or non-finite component,
    take no part; rows repeating a vec_id count once; anchors meet vectors of
    their own length only. Other columns are ignored. Anchors without positives,
    and positives without such negatives, return nothing.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = whole_numbers(vectors.filter(F.col("label").isNotNull()), F.col("label").cast("long").alias("label"),
                         scale=scale).checkpoint()
    anchors = rows.filter(is_anchor)

    def same_label(sought: pa.Table, held: pa.Table) -> dict:
        own, labels = sought.column("vec_id").to_numpy(), sought.column("label").to_numpy()
        ids, held_labels = held.column("vec_id").to_numpy(), held.column("label").to_numpy()
        found = []
        for i, scores in _scored(sought, held):
            places = np.flatnonzero((held_labels == labels[i]) & (ids != own[i]))
            places = places[best(scores[places], ids[places], positives)]
            found.append((np.full(len(places), own[i]), ids[places], scores[places]))
        return _table(("anchor_id", "positive_id", "positive_score"), found)

    near = meet(anchors, rows, same_label, "anchor_id long, positive_id long, positive_score long")
    place = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= positives).drop("place")
    listed = chosen.groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    targets = anchors.join(listed, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").checkpoint()

    def other_labels(sought: pa.Table, held: pa.Table) -> dict:
        own, labels = sought.column("vec_id").to_numpy(), sought.column("label").to_numpy()
        ids, held_labels = held.column("vec_id").to_numpy(), held.column("label").to_numpy()
        wanted, found = sought.column("positives").to_pylist(), []
        for i, scores in _scored(sought, held):
            others = held_labels != labels[i]
            for positive in wanted[i]:
                limit = positive["positive_score"]
                places = np.flatnonzero(others & (scores <= limit) & (100 * scores >= least_percent * limit))
                places = places[best(scores[places], ids[places], negatives)]
                found.append((np.full(len(places), own[i]), np.full(len(places), positive["positive_id"]), ids[places],
                              np.full(len(places), limit), scores[places]))
        return _table(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), found)

    hard = meet(targets, rows, other_labels,
                "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
