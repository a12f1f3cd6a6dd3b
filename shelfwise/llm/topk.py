"""Exact top-k search by inner product, with ball trees and branch and bound.

Vectors lie in shards. Each shard is a ball tree: every node halves its vectors
along their longest stretch and knows a ball around them, so no inner product
with a query exceeds the one with the ball's centre plus the ball's radius times
the query's length. A search descends the tree, drops nodes whose bound is below
the query's current k-th best score, and visits the leaves left in order of
their bounds.

The k-th best score is shared between shards: each query first searches one
shard, and takes what it found there as its bound to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import best, matrix, meet, whole_numbers
from shelfwise.session import checkpoint_dir

LEAF = 64
#: Queries searched at a time.
BATCH = 256
#: Below every score.
NOTHING = -np.inf


class BallTree:
    """A full binary tree over the rows of a matrix; level ``d`` has ``2**d`` balls."""

    def __init__(self, points: np.ndarray):
        self.points, self.levels = points.astype(np.float64), []
        parts = [np.arange(len(points))]
        while True:
            centres = np.stack([self.points[part].mean(axis=0) for part in parts])
            radii = [np.sqrt(((self.points[part] - c) ** 2).sum(axis=1).max()) for part, c in zip(parts, centres)]
            self.levels.append((centres, np.array(radii)))
            if len(points) <= LEAF * len(parts):
                break
            parts = [half for part in parts for half in self._halves(part)]
        size = max(len(part) for part in parts)
        self.leaves = np.full((len(parts), size), -1)
        for leaf, part in zip(self.leaves, parts):
            leaf[:len(part)] = part

    def _halves(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = self.points[part]
        far = points[((points - points[0]) ** 2).sum(axis=1).argmax()]
        along = points @ (points[((points - far) ** 2).sum(axis=1).argmax()] - far)
        order = np.argpartition(along, len(part) // 2)
        return part[order[:len(part) // 2]], part[order[len(part) // 2:]]

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Per query and leaf the highest score possible there, or -inf once a
        ball around it cannot reach the query's ``least`` score."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        above = np.full((len(queries), 1), np.inf)
        for depth, (centres, radii) in enumerate(self.levels):
            above = np.repeat(above, 2, axis=1) if depth else above
            nodes = np.flatnonzero((above > -np.inf).any(axis=0))
            reach = np.full_like(above, -np.inf)
            # one more than the bound, against rounding; scores are whole numbers
            reach[:, nodes] = queries @ centres[nodes].T + lengths[:, None] * radii[nodes] * (1 + 1e-9) + 1
            above = np.minimum(above, reach)
            above[above < least[:, None]] = -np.inf
        return above


def search_shard(queries: np.ndarray, own: np.ndarray, least: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
    """(query, row) places of each query's ``k`` best rows whose score is at
    least ``least``, with their scores. ``own`` are the ids of the queries."""
    tree = BallTree(points)
    for start in range(0, len(queries), BATCH):
        some, mine = queries[start:start + BATCH].astype(np.float64), own[start:start + BATCH]
        floor = least[start:start + BATCH].copy()
        bounds = tree.bounds(some, floor)
        order = np.argsort(-bounds, axis=1)
        found = [([], []) for _ in some]
        top = np.full((len(some), k), NOTHING)
        for turn in range(order.shape[1]):
            leaf = order[:, turn]
            active = np.flatnonzero(bounds[np.arange(len(some)), leaf] >= floor)
            active = active[bounds[active, leaf[active]] > NOTHING]
            if not len(active):
                break
            rows = tree.leaves[leaf[active]]
            scores = np.einsum("qrd,qd->qr", tree.points[rows], some[active])
            scores[(rows < 0) | (ids[rows] == mine[active, None])] = NOTHING
            top[active] = np.sort(np.concatenate([top[active], scores], axis=1), axis=1)[:, -k:]
            floor = np.maximum(floor, top[:, 0])
            for i, q in enumerate(active.tolist()):
                kept = (scores[i] >= floor[q]) & (scores[i] > NOTHING)
                found[q][0].append(rows[i][kept])
                found[q][1].append(scores[i][kept])
        for q, (rows, scores) in enumerate(found):
            if rows:
                rows, scores = np.concatenate(rows), np.concatenate(scores)
                chosen = best(scores, ids[rows], k)
                yield start + q, rows[chosen], scores[chosen]


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` that the
    column ``is_query`` selects, the ``k`` other rows with the largest inner
    product of components floor(scale * x), ties to the smaller vec_id.

    Rows without an id or a vector, or with a null or non-finite component, take
    no part; rows repeating a vec_id count once; a query meets vectors of its
    own length only. With fewer than ``k`` others all are returned. Other columns
    are ignored. Scores must stay below 2**53.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = whole_numbers(vectors, scale=scale).checkpoint()
    queries = rows.filter(is_query)

    def search(sought: pa.Table, held: pa.Table) -> dict:
        own, ids = sought.column("vec_id").to_numpy(), held.column("vec_id").to_numpy()
        least = sought.column("least").to_numpy()
        out = [[np.zeros(0, np.int64)] for _ in range(3)]
        for query, places, scores in search_shard(matrix(sought), own, least, matrix(held), ids, k):
            for column, values in zip(out, (np.full(len(places), own[query]), ids[places], scores.astype(np.int64))):
                column.append(values)
        return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out)))

    schema = "query_id long, vec_id long, score long"
    unbounded = F.lit(NOTHING)
    first = meet(queries.withColumn("least", unbounded), rows, search, schema, home=True).checkpoint()
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("reached"))
    bounded = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn(
        "least", F.coalesce("reached", unbounded)).drop("query_id", "reached").checkpoint()
    rest = meet(bounded, rows, search, schema, home=False)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
