"""Approximate nearest neighbours by inner product, with hash-prefix forests.

Each tree gives every vector a long string of bits, one per random hyperplane,
and keeps the strings in a sorted array. A query descends each tree to its
longest matching prefix. From there all trees ascend together, one bit at a
time, and the vectors under the shorter prefixes join the candidates until
there are enough. The candidates are then ranked by their exact inner product.

The vectors lie in blocks of equal size, each with a forest of its own, and
queries visit every block in blocks of their own. So a task holds two blocks,
whatever the table's size, and the share of vectors examined stays the same.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 32
#: Share of a block's vectors to gather before a query stops ascending.
SHARE = 0.7
ROWS_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 32_768


class Forest:
    """Sorted hash strings of one block of vectors. The vectors are padded to
    equal length, so that a larger inner product means a smaller angle."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        self.vectors = vectors
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        self.scale = norms.max()
        pad = np.sqrt(np.maximum(0, 1 - (norms / self.scale) ** 2))
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1] + 1, BITS))
        strings = self._strings(np.column_stack([vectors / self.scale, pad]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, points: np.ndarray) -> np.ndarray:
        value = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((points @ planes > 0) * value).sum(axis=1, dtype=np.uint64) for planes in self.planes])

    def _ranges(self, strings: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In each tree, the places that agree with each query but for its last `free` bits."""
        rest = (np.uint64(1) << free.astype(np.uint64)) - np.uint64(1)
        first = np.stack([np.searchsorted(s, q & ~rest) for s, q in zip(self.strings, strings)])
        last = np.stack([np.searchsorted(s, q | rest, side="right") for s, q in zip(self.strings, strings)])
        return first, last

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, share: float = SHARE):
        """Per query, the places and scores of its `k` best candidates; `own` is the query's id."""
        norms = np.sqrt((queries ** 2).sum(axis=1))
        strings = self._strings(np.column_stack([queries / norms[:, None], np.zeros(len(queries))]))
        wanted = min(len(ids), max(k + 1, math.ceil(share * len(ids))))
        # every tree ascends at the same pace: find the fewest free bits that gather enough
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), BITS)
        while (low < high).any():
            middle = (low + high) // 2
            first, last = self._ranges(strings, middle)
            gathered = self._union_at_least(first, last, wanted)
            high = np.where(gathered, middle, high)
            low = np.where(gathered, low, np.minimum(middle + 1, high))
        first, last = self._ranges(strings, high)
        for i, query in enumerate(queries):
            found = np.flatnonzero(self._union(first[:, i], last[:, i]) & (ids != own[i]))
            scores = (self.vectors[found] * query).sum(axis=1)
            if len(found) > k:
                least = np.partition(scores, len(found) - k)[len(found) - k]
                found, scores = found[scores >= least], scores[scores >= least]
            best = np.lexsort((ids[found], -scores))[:k]
            yield found[best], scores[best]

    def _union(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        seen = np.zeros(len(self.vectors), bool)
        for order, a, b in zip(self.order, first.tolist(), last.tolist()):
            seen[order[a:b]] = True
        return seen

    def _union_at_least(self, first: np.ndarray, last: np.ndarray, wanted: int) -> np.ndarray:
        sizes = (last - first).sum(axis=0)
        return np.array([s >= wanted and self._union(first[:, i], last[:, i]).sum() >= wanted
                         for i, s in enumerate(sizes)])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can take part: with an id, not
    null or zero, and without null or non-finite components. Rows repeating a
    vec_id count once, the one with the smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, is_query, k: int = 20, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `vectors` that the
    column `is_query` selects, the `k` rows found with the largest inner
    product, its own id left out, ties to the smaller vec_id.

    Vectors that are null, zero or not finite take no part, nor do those of
    another length than the query's. With fewer than `k` others all are
    returned. Columns other than vec_id and embedding are ignored.
    """
    rows = usable(vectors)
    held = rows.count()
    queries = rows.filter(is_query)
    blocks = max(1, -(-held // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    place = F.xxhash64("vec_id")
    grid = (rows.withColumn("block", F.pmod(place, F.lit(blocks)))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")))
            .withColumn("query", F.lit(False))
            .unionByName(queries.withColumn("query_block", F.pmod(place, F.lit(query_blocks)))
                         .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
                         .withColumn("query", F.lit(True))))

    def search(table: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        is_query = table.column("query").to_numpy()
        lengths = np.array([len(v) for v in table.column("embedding")])
        ids = table.column("vec_id").to_numpy()
        for length in np.unique(lengths):
            sides = []
            for side in (is_query, ~is_query):
                part = np.flatnonzero(side & (lengths == length))
                flat = table.column("embedding").take(pa.array(part)).combine_chunks().flatten().to_numpy()
                sides.append((ids[part], flat.reshape(len(part), length)))
            (query_ids, queries), (vec_ids, found) = sides
            if not len(query_ids) or not len(vec_ids):
                continue
            for query, (places, scores) in zip(query_ids, Forest(found).search(queries, query_ids, vec_ids, k, share)):
                out["query_id"].append(np.full(len(places), query))
                out["vec_id"].append(vec_ids[places])
                out["score"].append(scores)
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, t), *v]).astype(t)) for (n, v), t in
                         zip(out.items(), (np.int64, np.int64, np.float64))})

    found = grid.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
