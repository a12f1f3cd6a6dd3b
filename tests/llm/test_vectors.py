"""Exact vector search and hard negatives, against brute force over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import negatives, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def _rows(count, seed=0):
    """Clustered vectors made up for the test, with copies, odd values and a column whose name clashes."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 9))
    points = (centres[rng.integers(12, size=count)] + rng.normal(size=(count, 9)) * 0.3).round(2)
    points[count // 2:count // 2 + 40] = points[0]
    rows = [(i, p.tolist(), int(rng.integers(3)), "x") for i, p in enumerate(points.astype(np.float32))]
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0]]
    return rows + rows[:30] + [(count + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, rows[0][1], 1, "x")]


def _whole(rows):
    return {i: (np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64), label)
            for i, v, label, _ in rows if i is not None and v and len(v) == 9 and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("block", [100, 8192])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(topk, "LEAF", 8)
    rows = _rows(600)
    kept = _whole(rows)
    expected = []
    for q in (i for i in kept if i % 7 == 0):
        best = sorted((-int(kept[q][0] @ kept[i][0]), i) for i in kept if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = topk.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert got.count() == len(expected)


def test_ball_tree_skips_leaves(monkeypatch):
    monkeypatch.setattr(topk, "LEAF", 8)
    points = np.array([v for v, _ in _whole(_rows(600)).values()])
    tree, queries = topk.BallTree(points), points[::50].astype(float)
    assert sorted(tree.leaves[tree.leaves >= 0]) == list(range(len(points)))
    scores = queries @ points.T
    bounds = tree.bounds(queries, np.sort(scores, axis=1)[:, -5])
    for q, leaf in np.argwhere(tree.bounds(queries, np.full(len(queries), -np.inf)) > -np.inf):
        rows = tree.leaves[leaf][tree.leaves[leaf] >= 0]
        assert scores[q, rows].max() <= tree.bounds(queries[q:q + 1], np.array([-np.inf]))[0, leaf]
    assert (bounds == -np.inf).mean() > 0.3


@pytest.mark.parametrize("scale", [256, 100_000_000])
def test_packed_products_are_exact(scale):
    rng = np.random.default_rng(1)
    rows, anchors = (np.floor(rng.normal(size=(n, 9)) * scale).astype(np.int64) for n in (101, 7))
    packed = negatives.Packed(rows, anchors)
    assert packed.fields == (2 if scale == 256 else 1)
    assert (packed.scores(anchors) == anchors @ rows.T).all()


@pytest.mark.parametrize("block", [100, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", block)
    rows = _rows(600, seed=2) + [(9_000, [1.0] * 9, None, "x")]
    kept = {i: v for i, v in _whole(rows).items() if i != 9_000}
    expected = []
    for a in (i for i in kept if i % 20 == 0):
        score = {i: int(kept[a][0] @ kept[i][0]) for i in kept if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if kept[i][1] == kept[a][1]][:5]:
            hard = [i for i in order if kept[i][1] != kept[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:5], 1)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)
    assert got.count() == len(expected)  # also when no column is asked for


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(none, F.col("vec_id") % 5 == 0).collect() == []
    assert negatives.hard_negatives(none, F.col("vec_id") % 5 == 0).collect() == []
