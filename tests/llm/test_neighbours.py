"""Nearest neighbours against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from statline.llm.neighbours import hilbert_keys, nearest_neighbours


def test_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_neighbours_are_exact_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype("f4")
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, vectors[1].tolist())]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0]]
    rows += [(1000 + 10 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, F.col("id") % 10 == 0, count=20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 300, 10))
    for query, matches in found.items():
        scores = vectors.astype("f8") @ vectors[query].astype("f8")
        best = sorted((-round(s, 9), i) for i, s in enumerate(scores) if i != query)[:20]
        assert [(rank, i) for rank, i, _ in sorted(matches)] == [(k + 1, i) for k, (_, i) in enumerate(best)]


def test_neighbours_are_found_across_the_edge_of_a_window(spark):
    """Points along a line, in many small windows: the nearest of most lie in the next window, too."""
    angle = np.linspace(0, 1.5, 400)
    table = spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angle)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.lit(True), count=6, exact=False, window_rows=4).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    nearest = [{i - 3, i - 2, i - 1, i + 1, i + 2, i + 3} for i in range(3, 397)]
    whole = np.mean([found[i] == near for i, near in enumerate(nearest, 3)])
    # Three windows of 4 without their neighbours would hold all six for about a quarter of the points.
    assert whole > 0.7


def test_no_vectors_no_neighbours(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
