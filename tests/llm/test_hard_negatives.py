"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwalk.llm import hard_negatives as module
from fieldwalk.llm.hard_negatives import hard_negatives, pairs_by_sum

SCHEMA = "vec_id bigint, label int, embedding array<float>, code int, shard string"


def brute_force(rows, anchors, positives=5, negatives=3):
    """Every anchor against every row, ties by smaller id."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(anchors, usable):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            near = [r for r in scored if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s][:negatives]
            out += [(a, p, rank, n, -s, -score) for rank, (score, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 8))
    vectors = (centres[rng.integers(0, 6, 1500)] + 0.4 * rng.standard_normal((1500, 8))).astype(np.float32)
    vectors[300:800] = vectors[0]  # a third of the rows are copies of one vector
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [0.5] * 8
    return rows + [(2000, None, odd), (None, 1, odd), (2002, 1, None), (2003, 1, [None] * 8), (2004, 1, [math.nan] * 8),
                   (2005, 1, [math.inf] * 8), (2006, 1, [0.5]), (2007, 1, [0.0] * 8), (2008, 99, odd), (7, *rows[7][1:])]


def test_equals_brute_force_over_many_cells(spark, rows, monkeypatch):
    for name, size in (("CELL_ROWS", 20), ("SHARD_ROWS", 150), ("FIRST_ROWS", 60), ("ANCHOR_BLOCK", 10)):
        monkeypatch.setattr(module, name, size)
    table = spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 50 == 0)
    want = brute_force(rows, lambda i: i % 50 == 0)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_bounds_spare_cells(rows):
    """An anchor in clustered data stops before it has seen every cell, and misses none that could matter."""
    points = np.array([v for _, _, v in rows[:1500]]) * 256
    centres = [module.fit_codebook(half, 8) for half in (points[:, :4], points[:, 4:])]
    coded = [module.nearest_centre(half, c) for half, c in zip((points[:, :4], points[:, 4:]), centres)]
    cells = coded[0][0] * 8 + coded[1][0]
    radii = [np.array([far[code == c].max(initial=0) for c in range(8)]) for code, far in coded]
    sizes = np.bincount(cells, minlength=64)
    index = module.MultiIndex(centres, radii, sizes, np.zeros(64), np.ones(64))
    scores = points @ points[900]
    tenth = np.sort(scores)[-10]
    visited = index.visits(points[900], tenth, math.inf, onward=False) + index.visits(points[900], tenth, math.inf, onward=True)
    assert set(cells[scores >= tenth]) <= set(visited) and len(visited) == len(set(visited)) < np.count_nonzero(sizes)


def test_heap_yields_pairs_in_order():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 9, 7).astype(float), rng.integers(0, 9, 5).astype(float)
    pairs = list(pairs_by_sum(a, b))
    assert len({(i, j) for _, i, j in pairs}) == 35 and [s for s, _, _ in pairs] == sorted((x + y for x in a for y in b), reverse=True)


def test_no_rows_and_too_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 0.0], 0, ""), (1, 1, [1.0, 0.0], 0, ""), (2, 2, [0.75, 0.0], 0, "")], SCHEMA)
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
