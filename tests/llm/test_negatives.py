"""Hard negatives against a full comparison, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, `tile` string, `a.b` int"


def _plain(rows, positives=5, k=3):
    rows = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label, *_ in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, x, label in rows:
        if anchor % 10:
            continue
        others = sorted((-int(v @ x), i, other) for i, v, other in rows if i != anchor and len(v) == len(x))
        for p, positive, _ in [r for r in others if r[2] == label][:positives]:
            fit = [(i, n) for n, i, other in others if other != label and -50 * p <= -100 * n <= -95 * p][:k]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(fit, 1)]
    return sorted(out)


def _vectors(draw, n):
    centres = draw.standard_normal((6, 9))
    rows = [(i, (centres[i % 6] + 0.4 * draw.standard_normal(9)).round(2).tolist(), int(draw.integers(0, 4)), "x", 1) for i in range(n)]
    rows += [(n + i, rows[20][1], i % 3, "x", 1) for i in range(60)]  # copies with several labels
    return rows + [(None, rows[0][1], 1, "x", 1), (2000, None, 1, "x", 1), (2010, [], 1, "x", 1), (2020, [0.0] * 9, 1, "x", 1), (2030, rows[3][1], None, "x", 1),
                   (2040, [None] + rows[0][1][1:], 1, "x", 1), (2050, [float("nan")] * 9, 1, "x", 1), (2060, [1.0, 2.0], 1, "x", 1), (2061, [1.0, 1.0], 1, "x", 1),
                   (2062, [1.0, 0.1], 2, "x", 1), (2070, rows[5][1], 77, "x", 1)]


@pytest.mark.parametrize("tile, block", [(16_384, 1024), (40, 7)])
def test_equals_full_comparison(spark, monkeypatch, tile, block):
    """With whole and with many small tiles; ties, zero vectors, nulls, other lengths and clashing column names included."""
    monkeypatch.setattr(negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rows = _vectors(np.random.default_rng(21), 400)
    got = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, codes=5).collect()
    expected = _plain(rows)
    assert len(expected) > 300 and sorted(map(tuple, got)) == expected
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_cells_come_by_falling_certified_bounds():
    draw = np.random.default_rng(22)
    centres = 200 * draw.standard_normal((8, 6))
    x = np.floor(centres[draw.integers(0, 8, 3000)] + 10 * draw.standard_normal((3000, 6)))
    index = negatives.MultiIndex(x, negatives.half_codebooks(x[:500], 8))
    visited = list(index.visit(x[0]))
    assert sum(end - start for _, start, end in visited) == len(x)
    bounds = [bound for bound, *_ in visited]
    assert all(a >= b - 1e-3 for a, b in zip(bounds, bounds[1:]))
    assert all((index.vectors[start:end] @ x[0]).max() <= bound for bound, start, end in visited)


def test_search_stops_early_on_clustered_vectors(monkeypatch):
    draw = np.random.default_rng(23)
    centres = 200 * draw.standard_normal((8, 6))
    x = np.floor(centres[draw.integers(0, 8, 3000)] + 5 * draw.standard_normal((3000, 6)))
    index = negatives.MultiIndex(x, negatives.half_codebooks(x[:500], 8))
    monkeypatch.setattr(negatives, "_BATCH", 100)
    seen, visit = [], index.visit
    monkeypatch.setattr(index, "visit", lambda anchor: (seen.append(cell) or cell for cell in visit(anchor)))
    ids = np.arange(len(x))[index.order]
    best = index.best(x[0], ids, ids != 0, [(-np.inf, np.inf)], 5)[0]
    scores = (x @ x[0]).astype(int)
    assert [i for _, i in best] == [i for i in np.lexsort((np.arange(3000), -scores)) if i != 0][:5]
    assert sum(end - start for _, start, end in seen) < 1500
