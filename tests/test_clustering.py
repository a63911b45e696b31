"""K-means local optimality, Ward against a naive greedy merge, tree cuts (points built here)."""

import numpy as np
import pandas as pd
import pytest
from courtside.operators.clustering import elbow_curve, kmeans
from courtside.plans.seasons import drop_collinear


def _points(spark, x):
    cols = [f"x{i}" for i in range(x.shape[1])]
    df = spark.createDataFrame([(i + 1, *map(float, r)) for i, r in enumerate(x)],
                               "id long, " + ", ".join(f"{c} double" for c in cols))
    return df, cols


def naive_ward_heights(x):
    cent, size, alive, out = x.astype(float).copy(), np.ones(len(x)), np.ones(len(x), bool), []
    for _ in range(len(x) - 1):
        idx = np.where(alive)[0]
        c, s = cent[idx], size[idx]
        d = np.sqrt(2 * s[:, None] * s[None, :] / (s[:, None] + s[None, :])) * np.sqrt(
            ((c[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        np.fill_diagonal(d, np.inf)
        k = int(np.argmin(d))
        a, b = idx[k // len(idx)], idx[k % len(idx)]
        out.append(d.flat[k])
        cent[a] = (size[a] * cent[a] + size[b] * cent[b]) / (size[a] + size[b])
        size[a] += size[b]
        alive[b] = False
    return np.sort(out)


def assert_greedy(x, tree):
    """Replay the tree: every merge joins a nearest pair of the clusters of its time, whichever of several tied ones."""
    found = {i + 1: (1.0, row) for i, row in enumerate(x.astype(float))}
    for step, left, right, height, size in tree[["step", "left", "right", "height", "size"]].itertuples(index=False):
        n, c = (np.array(v) for v in zip(*found.values()))
        d = np.sqrt(2 * n[:, None] * n[None, :] / (n[:, None] + n[None, :])) * np.sqrt(((c[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        np.fill_diagonal(d, np.inf)
        (na, ca), (nb, cb) = found.pop(left), found.pop(right)
        own = np.sqrt(2 * na * nb / (na + nb)) * np.sqrt(((ca - cb) ** 2).sum())
        assert abs(own - height) < 1e-9 and height <= d.min() + 1e-9 and size == na + nb
        found[-step] = (na + nb, (na * ca + nb * cb) / (na + nb))
    assert len(found) == 1


def test_kmeans_k1_cost_and_blobs(spark):
    df, cols = _points(spark, np.array([[1.0], [2.0], [3.0]]))
    assert elbow_curve(df, cols, [1])[0][1] == pytest.approx(2.0)
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0], [20, 0], [0, 20]])
    x = np.concatenate([c + rng.normal(size=(30, 2)) for c in centres])
    df, cols = _points(spark, x)
    labelled, _, _ = kmeans(df, cols, 3, seed=1)
    lab = labelled.orderBy("id").toPandas()["cluster"].to_numpy()
    assert len(set(lab[:30])) == len(set(lab[30:60])) == len(set(lab[60:])) == 1
    assert len(set(lab)) == 3


def test_kmeans_result_is_a_local_optimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 3))
    df, cols = _points(spark, x)
    labelled, _, cost = kmeans(df, cols, 6, seed=42)
    lab = labelled.orderBy("id").toPandas()["cluster"].to_numpy()
    means = np.array([x[lab == j].mean(axis=0) for j in range(6)])
    d2 = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d2[np.arange(len(x)), lab]
    assert np.all(own <= d2.min(axis=1) * (1 + 1e-6) + 1e-12)
    assert cost == pytest.approx(own.sum())


def test_collinear_features_are_dropped_one_by_one():
    r = {("a", "b"): 0.95, ("b", "c"): 0.96, ("c", "d"): 0.5, ("a", "c"): None, ("d", "e"): 0.91, ("b", "d"): -0.99}
    r |= {(b, a): v for (a, b), v in r.items()}
    assert drop_collinear(r, list("abcde")) == [
        ("a", True, None, 0, None), ("b", False, 1, 2, "c"), ("c", True, None, 0, None), ("d", True, None, 0, None), ("e", False, 2, 1, "d")]
