"""K-means with MLlib, polished to a true local optimum, and the elbow curve.

MLlib's k-means (parallel k-means++ start, Lloyd iterations) does the heavy
lifting.  Its stopping rule is a tolerance on centre movement, so a final
Lloyd pass written as DataFrame operations repeats assignment and update
until the centres stop moving: then every point is at least as close to its
own cluster mean as to any other.  Each pass is one aggregation returning
``k`` centres; an emptied cluster is re-seeded with the point farthest from
its centre, so exactly ``k`` clusters stay non-empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PASSES = 10_000


def _sqdist(cols: Sequence[str], center: np.ndarray) -> Column:
    expr = None
    for c, v in zip(cols, center):
        diff = F.col(f"`{c}`") - F.lit(float(v))
        expr = diff * diff if expr is None else expr + diff * diff
    return expr


def assign(df: DataFrame, cols: Sequence[str], centers: np.ndarray, label: str = "cluster") -> DataFrame:
    """Label each row with its nearest centre (lowest index on ties) and that squared distance."""
    nearest = F.least(*[F.struct(_sqdist(cols, c).alias("d"), F.lit(j).alias("j"))
                        for j, c in enumerate(centers)])
    return df.withColumn("_near", nearest).withColumn(label, F.col("_near.j")).withColumn(
        "_d2", F.col("_near.d")).drop("_near")


def _update(assigned: DataFrame, cols: Sequence[str], k: int, label: str) -> tuple[np.ndarray, np.ndarray, float]:
    rows = (assigned.groupBy(label)
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("_d2").alias("_cost"),
                         *[F.avg(F.col(f"`{c}`")).alias(f"_m{i}") for i, c in enumerate(cols)])
                    .collect())
    means = np.full((k, len(cols)), np.nan)
    counts = np.zeros(k, dtype=np.int64)
    cost = 0.0
    for r in rows:
        j = r[label]
        counts[j] = r["_n"]
        cost += r["_cost"] or 0.0
        means[j] = [r[f"_m{i}"] for i in range(len(cols))]
    return means, counts, cost


def lloyd_polish(points: DataFrame, cols: Sequence[str], centers: np.ndarray,
                 label: str = "cluster") -> tuple[np.ndarray, float]:
    """Lloyd passes until the centres are exactly the means of their points; raises if they never are."""
    k = len(centers)
    centers = np.array(centers, dtype="float64")
    cost = float("nan")
    for _ in range(_MAX_PASSES):
        assigned = assign(points, cols, centers, label)
        means, counts, cost = _update(assigned, cols, k, label)
        empty = np.where(counts == 0)[0]
        if len(empty):
            far = assigned.orderBy(F.col("_d2").desc()).limit(len(empty)).select(*cols).collect()
            for j, row in zip(empty, far):
                means[j] = [row[c] for c in cols]
        scale = max(1.0, float(np.nanmax(np.abs(means))) if means.size else 1.0)
        moved = float(np.nanmax(np.abs(means - centers))) if means.size else 0.0
        centers = means
        if not len(empty) and moved <= 1e-12 * scale:
            return centers, cost
    raise RuntimeError(f"the centres of {k} clusters still move after {_MAX_PASSES} passes")


def kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int | None = None,
           label: str = "cluster", max_iter: int = 300) -> tuple[DataFrame, np.ndarray, float]:
    """Cluster rows complete in ``cols`` into ``k`` groups.

    Returns the rows with ``label`` (0-based), the centres and the
    within-cluster sum of squares.  Every pass reads ``df`` again, so pass a stored table.
    """
    points = df.dropna(subset=list(cols))
    if k == 1:
        centers = np.array([[points.agg(F.avg(F.col(f"`{c}`"))).first()[0] for c in cols]])
    else:
        vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points)
        km = KMeans(k=k, featuresCol="_features", maxIter=max_iter, tol=1e-9, initMode="k-means||")
        if seed is not None:
            km = km.setSeed(seed)
        centers = np.array([c.tolist() for c in km.fit(vec).clusterCenters()])
        # Repeated centres are the only sign of fewer than k distinct points;
        # only then pay for counting them.
        if len(centers) < k or len(np.unique(centers, axis=0)) < k:
            n_distinct = points.select(*cols).distinct().limit(k).count()
            if n_distinct < k:
                raise ValueError(f"cannot form {k} non-empty clusters from {n_distinct} distinct points")
            missing = k - len(centers)
            if missing > 0:
                extra = points.select(*cols).distinct().limit(k).collect()
                centers = np.vstack([centers, np.array([[r[c] for c in cols] for r in extra[:missing]])])
    centers, cost = lloyd_polish(points, cols, centers, label)
    labelled = assign(points, cols, centers, label).drop("_d2")
    return labelled, centers, cost


def total_sum_of_squares(df: DataFrame, cols: Sequence[str]) -> float:
    """Sum of squared distances to the overall mean: ``n * sum(var_pop)``."""
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(F.col(f"`{c}`")).alias(f"v{i}")
                                                 for i, c in enumerate(cols)]).first()
    return float(row["n"]) * float(sum(row[f"v{i}"] or 0.0 for i in range(len(cols))))


def elbow_curve(df: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int | None = None,
                parallel: int = 8) -> list[tuple[int, float]]:
    """Within-cluster sum of squares of a local optimum for each ``k``.

    The fits are independent, so up to ``parallel`` of them are submitted
    as concurrent Spark jobs over the same persisted points; each fit is
    seeded, so the curve does not depend on the interleaving.
    """
    points = df.dropna(subset=list(cols)).select(*[F.col(f"`{c}`") for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)

    def cost_of(k: int) -> tuple[int, float]:
        if k == 1:
            return 1, total_sum_of_squares(points, cols)
        return k, kmeans(points, cols, k, seed)[2]

    try:
        points.count()
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            out = list(pool.map(cost_of, ks))
    finally:
        points.unpersist()
    return out
