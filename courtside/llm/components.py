"""Connected components of a link table, by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then does
the same with its smaller neighbours, until all links point at the smallest
node of their component.  Rounds are joins and partial minima; nothing is
gathered on the driver but the size and checksum of the link table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def _minima(links: DataFrame) -> DataFrame:
    """Smallest neighbour per node, written so that the join after it can split hot nodes."""
    return cut_lineage(links.groupBy("a").agg(F.min("b").alias("least")))


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of node ids in any order; repeated links, links
    to itself and links with a null end change nothing.
    """
    x, y = (F.col(f"`{c}`") for c in links.columns[:2])
    links = cut_lineage(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                        .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct())
    before, now = None, _checksum(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        larger = (both.join(_minima(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        larger = cut_lineage(larger)
        joined = larger.join(_minima(larger), "a")
        links = cut_lineage(joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(joined.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, _checksum(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` items reaches over the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
