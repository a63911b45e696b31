"""Near-duplicate embeddings: random hyperplanes, exact cosine, connected components.

The signs of a vector's products with random hyperplanes are its code.  Vectors
with equal codes in one of several tables are compared exactly, in double
precision.  The number of hyperplanes grows with the number of vectors, so
buckets keep their size, and the number of tables follows from the wanted
recall.  Pairs are counted where they first meet and never leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components, local_roots
from courtside.llm.tables import read, split_buckets
from courtside.session import cut_lineage

MIN_COSINE = 0.95
RECALL = 0.9995
BUCKET_VECTORS = 128
SEED = 42


def table_shape(count: int, min_cosine: float, recall: float, bucket: int) -> tuple[int, int]:
    """Hyperplanes per table and number of tables that find a pair at ``min_cosine`` with probability ``recall``."""
    planes = max(1, round(math.log2(max(2.0, count / bucket))))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def hyperplanes(size: int, planes: int, tables: int, seed: int = SEED) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, planes * tables))


def codes(vectors: np.ndarray, normals: np.ndarray, planes: int) -> np.ndarray:
    """One integer per vector and table."""
    signs = (vectors @ normals >= 0).reshape(len(vectors), -1, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL,
                 bucket: int = BUCKET_VECTORS, part: int = 1024, seed: int = SEED) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine is at least ``min_cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable by links, the
    vector's own included.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and neither do vectors of
    different lengths or rows without a ``vec_id``.  Equal vectors are compared
    once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = cut_lineage(rows.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding")))
    nodes = cut_lineage(rows.where("embedding is not null").groupBy("embedding")
                        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")))
    planes, tables = table_shape(nodes.count(), min_cosine, recall, bucket)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.empty((len(batch), tables), np.int64)
            sizes = batch["embedding"].map(len).to_numpy()
            for size in np.unique(sizes):
                some = np.flatnonzero(sizes == size)
                found[some] = codes(np.stack(batch["embedding"].iloc[some]), hyperplanes(size, planes, tables, seed), planes)
            yield batch.assign(codes=list(found))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        table, low, high = (int(tile[c].iloc[0]) for c in ("table", "low", "high"))
        x = np.stack(tile["embedding"])
        x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        earlier = codes(x, hyperplanes(x.shape[1], planes, tables, seed), planes)[:, :table]
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        own, weight, node = (tile[c].to_numpy() for c in ("own", "weight", "node"))
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        a, b = np.nonzero(x[first] @ x[second].T >= min_cosine)
        a, b = first[a], second[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        new = ~(earlier[a] == earlier[b]).any(axis=1)
        a, b = a[new], b[new]
        links = np.bincount(a, weight[b], len(x)) + np.bincount(b, weight[a], len(x))
        linked = np.flatnonzero(links)
        root = local_roots(len(x), a, b)
        return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})

    coded = cut_lineage(nodes.mapInPandas(encode, "embedding array<double>, node long, weight long, codes array<long>"))
    keyed = coded.select("node", "weight", "embedding", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    tiles = split_buckets(keyed, ["size", "table", "code"], "node", part)
    found = cut_lineage(tiles.groupBy("size", "table", "code", "low", "high").applyInPandas(compare, "node long, links long, root long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"))
    named = cut_lineage(nodes.join(links, "node", "left").join(components, "node", "left").select(
        F.col("embedding").alias("vector"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, rows["embedding"] == named["vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vectors_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and component of every embedding, and whether it stays as the one of its component."""
    found = near_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
