"""Hard negatives for anchor vectors, searched exactly in inverted multi-indexes.

A vector is cut into two halves, each with a codebook of its own; a pair of
codes is a cell.  For an anchor, a half's score with any vector of a code is at
most its score with the code's centre plus the anchor's length times the code's
radius.  A heap visits the cells by the falling sum of both bounds, and stops
once no unvisited cell can change the answer: a search is certified, never cut.

Rows and anchors meet in tiles of bounded size, each with an index of its own
over the shared codebooks, so no task holds all rows of a label or all anchors.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage

POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)  # percent of the positive's score

CODES = 16
SAMPLE_ROWS = 4096
TILE_ROWS = 16_384
BLOCK_ANCHORS = 1024
_SCALE = 256
_BATCH = 4096


def whole_numbers(vectors: pd.Series | list) -> np.ndarray:
    """Vectors in steps of 1/256, rounded down."""
    return np.floor(_SCALE * np.stack(list(vectors)).astype(np.float64))


def half_codebooks(sample: np.ndarray, codes: int, rounds: int = 10) -> list[np.ndarray]:
    """Centres of k-means over each half of the sample's vectors."""
    books = []
    for half in np.array_split(sample, 2, axis=1):
        centres = np.unique(half, axis=0)
        centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
        for _ in range(rounds):
            code = _nearest(half, centres)
            filled = np.unique(code)
            centres = np.stack([half[code == i].mean(axis=0) for i in filled])
        books.append(centres)
    return books


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * half @ centres.T, axis=1)


class MultiIndex:
    """Vectors of one tile, sorted by cell."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        halves = np.array_split(vectors, 2, axis=1)
        codes = [_nearest(half, centres) for half, centres in zip(halves, books)]
        self.order = np.lexsort(codes[::-1])
        self.vectors, self.books, self.radii = vectors[self.order], books, []
        for half, centres, code in zip(halves, books, codes):
            radius = np.full(len(centres), -np.inf)  # a code without vectors is never visited
            np.maximum.at(radius, code, np.sqrt(((half - centres[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = (codes[0] * len(books[1]) + codes[1])[self.order]
        self.ends = np.searchsorted(cell, np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells as (bound, first row, end), by falling bound on the scores of their vectors."""
        bounds, ranked = [], []
        for half, centres, radius in zip(np.array_split(anchor, 2), self.books, self.radii):
            length = np.sqrt(half @ half)
            bound = half @ centres.T + np.where(radius < 0, -np.inf, length * np.maximum(radius, 0))
            order = np.argsort(-bound)[:np.count_nonzero(radius >= 0)]
            bounds.append(bound[order].tolist())
            ranked.append(order.tolist())
        (first, second), width = bounds, len(self.books[1])
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = ranked[0][i] * width + ranked[1][j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield -bound + 1e-9 * abs(bound) + 1e-6, self.ends[cell], self.ends[cell + 1]

    def best(self, anchor: np.ndarray, ids: np.ndarray, fits: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest score), its ``k`` best (score, id) among the rows that fit; ties to the smaller id.

        ``ids`` and ``fits`` follow the order of the index.
        """
        found = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
        least = [low for low, _ in windows]  # what a row must reach to change a window's answer
        open_ = [i for i, (low, high) in enumerate(windows) if low <= high]
        scores, rows, held = [], [], 0

        def settle() -> None:
            nonlocal held
            score, row = np.concatenate(scores), np.concatenate(rows)
            for i in open_:
                at = np.flatnonzero((score >= least[i]) & (score <= windows[i][1]) & fits[row])
                if len(at):
                    s, names = np.append(found[i][0], score[at]), np.append(found[i][1], ids[row[at]])
                    if len(s) > k:
                        some = np.flatnonzero(s >= np.partition(s, len(s) - k)[len(s) - k])
                        s, names = s[some], names[some]
                        order = np.lexsort((names, -s))[:k]
                        s, names = s[order], names[order]
                        least[i] = max(least[i], s[-1])
                    elif len(s) == k:
                        least[i] = max(least[i], s.min())
                    found[i] = (s, names)
            scores.clear()
            rows.clear()
            held = 0

        for bound, start, end in self.visit(anchor):
            if held >= _BATCH:
                settle()
            if not held:
                open_ = [i for i in open_ if bound >= least[i]]
                if not open_:
                    break
            scores.append(self.vectors[start:end] @ anchor)
            rows.append(np.arange(start, end))
            held += end - start
        if held:
            settle()
        return [sorted(zip((-s).astype(int).tolist(), names.tolist())) for s, names in found]


def _meet(rows: DataFrame, anchors: DataFrame, group: list[str], search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on every tile of rows with every block of anchors of the same ``group``."""
    asked = anchors.groupBy(*group).agg(F.count(F.lit(1)).alias("n_anchors"))
    sizes = cut_lineage(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows")).join(asked, group).select(
        *group, F.ceil(F.col("n_rows") / TILE_ROWS).cast("int").alias("tiles"), F.ceil(F.col("n_anchors") / BLOCK_ANCHORS).cast("int").alias("blocks")))
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.lit("tile")), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    tiled = rows.join(sizes, group).withColumn("tile", part("tiles")).withColumn("block", every("blocks")).drop("tiles", "blocks")
    blocks = anchors.join(sizes, group).withColumn("block", part("blocks")).withColumn("tile", every("tiles")).drop("tiles", "blocks")
    key = [*group, "tile", "block"]
    return tiled.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInPandas(search, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, codes: int = CODES) -> DataFrame:
    """The best-scoring rows of other labels that stay clearly below each of an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks
    the anchors among its rows.  A score is the inner product of vectors in
    whole steps of 1/256, exact up to 2**53.  An anchor's positives are its
    ``positives`` best rows of the same label; for each, the ``negatives`` best
    rows of other labels score within ``window``, in percent of the positive's
    score.  Ties go to the smaller ``vec_id``.  Fewer rows are returned where
    there are fewer, and none for an anchor without positives.

    Rows with a null id, label or vector, or with null or non-finite components,
    take no part; vectors of different lengths never meet, nor do rows with the
    anchor's own id.  Further columns are ignored, an empty table gives none.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label").cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = cut_lineage(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
                       .withColumn("length", F.size("embedding")))
    sample = rows.select("embedding", "length").orderBy(F.xxhash64("vec_id", F.lit("sample")), "vec_id").limit(SAMPLE_ROWS).toPandas()
    books = {int(n): half_codebooks(whole_numbers(some["embedding"]), codes) for n, some in sample.groupby("length")}
    anchors, rows = cut_lineage(rows.where("is_anchor").drop("is_anchor")), rows.drop("is_anchor")

    def indexed(tile: pd.DataFrame) -> tuple[MultiIndex, np.ndarray, np.ndarray]:
        x = whole_numbers(tile["embedding"])
        index = MultiIndex(x, books.get(x.shape[1]) or half_codebooks(x[:SAMPLE_ROWS], codes))
        return index, tile["vec_id"].to_numpy()[index.order], tile["label"].to_numpy()[index.order]

    def find_positives(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(tile) and len(block):
            index, ids, _ = indexed(tile)
            for anchor, x in zip(block["vec_id"], whole_numbers(block["embedding"])):
                out += [(anchor, i, -s) for s, i in index.best(x, ids, ids != anchor, [(-np.inf, np.inf)], positives)[0]]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(tile) and len(block):
            index, ids, labels = indexed(tile)
            for anchor, label, x, found in zip(block["vec_id"], block["label"], whole_numbers(block["embedding"]), block["positives"]):
                limits = [(-(-window[0] * p["positive_score"] // 100), window[1] * p["positive_score"] // 100) for p in found]
                best = index.best(x, ids, (labels != label) & (ids != anchor), limits, negatives)
                out += [(anchor, p["positive_id"], p["positive_score"], i, -s) for p, some in zip(found, best) for s, i in some]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    pairs = _meet(rows, anchors, ["label", "length"], find_positives, "anchor_id long, positive_id long, positive_score long")
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = (pairs.withColumn("rank", first).where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))  # at most ``positives`` each
    asked = cut_lineage(anchors.join(chosen, "vec_id"))
    triples = _meet(rows, asked, ["length"], find_negatives,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    first = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return triples.withColumn("rank", first).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
