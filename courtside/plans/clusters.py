"""Clustering jobs: k-means and Ward on player seasons, k-means on season averages.

The player clustering job (``cluster_player_seasons``) screens features, keeps
qualified lines, standardises, projects on 7 principal components, builds the
Ward tree and cuts it at height 50; those labels are the exported clusters.
The season-average job (``explore_season_clusters``) runs k-means with k=8 on recent
season averages, after an elbow curve on standardised values.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.labels import MAKE
from courtside.functions.season import REG_SEASON
from courtside.operators.clustering import elbow_curve, kmeans
from courtside.operators.features import standardize
from courtside.operators.hierarchy import cut_tree, dendrogram_table as tree_nodes, subtree_roots, ward_linkage as build_ward
from courtside.operators.neighbours import nearest_rows
from courtside.operators.relational import complete, reattach_columns
from courtside.operators.statistics import grid_counts
from courtside.plans import seasons as P
from courtside.plans.model import join_positions
from courtside.plans.shots import clean_shot_groups
from courtside.session import cut_lineage, new_work_dir
from courtside.sources import tables
from courtside.sources.files import write_table

WARD_CUT = 50.0
PCA_K_RANGE = range(1, 16)
PCA_SEED = 42
PCA_CLUSTERS = 5
SIMILAR_LINES = 10
CUT_COUNTS = range(2, 16)

# Season-average features clustered by the season-average job, fitted unscaled.
AVERAGE_FEATURES = ["age", "gp", "gs", "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct",
                    "ftm", "fta", "ft_pct"]
AVERAGES_FROM_SEASON = 2013
AVERAGES_K = 8
AVERAGES_K_RANGE = range(1, 11)
AVERAGES_SEED = 1123
GRID_BINS = 20


def _elbow_table(spark: SparkSession, curve: list[tuple[int, float]]) -> DataFrame:
    return spark.createDataFrame([(int(k), float(c)) for k, c in curve], "k int, cost double")


def _ward_tree(spark: SparkSession, data_dir: str):
    pts, cols = P.pca_points(spark, data_dir)
    pts = cut_lineage(pts)
    tree = cut_lineage(build_ward(pts, "stat_id", cols))
    return pts, cols, tree


def elbow_curve_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..15 on the principal component scores."""
    pts, cols = P.pca_points(spark, data_dir)
    return _elbow_table(spark, elbow_curve(cut_lineage(pts), cols, PCA_K_RANGE, PCA_SEED))


def kmeans_pca_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means with k = 5 on the principal component scores (seeded for repeatability)."""
    pts, cols = P.pca_points(spark, data_dir)
    labelled, _, _ = kmeans(cut_lineage(pts), cols, PCA_CLUSTERS, seed=PCA_SEED)
    return labelled.select("stat_id", F.col("cluster").cast("int"))


def ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward merge tree over the principal component scores of qualified lines."""
    _, _, tree = _ward_tree(spark, data_dir)
    return tree


def ward_cut_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat clusters of the Ward tree cut at height 50."""
    pts, _, tree = _ward_tree(spark, data_dir)
    return cut_tree(tree, pts, "stat_id", WARD_CUT)


def dendrogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Ward dendrogram as data: node, parent, height and size."""
    pts, _, tree = _ward_tree(spark, data_dir)
    return tree_nodes(tree, pts, "stat_id")


def similar_player_seasons(spark: SparkSession, data_dir: str, k: int = SIMILAR_LINES) -> DataFrame:
    """The ``k`` lines of other players nearest to each qualified line, by principal component scores."""
    pts, cols = P.pca_points(spark, data_dir)
    near = nearest_rows(pts.select(F.col("stat_id").alias("id"), F.col("player").alias("kind"), F.array(*cols).alias("c")), k)
    return near.select(F.col("id").alias("stat_id"), "rank", F.col("near_id").alias("similar_stat_id"), "distance")


def cut_scores(points: DataFrame, cols: Sequence[str], tree: DataFrame, counts: Sequence[int] = CUT_COUNTS) -> DataFrame:
    """Cut heights, smallest group and silhouette of each cut of a Ward tree into ``counts`` groups.

    The tree is cut once, into the largest number of groups; its last merges
    then join these groups for every smaller number.  A line's mean squared
    distance to a group follows from the group's size, sum and squared sum, so
    the silhouettes take one pass over the lines.
    """
    spark = points.sparkSession
    schema = "k int, cut_from double, cut_below double, smallest bigint, silhouette double"
    n = points.count()
    counts = sorted(k for k in set(counts) if 2 <= k < n)
    if not counts:
        return spark.createDataFrame([], schema)
    most = counts[-1]
    top = tree.where(F.col("step") >= n - most).orderBy("step").collect()  # ``most`` rows
    height = {r["step"]: r["height"] for r in top}
    # ``root`` names each group by its highest merge, or by its only line.
    groups = cut_lineage(points.select("stat_id", F.array(*cols).alias("c")).join(
        subtree_roots(tree.where(F.col("step") <= n - most), points, "stat_id"), "stat_id"))
    sums = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("c")[i]) for i in range(len(cols))]).alias("sum"),
                                      F.sum(F.aggregate("c", F.lit(0.0), lambda a, x: a + x * x)).alias("squares")).collect()
    fine = {r["root"]: i for i, r in enumerate(sums)}
    size, total, squares = (np.array([r[c] for r in sums], dtype=float) for c in ("n", "sum", "squares"))
    inside, member = {node: [i] for node, i in fine.items()}, {}
    for done in range(n - most, n - 1):
        if n - done in counts:
            member[n - done] = np.array([[i in held for i in range(len(sums))] for held in inside.values()], dtype=float)
        merge = next(r for r in top if r["step"] == done + 1)
        inside[-merge["step"]] = inside.pop(merge["left"]) + inside.pop(merge["right"])

    def silhouettes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x, at = np.stack(batch["c"]), batch["root"].map(fine).to_numpy()
            for k, held in member.items():
                sizes, own = held @ size, held.argmax(axis=0)[at]
                means, spread = held @ total / sizes[:, None], held @ squares / sizes
                away = np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ means.T + spread, 0)
                rows = np.arange(len(x))
                a = away[rows, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
                away[rows, own] = np.inf
                b = away.min(axis=1)
                score = np.where((sizes[own] > 1) & (np.maximum(a, b) > 0), (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
                yield pd.DataFrame({"k": [k], "score": [score.sum()]})

    scores = groups.select("root", "c").mapInPandas(silhouettes, "k int, score double").groupBy("k").agg((F.sum("score") / n).alias("silhouette"))
    cuts = [(k, float(height[n - k]), float(height[n - k + 1]), int((member[k] @ size).min())) for k in counts]
    return spark.createDataFrame(cuts, "k int, cut_from double, cut_below double, smallest bigint").join(scores, "k")


def cluster_count_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and cut heights of the Ward tree for 2 to 15 clusters."""
    pts, cols, tree = _ward_tree(spark, data_dir)
    return cut_scores(pts, cols, tree)


def run_player_clustering(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The whole player clustering job; writes screens and the labelled lines, these as Parquet and as CSV."""
    paths = {name: os.path.join(out_dir, name)
             for name in ("collinearity_counts", "variance_screen", "labelled_lines", "player_clusters")}
    P.collinearity_counts(spark, data_dir).write.mode("overwrite").parquet(paths["collinearity_counts"])
    P.variance_filter_columns(spark, data_dir).write.mode("overwrite").parquet(paths["variance_screen"])
    seasons = tables.player_seasons(spark, data_dir)
    pts, cols, tree = _ward_tree(spark, data_dir)
    labels = cut_tree(tree, pts, "stat_id", WARD_CUT)
    labelled = reattach_columns(labels, seasons, "stat_id", last=["cluster"])
    labelled.write.mode("overwrite").parquet(paths["labelled_lines"])
    write_table(spark.read.parquet(paths["labelled_lines"]), paths["player_clusters"])
    return paths


def cluster_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole player clustering job; returns the exported labels with descriptive columns."""
    paths = run_player_clustering(spark, data_dir, new_work_dir(spark, "player-clusters"))
    return spark.read.parquet(paths["labelled_lines"]).select("stat_id", "player", "year", "team", "pos", "cluster")


def cluster_profiles(spark: SparkSession, data_dir: str, height: float = WARD_CUT) -> DataFrame:
    """Mean standardized value of every kept feature per Ward cluster, with its most common position."""
    pts, _, tree = _ward_tree(spark, data_dir)
    labels = cut_lineage(cut_tree(tree, pts, "stat_id", height))
    z, features = P.standardized_rows(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").alias("z")) for f in features])
    means = (z.select("stat_id", F.inline(pairs)).join(labels, "stat_id").groupBy("cluster", "feature")
             .agg(F.round(F.avg("z"), 6).alias("mean_z")))
    positions = tables.player_seasons(spark, data_dir).select("stat_id", "pos").join(labels, "stat_id")
    common = (positions.groupBy("cluster", "pos").agg(F.count(F.lit(1)).alias("n"), F.min("stat_id").alias("first"))
              .groupBy("cluster").agg(
                  F.min("first").alias("first_stat_id"), F.sum("n").alias("lines"),
                  F.min(F.when(F.col("pos").isNotNull(), F.struct(-F.col("n"), "pos"))).alias("_most")))
    return means.join(common, "cluster").select("first_stat_id", "lines", F.col("_most.pos").alias("pos"), "feature", "mean_z")


def archetype_rates(shots: DataFrame) -> DataFrame:
    """Shots, make rate and share of each cluster's shots by shot type and defender distance.

    ``shots`` is weighted and carries ``first_stat_id``, the name of its cluster
    (null for shots without one).
    """
    groups = shots.groupBy("first_stat_id", "attempt_type", "close_def_dist").agg(
        F.sum("shots").alias("shots"), F.sum(F.when(F.col("result") == MAKE, F.col("shots")).otherwise(0)).alias("makes"))
    # One row per cluster, shot type and distance: the window sees counts, not shots.
    total = F.sum("shots").over(Window.partitionBy("first_stat_id"))
    return groups.select("first_stat_id", "attempt_type", "close_def_dist", "shots", "makes", (F.col("makes") / F.col("shots")).alias("make_rate"),
                         (F.col("shots") / total).alias("shot_share"))


def archetype_shooting(spark: SparkSession, data_dir: str, height: float = WARD_CUT) -> DataFrame:
    """How the players of each Ward cluster shoot by shot type and defender distance."""
    pts, _, tree = _ward_tree(spark, data_dir)
    labels = cut_lineage(cut_tree(tree, pts, "stat_id", height))
    first = labels.groupBy("cluster").agg(F.min("stat_id").alias("first_stat_id"))
    lines = pts.select("stat_id", "year", "player").join(labels.join(first, "cluster"), "stat_id").select("year", "player", "first_stat_id")
    groups = clean_shot_groups(spark, data_dir, names=("player",)).where(F.col("season_type") == REG_SEASON)
    return archetype_rates(join_positions(groups, lines))


def pca_cluster_grid(spark: SparkSession, data_dir: str, bins: int = GRID_BINS) -> DataFrame:
    """Qualified lines per k=5 cluster on a grid of the first two component scores.

    The table behind a scatter of PC1 against PC2 coloured by cluster.
    """
    pts, cols = P.pca_points(spark, data_dir)
    labelled, _, _ = kmeans(cut_lineage(pts), cols, PCA_CLUSTERS, seed=PCA_SEED)
    return grid_counts(labelled.withColumn("cluster", F.col("cluster").cast("int")), "pc1", "pc2", "cluster", bins)


def season_cluster_grid(spark: SparkSession, data_dir: str, bins: int = GRID_BINS) -> DataFrame:
    """Recent season-average rows per k=8 cluster on grids of points/assists and offensive/defensive rebounds.

    The tables behind the two season-average scatter plots, tagged by ``plot``.
    """
    rows = cut_lineage(recent_averages(spark, data_dir))
    labelled, _, _ = kmeans(rows, AVERAGE_FEATURES, AVERAGES_K, seed=AVERAGES_SEED)
    labelled = cut_lineage(labelled.withColumn("cluster", F.col("cluster").cast("int")))
    a = grid_counts(labelled, "pts", "ast", "cluster", bins).withColumn("plot", F.lit("pts_ast"))
    b = grid_counts(labelled, "oreb", "dreb", "cluster", bins).withColumn("plot", F.lit("oreb_dreb"))
    return a.unionByName(b).select("plot", *[c for c in a.columns if c != "plot"])


def recent_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season averages from 2013 on with every feature present; repeated rows stay."""
    df = tables.season_averages(spark, data_dir).where(F.col("season") >= AVERAGES_FROM_SEASON)
    return df.where(complete(df, AVERAGE_FEATURES))


def elbow_curve_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on standardised recent season averages."""
    rows = cut_lineage(standardize(recent_averages(spark, data_dir), AVERAGE_FEATURES))
    return _elbow_table(spark, elbow_curve(rows, AVERAGE_FEATURES, AVERAGES_K_RANGE, AVERAGES_SEED))


def run_season_exploration(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The season-average job: elbow curve on standardised values, k=8 on unscaled values."""
    paths = {"elbow": os.path.join(out_dir, "elbow"), "clusters": os.path.join(out_dir, "season_clusters")}
    elbow_curve_season_averages(spark, data_dir).write.mode("overwrite").parquet(paths["elbow"])
    rows = cut_lineage(recent_averages(spark, data_dir))
    labelled, _, _ = kmeans(rows, AVERAGE_FEATURES, AVERAGES_K, seed=AVERAGES_SEED)
    labelled.withColumn("cluster", F.col("cluster").cast("int")).write.mode("overwrite").parquet(paths["clusters"])
    return paths


def explore_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole season-average job; returns every kept row with its k=8 cluster."""
    paths = run_season_exploration(spark, data_dir, new_work_dir(spark, "season-clusters"))
    return spark.read.parquet(paths["clusters"]).select(
        "player_id", "season", "team_abbr", "pts", "ast", "oreb", "dreb", "cluster")
