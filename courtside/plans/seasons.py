"""Player-season screening, standardisation and principal components.

Player clustering screens the player-season features, keeps complete
lines of regular players, standardises the kept features and projects them
on their leading principal components.  Each step here is one query; the
clustering jobs in :mod:`courtside.plans.clusters` build on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.decomposition import PCAFit, fit_pca, project
from courtside.operators.features import population_variances, standardize
from courtside.operators.relational import complete
from courtside.operators.statistics import (approx_quantiles, box_stats, correlation_matrix,
                                            cumulative_share, histogram)
from courtside.sources import tables

# The 41 numeric features inspected for correlation.
CORRELATION_FEATURES = ["age", "g", "gs", "mp", "fg_pct", "fg", "fga", "fg3", "fg3a", "fg2", "fg2a", "efg_pct",
                        "ft", "fta", "orb", "drb", "ast", "stl", "blk", "tov", "pf", "pts", "per", "ts_pct",
                        "fg3a_rate", "ft_rate", "orb_pct", "drb_pct", "trb_pct", "ast_pct", "stl_pct",
                        "blk_pct", "tov_pct", "usg_pct", "ws_per_48", "ows", "dws", "obpm", "dbpm", "bpm",
                        "vorp"]

# Features dropped after the correlation check, as collinear with others.
COLLINEAR_DROPPED = ["fg2a", "fg", "pts", "fga", "efg_pct", "bpm", "fg3a", "ft", "mp"]

# The 32 candidates screened by variance: the 41 minus the 9 dropped.
CANDIDATE_FEATURES = [c for c in CORRELATION_FEATURES if c not in COLLINEAR_DROPPED]

VARIANCE_THRESHOLD = 0.1
MIN_GAMES = 40
CORRELATION_THRESHOLD = 0.9
PCA_COMPONENTS = 7
HISTOGRAM_BINS = 82
DESCRIPTIVE = ["stat_id", "player", "year", "team", "pos"]


def variance_screen(seasons: DataFrame) -> tuple[dict[str, float | None], list[str]]:
    """Population variance of every candidate over all rows, and the kept list."""
    var = population_variances(seasons, CANDIDATE_FEATURES)
    kept = [c for c in CANDIDATE_FEATURES if var[c] is not None and var[c] > VARIANCE_THRESHOLD]
    return var, kept


def qualified_rows(seasons: DataFrame, kept: list[str]) -> DataFrame:
    """Lines complete in the kept features with more than 40 games and dws >= 0."""
    return seasons.where(complete(seasons, kept) & (F.col("g") > MIN_GAMES) & (F.col("dws") >= 0))


def standardized_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Qualified lines with their kept features standardised in place."""
    seasons = tables.player_seasons(spark, data_dir)
    _, kept = variance_screen(seasons)
    rows = qualified_rows(seasons, kept).select(*DESCRIPTIVE, *kept)
    return standardize(rows, kept), kept


def _long(rows: DataFrame, cols: list[str], key: str = "stat_id", name: str = "feature",
          value: str = "z") -> DataFrame:
    return rows.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                              for c in cols])))


def pca_of_standardized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], PCAFit]:
    z, kept = standardized_rows(spark, data_dir)
    return z, kept, fit_pca(z, kept)


def pca_points(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> tuple[DataFrame, list[str]]:
    """Qualified lines as ``pc1..pck`` score columns, with their descriptive columns."""
    z, kept, fit = pca_of_standardized(spark, data_dir)
    k = min(k, len(kept))
    return project(z, fit, k, keep=DESCRIPTIVE), [f"pc{i + 1}" for i in range(k)]


# --------------------------------------------------------------------------
# Published queries
# --------------------------------------------------------------------------

def variance_filter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each candidate feature before any row filter, and whether it is kept."""
    var, kept = variance_screen(tables.player_seasons(spark, data_dir))
    rows = [(c, var[c], c in kept) for c in CANDIDATE_FEATURES]
    return spark.createDataFrame(rows, "feature string, variance double, kept boolean")


def qualified_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines entering clustering, with the number of kept features."""
    seasons = tables.player_seasons(spark, data_dir)
    _, kept = variance_screen(seasons)
    return qualified_rows(seasons, kept).select(*DESCRIPTIVE, F.lit(len(kept)).alias("n_features"))


def negative_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values per kept feature among complete lines with more than 40 games."""
    seasons = tables.player_seasons(spark, data_dir)
    _, kept = variance_screen(seasons)
    rows = seasons.where(complete(seasons, kept) & (F.col("g") > MIN_GAMES))
    wide = rows.agg(*[F.count(F.when(F.col(c) < 0, F.lit(1))).alias(c) for c in kept])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("negatives")) for c in kept])
    return wide.select(F.inline(entries)).withColumn("has_negative", F.col("negatives") > 0)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 41 features over all lines."""
    return correlation_matrix(tables.player_seasons(spark, data_dir), CORRELATION_FEATURES)


def collinearity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how many features (itself included) correlate with it above 0.9."""
    corr = feature_correlation(spark, data_dir)
    return (corr.groupBy(F.col("col_a").alias("feature"))
                .agg(F.count(F.when(F.col("r") > CORRELATION_THRESHOLD, F.lit(1))).alias("high_correlations")))


def drop_collinear(r: dict[tuple[str, str], float | None], features: list[str], threshold: float = CORRELATION_THRESHOLD) -> list[tuple]:
    """Drop features until none correlates above ``threshold`` with another, the one with most such partners first.

    Ties go to the last name.  Returns a row for each feature: its name, whether
    it is kept, the number of its drop, its partners then, and the kept feature
    that stands for it best (the first name on ties).
    """
    clash = {a: {b for b in features if a != b and r.get((a, b)) is not None and r[a, b] > threshold} for a in features}
    left, dropped = set(features), {}
    while True:
        partners, worst = max((len(clash[f] & left), f) for f in left)
        if not partners:
            break
        left.remove(worst)
        dropped[worst] = (len(dropped) + 1, partners)
    best = lambda f: min(((-r[f, k], k) for k in left if r.get((f, k)) is not None), default=(0, None))[1]
    return [(f, f in left, *dropped.get(f, (None, 0)), best(f) if f in dropped else None) for f in features]


def choose_uncorrelated_features(spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Which of the 41 features to keep so that no two correlate above ``threshold``."""
    r = {(row["col_a"], row["col_b"]): row["r"] for row in feature_correlation(spark, data_dir).collect()}  # 41 x 41
    return spark.createDataFrame(drop_collinear(r, CORRELATION_FEATURES, threshold),
                                 "feature string, kept boolean, drop_step int, clashes int, closest_kept string")


def per_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player efficiency rating of qualified lines in 82 equal-width bins."""
    seasons = tables.player_seasons(spark, data_dir)
    _, kept = variance_screen(seasons)
    return histogram(qualified_rows(seasons, kept), "per", HISTOGRAM_BINS)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised kept features of qualified lines, one row per line and feature."""
    z, kept = standardized_rows(spark, data_dir)
    return _long(z, kept)


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of each standardised kept feature."""
    return box_stats(standardize_features(spark, data_dir), "feature", "z")


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each standardised kept feature (rank error under 1%)."""
    q = approx_quantiles(standardize_features(spark, data_dir), "feature", "z", [0.25, 0.5, 0.75])
    return q.select("feature", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio of every component, cumulative, against the 90% and 95% marks."""
    _, _, fit = pca_of_standardized(spark, data_dir)
    rows = [(i + 1, float(r)) for i, r in enumerate(fit.ratios)]
    table = spark.createDataFrame(rows, "component int, ratio double")
    return cumulative_share(table, "ratio", "component").select(
        "component", "ratio", "cumulative", "reaches_90", "reaches_95")


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each qualified line on the 7 leading components, one row per line and component."""
    pts, cols = pca_points(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.col(c).alias("score"))
                        for i, c in enumerate(cols)])
    return pts.select("stat_id", F.inline(entries))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the queries above, used by the tests.
# --------------------------------------------------------------------------

def _values(cols: list[str], alias: str = "p") -> str:
    return "LATERAL (VALUES " + ", ".join(f"('{c}', {alias}.{c})" for c in cols) + ") t(feature, v)"


# Candidate features in long form, their variances, the kept set and qualified lines.
SCREEN_SQL = f"""
cand AS (SELECT p.stat_id, t.feature, t.v FROM player_seasons p, {_values(CANDIDATE_FEATURES)}),
var AS (SELECT feature, var_pop(v) AS variance FROM cand GROUP BY feature),
kept AS (SELECT feature FROM var WHERE variance > {VARIANCE_THRESHOLD}),
complete_rows AS (
  SELECT p.* FROM player_seasons p
  WHERE NOT EXISTS (SELECT 1 FROM cand c JOIN kept USING (feature) WHERE c.stat_id = p.stat_id AND c.v IS NULL)
),
qualified AS (SELECT * FROM complete_rows WHERE g > {MIN_GAMES} AND dws >= 0),
qlong AS (SELECT c.stat_id, c.feature, c.v FROM cand c JOIN kept USING (feature)
          WHERE c.stat_id IN (SELECT stat_id FROM qualified)),
fit AS (SELECT feature, avg(v) AS mean, stddev_pop(v) AS sd FROM qlong GROUP BY feature),
zlong AS (SELECT q.stat_id, q.feature,
                 CASE WHEN f.sd > 0 THEN (q.v - f.mean) / f.sd ELSE 0.0 END AS z
          FROM qlong q JOIN fit f USING (feature))"""

VARIANCE_FILTER_COLUMNS_SQL = "WITH " + SCREEN_SQL + f"""
SELECT feature, variance, coalesce(variance > {VARIANCE_THRESHOLD}, false) AS kept FROM var
"""

QUALIFIED_PLAYER_SEASONS_SQL = "WITH " + SCREEN_SQL + """
SELECT stat_id, player, year, team, pos, (SELECT count(*) FROM kept)::INTEGER AS n_features FROM qualified
"""

NEGATIVE_FEATURE_COLUMNS_SQL = "WITH " + SCREEN_SQL + f"""
SELECT c.feature, count(*) FILTER (WHERE c.v < 0) AS negatives, count(*) FILTER (WHERE c.v < 0) > 0 AS has_negative
FROM cand c JOIN kept USING (feature)
WHERE c.stat_id IN (SELECT stat_id FROM complete_rows WHERE g > {MIN_GAMES})
GROUP BY c.feature
"""

FEATURE_CORRELATION_SQL = f"""
WITH l AS (SELECT p.stat_id, t.feature, t.v FROM player_seasons p, {_values(CORRELATION_FEATURES)}),
pairs AS (SELECT a.feature AS col_a, b.feature AS col_b, a.v AS x, b.v AS y
          FROM l a JOIN l b ON a.stat_id = b.stat_id
          WHERE a.v IS NOT NULL AND b.v IS NOT NULL)
SELECT f1.feature AS col_a, f2.feature AS col_b,
       CASE WHEN count(x) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS r
FROM (SELECT DISTINCT feature FROM l) f1 CROSS JOIN (SELECT DISTINCT feature FROM l) f2
LEFT JOIN pairs ON pairs.col_a = f1.feature AND pairs.col_b = f2.feature
GROUP BY f1.feature, f2.feature
"""

COLLINEARITY_COUNTS_SQL = "WITH c AS (" + FEATURE_CORRELATION_SQL + f""")
SELECT col_a AS feature, count(*) FILTER (WHERE r > {CORRELATION_THRESHOLD}) AS high_correlations
FROM c GROUP BY col_a
"""

PER_HISTOGRAM_SQL = "WITH " + SCREEN_SQL + f""",
vals AS (SELECT per AS v FROM qualified WHERE per IS NOT NULL),
rng AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
bins AS (SELECT i::INTEGER AS bin FROM range(1, {HISTOGRAM_BINS + 1}) r(i)),
counted AS (SELECT least({HISTOGRAM_BINS}, floor((v - lo) / ((hi - lo) / {HISTOGRAM_BINS}))::INTEGER + 1) AS bin,
                   count(*) AS cnt
            FROM vals, rng GROUP BY 1)
SELECT b.bin, lo + (b.bin - 1) * ((hi - lo) / {HISTOGRAM_BINS}) AS lower,
       lo + b.bin * ((hi - lo) / {HISTOGRAM_BINS}) AS upper, coalesce(c.cnt, 0) AS count
FROM bins b CROSS JOIN rng LEFT JOIN counted c USING (bin)
"""

STANDARDIZE_FEATURES_SQL = "WITH " + SCREEN_SQL + " SELECT stat_id, feature, z FROM zlong"

FEATURE_BOX_STATS_SQL = "WITH " + SCREEN_SQL + """,
q AS (SELECT feature, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS median,
             quantile_cont(z, 0.75) AS q3 FROM zlong GROUP BY feature)
SELECT q.feature, q.q1, q.median, q.q3,
       min(z) FILTER (WHERE z >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(z) FILTER (WHERE z <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE z < q.q1 - 1.5 * (q.q3 - q.q1) OR z > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM zlong JOIN q USING (feature)
GROUP BY q.feature, q.q1, q.median, q.q3
"""
