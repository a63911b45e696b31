"""The shot classifier: features, seeded split, boosted trees and evaluation.

Regular-season shots are joined with the shooter's position, recoded to
numbers, scaled to [0, 1] over all model rows, split 80/20 with a seeded
exact-size split, and a gradient-boosted tree classifier predicts make or
miss.  Shots with equal features are interchangeable for the model, so all
of this runs on weighted rows - one per distinct feature vector and label
with a shot count - and the tree learner receives the counts as instance
weights.  Training input therefore stays as small as the feature space
however many shots there are.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.labels import MAKE, encode_label, none_of
from courtside.functions.recode import ATTEMPT_TYPE, BUCKET_MAPS
from courtside.functions.season import PLAYOFFS, REG_SEASON
from courtside.operators.features import minmax_scaler, minmax_value
from courtside.operators.reshape import expand_counts
from courtside.operators.sampling import split_exact
from courtside.plans import seasons as P
from courtside.plans.shots import LINE_KEY, NAMES, SHOT_COLUMNS, clean_shot_groups
from courtside.session import reduced_side, cut_lineage, new_work_dir
from courtside.sources import tables

NUMERIC = ["quarter", "close_def_dist", "shot_clock", "touch_time", "dribble_range", "attempt_type"]
POSITIONS = ["pf", "pg", "sf", "sg"]
INDICATORS = ["pos_c", "pos_pf", "pos_pg", "pos_sf", "pos_sg"]
FEATURES = NUMERIC + INDICATORS
VECTOR = NUMERIC + ["pos"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2
GBT_SEED = 42
# Tree count and depth of the classifier, and the pairs that tuning compares.
TREES, DEPTH = 20, 5
SETTINGS = ((20, 3), (20, 6), (60, 3), (60, 6))

RECODED = {**BUCKET_MAPS, "attempt_type": ATTEMPT_TYPE}


def qualified_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, player, pos, stat_id) of qualified player-season lines."""
    seasons = tables.player_seasons(spark, data_dir)
    _, kept = P.variance_screen(seasons)
    return P.qualified_rows(seasons, kept).select("year", "player", "pos", "stat_id")


def join_positions(groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Shots with the further columns (such as ``pos``) of the season lines that match in year and player.

    Every matching line gives its own rows (a total line and its stints
    multiply a player's shots); unmatched shots stay with nulls.  The lines are
    broadcast by their size, so the hot shooter's rows are never shuffled for
    the join.
    """
    lines = reduced_side(lines.withColumnsRenamed({"year": "_y", "player": "_p"}))
    cond = (F.col("year") == F.col("_y")) & (F.col("player") == F.col("_p"))
    return groups.join(lines, cond, "left").drop("_y", "_p")


def positioned_groups(spark: SparkSession, data_dir: str, names: tuple[str, ...] = NAMES, kind: str = REG_SEASON) -> DataFrame:
    """Weighted shots of season type ``kind`` joined with the positions of qualified lines."""
    groups = clean_shot_groups(spark, data_dir, extra=tuple(LINE_KEY), names=names).where(
        F.col("season_type") == F.lit(kind))
    return join_positions(groups, qualified_positions(spark, data_dir))


def model_groups(spark: SparkSession, data_dir: str, kind: str = REG_SEASON) -> DataFrame:
    """Weighted model rows of one season type: numeric features, position indicators, label and identity."""
    return model_rows(positioned_groups(spark, data_dir, names=("player",), kind=kind))


def model_rows(g: DataFrame) -> DataFrame:
    """Weighted shots with positions as model rows.

    Unmapped labels become null numbers; rows with a null feature, position
    or result are dropped.  ``pos_c`` is set when none of the other four
    positions is, so hybrid positions count as centres.
    """
    nums = {c: F.try_element_at(F.create_map(*[F.lit(x) for kv in RECODED[c].values() for x in (kv, kv)]),
                                F.col(c)).cast("double")
            for c in RECODED}
    g = g.withColumns(nums)
    g = g.where(F.col("quarter").isNotNull() & F.col("pos").isNotNull() & F.col("result").isNotNull())
    for c in RECODED:
        g = g.where(F.col(c).isNotNull())
    inds = {f"pos_{p}": F.col("pos") == F.lit(p.upper()) for p in POSITIONS}
    g = g.withColumns(inds).withColumn("pos_c", none_of(*[F.col(f"pos_{p}") for p in POSITIONS]))
    return g.withColumn("make", encode_label("result", MAKE)).withColumnRenamed("shots", "w")


ONE_HOT_COLUMNS = [*NUMERIC, "pos", *INDICATORS, "make"]


@dataclass
class ModelRun:
    n: int
    n_test: int
    scaler: dict
    train: DataFrame        # weighted: ONE_HOT_COLUMNS + w
    test: DataFrame         # weighted: ONE_HOT_COLUMNS + w
    model: GBTClassificationModel | None = None


def _scaled_vector(df: DataFrame, scaler: dict) -> DataFrame:
    cols = {f"_f_{c}": minmax_value(F.col(c), *scaler[c]) for c in NUMERIC}
    cols.update({f"_f_{c}": F.col(c).cast("double") for c in INDICATORS})
    df = df.withColumns(cols)
    return VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="features").transform(df)


def prepare(spark: SparkSession, data_dir: str) -> ModelRun:
    """Scaled and split model rows of the regular-season shots (see :func:`prepare_rows`)."""
    return prepare_rows(model_groups(spark, data_dir))


def prepare_rows(rows: DataFrame) -> ModelRun:
    """Fit the scaler over all model rows, then split them 80/20.

    Shots with the same feature vector and label are interchangeable, so the
    rows are first collapsed to one weighted row per vector and label; the
    split then draws each shot's key from (vector, label, repeat number).
    Membership is a pure function of the data and the seed.
    """
    rows = cut_lineage(rows.groupBy(*ONE_HOT_COLUMNS).agg(F.sum("w").alias("w")))
    scaler = minmax_scaler(rows, NUMERIC, weight="w")
    test, train, n, n_test = split_exact(rows, ONE_HOT_COLUMNS, ONE_HOT_COLUMNS, TEST_FRACTION, SPLIT_SEED, "w")
    return ModelRun(n, n_test, scaler, cut_lineage(train), cut_lineage(test))


def fit_trees(rows: DataFrame, scaler: dict, trees: int = TREES, depth: int = DEPTH) -> GBTClassificationModel:
    """Gradient-boosted trees on weighted feature vectors (``ONE_HOT_COLUMNS`` and ``w``)."""
    data = _scaled_vector(rows, scaler).withColumn("label", F.col("make").cast("double"))
    data = data.select("features", "label", F.col("w").cast("double").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="w", maxIter=trees, maxDepth=depth,
                             seed=GBT_SEED).fit(data)
    finally:
        data.unpersist()


def train_model(run: ModelRun, trees: int = TREES, depth: int = DEPTH) -> ModelRun:
    """Fit the classifier on the training rows of ``run``."""
    run.model = fit_trees(run.train, run.scaler, trees, depth)
    return run


@dataclass
class StoredModel:
    """A fitted classifier with the scaling that its features need."""

    model: GBTClassificationModel
    scaler: dict

    def save(self, path: str) -> None:
        """Write the model and its scaling to ``path``, where no model may be yet."""
        spark = SparkSession.getActiveSession()
        self.model.save(os.path.join(path, "trees"))
        rows = [(c, float(low), float(high)) for c, (low, high) in self.scaler.items()]
        spark.createDataFrame(rows, "feature string, min double, max double").coalesce(1).write.parquet(os.path.join(path, "scaling"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredModel:
        scaler = {r["feature"]: (r["min"], r["max"]) for r in spark.read.parquet(os.path.join(path, "scaling")).collect()}
        return cls(GBTClassificationModel.load(os.path.join(path, "trees")), scaler)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (unscaled features and indicators) with ``probability``, that of a make."""
        scored = self.model.transform(_scaled_vector(rows, self.scaler))
        return scored.select(*rows.columns, vector_to_array("probability")[1].alias("probability"))


def log_loss(scored: DataFrame) -> float:
    """Mean of -ln(probability given to what happened) over weighted, scored rows."""
    given = F.greatest(F.when(F.col("make"), F.col("probability")).otherwise(1 - F.col("probability")), F.lit(1e-300))
    return float(scored.agg(F.sum(-F.log(given) * F.col("w")) / F.sum("w")).first()[0])


def right_shots() -> F.Column:
    """Weight of a scored row if its more probable outcome happened, else 0."""
    return F.when((F.col("probability") > 0.5) == F.col("make"), F.col("w")).otherwise(0)


def fitted(spark: SparkSession, data_dir: str) -> ModelRun:
    return train_model(prepare(spark, data_dir))


def predictions(run: ModelRun) -> DataFrame:
    """One row per distinct test vector: counts of test shots and makes, and the predicted label."""
    per_vector = (run.test.groupBy(*VECTOR, *INDICATORS)
                          .agg(F.sum("w").alias("test_rows"),
                               F.sum(F.when(F.col("make"), F.col("w")).otherwise(0)).alias("test_makes")))
    scored = run.model.transform(_scaled_vector(per_vector, run.scaler))
    return scored.select(*VECTOR, "test_rows", "test_makes", (F.col("prediction") > 0.5).alias("predicted"))


def calibration(run: ModelRun) -> DataFrame:
    """Predicted make probability of the test shots in tenths, against their observed make rate."""
    scored = run.model.transform(_scaled_vector(run.test, run.scaler))
    p = vector_to_array("probability")[1]
    shots = scored.select(F.least(F.floor(p * 10) + 1, F.lit(10)).cast("int").alias("tenth"), p.alias("p"), "w", "make")
    found = shots.groupBy("tenth").agg(
        F.sum("w").alias("shots"), F.sum(F.when(F.col("make"), F.col("w")).otherwise(0)).alias("makes"),
        (F.sum(F.col("p") * F.col("w")) / F.sum("w")).alias("mean_probability"))
    tenths = run.test.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("tenth"))
    zero = F.lit(0).cast("bigint")
    return tenths.join(found, "tenth", "left").select(
        "tenth", F.coalesce("shots", zero).alias("shots"), F.coalesce("makes", zero).alias("makes"), "mean_probability",
        (F.col("makes") / F.col("shots")).alias("make_rate"))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the shot classifier on held-out shots."""
    return calibration(fitted(spark, data_dir))


def importances(spark: SparkSession, run: ModelRun) -> DataFrame:
    """Importance of each feature, scaled to sum to 100, with its rank."""
    vals = run.model.featureImportances.toArray()
    total = float(vals.sum()) or 1.0
    scored = sorted(((f, float(v) * 100.0 / total) for f, v in zip(FEATURES, vals)), key=lambda t: (-t[1], t[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(scored)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def confusion(pred: DataFrame) -> DataFrame:
    """2x2 confusion counts and shares within each actual class (all four cells present)."""
    cells = pred.select("predicted", F.inline(F.array(
        F.struct(F.lit(True).alias("actual"), F.col("test_makes").alias("shots")),
        F.struct(F.lit(False).alias("actual"), (F.col("test_rows") - F.col("test_makes")).alias("shots")))))
    counts = cells.groupBy("actual", "predicted").agg(F.sum("shots").alias("shots"))
    grid = pred.sparkSession.createDataFrame([(a, p) for a in (False, True) for p in (False, True)],
                                             "actual boolean, predicted boolean")
    full = grid.join(counts, ["actual", "predicted"], "left").withColumn(
        "shots", F.coalesce("shots", F.lit(0).cast("bigint")))
    per_actual = full.groupBy("actual").agg(F.sum("shots").alias("_tot"))
    return (full.join(per_actual, "actual")
                .withColumn("share", F.when(F.col("_tot") > 0, F.col("shots") / F.col("_tot")).otherwise(0.0))
                .select("actual", "predicted", "shots", "share"))


def report(conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy, macro and weighted rows (0/0 gives 0)."""
    c = {(r["actual"], r["predicted"]): int(r["shots"]) for r in conf.collect()}
    total = sum(c.values())

    def div(a, b):
        return a / b if b else 0.0

    rows = []
    per = {}
    for name, cls in (("Miss", False), ("Make", True)):
        tp = c[(cls, cls)]
        pred_n = c[(cls, cls)] + c[(not cls, cls)]
        act_n = c[(cls, cls)] + c[(cls, not cls)]
        p, r = div(tp, pred_n), div(tp, act_n)
        f1 = div(2 * p * r, p + r)
        per[name] = (p, r, f1, act_n)
        rows.append((name, p, r, f1, act_n))
    acc = div(c[(True, True)] + c[(False, False)], total)
    rows.append(("accuracy", None, None, acc, total))
    rows.append(("macro avg", *[(per["Miss"][i] + per["Make"][i]) / 2 for i in range(3)], total))
    rows.append(("weighted avg", *[div(per["Miss"][i] * per["Miss"][3] + per["Make"][i] * per["Make"][3], total)
                                   for i in range(3)], total))
    return conf.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support bigint")


def accuracy_row(pred: DataFrame) -> DataFrame:
    """Test size, accuracy and the majority-class rate."""
    right = F.when(F.col("predicted"), F.col("test_makes")).otherwise(F.col("test_rows") - F.col("test_makes"))
    agg = pred.agg(F.sum("test_rows").alias("test_rows"), F.sum(right).alias("_right"),
                   F.sum("test_makes").alias("_makes"))
    return agg.select(F.col("test_rows").cast("bigint"),
                      (F.col("_right") / F.col("test_rows")).alias("accuracy"),
                      (F.greatest("_makes", F.col("test_rows") - F.col("_makes")) / F.col("test_rows")).alias(
                          "majority_rate"))


def run_model_tuning(spark: SparkSession, data_dir: str, out_dir: str, settings: Sequence[tuple[int, int]] = SETTINGS,
                     parallel: int = 4) -> dict[str, str]:
    """Choose tree count and depth on validation shots, and store the model of the chosen pair.

    A fifth of the training shots is set aside; each setting learns from the
    rest and is judged by its log loss there.  The best one (ties: fewer trees,
    then less depth) is trained on all training shots and judged on the test
    shots, which take no part before.  Up to ``parallel`` settings are fitted
    at a time.
    """
    run = prepare(spark, data_dir)
    paths = {k: os.path.join(out_dir, k) for k in ("settings", "model")}
    schema = "trees int, depth int, validation_rows bigint, log_loss double, chosen boolean, test_accuracy double"
    validation, rest, n, n_validation = split_exact(run.train, ONE_HOT_COLUMNS, ONE_HOT_COLUMNS, TEST_FRACTION, SPLIT_SEED, "w")
    validation, rest = cut_lineage(validation), cut_lineage(rest)
    if n - n_validation < 1 or n == run.n:  # too few shots to learn, choose and test
        raise ValueError(f"{run.n} shots are too few to tune a model")

    def loss_of(setting: tuple[int, int]) -> float:
        return log_loss(StoredModel(fit_trees(rest, run.scaler, *setting), run.scaler).score(validation))

    settings = sorted(set(settings))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        losses = dict(zip(settings, pool.map(loss_of, settings)))
    best = min(settings, key=lambda s: (losses[s], s))
    chosen = StoredModel(fit_trees(run.train, run.scaler, *best), run.scaler)
    chosen.save(paths["model"])
    accuracy = chosen.score(run.test).agg(F.sum(right_shots()) / F.sum("w")).first()[0]
    rows = [(*s, n_validation, losses[s], s == best, float(accuracy) if s == best else None) for s in settings]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(paths["settings"])
    return paths


def run_playoff_scoring(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Store a model of all regular-season shots and score every playoff shot with what was stored."""
    paths = {k: os.path.join(out_dir, k) for k in ("model", "playoff_shots")}
    rows = cut_lineage(model_groups(spark, data_dir).groupBy(*ONE_HOT_COLUMNS).agg(F.sum("w").alias("w")))
    scaler = minmax_scaler(rows, NUMERIC, weight="w")
    StoredModel(fit_trees(rows, scaler), scaler).save(paths["model"])
    score_shots(spark, data_dir, paths["model"], paths["playoff_shots"])
    return paths


def score_shots(spark: SparkSession, data_dir: str, model_path: str, out_path: str, kind: str = PLAYOFFS) -> None:
    """Write every complete shot of one season type with the make probability that a stored model gives it."""
    groups = model_groups(spark, data_dir, kind).select("year", "game_id", "player_id", *NUMERIC, "pos", *INDICATORS, "make", "w")
    scored = StoredModel.load(spark, model_path).score(groups).drop(*INDICATORS)
    expand_counts(scored, weight="w").write.parquet(out_path)


# --------------------------------------------------------------------------
# Published queries
# --------------------------------------------------------------------------

def shots_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season shots with the shooter's position from qualified lines (fan-out kept)."""
    g = positioned_groups(spark, data_dir)
    return expand_counts(g).select(*[c for c in SHOT_COLUMNS if c != "season_type"], "pos")


def position_make_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make rate of regular-season shots by position and recoded shot type."""
    g = positioned_groups(spark, data_dir, names=("player",))
    made = F.col("result") == F.lit(MAKE)
    return (g.groupBy("pos", "attempt_type")
             .agg(F.sum("shots").alias("shots"),
                  F.coalesce(F.sum(F.when(made, F.col("shots"))), F.lit(0).cast("bigint")).alias("makes"))
             .withColumn("make_rate", F.col("makes") / F.col("shots")))


def one_hot_shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features counted per distinct feature vector and label."""
    g = model_groups(spark, data_dir)
    return g.groupBy(*ONE_HOT_COLUMNS).agg(F.sum("w").alias("rows"))


def minmax_shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of each numeric feature over all model rows, and their scaled values."""
    g = model_groups(spark, data_dir)
    fit = minmax_scaler(g, NUMERIC, weight="w")
    rows = []
    for c in NUMERIC:
        lo, hi = fit[c]
        high = 0.0 if lo == hi else 1.0
        rows.append((c, float(lo), float(hi), 0.0, high))
    return spark.createDataFrame(rows, "feature string, min double, max double, scaled_low double, scaled_high double")


def split_shot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and makes of the seeded 80/20 split."""
    run = prepare(spark, data_dir)

    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("set"), F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.sum(F.when(F.col("make"), F.col("w"))), F.lit(0)).cast("bigint").alias("makes"))

    return summary(run.train, "train").unionByName(summary(run.test, "test"))


def predict_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted make or miss for each distinct test feature vector."""
    return predictions(fitted(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every model feature (sums to 100) and its rank."""
    return importances(spark, fitted(spark, data_dir))


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven highest-ranked features."""
    return feature_importance(spark, data_dir).where(F.col("rank") <= 11).select("rank", "feature", "importance")


def shot_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out shots predicted right, with the majority-class rate."""
    return accuracy_row(predictions(fitted(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix on held-out shots, normalised within each true class."""
    return confusion(predictions(fitted(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    return report(confusion(predictions(fitted(spark, data_dir))))


def run_model(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The whole classifier job: write test predictions, confusion, report, importances and metrics."""
    return write_evaluation(spark, fitted(spark, data_dir), out_dir)


def write_evaluation(spark: SparkSession, run: ModelRun, out_dir: str) -> dict[str, str]:
    """Write what a fitted model does on its held-out shots."""
    pred = cut_lineage(predictions(run))
    conf = cut_lineage(confusion(pred))
    paths = {k: os.path.join(out_dir, k) for k in ("predictions", "confusion", "report", "importance", "metrics")}
    pred.write.mode("overwrite").parquet(paths["predictions"])
    conf.write.mode("overwrite").parquet(paths["confusion"])
    report(conf).write.mode("overwrite").parquet(paths["report"])
    importances(spark, run).write.mode("overwrite").parquet(paths["importance"])
    acc = accuracy_row(pred).first()
    cells = {(r["actual"], r["predicted"]): r["share"] for r in conf.collect()}
    metrics = [("n_rows", float(run.n)), ("n_test", float(run.n_test)), ("accuracy", float(acc["accuracy"])),
               ("majority_rate", float(acc["majority_rate"])), ("make_recall", float(cells[(True, True)])),
               ("miss_recall", float(cells[(False, False)]))]
    spark.createDataFrame(metrics, "metric string, value double").write.mode("overwrite").parquet(paths["metrics"])
    return paths


def model_shot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole classifier job; returns its evaluation metrics."""
    paths = run_model(spark, data_dir, new_work_dir(spark, "shot-model"))
    return spark.read.parquet(paths["metrics"])


def tune_shot_model(spark: SparkSession, data_dir: str, settings: Sequence[tuple[int, int]] = SETTINGS) -> DataFrame:
    """Validation loss of each (tree count, depth), and test accuracy of the chosen one."""
    return spark.read.parquet(run_model_tuning(spark, data_dir, new_work_dir(spark, "shot-model-tuning"), settings)["settings"])


def backtest_shot_model(spark: SparkSession, data_dir: str, parallel: int = 4) -> DataFrame:
    """Each year's shots judged by a model that learned from all earlier years only.

    Scaling, too, is fitted on the earlier years.  Shots are counted per feature
    vector and year once, so a further year adds a small fit and no scan of the
    shots; up to ``parallel`` years are fitted at a time.
    """
    rows = cut_lineage(model_groups(spark, data_dir).where("year is not null").groupBy("year", *ONE_HOT_COLUMNS).agg(F.sum("w").alias("w")))
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())

    def judge(year: int) -> tuple:
        # Stored, as each level of each tree reads it again: a shuffled result would keep its many tiny partitions.
        earlier = cut_lineage(rows.where(F.col("year") < year).groupBy(*ONE_HOT_COLUMNS).agg(F.sum("w").alias("w")))
        scaler = minmax_scaler(earlier, NUMERIC, weight="w")
        scored = StoredModel(fit_trees(earlier, scaler), scaler).score(rows.where(F.col("year") == year)).persist(StorageLevel.MEMORY_AND_DISK)
        found = scored.agg(F.sum("w"), F.sum(F.when(F.col("make"), F.col("w")).otherwise(0)), F.sum(right_shots()) / F.sum("w"),
                           F.sum(F.col("probability") * F.col("w"))).first()
        loss = log_loss(scored)
        scored.unpersist()
        return year, earlier.agg(F.sum("w")).first()[0], found[0], found[1], float(found[2]), loss, float(found[3])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        judged = list(pool.map(judge, years[1:]))
    return spark.createDataFrame(judged, "year long, train_rows long, test_rows long, test_makes long, accuracy double, log_loss double, expected_makes double")


def score_playoff_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes of playoff shots per year beside those the regular-season model expects."""
    shots = spark.read.parquet(run_playoff_scoring(spark, data_dir, new_work_dir(spark, "playoff-scores"))["playoff_shots"])
    return shots.groupBy("year").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("make").alias("makes"), F.sum("probability").alias("expected_makes"),
        F.count_if((F.col("probability") > 0.5) == F.col("make")).alias("predicted_right"))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the queries that SQL can state exactly.
# --------------------------------------------------------------------------

def _number_sql(col: str) -> str:
    values = ", ".join(f"'{v}'" for v in RECODED[col].values())
    return f"CASE WHEN {col} IN ({values}) THEN CAST({col} AS DOUBLE) END"


def _positioned_sql() -> str:
    from courtside.plans.seasons import SCREEN_SQL
    from courtside.plans.shots import CLEAN_SHOT_GROUPS_SQL
    return CLEAN_SHOT_GROUPS_SQL + ", " + SCREEN_SQL + """,
positioned AS (
  SELECT g.*, q.pos FROM clean_groups g
  LEFT JOIN qualified q ON g.year = q.year AND g.player = q.player
  WHERE g.season_type = 'Reg Season'
)"""


SHOTS_WITH_POSITION_SQL = _positioned_sql() + """
SELECT year, team, opponent, player, player_id, game_id, quarter, close_def_dist, shot_clock, touch_time,
       dribble_range, attempt_type, result, pos
FROM positioned, range(shots)
"""

POSITION_MAKE_RATES_SQL = _positioned_sql() + """
SELECT pos, attempt_type, sum(shots) AS shots, coalesce(sum(CASE WHEN result = 'Make' THEN shots END), 0) AS makes,
       coalesce(sum(CASE WHEN result = 'Make' THEN shots END), 0) / sum(shots) AS make_rate
FROM positioned GROUP BY pos, attempt_type
"""

_MODEL_ROWS_SQL = _positioned_sql() + f""",
model_rows AS (
  SELECT quarter, {_number_sql('close_def_dist')} AS close_def_dist, {_number_sql('shot_clock')} AS shot_clock,
         {_number_sql('touch_time')} AS touch_time, {_number_sql('dribble_range')} AS dribble_range,
         {_number_sql('attempt_type')} AS attempt_type, pos, result = 'Make' AS make, shots
  FROM positioned
),
kept_rows AS (
  SELECT * FROM model_rows
  WHERE quarter IS NOT NULL AND close_def_dist IS NOT NULL AND shot_clock IS NOT NULL AND touch_time IS NOT NULL
    AND dribble_range IS NOT NULL AND attempt_type IS NOT NULL AND pos IS NOT NULL AND make IS NOT NULL
)"""

ONE_HOT_SHOT_FEATURES_SQL = _MODEL_ROWS_SQL + """
SELECT quarter, close_def_dist, shot_clock, touch_time, dribble_range, attempt_type, pos,
       NOT (pos IN ('PF', 'PG', 'SF', 'SG')) AS pos_c, pos = 'PF' AS pos_pf, pos = 'PG' AS pos_pg,
       pos = 'SF' AS pos_sf, pos = 'SG' AS pos_sg, make, sum(shots) AS rows
FROM kept_rows GROUP BY ALL
"""

MINMAX_SHOT_FEATURES_SQL = _MODEL_ROWS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, 0.0 AS scaled_low, "
    f"CASE WHEN min({c}) = max({c}) THEN 0.0 ELSE 1.0 END AS scaled_high FROM kept_rows"
    for c in NUMERIC)
