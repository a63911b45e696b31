"""Seeded exact split, evaluation tables and the classifier on a planted signal (rows built here)."""

import math

import numpy as np
from pyspark.sql import functions as F
from courtside.plans import model
from courtside.plans.model import confusion, report
from tests.conftest import data_dir, duck


def _weighted(spark, n):
    rows = [(f"f{i % 7}", i, "Make" if i % 3 else "Miss", 1 + i % 4) for i in range(n)]
    return spark.createDataFrame(rows, "file string, line long, result string, w long")


def test_confusion_and_report_on_rule_predictions(spark):
    # Truth T, T, F, F; predicted T, T, T, T.
    pred = spark.createDataFrame([(True, 4, 2)], "predicted boolean, test_rows long, test_makes long")
    conf = {(r["actual"], r["predicted"]): (r["shots"], r["share"]) for r in confusion(pred).collect()}
    assert conf == {(True, True): (2, 1.0), (True, False): (0, 0.0), (False, True): (2, 1.0),
                    (False, False): (0, 0.0)}
    rep = {r["label"]: r for r in report(confusion(pred)).collect()}
    assert rep["accuracy"]["f1"] == 0.5 and rep["Miss"]["precision"] == 0.0 and rep["Make"]["recall"] == 1.0
    assert rep["macro avg"]["support"] == 4


def test_log_loss_and_right_shots_by_hand(spark):
    scored = spark.createDataFrame([(True, 0.8, 3), (False, 0.4, 2), (False, 0.9, 1)], "make boolean, probability double, w long")
    assert abs(model.log_loss(scored) + (3 * math.log(0.8) + 2 * math.log(0.6) + math.log(0.1)) / 6) < 1e-12
    assert scored.agg(F.sum(model.right_shots())).first()[0] == 5


def test_tuning_stores_the_chosen_model(spark, tmp_path):
    folder = data_dir("sf0.001")
    paths = model.run_model_tuning(spark, folder, str(tmp_path / "tuning"), settings=[(3, 2), (1, 1), (3, 2)])
    rows = spark.read.parquet(paths["settings"]).collect()
    run = model.prepare(spark, folder)
    assert [(r["trees"], r["depth"]) for r in rows] == [(1, 1), (3, 2)]
    assert {r["validation_rows"] for r in rows} == {math.ceil(0.2 * (run.n - run.n_test))}
    best, = [r for r in rows if r["chosen"]]
    assert best["log_loss"] == min(r["log_loss"] for r in rows)
    stored = model.StoredModel.load(spark, paths["model"])
    assert stored.model.getNumTrees == best["trees"] and stored.scaler == run.scaler
    accuracy = stored.score(run.test).agg(F.sum(model.right_shots()) / F.sum("w")).first()[0]
    assert accuracy == best["test_accuracy"] and all(r["test_accuracy"] is None for r in rows if not r["chosen"])


def test_playoff_shots_are_scored_by_the_stored_model(spark):
    folder = data_dir("sf0.001")
    got = model.score_playoff_shots(spark, folder).collect()
    rows = model._MODEL_ROWS_SQL.replace("g.season_type = 'Reg Season'", "g.season_type = 'Playoffs'")
    shots, makes = duck(folder, rows + " SELECT sum(shots), sum(CASE WHEN make THEN shots ELSE 0 END) FROM kept_rows").iloc[0]
    assert (sum(r["shots"] for r in got), sum(r["makes"] for r in got)) == (shots, makes) and shots > 0
    assert all(0 <= r["expected_makes"] <= r["shots"] and 0 <= r["predicted_right"] <= r["shots"] for r in got)


def test_backtest_counts(spark, monkeypatch):
    """Counts equal those of the model rows, and every judged year has earlier ones; trees learn from stored rows."""
    fit, plans = model.fit_trees, []
    monkeypatch.setattr(model, "fit_trees", lambda rows, *args: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or fit(rows, *args))
    folder = data_dir("sf0.001")
    rows = {r["year"]: (r["n"], r["makes"]) for r in model.model_groups(spark, folder).where("year is not null").groupBy("year").agg(
        F.sum("w").alias("n"), F.sum(F.when(F.col("make"), F.col("w")).otherwise(0)).alias("makes")).collect()}
    years = sorted(rows)
    got = {r["year"]: r for r in model.backtest_shot_model(spark, folder).collect()}
    assert sorted(got) == years[1:]
    for year, r in got.items():
        assert (r["train_rows"], r["test_rows"], r["test_makes"]) == (sum(rows[y][0] for y in years if y < year), *rows[year])
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["expected_makes"] <= r["test_rows"] and r["log_loss"] > 0
    assert len(plans) == len(got) and not any("Exchange" in plan for plan in plans)
