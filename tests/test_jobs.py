"""Whole jobs over the small tables: laws the results must satisfy, and reruns."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtside.functions.recode import BUCKET_MAPS, COUNT_COLUMNS
from courtside.operators.ordering import running_total
from courtside.plans import cleaning, clusters, model, reports, seasons
from courtside.plans.shots import current_lines, enriched_lines
from courtside.sources import tables
from tests.conftest import data_dir

SMALL = "sf0.001"


def test_lookups_are_broadcast(spark):
    folder = data_dir(SMALL)
    lines = current_lines(tables.shot_buckets(spark, folder))
    plan = enriched_lines(lines, tables.teams(spark, folder), tables.players(spark, folder))._jdf \
        .queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3


def test_cleaning_rerun_leaves_outputs_unchanged(spark):
    folder = data_dir(SMALL)
    out = tempfile.mkdtemp(prefix="courtside-clean-")
    paths = cleaning.run_cleaning(spark, folder, out)
    first = {k: sorted(map(tuple, spark.read.option("header", True).csv(p).collect()) if "merged" in k
                       else map(tuple, spark.read.parquet(p).collect()), key=str)
             for k, p in paths.items()}
    cleaning.run_cleaning(spark, folder, out)
    second = {k: sorted(map(tuple, spark.read.option("header", True).csv(p).collect()) if "merged" in k
                        else map(tuple, spark.read.parquet(p).collect()), key=str)
              for k, p in paths.items()}
    assert first == second
    total = spark.read.parquet(paths["shots"]).count()
    assert total == cleaning.clean_shots(spark, folder).count()


def test_merged_export_positions(spark):
    folder = data_dir(SMALL)
    got = cleaning.merged_season_export(spark, folder).orderBy("position").toPandas()
    assert got["position"].tolist() == list(range(1, len(got) + 1))
    keys = got[["game_id", "quarter", "player_id"]].fillna(2**62).to_numpy()
    assert all(tuple(a) <= tuple(b) for a, b in zip(keys, keys[1:]))
    shots = cleaning.clean_shots(spark, folder).where("season_type = 'Reg Season'").count()
    assert shots == len(got)


def test_report_laws(spark):
    folder = data_dir("odd")
    mix = reports.team_shot_mix(spark, folder).toPandas()
    assert ((mix["share_u10"] + mix["share_o10"] + mix["share_three"]) - 1).abs().max() < 1e-9
    approx = reports.approx_distinct_shooters(spark, folder).toPandas()
    exact = (cleaning.clean_shots(spark, folder).groupBy("year", "season_type")
             .agg(F.count_distinct("player_id").alias("n")).toPandas())
    both = approx.merge(exact, on=["year", "season_type"])
    assert len(both) == len(exact)
    for _, r in both.iterrows():
        assert abs(r["shooters"] - r["n"]) <= (2 if r["n"] < 40 else 0.05 * r["n"])


def test_seasons_laws(spark):
    folder = data_dir("odd")
    pca = seasons.pca_explained_variance(spark, folder).orderBy("component").toPandas()
    assert abs(pca["ratio"].sum() - 1) < 1e-9 and (pca["ratio"].diff().dropna() <= 1e-12).all()
    approx = seasons.approx_feature_quartiles(spark, folder).toPandas()
    assert (approx["q1"] <= approx["median"]).all() and (approx["median"] <= approx["q3"]).all()


def test_clustering_jobs(spark):
    folder = data_dir("odd")
    elbow = clusters.elbow_curve_pca(spark, folder).orderBy("k").toPandas()
    assert len(elbow) == 15 and (elbow["cost"] <= elbow["cost"].iloc[0] + 1e-6).all()
    labels = clusters.cluster_player_seasons(spark, folder).toPandas()
    qualified = seasons.qualified_player_seasons(spark, folder).count()
    tree = clusters.ward_linkage(spark, folder).toPandas()
    assert len(labels) == qualified == len(tree) + 1
    assert labels["cluster"].nunique() == qualified - int((tree["height"] <= 50).sum())
    season = clusters.explore_season_clusters(spark, folder).toPandas()
    assert season["cluster"].nunique() == 8


def test_model_beats_majority(spark):
    folder = data_dir("odd")
    metrics = dict(model.model_shot_outcomes(spark, folder).toPandas().values)
    assert metrics["accuracy"] >= metrics["majority_rate"]
    assert metrics["n_test"] == -(-int(metrics["n_rows"]) * 2 // 10)
    # With the few shots of the odd tables the leading importances are nearly tied, so the larger tables tell their order.
    imp = model.feature_importance(spark, data_dir("sf0.01")).toPandas()
    assert abs(imp["importance"].sum() - 100) < 1e-6
    assert imp.sort_values("rank")["feature"].iloc[0] in ("attempt_type", "close_def_dist")
    one_hot = model.one_hot_shot_features(spark, folder).toPandas()
    hybrid = one_hot[one_hot["pos"].str.contains("-")]
    assert hybrid["pos_c"].all()
    assert int(one_hot["rows"].sum()) == int(metrics["n_rows"])
    pd.testing.assert_series_equal(one_hot["pos_c"], ~one_hot[["pos_pf", "pos_pg", "pos_sf", "pos_sg"]].any(axis=1),
                                   check_names=False)


def test_approximate_quartiles_are_within_one_percent_in_rank(spark):
    folder = data_dir("sf0.01")
    z = seasons.standardize_features(spark, folder).toPandas()
    approx = seasons.approx_feature_quartiles(spark, folder).toPandas().set_index("feature")
    for feature, values in z.groupby("feature")["z"]:
        v = values.sort_values().to_numpy()
        n = len(v)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            q = approx.loc[feature, col]
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1e-9


def test_cluster_export_has_raw_features(spark):
    folder = data_dir("sf0.001")
    paths = clusters.run_player_clustering(spark, folder, tempfile.mkdtemp(prefix="courtside-clusters-"))
    stored = spark.read.option("header", True).csv(paths["player_clusters"])
    assert stored.columns[-1] == "cluster"
    raw = {r["stat_id"]: (r["g"], r["per"]) for r in tables.player_seasons(spark, folder).collect()}
    rows = stored.collect()
    assert rows and all((float(r["g"]), float(r["per"])) == raw[int(r["stat_id"])] for r in rows)


def test_new_export_file_is_seen_in_the_same_session(spark):
    """The second file is written without Spark, so none of its caches hears of it."""
    folder = tempfile.mkdtemp(prefix="courtside-arrivals-")
    os.makedirs(os.path.join(folder, "shot_buckets.parquet"))
    lines = pq.read_table(os.path.join(data_dir("sf0.001"), "shot_buckets.parquet"))
    files = pc.unique(lines["file_name"]).to_pylist()
    for i, some in enumerate((files[:-1], files[-1:])):
        part = lines.filter(pc.is_in(lines["file_name"], pa.array(some)))
        pq.write_table(part, os.path.join(folder, "shot_buckets.parquet", f"part-{i}.parquet"))
        found = cleaning.latest_file_deliveries(spark, folder).select("file_name").distinct().count()
        assert found == len(files) - 1 + i
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_line_table_takes_only_newer_deliveries(spark):
    """Deliveries made up from a few stored lines: a second one replaces the first, an older one changes nothing."""
    lines = tables.shot_buckets(spark, data_dir(SMALL)).orderBy("file_name", "line_no").limit(40)
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-lines-"), "lines")
    at = lambda rows, day: rows.withColumn("landed_at", F.to_timestamp(F.lit(f"2024-01-0{day}"))).withColumn("file_name", F.lit("f.csv"))
    stored = lambda: sorted((r["landed_at"].day, r["line_no"]) for r in cleaning.read_line_table(spark, path).collect())
    cleaning.merge_deliveries(at(lines, 2), path)
    assert len(stored()) == 40
    newer = at(lines.limit(7), 5)
    cleaning.merge_deliveries(newer, path)
    after = stored()
    assert len(after) == 7 and {day for day, _ in after} == {5}
    cleaning.merge_deliveries(at(lines, 3), path)
    cleaning.merge_deliveries(newer, path)
    assert stored() == after
    cleaning.merge_deliveries(newer.withColumn("file_name", F.lit("g.csv")), path)
    assert len(stored()) == 14


def test_line_table_takes_a_delivery_in_parts(spark):
    """Two halves of one made-up delivery, each merged twice, give all its lines once, repeats included."""
    lines = tables.shot_buckets(spark, data_dir(SMALL)).orderBy("file_name", "line_no").limit(40).toPandas()
    lines = lines.assign(landed_at=lines["landed_at"].iloc[0], file_name="f.csv", line_no=[i // 2 for i in range(40)])
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-lines-"), "lines")
    halves = [spark.createDataFrame(some.astype(object).where(some.notna(), None), tables.SHOT_BUCKETS) for some in (lines[:20], lines[20:])]
    for half in (halves[0], halves[1], halves[0], halves[1]):
        cleaning.merge_deliveries(half, path)
    assert sorted(r["line_no"] for r in cleaning.read_line_table(spark, path).collect()) == lines["line_no"].tolist()


def test_cluster_export_keeps_odd_names(spark):
    """Names with outer spaces, quotes and a line break, made up for the test, survive the job in Parquet and in CSV."""
    folder = tempfile.mkdtemp(prefix="courtside-names-")
    seasons_table = tables.player_seasons(spark, data_dir("sf0.001"))
    odd = F.concat(F.lit(' Al "Ace"\n'), "player", F.lit(" "))
    seasons_table.withColumn("player", odd).write.parquet(os.path.join(folder, "player_seasons.parquet"))
    paths = clusters.run_player_clustering(spark, folder, os.path.join(folder, "out"))
    stored = {r["stat_id"]: r["player"] for r in spark.read.parquet(paths["labelled_lines"]).collect()}
    expected = {r["stat_id"]: f' Al "Ace"\n{r["player"]} ' for r in seasons_table.collect()}
    assert stored and all(name == expected[i] for i, name in stored.items())
    parts = [os.path.join(paths["player_clusters"], f) for f in os.listdir(paths["player_clusters"]) if f.startswith("part-")]
    exported = pd.concat([pd.read_csv(p) for p in parts])
    assert dict(zip(exported["stat_id"], exported["player"])) == stored


def test_merged_files_stay_small_with_many_shots(spark):
    """One made-up line of 300,000 shots: as plain text these would take over 20 MB."""
    line = {c: 0 for c in COUNT_COLUMNS} | {"fg3m": 100_000, "fg3a": 300_000, "year": 2024, "game_id": 1, "quarter": 1, "player_id": 7}
    names = {c: "someone" for c in ("team", "opponent", "player", *BUCKET_MAPS)} | {"season_type": "Playoffs"}
    types = ", ".join([f"{c} long" for c in line] + [f"{c} string" for c in names])
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-merged-"), "playoffs")
    cleaning.write_merged_export(spark.createDataFrame([(*line.values(), *names.values())], types), path, "Playoffs")
    stored = spark.read.option("header", True).csv(path)
    assert {r["result"]: r["count"] for r in stored.groupBy("result").count().collect()} == {"Make": 100_000, "Miss": 200_000}
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < 1_000_000


def test_running_total_shuffles_rows_once(spark):
    df = spark.range(1000, numPartitions=5).select((F.col("id") * 7 % 1000).alias("key"), (F.col("id") % 3).alias("n"))
    got = running_total(df, ["key"], "n")
    assert got.orderBy("key").toPandas()["total"].tolist() == df.orderBy("key").toPandas()["n"].cumsum().tolist()
    plan = got._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert plan.count("Exchange hashpartitioning(_part") == 1  # that of the sums of the sorted parts
