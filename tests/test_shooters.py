"""Shooter, cluster and calibration reports against plain pandas over the same shots."""

import pandas as pd
import pytest

from courtside.functions.season import REG_SEASON
from courtside.plans import cleaning, clusters, model, reports, seasons
from courtside.sources import tables
from tests.conftest import data_dir

SHOOTER = ["player_id", "year", "season_type"]


@pytest.fixture(scope="module")
def shots(spark):
    found = cleaning.clean_shots(spark, data_dir("odd")).toPandas()
    return found.assign(make=(found["result"] == "Make").astype(int))


def _key(values):
    return tuple(None if pd.isna(v) else v for v in values)


def test_zone_consistency(spark, shots):
    some = shots[shots["player_id"].notna() & shots["close_def_dist"].isin(["1", "3", "5", "7"])]
    expected, ranked = {}, {}
    for key, g in some.groupby(SHOOTER, dropna=False):
        rates, counts = g.groupby("close_def_dist")["make"].mean(), g["close_def_dist"].value_counts()
        spread = rates.max() - rates.min() if len(rates) > 1 else None
        expected[_key(key)] = (len(g), rates.min(), rates.max(), spread)
        if len(counts) == 4 and counts.min() >= 3:
            ranked[_key(key)] = round(spread, 12)
    got = reports.shooter_zone_consistency(spark, data_dir("odd"), min_shots=3).collect()
    assert len(got) == len(expected) and ranked
    for r in got:
        key = _key(r[c] for c in SHOOTER)
        assert tuple(r)[3:7] == pytest.approx(expected[key])
        rank = 1 + sum(k[1:] == key[1:] and v > ranked[key] for k, v in ranked.items()) if key in ranked else None
        assert r["spacing_rank"] == rank


def test_makes_vs_expected(spark, shots):
    context = ["year", "season_type", "attempt_type", "close_def_dist", "shot_clock", "touch_time", "dribble_range"]
    value = shots["attempt_type"].map({"1": 2, "2": 2, "3": 3})
    chance = shots.groupby(context, dropna=False)["make"].transform("mean")
    plain = shots.assign(chance=chance, points=shots["make"] * value, worth=chance * value).groupby(SHOOTER, dropna=False).agg(
        attempts=("make", "size"), makes=("make", "sum"), chance=("chance", "sum"), points=("points", "sum"), worth=("worth", "sum"))
    expected = {_key(k): tuple(v) for k, v in zip(plain.index, plain.itertuples(index=False))}
    got = {_key(r[c] for c in SHOOTER): tuple(r)[3:] for r in reports.shooter_makes_vs_expected(spark, data_dir("odd")).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_season_totals(spark, shots):
    got = {(r["player"], r["year"]): r for r in reports.reconcile_season_totals(spark, data_dir("odd")).collect()}
    tracked = shots[(shots["season_type"] == REG_SEASON) & shots["player"].notna() & shots["year"].notna()]
    lines = tables.player_seasons(spark, data_dir("odd")).toPandas().sort_values(
        ["g", "stat_id"], ascending=[False, True], na_position="last").drop_duplicates(["player", "year"])
    assert set(got) == {*zip(tracked["player"], tracked["year"]), *zip(lines["player"], lines["year"])}
    assert sum(r["tracked_attempts"] or 0 for r in got.values()) == len(tracked)
    for line in lines.itertuples():
        listed = got[(line.player, line.year)]["listed_attempts"]
        assert listed == line.fga or (listed is None and pd.isna(line.fga))


def test_cluster_profiles(spark):
    folder = data_dir("sf0.001")
    labels = clusters.ward_cut_clusters(spark, folder).toPandas().set_index("stat_id")["cluster"]
    z, features = seasons.standardized_rows(spark, folder)
    means = z.toPandas().set_index("stat_id")[features].groupby(labels).mean()
    positions = tables.player_seasons(spark, folder).toPandas().set_index("stat_id")["pos"]
    got = clusters.cluster_profiles(spark, folder).collect()
    assert len(got) == means.size
    for r in got:
        cluster = labels[r["first_stat_id"]]
        members = labels.index[labels == cluster]
        counts = positions[members].value_counts()
        assert (r["first_stat_id"], r["lines"]) == (min(members), len(members))
        assert r["pos"] == min(counts.index[counts == counts.max()])
        assert r["mean_z"] == pytest.approx(means.loc[cluster, r["feature"]], abs=1e-6)


def test_calibration(spark):
    run = model.fitted(spark, data_dir("sf0.001"))
    got = model.calibration(run).orderBy("tenth").collect()
    test = run.test.toPandas()
    assert [r["tenth"] for r in got] == list(range(1, 11))
    assert (sum(r["shots"] for r in got), sum(r["makes"] for r in got)) == (test["w"].sum(), test.loc[test["make"].astype(bool), "w"].sum())
    assert all((r["tenth"] - 1) / 10 <= r["mean_probability"] <= r["tenth"] / 10 for r in got if r["shots"])
    assert all(r["mean_probability"] is None and r["make_rate"] is None for r in got if not r["shots"])


def test_reports_of_shooters_shuffle_totals_only(spark):
    """Shots are neither sorted for a name nor shuffled by what kind they are."""
    totals, expected = (q(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
                        for q in (reports.player_season_shooting, reports.shooter_makes_vs_expected))
    assert "SortAggregate" not in totals
    assert "hashpartitioning(player_id" in expected and "hashpartitioning(player_id" in totals
    assert not [x for x in expected.splitlines() if "hashpartitioning" in x and "close_def_dist" in x]
