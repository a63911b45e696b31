"""Edge cases of count expansion, season parsing, lookups and recoding (rows built here)."""

from datetime import datetime

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from courtside.functions.recode import SHOT_CLOCK, recode
from courtside.functions.season import season_type, season_year
from courtside.operators.dedup import dedup_first, latest_delivery
from courtside.operators.reshape import expand_attempts, shot_groups
from courtside.plans.shots import enriched_lines
from courtside.operators.relational import drop_columns, exclude_rows, lookup_join, reorder_columns

PAIR = [("T", "m", "a")]


def _expand(spark, pairs):
    df = spark.createDataFrame([(i, m, a) for i, (m, a) in enumerate(pairs)], "id long, m long, a long")
    out = expand_attempts(df, PAIR, keep=["id"]).groupBy("id", "result").count().collect()
    return {(r["id"], r["result"]): r["count"] for r in out}


def test_expand_basic_pairs(spark):
    got = _expand(spark, [(2, 3), (0, 2), (2, 2)])
    assert got == {(0, "Make"): 2, (0, "Miss"): 1, (1, "Miss"): 2, (2, "Make"): 2}


def test_expand_emits_nothing_without_attempts(spark):
    assert _expand(spark, [(0, 0), (1, 0), (None, 2), (1, None)]) == {}


def test_expand_makes_above_attempts_and_negative_makes(spark):
    assert _expand(spark, [(3, 2), (-1, 2)]) == {(0, "Make"): 3, (1, "Miss"): 3}


def test_weighted_groups_restore_counts(spark):
    rows = [(i, m, a) for i, (m, a) in enumerate([(2, 5), (5, 5), (0, 1), (7, 3)])]
    df = spark.createDataFrame(rows, "id long, m long, a long")
    g = {(r["id"], r["result"]): r["shots"] for r in shot_groups(df, PAIR, keep=["id"]).collect()}
    assert g == {(0, "Make"): 2, (0, "Miss"): 3, (1, "Make"): 5, (2, "Miss"): 1, (3, "Make"): 7}


def test_expand_is_a_single_scan_without_shuffle(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 3).alias("m"), (F.col("id") % 5).alias("a"))
    plan = expand_attempts(df, PAIR, keep=["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("name,year,kind", [
    ("2023-24_reg_a.csv", 2024, "Reg Season"),
    ("2023-24_po_a.csv", 2024, "Playoffs"),
    ("2023-24_reg.csv", 2024, "Unknown"),
    ("1998-99_reg_a.csv", 2099, "Reg Season"),
    ("2022-23_PO_x.csv", 2023, "Unknown"),
    ("2023-24_reg000.csv", 2024, "Unknown"),
    ("junk", None, "Unknown"),
])
def test_season_parsing(spark, name, year, kind):
    row = spark.createDataFrame([(name,)], "f string").select(
        season_year("f").alias("y"), season_type("f").alias("t")).first()
    assert (row["y"], row["t"]) == (year, kind)


def test_first_row_lookup_and_null_keys(spark):
    dim = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (None, "c", 3)], "k long, name string, src long")
    first = dedup_first(dim, ["k"], ["src"], ["name"])
    facts = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    got = lookup_join(facts, first, "k", "k", null_safe=True).select("fact.k", "name").collect()
    assert sorted(((r[0], r[1]) for r in got), key=str) == sorted([(1, "a"), (2, None), (None, "c")], key=str)


def test_first_row_keeps_null_name(spark):
    dim = spark.createDataFrame([(1, None, 1), (1, "late", 2)], "k long, name string, src long")
    assert dedup_first(dim, ["k"], ["src"], ["name"]).first()["name"] is None


def test_latest_delivery_keeps_repeats_of_latest_only(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 6, 1)
    lines = spark.createDataFrame([("f", 1, t1), ("f", 1, t2), ("f", 1, t2), ("g", 1, t1)],
                                  "file_name string, line_no long, landed_at timestamp")
    got = sorted((r[0], r[2]) for r in latest_delivery(lines).collect())
    assert got == [("f", t2), ("f", t2), ("g", t1)]


def test_recode_passes_unmapped_and_null_through(spark):
    df = spark.createDataFrame([("7-4 Late",), ("other",), (None,), ("7-4 late",)], "c string")
    got = [r[0] for r in df.select(recode("c", SHOT_CLOCK)).collect()]
    assert got == ["5.5", "other", None, "7-4 late"]


def test_drop_unknown_column_raises(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    with pytest.raises(KeyError):
        drop_columns(df, ["c"])
    assert reorder_columns(df, first=["b"]).columns == ["b", "a"]


def test_exclude_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (2.0,)], "dws double")
    assert sorted(exclude_rows(df, F.col("dws") < 0).collect(), key=str) == sorted(
        spark.createDataFrame([(None,), (2.0,)], "dws double").collect(), key=str)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 9)), st.one_of(st.none(), st.integers(-3, 9))),
                min_size=1, max_size=30))
def test_expansion_regroups_to_the_emitted_counts(spark, pairs):
    got = _expand(spark, pairs)
    want = {}
    for i, (m, a) in enumerate(pairs):
        if a is None or a <= 0:
            continue
        if m is not None and m > 0:
            want[(i, "Make")] = m
        if m is not None and a - m > 0:
            want[(i, "Miss")] = a - m
    assert got == want


def test_lookups_are_broadcast_below_the_sessions_threshold(spark):
    """Else all lines would be shuffled and sorted to get a name."""
    lines = spark.createDataFrame([("2020-21_reg_x.csv", 1, 2, 7, 1), ("2020-21_reg_x.csv", 1, 2, None, 1)],
                                  "file_name string, team_id long, opponent_team_id long, player_id long, period long")
    teams = spark.createDataFrame([(1, "A", "a", 1)], "team_id long, team_name string, team_abbr string, source_row long")
    players = spark.createDataFrame([(7, "P", 1)], "player_id long, player_name string, source_row long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = enriched_lines(lines, teams, players)
        assert {(r["team"], r["opponent"], r["player"]) for r in named.collect()} == {("A", None, "P"), ("A", None, None)}
        plan = named._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
