"""Shot reports over the clean shots.

All reports aggregate the weighted shot groups (one row per line, shot type
and result with a count) instead of one row per shot, so the input to each
aggregation is a fraction of the shot count, and partial aggregation keeps a
hot player or team from skewing the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.labels import MAKE
from courtside.functions.season import REG_SEASON
from courtside.plans.shots import CLEAN_SHOT_GROUPS_SQL, clean_shot_groups, name_lookups
from courtside.session import reduced_side
from courtside.sources import tables



def _w() -> Column:
    return F.col("shots")


def _is_make() -> Column:
    return F.col("result") == F.lit(MAKE)


def _weighted_count(cond: Column | None = None) -> Column:
    if cond is None:
        return F.sum(_w())
    return F.coalesce(F.sum(F.when(cond, _w())), F.lit(0).cast("bigint"))


def _points() -> Column:
    """2 points per made two (types '1' and '2'), 3 per made three (type '3')."""
    value = (F.when(F.col("attempt_type").isin("1", "2"), F.lit(2))
              .when(F.col("attempt_type") == F.lit("3"), F.lit(3))
              .otherwise(F.lit(0)))
    return F.coalesce(F.sum(F.when(_is_make(), _w() * value)), F.lit(0).cast("bigint"))


def make_rate_table(groups: DataFrame, keys: list[str]) -> DataFrame:
    """shots, makes and make_rate per distinct key (nulls form their own group)."""
    return (groups.groupBy(*keys)
                  .agg(_weighted_count().alias("shots"), _weighted_count(_is_make()).alias("makes"))
                  .withColumn("make_rate", F.col("makes") / F.col("shots")))


def make_rate_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shots made by recoded shot type and closest-defender distance."""
    return make_rate_table(clean_shot_groups(spark, data_dir, names=()), ["attempt_type", "close_def_dist"])


def defender_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make rate by season year, season type and closest-defender distance."""
    return make_rate_table(clean_shot_groups(spark, data_dir, names=()), ["year", "season_type", "close_def_dist"])


def player_season_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes and points by shot type per shooter, season year and type."""
    g = clean_shot_groups(spark, data_dir, names=())
    # Names are added to the totals: text can't be kept in a hash aggregation, so all shots would be sorted for it.
    totals = (g.groupBy("player_id", "year", "season_type")
             .agg(_weighted_count().alias("attempts"),
                  _weighted_count(_is_make()).alias("makes"),
                  _weighted_count(F.col("attempt_type") == "1").alias("u10"),
                  _weighted_count(F.col("attempt_type") == "2").alias("o10"),
                  _weighted_count(F.col("attempt_type") == "3").alias("three"),
                  _points().alias("points")))
    _, players = name_lookups(None, tables.players(spark, data_dir), ("player",))
    return totals.join(players, "player_id", "left").select(
        "player_id", "year", "season_type", F.col("player_name").alias("player"), "attempts", "makes", "u10", "o10", "three", "points")


def team_shot_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and the share of close twos, long twos and threes per team and season."""
    g = clean_shot_groups(spark, data_dir, names=("team",))
    agg = (g.groupBy("team", "year", "season_type")
            .agg(_weighted_count().alias("attempts"),
                 _weighted_count(F.col("attempt_type") == "1").alias("_u10"),
                 _weighted_count(F.col("attempt_type") == "2").alias("_o10"),
                 _weighted_count(F.col("attempt_type") == "3").alias("_three")))
    return agg.select("team", "year", "season_type", "attempts",
                      (F.col("_u10") / F.col("attempts")).alias("share_u10"),
                      (F.col("_o10") / F.col("attempts")).alias("share_o10"),
                      (F.col("_three") / F.col("attempts")).alias("share_three"))


def shot_clock_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per attempt by recoded shot-clock bucket and season type."""
    g = clean_shot_groups(spark, data_dir, names=())
    return (g.groupBy("season_type", "shot_clock")
             .agg(_weighted_count().alias("attempts"), _points().alias("points"))
             .withColumn("points_per_attempt", F.col("points") / F.col("attempts")))


def game_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes, threes and points per game, quarter, team and opponent."""
    g = clean_shot_groups(spark, data_dir, names=("team", "opponent"))
    return (g.groupBy("game_id", "quarter", "team", "opponent")
             .agg(_weighted_count().alias("attempts"),
                  _weighted_count(_is_make()).alias("makes"),
                  _weighted_count(F.col("attempt_type") == "3").alias("threes"),
                  _points().alias("points")))


def opponent_make_rate_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots faced, makes allowed and make rate allowed per defending team, year and shot type."""
    return make_rate_table(clean_shot_groups(spark, data_dir, names=("opponent",)), ["opponent", "year", "attempt_type"])


def shooter_zone_consistency(spark: SparkSession, data_dir: str, min_shots: int = 10) -> DataFrame:
    """Spread of a shooter's make rate across the four defender distances, per season.

    Shooters with at least ``min_shots`` shots at every distance are ranked
    within their season, widest spread first.
    """
    distances = ["1", "3", "5", "7"]
    shooter = ["player_id", "year", "season_type"]
    groups = clean_shot_groups(spark, data_dir, names=()).where(
        F.col("player_id").isNotNull() & F.col("close_def_dist").isin(*distances))
    rates = make_rate_table(groups, [*shooter, "close_def_dist"])
    spread = F.when(F.count(F.lit(1)) > 1, F.max("make_rate") - F.min("make_rate"))
    found = rates.groupBy(*shooter).agg(
        F.sum("shots").alias("shots"), F.min("make_rate").alias("lowest_rate"), F.max("make_rate").alias("highest_rate"),
        spread.alias("spread"), F.count(F.when(F.col("shots") >= min_shots, 1)).alias("_covered"))
    ranked = F.col("_covered") == len(distances)
    # Equal spreads are counted once per season, so the rank needs no sort of all shooters in one task.
    widths = (found.where(ranked).groupBy("year", "season_type", F.round("spread", 12).alias("_width"))
              .agg(F.count(F.lit(1)).alias("_n")))
    wider = Window.partitionBy("year", "season_type").orderBy(F.desc("_width")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = widths.select(F.col("year").alias("_year"), F.col("season_type").alias("_type"), "_width",
                          (F.coalesce(F.sum("_n").over(wider), F.lit(0)) + 1).alias("spacing_rank"))
    same = (F.col("year").eqNullSafe(F.col("_year")) & (F.col("season_type") == F.col("_type"))
            & (F.round("spread", 12) == F.col("_width")) & ranked)
    return found.join(ranks, same, "left").select(*shooter, "shots", "lowest_rate", "highest_rate", "spread", "spacing_rank")


def shooter_makes_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes and points of each shooter and season against the average from the same kinds of shots.

    The kind of a shot is its season, type and the four context buckets; its
    expected value is the make rate of all shots of that kind.
    """
    context = ["year", "season_type", "attempt_type", "close_def_dist", "shot_clock", "touch_time", "dribble_range"]
    shots = clean_shot_groups(spark, data_dir, names=())
    # There are few kinds of shots, so their rates go to the shots, and only totals of shooters are shuffled.
    average = reduced_side(make_rate_table(shots, context).select(F.col("make_rate").alias("_rate"), *[F.col(c).alias(f"_{c}") for c in context]))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in context])
    value = F.when(F.col("attempt_type") == "3", 3).when(F.col("attempt_type").isin("1", "2"), 2).otherwise(0)
    expected = F.col("shots") * F.col("_rate")
    return shots.join(average, same).groupBy("player_id", "year", "season_type").agg(
        _weighted_count().alias("attempts"), _weighted_count(_is_make()).alias("makes"), F.sum(expected).alias("expected_makes"),
        _points().alias("points"), F.sum(expected * value).alias("expected_points"))


def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked regular-season shots beside the season stat line of the same player and year."""
    three = F.col("attempt_type") == "3"
    tracked = (clean_shot_groups(spark, data_dir, names=("player",))
               .where((F.col("season_type") == REG_SEASON) & F.col("player").isNotNull() & F.col("year").isNotNull())
               .groupBy("player", "year").agg(
                   _weighted_count().alias("tracked_attempts"), _weighted_count(_is_make()).alias("tracked_makes"),
                   _weighted_count(three).alias("tracked_threes")))
    # A player with several teams has a total line, which has the most games.
    line = F.max(F.struct(F.coalesce("g", F.lit(float("-inf"))), -F.col("stat_id"), "fga", "fg", "fg3a")).alias("_line")
    listed = tables.player_seasons(spark, data_dir).groupBy("player", "year").agg(line).select(
        "player", "year", F.col("_line.fga").alias("listed_attempts"), F.col("_line.fg").alias("listed_makes"),
        F.col("_line.fg3a").alias("listed_threes"))
    return tracked.join(listed, ["player", "year"], "full").withColumn(
        "attempts_gap", F.col("tracked_attempts") - F.col("listed_attempts"))


def approx_distinct_shooters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct shooters per season year and type (HyperLogLog++).

    The sketch merges map-side, so the cost stays one pass however many
    shots a season holds; ``rsd`` is the target relative standard deviation.
    """
    g = clean_shot_groups(spark, data_dir, names=())
    return (g.groupBy("year", "season_type")
             .agg(F.approx_count_distinct("player_id", rsd).alias("shooters")))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the reports, used by the tests.
# --------------------------------------------------------------------------

_CLEAN = CLEAN_SHOT_GROUPS_SQL
_POINTS = ("coalesce(sum(CASE WHEN result = 'Make' THEN shots * (CASE WHEN attempt_type IN ('1', '2') THEN 2 "
           "WHEN attempt_type = '3' THEN 3 ELSE 0 END) END), 0)")
_MAKES = "coalesce(sum(CASE WHEN result = 'Make' THEN shots END), 0)"


def _count_if(cond: str) -> str:
    return f"coalesce(sum(CASE WHEN {cond} THEN shots END), 0)"


MAKE_RATE_BY_CONTEXT_SQL = _CLEAN + f"""
SELECT attempt_type, close_def_dist, sum(shots) AS shots, {_MAKES} AS makes, {_MAKES} / sum(shots) AS make_rate
FROM clean_groups GROUP BY ALL
"""

DEFENDER_DISTANCE_BY_YEAR_SQL = _CLEAN + f"""
SELECT year, season_type, close_def_dist, sum(shots) AS shots, {_MAKES} AS makes,
       {_MAKES} / sum(shots) AS make_rate
FROM clean_groups GROUP BY ALL
"""

PLAYER_SEASON_SHOOTING_SQL = _CLEAN + f"""
SELECT player_id, year, season_type, max(player) AS player, sum(shots) AS attempts, {_MAKES} AS makes,
       {_count_if("attempt_type = '1'")} AS u10, {_count_if("attempt_type = '2'")} AS o10,
       {_count_if("attempt_type = '3'")} AS three, {_POINTS} AS points
FROM clean_groups GROUP BY player_id, year, season_type
"""

TEAM_SHOT_MIX_SQL = _CLEAN + f"""
SELECT team, year, season_type, sum(shots) AS attempts,
       {_count_if("attempt_type = '1'")} / sum(shots) AS share_u10,
       {_count_if("attempt_type = '2'")} / sum(shots) AS share_o10,
       {_count_if("attempt_type = '3'")} / sum(shots) AS share_three
FROM clean_groups GROUP BY team, year, season_type
"""

SHOT_CLOCK_EFFICIENCY_SQL = _CLEAN + f"""
SELECT season_type, shot_clock, sum(shots) AS attempts, {_POINTS} AS points,
       {_POINTS} / sum(shots) AS points_per_attempt
FROM clean_groups GROUP BY season_type, shot_clock
"""

GAME_QUARTER_TOTALS_SQL = _CLEAN + f"""
SELECT game_id, quarter, team, opponent, sum(shots) AS attempts, {_MAKES} AS makes,
       {_count_if("attempt_type = '3'")} AS threes, {_POINTS} AS points
FROM clean_groups GROUP BY game_id, quarter, team, opponent
"""

OPPONENT_MAKE_RATE_ALLOWED_SQL = _CLEAN + f"""
SELECT opponent, year, attempt_type, sum(shots) AS shots, {_MAKES} AS makes, {_MAKES} / sum(shots) AS make_rate
FROM clean_groups GROUP BY opponent, year, attempt_type
"""
