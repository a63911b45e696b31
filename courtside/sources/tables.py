"""Declared schemas of the input tables and readers that apply them.

Every table is read with its schema declared up front (no inference), so a
column of another type fails instead of silently changing the results; a column
that the files lack reads as null.  Reads are
lazy: filters and projections written later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw tracking export lines: one row per exported CSV line.
SHOT_BUCKETS = _schema(
    ("file_name", S), ("line_no", L), ("landed_at", TS),
    ("team_id", L), ("opponent_team_id", L), ("player_id", L), ("game_id", L), ("period", L),
    ("u10_ft_fg2m", L), ("u10_ft_fg2a", L), ("o10_ft_fg2m", L), ("o10_ft_fg2a", L),
    ("fg3m", L), ("fg3a", L),
    ("close_def_dist", S), ("shot_clock", S), ("touch_time", S), ("dribble_range", S),
)

TEAMS = _schema(("team_id", L), ("team_name", S), ("team_abbr", S), ("source_row", L))

PLAYERS = _schema(("player_id", L), ("player_name", S), ("source_row", L))

PLAYER_PAGES = _schema(
    ("page_id", L), ("player_id", L), ("attempt", I), ("status", I),
    ("fetched_at", TS), ("url", S), ("html", S),
)

# Player-season statistics, in export column order (blank_* are empty separators).
PLAYER_SEASON_NUMERIC_1 = ["age", "g", "gs", "mp", "fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct",
                           "fg2", "fg2a", "fg2_pct", "efg_pct", "ft", "fta", "ft_pct", "orb", "drb",
                           "trb", "ast", "stl", "blk", "tov", "pf", "pts"]
PLAYER_SEASON_NUMERIC_2 = ["per", "ts_pct", "fg3a_rate", "ft_rate", "orb_pct", "drb_pct", "trb_pct",
                           "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct"]
PLAYER_SEASONS = _schema(
    ("stat_id", L), ("player", S), ("year", L), ("team", S), ("pos", S), ("awards", S),
    *[(c, D) for c in PLAYER_SEASON_NUMERIC_1],
    ("blank_1", D),
    *[(c, D) for c in PLAYER_SEASON_NUMERIC_2],
    ("blank_2", D), ("ows", D), ("dws", D), ("ws", D), ("ws_per_48", D),
    ("blank_3", D), ("obpm", D), ("dbpm", D), ("bpm", D), ("vorp", D), ("blank_4", D),
)

SEASON_AVERAGE_STATS = ["age", "gp", "gs", "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct",
                        "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov",
                        "pf", "pts"]
SEASON_AVERAGES = _schema(
    ("player_id", L), ("season", L), ("player_name", S), ("team_abbr", S),
    *[(c, D) for c in SEASON_AVERAGE_STATS],
)

# Exports of single games as delivered, one CSV text per row.
GAME_EXPORTS = _schema(("delivery_id", L), ("file_name", S), ("landed_at", TS), ("content", S))

SCHEMAS: dict[str, T.StructType] = {
    "shot_buckets": SHOT_BUCKETS,
    "teams": TEAMS,
    "players": PLAYERS,
    "player_pages": PLAYER_PAGES,
    "page_retries": PLAYER_PAGES,
    "player_seasons": PLAYER_SEASONS,
    "season_averages": SEASON_AVERAGES,
    "game_exports": GAME_EXPORTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def shot_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shot_buckets")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def player_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_pages")


def page_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_retries")


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons")


def season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_averages")


def game_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_exports")
