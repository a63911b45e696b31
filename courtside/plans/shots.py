"""Shot cleaning: from raw export lines to enriched lines and clean shots.

The pieces compose into the cleaning job (:mod:`courtside.plans.cleaning`)
and every shot report (:mod:`courtside.plans.reports`):

* :func:`first_teams` / :func:`first_players` - lookups with one row per id,
  the first export row winning;
* :func:`current_lines` - lines of the latest delivery of each export file;
* :func:`enriched_lines` - season, team, opponent and player names added;
* :func:`clean_shot_groups` - weighted shots with recoded buckets;
* :func:`expand_counts` turns those into one row per shot when needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.recode import ATTEMPT_TYPE, BUCKET_MAPS, COUNT_COLUMNS, recode
from courtside.functions.season import UNKNOWN, season_type, season_year
from courtside.operators.dedup import dedup_first, latest_delivery
from courtside.operators.reshape import shot_groups
from courtside.session import reduced_side
from courtside.sources import tables

LINE_KEY = ["file_name", "line_no", "landed_at"]
# Looked-up name columns: team and opponent from teams, player from players.
NAMES = ("team", "opponent", "player")
BUCKETS = list(BUCKET_MAPS)

# Columns of a clean shot row, in output order.
SHOT_COLUMNS = ["year", "season_type", "team", "opponent", "player", "player_id", "game_id",
                "quarter", "close_def_dist", "shot_clock", "touch_time", "dribble_range",
                "attempt_type", "result"]

# Columns of an enriched (quarter-level) line, in output order.
QUARTER_COLUMNS = ["year", "season_type", "file_name", "line_no", "team", "opponent", "player",
                   "player_id", "game_id", "quarter", *COUNT_COLUMNS, *BUCKETS]


def first_teams(teams: DataFrame) -> DataFrame:
    """One row per team id: the first row of the export (smallest source_row)."""
    return dedup_first(teams, ["team_id"], ["source_row"], ["team_name", "team_abbr"])


def first_players(players: DataFrame) -> DataFrame:
    """One row per player id: the first row of the export; a null name stays null."""
    return dedup_first(players, ["player_id"], ["source_row"], ["player_name"])


def current_lines(buckets: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each export file; repeats within it stay."""
    return latest_delivery(buckets, "file_name", "landed_at")


def name_lookups(teams: DataFrame, players: DataFrame, names: tuple[str, ...] = NAMES) -> tuple:
    """First-row team and player name lookups, size-checked for broadcast once.

    Returns ``(team_id, team_name)`` and ``(player_id, player_name)`` frames
    (``None`` for a lookup not needed by ``names``); a streaming job builds
    them once and reuses them for every micro-batch.
    """
    team_names = player_names = None
    if "team" in names or "opponent" in names:
        team_names = reduced_side(first_teams(teams).select("team_id", "team_name"))
    if "player" in names:
        player_names = reduced_side(first_players(players))
    return team_names, player_names


def enriched_lines(lines: DataFrame, teams: DataFrame | None, players: DataFrame | None,
                   known_season_only: bool = False, names: tuple[str, ...] = NAMES,
                   lookups: tuple | None = None) -> DataFrame:
    """Add year, season type and the team, opponent and player names.

    Lookups are the first-row deduplicated tables, size-checked and
    broadcast, so the hot player id and the team ids never shuffle the lines.
    Only the lookups named in ``names`` are joined: a report that does not
    show names skips them.  ``lookups`` passes prepared :func:`name_lookups`.  Unknown season types are dropped when
    ``known_season_only`` (the filter sits on ``file_name`` and is evaluated
    before the joins).
    """
    out = lines.withColumn("year", season_year("file_name")).withColumn("season_type", season_type("file_name"))
    if known_season_only:
        out = out.where(F.col("season_type") != F.lit(UNKNOWN))
    team_names, player_names = lookups if lookups is not None else name_lookups(teams, players, names)
    if "team" in names or "opponent" in names:
        if "team" in names:
            t = team_names.select(F.col("team_id").alias("_t_id"), F.col("team_name").alias("team"))
            out = out.join(t, F.col("team_id") == F.col("_t_id"), "left").drop("_t_id")
        if "opponent" in names:
            o = team_names.select(F.col("team_id").alias("_o_id"), F.col("team_name").alias("opponent"))
            out = out.join(o, F.col("opponent_team_id") == F.col("_o_id"), "left").drop("_o_id")
    if "player" in names:
        p = player_names.select(F.col("player_id").alias("_p_id"), F.col("player_name").alias("player"))
        out = out.join(p, F.col("player_id") == F.col("_p_id"), "left").drop("_p_id")
    return out.withColumn("quarter", F.col("period"))


def quarter_lines(spark: SparkSession, data_dir: str, known_season_only: bool = False,
                  names: tuple[str, ...] = NAMES) -> DataFrame:
    """Current export lines with season and names, counts and labels unchanged."""
    lines = current_lines(tables.shot_buckets(spark, data_dir))
    return enriched_lines(lines, tables.teams(spark, data_dir), tables.players(spark, data_dir),
                          known_season_only, names)


def recode_shot_columns(df: DataFrame) -> DataFrame:
    """Replace bucket labels and the shot type name (those present) by their recoded text."""
    maps = {**BUCKET_MAPS, "attempt_type": ATTEMPT_TYPE}
    return df.withColumns({c: recode(c, m) for c, m in maps.items() if c in df.columns})


def clean_shot_groups(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (),
                      names: tuple[str, ...] = NAMES) -> DataFrame:
    """Weighted clean shots: the clean shot columns plus ``shots``.

    Lines of unknown season type are left out.  ``extra`` carries further line
    columns (such as the line key) for callers that need them; ``names``
    picks the looked-up name columns (the others are left out).
    """
    return shots_of_lines(quarter_lines(spark, data_dir, known_season_only=True, names=names), extra, names)


def shots_of_lines(enriched: DataFrame, extra: tuple[str, ...] = (), names: tuple[str, ...] = NAMES) -> DataFrame:
    """Weighted clean shots of enriched lines (see :func:`clean_shot_groups`)."""
    cols = [c for c in SHOT_COLUMNS if c not in NAMES or c in names]
    keep = [c for c in cols if c not in ("attempt_type", "result")] + list(extra)
    groups = shot_groups(enriched, keep=keep)
    return recode_shot_columns(groups).select(*cols, *extra, "shots")


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) stating the same results, used by the tests.
# Each is a WITH-clause prefix; callers append their own SELECT.
# --------------------------------------------------------------------------

# Export lines with one (type, result, count) row per shot group, all deliveries.
SHOT_GROUPS_SQL = """
line_types AS (
  SELECT b.*, t.attempt_type, t.m, t.a
  FROM shot_buckets b,
       LATERAL (VALUES ('Under 10 ft 2 Pt', b.u10_ft_fg2m, b.u10_ft_fg2a),
                       ('Over 10 ft 2 Pt', b.o10_ft_fg2m, b.o10_ft_fg2a),
                       ('3 Pt', b.fg3m, b.fg3a)) t(attempt_type, m, a)
),
shot_groups AS (
  SELECT lt.*, r.result, r.shots
  FROM line_types lt,
       LATERAL (VALUES ('Make', CASE WHEN lt.a > 0 AND lt.m > 0 THEN lt.m ELSE 0 END),
                       ('Miss', CASE WHEN lt.a > 0 AND lt.m IS NOT NULL AND lt.a - lt.m > 0
                                     THEN lt.a - lt.m ELSE 0 END)) r(result, shots)
  WHERE r.shots > 0
)"""

# Lookups with the first export row per id, and the current (latest) delivery per file.
LOOKUPS_SQL = """
first_teams AS (
  SELECT team_id, team_name, team_abbr FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY source_row) AS rn FROM teams) WHERE rn = 1
),
first_players AS (
  SELECT player_id, player_name FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY source_row) AS rn FROM players) WHERE rn = 1
),
latest AS (SELECT file_name, max(landed_at) AS landed_at FROM shot_buckets GROUP BY file_name)"""

# Season parsing of a file name, as SQL expressions over column file_name.
SEASON_YEAR_SQL = "TRY_CAST('20' || string_split(string_split(file_name, '_')[1], '-')[-1] AS BIGINT)"
SEASON_TYPE_SQL = ("CASE WHEN contains(file_name, '_reg_') THEN 'Reg Season' "
                   "WHEN contains(file_name, '_po_') THEN 'Playoffs' ELSE 'Unknown' END")

# Recoding of the bucket labels and the shot type name.
RECODE_SQL = {
    "close_def_dist": "CASE close_def_dist WHEN '0-2 Feet - Very Tight' THEN '1' WHEN '2-4 Feet - Tight' THEN '3' "
                      "WHEN '4-6 Feet - Open' THEN '5' WHEN '6+ Feet - Wide Open' THEN '7' ELSE close_def_dist END",
    "shot_clock": "CASE shot_clock WHEN '4-0 Very Late' THEN '2' WHEN '7-4 Late' THEN '5.5' WHEN '15-7 Average' THEN '11' "
                  "WHEN '18-15 Early' THEN '16.5' WHEN '22-18 Very Early' THEN '20' WHEN '24-22' THEN '23' "
                  "ELSE shot_clock END",
    "touch_time": "CASE touch_time WHEN 'Touch < 2 Seconds' THEN '2' WHEN 'Touch 2-6 Seconds' THEN '4' "
                  "WHEN 'Touch 6+ Seconds' THEN '6' ELSE touch_time END",
    "dribble_range": "CASE dribble_range WHEN '0 Dribbles' THEN '0' WHEN '1 Dribble' THEN '1' WHEN '2 Dribbles' THEN '2' "
                     "WHEN '3-6 Dribbles' THEN '4.5' WHEN '7+ Dribbles' THEN '7' ELSE dribble_range END",
    "attempt_type": "CASE attempt_type WHEN 'Under 10 ft 2 Pt' THEN '1' WHEN 'Over 10 ft 2 Pt' THEN '2' "
                    "WHEN '3 Pt' THEN '3' ELSE attempt_type END",
}

# Current lines with season and names (the quarter-level table).
QUARTER_LINES_SQL = LOOKUPS_SQL + """,
quarter_lines AS (
  SELECT """ + SEASON_YEAR_SQL + """ AS year, """ + SEASON_TYPE_SQL + """ AS season_type,
         b.file_name, b.line_no, t.team_name AS team, o.team_name AS opponent, p.player_name AS player,
         b.player_id, b.game_id, b.period AS quarter,
         b.u10_ft_fg2m, b.u10_ft_fg2a, b.o10_ft_fg2m, b.o10_ft_fg2a, b.fg3m, b.fg3a,
         b.close_def_dist, b.shot_clock, b.touch_time, b.dribble_range, b.landed_at
  FROM shot_buckets b
  JOIN latest USING (file_name, landed_at)
  LEFT JOIN first_teams t ON b.team_id = t.team_id
  LEFT JOIN first_teams o ON b.opponent_team_id = o.team_id
  LEFT JOIN first_players p ON b.player_id = p.player_id
)"""

# Weighted clean shots: recoded, known season types only, with a shots count.
CLEAN_SHOT_GROUPS_SQL = "WITH " + QUARTER_LINES_SQL + """,
q_types AS (
  SELECT q.*, t.attempt_type, t.m, t.a
  FROM quarter_lines q,
       LATERAL (VALUES ('Under 10 ft 2 Pt', q.u10_ft_fg2m, q.u10_ft_fg2a),
                       ('Over 10 ft 2 Pt', q.o10_ft_fg2m, q.o10_ft_fg2a),
                       ('3 Pt', q.fg3m, q.fg3a)) t(attempt_type, m, a)
  WHERE q.season_type <> 'Unknown'
),
q_groups AS (
  SELECT qt.*, r.result, r.shots
  FROM q_types qt,
       LATERAL (VALUES ('Make', CASE WHEN qt.a > 0 AND qt.m > 0 THEN qt.m ELSE 0 END),
                       ('Miss', CASE WHEN qt.a > 0 AND qt.m IS NOT NULL AND qt.a - qt.m > 0
                                     THEN qt.a - qt.m ELSE 0 END)) r(result, shots)
  WHERE r.shots > 0
),
clean_groups AS (
  SELECT year, season_type, team, opponent, player, player_id, game_id, quarter,
         """ + RECODE_SQL["close_def_dist"] + """ AS close_def_dist,
         """ + RECODE_SQL["shot_clock"] + """ AS shot_clock,
         """ + RECODE_SQL["touch_time"] + """ AS touch_time,
         """ + RECODE_SQL["dribble_range"] + """ AS dribble_range,
         """ + RECODE_SQL["attempt_type"] + """ AS attempt_type,
         result, shots, file_name, line_no, landed_at
  FROM q_groups
),
clean_shots AS (
  SELECT year, season_type, team, opponent, player, player_id, game_id, quarter, close_def_dist,
         shot_clock, touch_time, dribble_range, attempt_type, result
  FROM clean_groups, range(shots)
)
"""
