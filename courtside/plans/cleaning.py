"""The shot cleaning job and its published building blocks.

``run_cleaning`` is the whole job: read export lines with a declared schema,
write the quarter-level table and the shot-level table partitioned by year
and season type, then one merged table per season type in export order.
Partitioned writes use dynamic partition overwrite and merged tables are
overwritten whole, so a rerun over the same input leaves every output as it
was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.labels import MAKE, MISS
from courtside.functions.recode import BUCKET_MAPS, COUNT_COLUMNS, SHOT_TYPES, recode
from courtside.functions.season import PLAYOFFS, REG_SEASON, UNKNOWN, season_type, season_year
from courtside.operators.ordering import running_total, sort_rows
from courtside.operators.reshape import expand_counts, make_count, miss_count, shot_groups, unpivot_pairs
from courtside.plans import shots as S
from courtside.session import cut_lineage, new_work_dir, reduced_side
from courtside.sources import tables
from courtside.sources.files import scan_folder, write_table

MERGED_SORT = ["game_id", "quarter", "player_id"]
MERGED_COLUMNS = ["year", "game_id", "quarter", "player_id", "player", "team", "attempt_type", "result"]
# The merged table files hold every shot column, as the classifier needs the buckets too.
MERGED_FILE_COLUMNS = MERGED_COLUMNS + [c for c in S.SHOT_COLUMNS if c not in (*MERGED_COLUMNS, "season_type")]
# Columns of a CSV export file, and the fields in it that stand for a missing value.
EXPORT_FILE = T.StructType([f for f in tables.SHOT_BUCKETS.fields if f.name not in ("file_name", "line_no", "landed_at")])
EXPORT_NULLS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]
OPEN_FILES = 64
MERGED_FILES = {REG_SEASON: "merged/reg_season", PLAYOFFS: "merged/playoffs"}


def partition_overwrite(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", **options: object) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present.

    Tasks keep a file open for each partition that they meet, so they need not
    sort their rows first; beyond ``OPEN_FILES`` partitions they sort the rest.
    """
    conf, files = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(files, None)
    conf.set(files, OPEN_FILES)
    try:
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*by)
           .format(fmt)
           .save(path, **options))
    finally:
        conf.unset(files) if before is None else conf.set(files, before)


def write_quarter_table(quarter: DataFrame, path: str) -> None:
    partition_overwrite(quarter.select(*S.QUARTER_COLUMNS), path, ["year", "season_type"])


def write_shot_table(shots: DataFrame, path: str) -> None:
    partition_overwrite(shots.select(*S.SHOT_COLUMNS), path, ["year", "season_type"])


def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table written by the job, with ``year`` typed back to bigint."""
    df = spark.read.parquet(path)
    return df.withColumn("year", F.col("year").cast("bigint")).select(*columns)


def write_merged_export(shots: DataFrame, path: str, kind: str) -> None:
    """One ordered CSV file set with a header for season type ``kind``, compressed as most rows resemble the one before.

    ``shots`` may also be enriched lines: then these are sorted, and become shots on their way to the files.
    """
    rows = shots.where(F.col("season_type") == F.lit(kind))
    if "result" in shots.columns:
        rows = sort_rows(rows.select(*MERGED_FILE_COLUMNS), MERGED_SORT)
    else:
        # Of equal width first: such rows take less room in a shuffle.
        order = [*COUNT_COLUMNS, "year", *MERGED_SORT, *S.BUCKETS, *S.NAMES]
        lines = sort_rows(S.recode_shot_columns(rows).select(*order, F.lit(kind).alias("season_type")), MERGED_SORT)
        rows = expand_counts(S.shots_of_lines(lines)).select(*MERGED_FILE_COLUMNS)
    write_table(rows, path, compression="gzip")


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run the whole cleaning job from ``data_dir`` into ``out_dir``; return output paths."""
    return write_clean_tables(S.quarter_lines(spark, data_dir), out_dir)


def run_csv_cleaning(spark: SparkSession, export_dir: str, data_dir: str, out_dir: str) -> dict[str, str]:
    """The cleaning job over a folder of headed CSV exports, with the lookups of ``data_dir``.

    Each ``.csv`` file of ``export_dir`` is one current export, read by its own
    header; its season comes from its name.
    """
    lines = scan_folder(spark, export_dir, "*.csv", EXPORT_FILE, nulls=EXPORT_NULLS, multi_line=True)
    lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    enriched = S.enriched_lines(lines, tables.teams(spark, data_dir), tables.players(spark, data_dir))
    return write_clean_tables(enriched, out_dir)


def write_clean_tables(enriched: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the quarter table from enriched lines, then the shot and merged tables from what it holds."""
    spark = enriched.sparkSession
    paths = {
        "quarter": os.path.join(out_dir, "quarter_by_quarter"),
        "shots": os.path.join(out_dir, "play_by_play"),
        "merged_reg": os.path.join(out_dir, MERGED_FILES[REG_SEASON]),
        "merged_po": os.path.join(out_dir, MERGED_FILES[PLAYOFFS]),
    }
    write_quarter_table(enriched, paths["quarter"])
    stored = read_partitioned(spark, paths["quarter"], S.QUARTER_COLUMNS).where(F.col("season_type") != UNKNOWN)
    write_shot_table(expand_counts(S.shots_of_lines(stored)), paths["shots"])
    write_merged_export(stored, paths["merged_reg"], REG_SEASON)
    write_merged_export(stored, paths["merged_po"], PLAYOFFS)
    return paths


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored line table: one delivery of each export file."""
    return spark.read.schema(tables.SHOT_BUCKETS).parquet(path).select(*tables.SHOT_BUCKETS.names)


def merge_deliveries(lines: DataFrame, path: str) -> None:
    """Merge deliveries into the line table at ``path``, replacing older ones of the same export file.

    Only files whose latest delivery in ``lines`` is newer than the stored one
    are replaced, each in a partition of its own.  A delivery may come in several
    parts: of one that is stored already, the lines with new numbers are added.
    So an old delivery or a rerun changes nothing.
    """
    spark = lines.sparkSession
    file = F.xxhash64("file_name").alias("export")
    spark.createDataFrame([], tables.SHOT_BUCKETS).select("*", file).write.mode("ignore").partitionBy("export").parquet(path)
    stored = read_line_table(spark, path)
    latest = (lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
              .join(stored.groupBy("file_name").agg(F.max("landed_at").alias("_stored")), "file_name", "left"))
    latest = reduced_side(latest.where(F.col("_stored").isNull() | (F.col("landed_at") >= F.col("_stored")))
                          .withColumn("_more", F.col("landed_at").eqNullSafe(F.col("_stored"))).drop("_stored"))
    chosen = lambda more: lines.join(latest.where(F.col("_more") == more), ["file_name", "landed_at"], "left_semi").select(*lines.columns, file)
    new, old = chosen(True).alias("new"), stored.alias("old")
    same_line = ((F.col("new.file_name") == F.col("old.file_name")) & (F.col("new.landed_at") == F.col("old.landed_at"))
                 & F.col("new.line_no").eqNullSafe(F.col("old.line_no")))
    added = cut_lineage(new.join(old, same_line, "left_anti"))
    # Rows of an export file go to few tasks, so each writes few files; large partitions are split again.
    partition_overwrite(chosen(False).hint("rebalance", "export"), path, ["export"])
    added.hint("rebalance", "export").write.mode("append").partitionBy("export").parquet(path)


# --------------------------------------------------------------------------
# Published queries: each takes (spark, data_dir) and returns a DataFrame.
# --------------------------------------------------------------------------

def expand_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shot attempt of every export line (all deliveries, repeats kept)."""
    keep = ["file_name", "line_no", "landed_at", "game_id", "player_id"]
    return expand_counts(shot_groups(tables.shot_buckets(spark, data_dir), keep=keep))


def unpivot_shot_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rows per export line, one per shot type, counts copied unchanged."""
    return unpivot_pairs(tables.shot_buckets(spark, data_dir), keep=["file_name", "line_no", "landed_at"])


def recode_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export line with its four bucket labels replaced by recoded text."""
    df = tables.shot_buckets(spark, data_dir)
    return df.select("file_name", "line_no", "landed_at", *[recode(c, m).alias(c) for c, m in BUCKET_MAPS.items()])


def season_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season year and type of each distinct export file name."""
    names = tables.shot_buckets(spark, data_dir).select("file_name").distinct()
    return names.select("file_name", season_year("file_name").alias("year"),
                        season_type("file_name").alias("season_type"))


def dedup_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team lookup, first export row per team id."""
    return S.first_teams(tables.teams(spark, data_dir)).select("team_id", "team_name", "team_abbr")


def dedup_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player lookup, first export row per player id."""
    return S.first_players(tables.players(spark, data_dir)).select("player_id", "player_name")


def quarter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current export lines with season and names, written partitioned by year and season type.

    The table is written to a fresh folder under the checkpoint root and read
    back, so the result is what the job stored.
    """
    path = os.path.join(new_work_dir(spark, "quarter-table"), "quarter_by_quarter")
    write_quarter_table(S.quarter_lines(spark, data_dir), path)
    return read_partitioned(spark, path, S.QUARTER_COLUMNS)


def clean_shot_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job; returns the shot-level table it wrote."""
    paths = run_cleaning(spark, data_dir, new_work_dir(spark, "clean-shots"))
    return read_partitioned(spark, paths["shots"], S.SHOT_COLUMNS)


def clean_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shot rows computed lazily (no writes), one row per shot."""
    return expand_counts(S.clean_shot_groups(spark, data_dir))


def latest_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the latest delivery of each export file, all columns unchanged, as merged into a stored line table."""
    path = f"{new_work_dir(spark, 'line-table')}/lines"
    merge_deliveries(tables.shot_buckets(spark, data_dir), path)
    return read_line_table(spark, path)


def merged_season_export(spark: SparkSession, data_dir: str, season_type: str = REG_SEASON) -> DataFrame:
    """Merged shots of one season type numbered in export order (game, quarter, player id).

    Also writes one ordered CSV file set with a header per season type to a fresh folder.
    """
    lines = cut_lineage(S.quarter_lines(spark, data_dir, known_season_only=True).select(*S.QUARTER_COLUMNS))
    out = new_work_dir(spark, "merged-export")
    for kind, name in MERGED_FILES.items():
        write_merged_export(lines, f"{out}/{name}", kind)
    counts = [(name, result, count(F.col(m), F.col(a))) for name, m, a in SHOT_TYPES for result, count in ((MAKE, make_count), (MISS, miss_count))]
    kept = [c for c in MERGED_COLUMNS if c not in ("attempt_type", "result")]
    chosen = lines.where(F.col("season_type") == F.lit(season_type)).withColumn("shots", sum((n for *_, n in counts), F.lit(0)))
    placed = running_total(chosen.where("shots > 0").select(*COUNT_COLUMNS, "shots", *kept), MERGED_SORT, "shots", "_end")
    each = F.flatten(F.array(*[F.array_repeat(F.struct(F.lit(name).alias("attempt_type"), F.lit(result).alias("result")), n.cast("int"))
                               for name, result, n in counts]))
    shots = placed.select((F.col("_end") - F.col("shots") + 1).alias("_first"), *kept, F.posexplode(each).alias("_place", "_shot"))
    return S.recode_shot_columns(shots.select((F.col("_first") + F.col("_place")).alias("position"), *kept, "_shot.*"))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the queries above, used by the tests.
# --------------------------------------------------------------------------

EXPAND_ATTEMPTS_SQL = "WITH " + S.SHOT_GROUPS_SQL + """
SELECT file_name, line_no, landed_at, game_id, player_id, attempt_type, result
FROM shot_groups, range(shots)
"""

UNPIVOT_SHOT_TYPES_SQL = "WITH " + S.SHOT_GROUPS_SQL + """
SELECT file_name, line_no, landed_at, attempt_type, m AS makes, a AS attempts FROM line_types
"""

RECODE_BUCKETS_SQL = ("SELECT file_name, line_no, landed_at, "
                      + ", ".join(f"{S.RECODE_SQL[c]} AS {c}" for c in S.BUCKETS)
                      + " FROM shot_buckets")

SEASON_FROM_FILE_NAME_SQL = (f"SELECT file_name, {S.SEASON_YEAR_SQL} AS year, {S.SEASON_TYPE_SQL} AS season_type "
                             "FROM (SELECT DISTINCT file_name FROM shot_buckets)")

DEDUP_TEAMS_SQL = "WITH " + S.LOOKUPS_SQL + " SELECT team_id, team_name, team_abbr FROM first_teams"

DEDUP_PLAYERS_SQL = "WITH " + S.LOOKUPS_SQL + " SELECT player_id, player_name FROM first_players"

QUARTER_TABLE_SQL = "WITH " + S.QUARTER_LINES_SQL + " SELECT " + ", ".join(S.QUARTER_COLUMNS) + " FROM quarter_lines"

CLEAN_SHOT_EXPORTS_SQL = S.CLEAN_SHOT_GROUPS_SQL + " SELECT * FROM clean_shots"

LATEST_FILE_DELIVERIES_SQL = """
SELECT b.* FROM shot_buckets b
JOIN (SELECT file_name, max(landed_at) AS landed_at FROM shot_buckets GROUP BY file_name) m
USING (file_name, landed_at)
"""
