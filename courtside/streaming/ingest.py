"""Streaming ingest of export files as they land.

Export files arrive in a landing folder; the file stream source reads them
with the declared line schema.  A delivery may come in several part files and
a file may be delivered again later, so nothing is replaced while writing:

* ``foreachBatch`` transforms the lines of a micro-batch per export file and
  delivery and writes them under the batch id;
* the deliveries that the batch touched, with or without output, are written
  last, to a manifest under the same id;
* readers keep, of each export file, the rows of the latest delivery in the
  manifest, from finished batches.

Replaying a batch after a failure rewrites the same two folders, so a restart
from the checkpoint neither loses nor repeats output, and how deliveries are
spread over files and batches changes nothing.

``landed_lines_by_day`` is a true stateful streaming aggregation (a daily
window, no watermark so nothing is dropped as late) written in update mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.labels import MAKE
from courtside.functions.recode import COUNT_COLUMNS
from courtside.operators.reshape import expand_counts, shot_groups
from courtside.plans.shots import SHOT_COLUMNS, enriched_lines, first_players, name_lookups, recode_shot_columns
from courtside.session import reduced_side
from courtside.sources import tables

# Files of one micro-batch by size: a backlog of many small files takes few batches.
BATCH_SIZE = 256 * 1024 * 1024
# Partitions of a stream's state with one row per delivery; every batch runs a task and writes files for each.
STATE_PARTITIONS = 8
FILE = "file_name"
DELIVERY = [FILE, "landed_at"]
_MANIFEST = "file_name string, landed_at timestamp, batch_id long"


def export_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of export lines from files landing under ``landing`` (a folder or glob).

    A micro-batch takes up to ``BATCH_SIZE`` bytes of files, however small they are, or
    ``files_per_batch`` files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(tables.SHOT_BUCKETS).option(*limit).parquet(landing)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class LatestDeliverySink:
    """``foreachBatch`` sink of ``transform(lines)``, read back for the latest delivery of each file.

    ``transform`` must keep the columns ``file_name`` and ``landed_at``.
    """

    def __init__(self, out_dir: str, transform: Callable[[DataFrame], DataFrame]):
        self.table = f"{out_dir}/by_batch"
        self.manifest = f"{out_dir}/deliveries"
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.transform(batch).write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")
            batch.select(*DELIVERY).distinct().write.mode("overwrite").parquet(f"{self.manifest}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Rows of the latest deliveries, without the batch id."""
        deliveries = spark.createDataFrame([], _MANIFEST)
        if _exists(spark, self.manifest):
            deliveries = spark.read.schema(_MANIFEST).parquet(self.manifest)
        latest = deliveries.groupBy(FILE).agg(F.max("landed_at").alias("landed_at"))
        current = reduced_side(deliveries.join(latest, DELIVERY, "left_semi"))
        empty = self.transform(spark.createDataFrame([], tables.SHOT_BUCKETS)).schema
        schema = empty.add("batch_id", "long") if "batch_id" not in empty.names else empty
        if not _exists(spark, self.table):
            return spark.createDataFrame([], schema).drop("batch_id")
        return (spark.read.schema(schema).parquet(self.table)
                .join(current, [*DELIVERY, "batch_id"], "left_semi").drop("batch_id"))


def start_latest_delivery(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                          transform: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None,
                          available_now: bool = True, columns: Sequence[str] = ("*",)) -> tuple[StreamingQuery, LatestDeliverySink]:
    """Start the stream into a :class:`LatestDeliverySink`; only ``columns`` are read from the files."""
    sink = LatestDeliverySink(out_dir, transform)
    writer = (export_line_stream(spark, landing, files_per_batch).select(*columns).writeStream
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(), sink


# --------------------------------------------------------------------------
# Per-file transforms
# --------------------------------------------------------------------------

def clean_shots_transform(teams: DataFrame, players: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Lines -> clean shot rows (known season types, names, recoded buckets), one row per shot."""
    lookups = name_lookups(teams, players)

    def run(lines: DataFrame) -> DataFrame:
        enriched = enriched_lines(lines, None, None, known_season_only=True, lookups=lookups)
        keep = [c for c in SHOT_COLUMNS if c not in ("attempt_type", "result")] + DELIVERY
        groups = recode_shot_columns(shot_groups(enriched, keep=keep))
        return expand_counts(groups).select(*SHOT_COLUMNS, *DELIVERY)
    return run


def make_rate_transform() -> Callable[[DataFrame], DataFrame]:
    """Lines -> per-file partial counts of shots and makes by shot type and defender distance (no names needed)."""
    def run(lines: DataFrame) -> DataFrame:
        enriched = enriched_lines(lines, None, None, known_season_only=True, names=(), lookups=(None, None))
        groups = recode_shot_columns(shot_groups(enriched, keep=["close_def_dist", *DELIVERY]))
        made = F.col("result") == F.lit(MAKE)
        return (groups.groupBy(*DELIVERY, "attempt_type", "close_def_dist")
                      .agg(F.sum("shots").alias("shots"),
                           F.coalesce(F.sum(F.when(made, F.col("shots"))), F.lit(0).cast("bigint")).alias("makes")))
    return run


def missing_ids_transform(players: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Lines -> per-file shots of shooter ids the player lookup cannot name."""
    named = reduced_side(first_players(players).where(F.col("player_name").isNotNull()).select("player_id"))

    def run(lines: DataFrame) -> DataFrame:
        groups = shot_groups(lines.where(F.col("player_id").isNotNull()), keep=["player_id", *DELIVERY])
        per_id = groups.groupBy(*DELIVERY, "player_id").agg(F.sum("shots").alias("shots"))
        return per_id.join(named, "player_id", "left_anti")
    return run


# --------------------------------------------------------------------------
# Jobs: run a stream over a landing folder to completion, then read the result
# --------------------------------------------------------------------------

def run_shot_stream(spark: SparkSession, data_dir: str, landing: str, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream export files into the clean shot table; returns the shots stored so far."""
    transform = clean_shots_transform(tables.teams(spark, data_dir), tables.players(spark, data_dir))
    query, sink = start_latest_delivery(spark, landing, out_dir, checkpoint, transform, files_per_batch)
    query.awaitTermination()
    return sink.read(spark).select(*SHOT_COLUMNS)


def run_make_rate_stream(spark: SparkSession, data_dir: str, landing: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream per-file make counts; returns the current make rate by shot type and distance."""
    transform = make_rate_transform()
    query, sink = start_latest_delivery(spark, landing, out_dir, checkpoint, transform, files_per_batch,
                                        columns=[*DELIVERY, "period", "close_def_dist", *COUNT_COLUMNS])
    query.awaitTermination()
    return (sink.read(spark).groupBy("attempt_type", "close_def_dist")
                .agg(F.sum("shots").alias("shots"), F.sum("makes").alias("makes"))
                .withColumn("make_rate", F.col("makes") / F.col("shots")))


def run_missing_ids_stream(spark: SparkSession, data_dir: str, landing: str, out_dir: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream per-file unnamed shooters; returns ids with their shots and first landing time."""
    transform = missing_ids_transform(tables.players(spark, data_dir))
    query, sink = start_latest_delivery(spark, landing, out_dir, checkpoint, transform, files_per_batch,
                                        columns=[*DELIVERY, "player_id", *COUNT_COLUMNS])
    query.awaitTermination()
    return (sink.read(spark).groupBy("player_id")
                .agg(F.sum("shots").alias("shots"), F.min("landed_at").alias("first_landed_at")))


def run_landed_lines_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Daily windowed counts of landed lines per delivery; returns lines, files and deliveries per day."""
    updates = f"{out_dir}/updates"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}"))

    counts = (export_line_stream(spark, landing, files_per_batch)
              .groupBy(F.window("landed_at", "1 day").alias("day"), FILE, "landed_at")
              .agg(F.count(F.lit(1)).alias("lines")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(write_updates)
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    # A stream takes over the settings that hold when it starts.
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions, None)
    spark.conf.set(partitions, STATE_PARTITIONS)
    try:
        query = writer.start()
    finally:
        spark.conf.unset(partitions) if before is None else spark.conf.set(partitions, before)
    query.awaitTermination()
    if not _exists(spark, updates):
        return spark.createDataFrame([], "day_start timestamp, lines bigint, files bigint, deliveries bigint")
    # Counts only grow, so the latest value of each group is its largest.
    current = (spark.read.parquet(updates)
                    .groupBy(F.col("day.start").alias("day_start"), FILE, "landed_at")
                    .agg(F.max("lines").alias("lines")))
    return (current.groupBy("day_start")
                   .agg(F.sum("lines").alias("lines"), F.count_distinct(FILE).alias("files"),
                        F.count(F.lit(1)).alias("deliveries")))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the final results, used by the tests.
# --------------------------------------------------------------------------

STREAM_MISSING_PLAYER_IDS_SQL = """
WITH cur AS (SELECT b.* FROM shot_buckets b
             JOIN (SELECT file_name, max(landed_at) AS landed_at FROM shot_buckets GROUP BY file_name) m
             USING (file_name, landed_at)),
lt AS (SELECT c.*, t.m, t.a FROM cur c,
       LATERAL (VALUES (c.u10_ft_fg2m, c.u10_ft_fg2a), (c.o10_ft_fg2m, c.o10_ft_fg2a), (c.fg3m, c.fg3a)) t(m, a)),
g AS (SELECT player_id, landed_at,
             CASE WHEN a > 0 AND m > 0 THEN m ELSE 0 END
             + CASE WHEN a > 0 AND m IS NOT NULL AND a - m > 0 THEN a - m ELSE 0 END AS shots FROM lt),
fp AS (SELECT player_id, player_name FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY source_row) AS rn FROM players) WHERE rn = 1)
SELECT g.player_id, sum(g.shots) AS shots, min(g.landed_at) FILTER (WHERE g.shots > 0) AS first_landed_at
FROM g LEFT JOIN fp ON g.player_id = fp.player_id
WHERE g.player_id IS NOT NULL AND fp.player_name IS NULL
GROUP BY g.player_id HAVING sum(g.shots) > 0
"""

LANDED_LINES_BY_DAY_SQL = """
SELECT date_trunc('day', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start, count(*) AS lines,
       count(DISTINCT file_name) AS files, count(DISTINCT (file_name, landed_at)) AS deliveries
FROM shot_buckets GROUP BY 1
"""
