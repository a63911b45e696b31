"""Streaming ingest: redelivered files replace earlier shots, and a restart resumes.

Arrival files are written here from the small table set, one per delivery.
"""

import os
import tempfile

from pyspark.sql import functions as F
from courtside.plans import cleaning
from courtside.sources import tables
from courtside.streaming import ingest
from tests.compare import rows
from tests.conftest import data_dir


def _land(spark, folder, landing, deliveries, start=0):
    lines = tables.shot_buckets(spark, folder)
    for i, (f, t) in enumerate(deliveries, start):
        path = os.path.join(landing, f"d{i:04d}")
        lines.where((F.col("file_name") == f) & (F.col("landed_at") == t)).coalesce(1).write.parquet(path)


def test_stream_restart_and_redelivery(spark):
    folder = data_dir("odd")
    deliveries = [tuple(r) for r in tables.shot_buckets(spark, folder).select("file_name", "landed_at")
                  .distinct().orderBy("landed_at", "file_name").collect()]
    work = tempfile.mkdtemp(prefix="courtside-stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    half = len(deliveries) // 2
    _land(spark, folder, landing, deliveries[:half])
    ingest.run_shot_stream(spark, folder, os.path.join(landing, "*", "*.parquet"), out, ckpt, files_per_batch=3)
    # A stop after the first half; the rest lands while the job is down.
    _land(spark, folder, landing, deliveries[half:], start=half)
    final = ingest.run_shot_stream(spark, folder, os.path.join(landing, "*", "*.parquet"), out, ckpt,
                                   files_per_batch=3)
    assert rows(final.toPandas()) == rows(cleaning.clean_shots(spark, folder).toPandas())


def test_a_backlog_of_small_files_takes_one_batch(spark):
    work = tempfile.mkdtemp(prefix="courtside-backlog-")
    lines = tables.shot_buckets(spark, data_dir("sf0.001"))
    lines.repartition(20).write.parquet(os.path.join(work, "landing"))
    days = ingest.run_landed_lines_stream(spark, os.path.join(work, "landing", "*.parquet"), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    assert days.agg(F.sum("lines")).first()[0] == lines.count()
    assert len([f for f in os.listdir(os.path.join(work, "out", "updates")) if f.startswith("batch_id=")]) == 1


def test_streams_read_and_keep_little(spark, tmp_path):
    """Counts read only their columns, and a state with a row per delivery has few partitions."""
    folder, landing = data_dir("sf0.001"), f"{data_dir('sf0.001')}/shot_*.parquet"
    seen = []

    def transform(lines):
        seen.append(lines.columns)
        return lines.select(*ingest.DELIVERY)

    query, _ = ingest.start_latest_delivery(spark, landing, f"{tmp_path}/a", f"{tmp_path}/b", transform, columns=[*ingest.DELIVERY, "player_id"])
    query.awaitTermination()
    assert seen[0] == [*ingest.DELIVERY, "player_id"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        days = ingest.run_landed_lines_stream(spark, landing, f"{tmp_path}/c", f"{tmp_path}/d")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert days.agg(F.sum("lines")).first()[0] == tables.shot_buckets(spark, folder).count()
    assert len([d for d in os.listdir(f"{tmp_path}/d/state/0") if d.isdigit()]) == ingest.STATE_PARTITIONS
