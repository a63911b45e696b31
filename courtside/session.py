"""Session-level helpers: shared work folders and join sides of a known size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest join side, in bytes of its stored table, that is sent to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def get_session(app_name: str = "courtside", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs assume.

    Adaptive execution stays on so joins are re-planned from real sizes and
    skewed partitions are split; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    On a cluster the setting must be present.  Only a local-mode session
    without one gets a temporary folder, registered as its checkpoint folder,
    so single-machine runs and tests work.  The folder keeps its scheme, so
    any store that Spark can write to will do.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running courtside jobs")
        sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="courtside-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _fresh_path(spark: SparkSession, label: str) -> str:
    """An unused path under the checkpoint root, removed when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/courtside/{label}-{uuid.uuid4().hex}"
    handle = spark._jvm.org.apache.hadoop.fs.Path(path)
    handle.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(handle)
    handle.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(handle)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever store it names."""
    handle = spark._jvm.org.apache.hadoop.fs.Path(path)
    return handle.getFileSystem(spark._jsc.hadoopConfiguration()).exists(handle)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run.

    It lasts as long as the session; pass an output folder of your own to the
    ``run_*`` jobs to keep what they write.
    """
    return _fresh_path(spark, label)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    One job writes the rows; the returned frame reads them back, so later
    actions neither recompute the plan nor depend on executors that may be
    lost.  Used between the rounds of iterative jobs and wherever a value
    computed once (such as a row id) must not be recomputed.
    """
    return _stored(df)[0]


def _stored(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` read back from a fresh Parquet table, and the table's path."""
    spark = df.sparkSession
    path = f"{_fresh_path(spark, 'lineage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def reduced_side(df: DataFrame) -> DataFrame:
    """Prepare an already reduced table (a lookup, a set of ids) for a join.

    It is written once, so its size in bytes is known: up to ``BROADCAST_BYTES``
    it is broadcast, also where the session's own threshold is lower, as shuffling
    all shots for a lookup costs far more.  Above it both sides are shuffled and
    adaptive execution splits skewed keys.
    """
    rows, path = _stored(df)
    handle = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    size = handle.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).getContentSummary(handle).getLength()
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows
