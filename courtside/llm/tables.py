"""Corpus tables and the re-batching that per-group work inside tasks needs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def all_columns(rows: DataFrame) -> list[Column]:
    """Every column of ``rows``, whatever characters its name holds."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns]


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``rows`` has such a column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_buckets(rows: DataFrame, bucket: Sequence[str], member: str, limit: int) -> DataFrame:
    """Deal the rows of every bucket into tiles of at most about ``2 * limit`` rows.

    A bucket of up to ``limit`` rows is one tile.  A larger one is cut into
    parts by a hash of ``member``, and each pair of parts (and each part with
    itself) becomes a tile, so every pair of rows still meets in exactly one
    tile and no task holds a whole large bucket.  Adds ``low`` and ``high``,
    the parts that meet in the tile, and ``own``, the part of the row.
    """
    sizes = cut_lineage(rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
                        .select(*bucket, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    return (rows.join(sizes, list(bucket), "left")
            .withColumn("own", F.pmod(F.xxhash64(member, F.lit("part")), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other"))
            .drop("_parts", "_other"))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cut batches that arrive sorted by ``key`` so that no group straddles two of them."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        cut = int(keys.searchsorted(keys[-1]))
        if cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        held = batch.iloc[cut:]
    if held is not None:
        yield held.reset_index(drop=True)
