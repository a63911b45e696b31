"""First-row deduplication and latest-delivery selection.

Both are written as aggregations rather than windows: a window partitioned by
the key puts every row of a hot key into one task, while ``min(struct(...))``
and ``max(...)`` combine map-side, so only one partial row per key and task is
shuffled however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import reduced_side


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row per key by ``order_by``; null keys form one group.

    Rows that tie on ``order_by`` must be copies of each other (true for a
    file's line number); the struct comparison then picks either.
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    order = [c for c in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep if c not in order]))
    return (df.groupBy(*keys)
              .agg(packed.alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep]))


def latest_delivery(lines: DataFrame, file_col: str = "file_name",
                    time_col: str = "landed_at") -> DataFrame:
    """Rows of the latest delivery (greatest ``time_col``) of each file.

    The per-file maximum is one row per file, written once and applied as a
    semi join; Spark broadcasts it while its size allows.
    """
    latest = lines.groupBy(file_col).agg(F.max(time_col).alias(time_col))
    kept = lines.join(reduced_side(latest), [file_col, time_col], "left_semi")
    return kept.select(*lines.columns)
