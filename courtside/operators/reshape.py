"""Unpivoting make/attempt pairs and expanding counts into shot rows.

Shots are carried in a weighted form as long as possible: one row per export
line, shot type and result with the number of shots it stands for.  Reports
sum the weights, so they never materialise one row per shot; only outputs
that are one row per shot call :func:`expand_counts`.  Everything here is a
narrow projection or generator: one scan, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.labels import MAKE, MISS
from courtside.functions.recode import SHOT_TYPES


def unpivot_pairs(df: DataFrame, pairs: Sequence[tuple[str, str, str]] = SHOT_TYPES,
                  keep: Sequence[str] | None = None, label: str = "attempt_type") -> DataFrame:
    """Three (makes, attempts) column pairs become three rows tagged by type.

    ``pairs`` holds ``(type name, makes column, attempts column)``; counts are
    copied unchanged, nulls and negatives included.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns
                                               if c not in {x for _, m, a in pairs for x in (m, a)}]
    rows = F.array(*[F.struct(F.lit(name).alias(label), F.col(m).alias("makes"), F.col(a).alias("attempts"))
                     for name, m, a in pairs])
    return df.select(*keep, F.inline(rows))


def make_count(makes: Column, attempts: Column) -> Column:
    """Make rows a (makes, attempts) pair emits: makes when attempts > 0 and makes > 0."""
    return F.when((attempts > 0) & (makes > 0), makes).otherwise(F.lit(0).cast("bigint"))


def miss_count(makes: Column, attempts: Column) -> Column:
    """Miss rows a pair emits: attempts - makes when attempts > 0, makes known and the gap positive."""
    gap = F.try_subtract(attempts, makes)
    return F.when((attempts > 0) & makes.isNotNull() & (gap > 0), gap).otherwise(F.lit(0).cast("bigint"))


def shot_groups(df: DataFrame, pairs: Sequence[tuple[str, str, str]] = SHOT_TYPES,
                keep: Sequence[str] | None = None, weight: str = "shots") -> DataFrame:
    """Weighted shots: one row per line, shot type and result with a positive count.

    A null or non-positive attempt count emits nothing; makes above attempts
    emit all makes and no misses; negative makes emit ``attempts - makes``
    misses.  ``keep`` lists the line columns carried along (default: all but
    the count columns).
    """
    count_cols = {x for _, m, a in pairs for x in (m, a)}
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in count_cols]
    parts = []
    for name, m, a in pairs:
        mk, at = F.col(m), F.col(a)
        parts.append(F.struct(F.lit(name).alias("attempt_type"), F.lit(MAKE).alias("result"),
                              make_count(mk, at).alias(weight)))
        parts.append(F.struct(F.lit(name).alias("attempt_type"), F.lit(MISS).alias("result"),
                              miss_count(mk, at).alias(weight)))
    return (df.select(*keep, F.inline(F.array(*parts)))
              .where(F.col(weight) > 0))


def expand_counts(df: DataFrame, weight: str = "shots", index: str | None = None) -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight.

    ``index`` optionally keeps the 1-based repeat number, which together with
    the row's own identity names each emitted row.  Rows with a null or
    non-positive weight emit nothing.
    """
    n = F.col(weight)
    reps = F.when(n > 0, F.sequence(F.lit(1).cast("bigint"), n)).otherwise(F.array().cast("array<bigint>"))
    out = df.withColumn("_rep", F.explode(reps))
    if index:
        out = out.withColumnRenamed("_rep", index)
    else:
        out = out.drop("_rep")
    return out.drop(weight)


def expand_attempts(df: DataFrame, pairs: Sequence[tuple[str, str, str]] = SHOT_TYPES,
                    keep: Sequence[str] | None = None) -> DataFrame:
    """One row per shot attempt with its ``attempt_type`` and ``result``.

    Per pair with attempts > 0: ``makes`` Make rows and ``attempts - makes``
    Miss rows.  Identical output rows are legitimate and all kept.
    """
    return expand_counts(shot_groups(df, pairs, keep))
