"""Feature screening and scaling, fitted with one aggregate each.

Fitting returns a handful of numbers to the driver (a variance or a min and
max per column); applying them is a projection with literals, which stays in
generated code.  Population statistics are used throughout (a constant column
scales to 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.statistics import as_value


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def population_variances(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Population variance of each column over its non-null values (null if none)."""
    row = df.agg(*[F.var_pop(as_value(_c(c))).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return {c: (None if row[i] is None else float(row[i])) for i, c in enumerate(cols)}


def variance_filter(df: DataFrame, cols: Sequence[str], threshold: float = 0.1) -> list[str]:
    """Columns whose population variance is strictly above ``threshold``."""
    var = population_variances(df, cols)
    return [c for c in cols if var[c] is not None and var[c] > threshold]


def standard_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fit: mean and population standard deviation of each column."""
    aggs = []
    for i, c in enumerate(cols):
        v = as_value(_c(c))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (float(row[2 * i] or 0.0), float(row[2 * i + 1] or 0.0)) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: Sequence[str], fit: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Replace each column by ``(x - mean) / std``; a constant column becomes 0."""
    fit = fit or standard_scaler(df, cols)
    out = {}
    for c in cols:
        mean, std = fit[c]
        out[c] = (as_value(_c(c)) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0) * as_value(_c(c))
    return df.withColumns(out)


def minmax_scaler(df: DataFrame, cols: Sequence[str], weight: str | None = None) -> dict[str, tuple[float, float]]:
    """Fit: minimum and maximum of each column (rows with zero weight ignored)."""
    src = df.where(F.col(weight) > 0) if weight else df
    aggs = []
    for i, c in enumerate(cols):
        v = as_value(_c(c))
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = src.agg(*aggs).first()
    return {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(cols)}


def minmax_value(c: Column, lo: float, hi: float) -> Column:
    """``(x - min) / (max - min)``, or 0 when ``max == min``."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0) * c.cast("double")
    return (c.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))


def minmax_scale(df: DataFrame, cols: Sequence[str], fit: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    fit = fit or minmax_scaler(df, cols)
    return df.withColumns({c: minmax_value(_c(c), *fit[c]) for c in cols})


def one_hot(df: DataFrame, col: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Boolean ``<prefix>_<category>`` columns, true where ``col`` equals the category exactly."""
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{cat.lower()}": F.coalesce(_c(col) == F.lit(cat), F.lit(False))
                           for cat in categories})
