"""Projections, filters and lookup joins.

Column names may hold spaces and punctuation, so every name is wrapped in
``F.col`` with backticks where it is built from text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import reduced_side


def col(name: str) -> Column:
    """A column reference that tolerates spaces, dots and other punctuation."""
    return F.col(f"`{name}`")


def _resolve(df: DataFrame, names: Iterable[str] | None, positions: Iterable[int] | None) -> list[str]:
    chosen: list[str] = []
    if names:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise KeyError(f"unknown columns: {missing}")
        chosen.extend(names)
    if positions:
        for p in positions:
            chosen.append(df.columns[p])
    return chosen


def select_columns(df: DataFrame, names: Sequence[str] | None = None,
                   positions: Sequence[int] | None = None) -> DataFrame:
    """Keep columns by name or 0-based position, in the order given."""
    return df.select(*[col(c) for c in _resolve(df, names, positions)])


def drop_columns(df: DataFrame, names: Sequence[str] | None = None,
                 positions: Sequence[int] | None = None) -> DataFrame:
    """Remove columns; an unknown name is an error (Spark would ignore it)."""
    gone = set(_resolve(df, names, positions))
    return df.select(*[col(c) for c in df.columns if c not in gone])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def reorder_columns(df: DataFrame, first: Sequence[str] = (), last: Sequence[str] = ()) -> DataFrame:
    """Pin columns to either end; the others keep their relative order."""
    pinned = set(first) | set(last)
    middle = [c for c in df.columns if c not in pinned]
    return df.select(*[col(c) for c in [*first, *middle, *last]])


def add_constant(df: DataFrame, name: str, value, position: int | None = None) -> DataFrame:
    """Insert a literal column, at ``position`` (0-based) or at the end."""
    cols = [col(c) for c in df.columns]
    new = F.lit(value).alias(name)
    if position is None:
        cols.append(new)
    else:
        cols.insert(position, new)
    return df.select(*cols)


def select_by_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the ``'string'`` or ``'numeric'`` columns; booleans are neither."""
    out = []
    for f in df.schema.fields:
        if kind == "string" and isinstance(f.dataType, T.StringType):
            out.append(f.name)
        elif kind == "numeric" and isinstance(f.dataType, T.NumericType):
            out.append(f.name)
    return out


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where the condition is true (null drops the row)."""
    return df.where(condition)


def exclude_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true; a null condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def not_missing(df: DataFrame, name: str) -> Column:
    """Null test that also treats floating NaN as missing."""
    c = col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    cond = F.lit(True)
    for name in (subset or df.columns):
        cond = cond & not_missing(df, name)
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (null or NaN) in ``subset`` (all columns by default)."""
    return df.where(complete(df, subset))


def lookup_join(fact: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                null_safe: bool = False) -> DataFrame:
    """Left join a deduplicated lookup; unmatched facts survive with nulls.

    The lookup is written once, so Spark broadcasts it by its size in bytes and
    the large fact side is not shuffled for it.
    """
    small = reduced_side(dim)
    f, d = fact.alias("fact"), small.alias("dim")
    left, right = F.col(f"fact.`{left_on}`"), F.col(f"dim.`{right_on}`")
    cond = left.eqNullSafe(right) if null_safe else left == right
    return f.join(d, cond, "left")


def role_join(fact: DataFrame, dim: DataFrame, key: str, roles: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Join one lookup per role, e.g. team and opponent from one team table.

    ``roles`` maps a fact key column to ``{dim column: output name}``.  The
    lookup is written once and joined for every role.
    """
    small = reduced_side(dim)
    out = fact
    for fact_key, outputs in roles.items():
        alias = f"dim_{fact_key}"
        d = small.select(col(key).alias(f"{alias}__key"),
                         *[col(c).alias(o) for c, o in outputs.items()])
        out = out.join(d, col(fact_key) == col(f"{alias}__key"), "left").drop(f"{alias}__key")
    return out


def composite_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                   validate: str | None = None) -> DataFrame:
    """Left join on several columns; duplicate right keys fan out.

    ``validate="many_to_one"`` raises when the right side repeats a key.
    """
    if validate == "many_to_one":
        dup = right.groupBy(*[col(c) for c in on]).count().where("count > 1").limit(1).count()
        if dup:
            raise ValueError(f"right side repeats keys {list(on)}")
    return left.join(right, list(on), "left")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by name; a column absent from one input becomes null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def reattach_columns(result: DataFrame, source: DataFrame, key: str, last: Sequence[str] = ()) -> DataFrame:
    """Restore every ``source`` column that ``result`` lacks, joined on ``key``.

    Columns named in ``last`` stay at the end.
    """
    extra = [c for c in source.columns if c not in result.columns or c == key]
    joined = result.join(source.select(*[col(c) for c in extra]), key, "left")
    return reorder_columns(joined, last=list(last))
