"""Order-insensitive comparison of a Spark result with a pandas frame."""

import math

import pandas as pd


def _value(x):
    if x is None:
        return "None"
    if isinstance(x, float) and math.isnan(x):
        return "None"
    if isinstance(x, pd.Timestamp):
        return str(x.tz_localize("UTC") if x.tzinfo is None else x.tz_convert("UTC"))
    if isinstance(x, bool):
        return repr(x)
    if hasattr(x, "tolist") and not isinstance(x, (int, float)):
        x = x.tolist()
    if isinstance(x, list):
        return repr([_value(v) for v in x])
    if isinstance(x, (int, float)):
        return repr(round(float(x), 6))
    try:
        return repr(round(float(x), 6))
    except (TypeError, ValueError):
        return repr(x)


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(df.notna(), None)
    return sorted(tuple(_value(v) for v in r) for r in df.itertuples(index=False))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        only_got = sorted(set(a) - set(b))[:5]
        only_exp = sorted(set(b) - set(a))[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in result: {only_got}; only expected: {only_exp}")
