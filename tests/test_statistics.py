"""Statistics, scaling and component operators against hand-computed or numpy values."""


import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from courtside.operators.features import minmax_scale, standardize, variance_filter
from courtside.operators.ordering import number_rows
from courtside.operators.statistics import box_stats, correlation_matrix, exact_quantiles, histogram


def test_pairwise_complete_correlation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (9.0, None, 5.0)],
                               "x double, y double, c double")
    r = {(a, b): v for a, b, v in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert r[("x", "y")] == pytest.approx(0.5)
    assert r[("x", "x")] == pytest.approx(1.0)
    assert r[("x", "c")] is None and r[("c", "c")] is None


def test_correlation_matches_numpy_on_random_data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + 1000.0
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    got = {(a, b): v for a, b, v in correlation_matrix(df, list("abcd")).collect()}
    want = np.corrcoef(x.T)
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-9)


def test_histogram_last_bin_holds_max_and_empty_bins_kept(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    got = sorted((b, c) for b, _, _, c in histogram(df, "v", 2).collect())
    assert got == [(1, 1), (2, 2)]
    got4 = sorted((b, c) for b, _, _, c in histogram(df, "v", 4).collect())
    assert got4 == [(1, 1), (2, 0), (3, 1), (4, 1)]


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = sorted(histogram(df, "v", 2).collect())
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_box_stats(spark):
    df = spark.createDataFrame([("f", float(v)) for v in (1, 2, 3, 4, 100)], "feature string, z double")
    r = box_stats(df, "feature", "z").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.0, 1)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).first()
    want = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    for i in range(3):
        assert r[f"q{i}"] == pytest.approx(want[i], rel=1e-9, abs=1e-9)


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select(((F.col("id") * 7919) % 1000).alias("k"))
    out = number_rows(df.repartition(5), ["k"], "pos").orderBy("pos").collect()
    assert [r["pos"] for r in out] == list(range(1, 1001))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_variance_filter_is_population_variance(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    assert variance_filter(df, ["x"], 0.8) == []
    assert variance_filter(df, ["x"], 0.6) == ["x"]


def test_standardize_and_minmax_with_constant_column(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "x double, c double")
    z = [(r["x"], r["c"]) for r in standardize(df, ["x", "c"]).orderBy("x").collect()]
    assert [round(a, 6) for a, _ in z] == [-1.224745, 0.0, 1.224745] and all(c == 0 for _, c in z)
    m = [(r["x"], r["c"]) for r in minmax_scale(df, ["x", "c"]).orderBy("x").collect()]
    assert m == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]


def test_grid_counts_cover_every_row(spark):
    from courtside.operators.statistics import grid_counts
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 10.0, 10.0), (2, 5.0, 0.0), (2, 5.0, 0.0)],
                               "c int, x double, y double")
    got = {(r["c"], r["x_bin"], r["y_bin"]): r["count"] for r in grid_counts(df, "x", "y", "c", 2).collect()}
    assert got == {(1, 1, 1): 1, (1, 2, 2): 1, (2, 2, 1): 2}
