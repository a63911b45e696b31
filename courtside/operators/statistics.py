"""Column statistics: moment matrices, correlation, histograms and quantiles.

Wide statistics (a correlation over 41 columns is 1,681 pairs) are computed
from per-partition moment matrices: each task reduces its rows to a few
``d x d`` numpy arrays, emitted as long rows, and one small aggregation sums
them.  Values are shifted by their column means first, which leaves
correlations unchanged and keeps the one-pass sums numerically sound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.ordering import running_total


def as_value(c: Column) -> Column:
    """A double column with NaN turned into null."""
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


MOMENT_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()), T.StructField("syy", T.DoubleType()), T.StructField("sxy", T.DoubleType()),
    T.StructField("minx", T.DoubleType()), T.StructField("maxx", T.DoubleType()),
    T.StructField("miny", T.DoubleType()), T.StructField("maxy", T.DoubleType()),
])


def _moment_partition(d: int):
    idx_a, idx_b = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            big = np.where(m > 0, x, -np.inf)
            small = np.where(m > 0, x, np.inf)
            n = m.T @ m
            sx = x0.T @ m            # sum of x_a over rows where b is present
            sxx = (x0 * x0).T @ m
            sxy = x0.T @ x0
            # masked extremes of column a over rows where b is present
            mx = np.full((d, d), -np.inf)
            mn = np.full((d, d), np.inf)
            for j in range(d):
                rows = m[:, j] > 0
                if rows.any():
                    mx[:, j] = big[rows].max(axis=0)
                    mn[:, j] = small[rows].min(axis=0)
            part = (n, sx, sxx, sxy, mn, mx)
            acc = part if acc is None else (acc[0] + n, acc[1] + sx, acc[2] + sxx, acc[3] + sxy,
                                            np.minimum(acc[4], mn), np.maximum(acc[5], mx))
        if acc is None:
            return
        n, sx, sxx, sxy, mn, mx = acc
        yield pd.DataFrame({
            "a": idx_a.ravel().astype("int32"), "b": idx_b.ravel().astype("int32"),
            "n": n.ravel().astype("int64"),
            "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(),
            "sxy": sxy.ravel(),
            "minx": mn.ravel(), "maxx": mx.ravel(), "miny": mn.T.ravel(), "maxy": mx.T.ravel(),
        })
    return run


def pairwise_moments(df: DataFrame, cols: Sequence[str], shift: Sequence[float] | None = None) -> DataFrame:
    """Per ordered column pair (a, b): sums over rows where both are present.

    Columns are shifted by ``shift`` (default: no shift) before summing.
    Output: ``a, b`` (indexes into ``cols``), ``n``, ``sx, sy, sxx, syy, sxy``
    and the masked minimum and maximum of each side.
    """
    d = len(cols)
    shift = list(shift) if shift is not None else [0.0] * d
    values = df.select(*[(as_value(F.col(f"`{c}`")) - F.lit(float(s))).alias(f"v{i}")
                         for i, (c, s) in enumerate(zip(cols, shift))])
    parts = values.mapInPandas(_moment_partition(d), MOMENT_SCHEMA)
    return (parts.groupBy("a", "b")
                 .agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
                      F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
                      F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
                      F.min("miny").alias("miny"), F.max("maxy").alias("maxy")))


def column_means(df: DataFrame, cols: Sequence[str]) -> list[float]:
    """Mean of each column over its non-null values (0 when it has none)."""
    row = df.agg(*[F.avg(as_value(F.col(f"`{c}`"))).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return [float(row[i]) if row[i] is not None else 0.0 for i in range(len(cols))]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    ``r`` is null with fewer than two complete rows or when either column is
    constant over them.  Output: ``col_a, col_b, r``.
    """
    spark = df.sparkSession
    m = pairwise_moments(df, cols, column_means(df, cols))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, name string")
    n = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    degenerate = (F.col("n") < 2) | (F.col("minx") == F.col("maxx")) | (F.col("miny") == F.col("maxy"))
    r = F.when(degenerate, F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(cxx * cyy))))
    out = m.select("a", "b", r.alias("r"))
    na = F.broadcast(names.select(F.col("i").alias("a"), F.col("name").alias("col_a")))
    nb = F.broadcast(names.select(F.col("i").alias("b"), F.col("name").alias("col_b")))
    return out.join(na, "a").join(nb, "b").select("col_a", "col_b", "r")


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin also holds the maximum.

    A zero range is widened by 0.5 on each side.  Every bin is present, empty
    ones with count 0.  Output: ``bin, lower, upper, count``.  The range is a
    fitted statistic (one aggregate row); binning is a projection and a
    partially aggregated count.
    """
    spark = df.sparkSession
    vals = df.select(as_value(F.col(f"`{col}`")).alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_of = F.least(F.lit(bins), F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1)
    counts = vals.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"))
    return (edges.join(counts, "bin", "left")
                 .select("bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles per group, computed without grouping rows.

    Quantile ``p`` sits at 0-based position ``p * (n - 1)`` of the group's
    sorted values.  Equal values are counted first, then the distinct ones get
    their positions from running counts (:func:`running_total`), so neither a
    group nor a frequent value is ever gathered into one task; only the two
    neighbours of each requested position are kept.  Output: one row per group
    with a column ``q<i>`` per entry of ``probs``.
    """
    vals = long.select(F.col(group).alias("g"), as_value(F.col(value)).alias("v")).where(F.col("v").isNotNull())
    counted = running_total(vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("copies")), ["g", "v"], "copies", "end")
    starts = counted.groupBy("g").agg(F.min(F.col("end") - F.col("copies")).alias("start"), F.sum("copies").alias("n"))
    ranked = counted.join(F.broadcast(starts), "g").select("g", "v", (F.col("end") - F.col("start")).alias("after"), "copies")
    wanted = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("n") - 1)
        wanted.append(F.struct(F.lit(i).alias("qi"), F.floor(at).cast("long").alias("lo"),
                               F.ceil(at).cast("long").alias("hi"), (at - F.floor(at)).alias("frac")))
    targets = starts.select("g", F.inline(F.array(*wanted)))
    need = targets.select("g", F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    here = (F.col("rank") < F.col("after")) & (F.col("rank") >= F.col("after") - F.col("copies"))
    picked = ranked.join(F.broadcast(need), "g").where(here).select("g", "rank", "v")
    lo = picked.select("g", F.col("rank").alias("lo"), F.col("v").alias("vlo"))
    hi = picked.select("g", F.col("rank").alias("hi"), F.col("v").alias("vhi"))
    q = (targets.join(lo, ["g", "lo"]).join(hi, ["g", "hi"])
                .select("g", "qi", (F.col("vlo") + F.col("frac") * (F.col("vhi") - F.col("vlo"))).alias("q")))
    return (q.groupBy("g").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
             .select(F.col("g").alias(group), *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]))


def box_stats(long: DataFrame, group: str, value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``whis`` IQR, and outlier count.

    A value lies outside the whiskers exactly when it lies outside the
    ``whis`` IQR fences, so whiskers and outliers come from one pass.
    """
    q = exact_quantiles(long, group, value, [0.25, 0.5, 0.75]).select(
        group, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(group, (F.col("q1") - whis * iqr).alias("_lo"), (F.col("q3") + whis * iqr).alias("_hi"))
    v = as_value(F.col(value))
    agg = (long.join(F.broadcast(fences), group)
               .groupBy(group)
               .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                    F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                    F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(1))).alias("outliers")))
    return q.join(agg, group).select(group, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def approx_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable percentile sketch.

    The rank error is at most ``n / accuracy``; partial sketches combine
    map-side, so a large group costs no more than a small one.
    """
    pct = F.percentile_approx(F.col(value), list(probs), accuracy)
    return (long.groupBy(group).agg(pct.alias("_q"))
                .select(group, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]))


def cumulative_share(df: DataFrame, value: str, order_by: str, marks: Sequence[float] = (0.9, 0.95)) -> DataFrame:
    """Running sum of ``value`` in ``order_by`` order, flagged against ``marks``.

    Meant for one row per component or feature (a bounded table); the window
    has no partition key.
    """
    w = Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("cumulative", F.sum(value).over(w))
    for mk in marks:
        out = out.withColumn(f"reaches_{int(round(mk * 100))}", F.col("cumulative") >= F.lit(mk))
    return out


def grid_counts(df: DataFrame, x: str, y: str, label: str, bins: int = 20) -> DataFrame:
    """Counts of rows per label on an equal-width ``bins x bins`` grid of two columns.

    The table behind a scatter plot coloured by cluster: each axis spans its
    [min, max] (the maximum falls in the last bin; a zero range is widened by
    0.5 each way).  Output: ``label, x_bin, y_bin, x_lower, x_upper, y_lower,
    y_upper, count`` for the non-empty cells.
    """
    vals = df.select(F.col(f"`{label}`").alias("label"), as_value(F.col(f"`{x}`")).alias("x"),
                     as_value(F.col(f"`{y}`")).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = vals.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return vals.select("label", F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"), F.lit(0.0).alias("x_lower"),
                           F.lit(0.0).alias("x_upper"), F.lit(0.0).alias("y_lower"), F.lit(0.0).alias("y_upper"),
                           F.lit(0).cast("bigint").alias("count")).where(F.lit(False))
    edges = []
    for lo, hi in ((r[0], r[1]), (r[2], r[3])):
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges.append((lo, (hi - lo) / bins))

    def bin_of(c: str, lo: float, width: float):
        return F.least(F.lit(bins), F.floor((F.col(c) - F.lit(lo)) / F.lit(width)).cast("int") + 1)

    (xl, xw), (yl, yw) = edges
    cells = (vals.select("label", bin_of("x", xl, xw).alias("x_bin"), bin_of("y", yl, yw).alias("y_bin"))
                 .groupBy("label", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count")))
    return cells.select(
        F.col("label").alias(label), "x_bin", "y_bin",
        (F.lit(xl) + (F.col("x_bin") - 1) * F.lit(xw)).alias("x_lower"), (F.lit(xl) + F.col("x_bin") * F.lit(xw)).alias("x_upper"),
        (F.lit(yl) + (F.col("y_bin") - 1) * F.lit(yw)).alias("y_lower"), (F.lit(yl) + F.col("y_bin") * F.lit(yw)).alias("y_upper"),
        "count")
