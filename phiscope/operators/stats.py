"""Descriptive statistics: summaries, counts, shares, histograms, densities, boxes."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phiscope.operators.ranks import exact_quantiles, quantile_dict, SKETCH_ACCURACY
from phiscope.operators.sides import sized


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column.

    Moments come from one aggregate with no row shuffle; quartiles from the
    exact rank selection (two scans for all columns together).
    """
    aggs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    moments = df.agg(*aggs).first()
    quartiles = quantile_dict(df, list(columns), [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        n = moments[f"{c}__count"]
        std = moments[f"{c}__std"] if n >= 2 else None
        if std is not None and math.isnan(std):
            std = None
        q = quartiles[c]
        rows.append((c, n, moments[f"{c}__mean"], std, moments[f"{c}__min"], q[0], q[1], q[2],
                     moments[f"{c}__max"]))
    schema = ("column_name string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of one column: one row per p, NULL when empty."""
    vals = quantile_dict(df, column, probs)[column]
    return df.sparkSession.createDataFrame([(float(p), v) for p, v in zip(probs, vals)],
                                           "p double, value double")


def quantiles_approx(df: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch quantiles with rank error at most n / accuracy, in one pass."""
    v = F.when(~F.isnan(F.col(column)), F.col(column))
    got = df.agg(F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("q")).first()["q"]
    vals = got if got is not None else [None] * len(probs)
    return df.sparkSession.createDataFrame([(float(p), x) for p, x in zip(probs, vals)],
                                           "p double, value double")


def with_share(counts: DataFrame, count_col: str = "count", within: Sequence[str] = (),
               name: str = "share") -> DataFrame:
    """Add count / total, the total taken within ``within`` groups (or overall)."""
    if within:
        totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
        out = counts.join(totals, list(within))
    else:
        # A single-row total: a proven size bound, so it is broadcast.
        totals = counts.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
        out = counts.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").drop("_one")
    return out.withColumn(name, F.col(count_col) / F.col("_total")).drop("_total")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value, compared exactly."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    return with_share(counts)


def grouped_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row counts per combination of the columns, rows with a NULL left out."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))


def histogram_edges(lo: float, hi: float, bins: int) -> list[float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return [lo + i * (hi - lo) / bins for i in range(bins + 1)]


def histogram(df: DataFrame, column: str, bins: int = 12) -> DataFrame:
    """Equal-width bin counts between min and max, empty bins kept, last bin closed."""
    spark = df.sparkSession
    v = F.when(~F.isnan(F.col(column)), F.col(column))
    ext = df.agg(F.min(v).alias("a"), F.max(v).alias("b")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if ext["a"] is None:
        return spark.createDataFrame([], schema)
    edges = histogram_edges(ext["a"], ext["b"], bins)
    code = sum((F.when(F.col("_v") >= F.lit(e), 1).otherwise(0) for e in edges[1:-1]), F.lit(0))
    counts = df.select(v.alias("_v")).where(F.col("_v").isNotNull()).groupBy(code.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)],
                                 "bin int, lower double, upper double")
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


#: Powers kept for each cell of the density.
KDE_MOMENTS = 13


def kde(df: DataFrame, column: str, points: int = 200, bins: int = 12) -> DataFrame:
    """Gaussian kernel density (Scott-style bandwidth s·n^(−1/5)) on an even grid.

    Values are gathered in cells of half a bandwidth, which keep the first powers of
    their distances from the middle. A cell's kernels at a grid point follow from these
    moments by the Hermite series of the Gaussian; its rest is below 1e-11 of a kernel's
    height. So the rows that meet the grid are cells, not values.
    """
    spark = df.sparkSession
    v = F.when(~F.isnan(F.col(column)), F.col(column))
    st = df.agg(F.count(v).alias("n"), F.min(v).alias("a"), F.max(v).alias("b"),
                F.stddev_samp(v).alias("s")).first()
    schema = "j int, x double, density double, scaled double"
    n, a, b, s = st["n"], st["a"], st["b"], st["s"]
    if n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    grid = [a + j * (b - a) / (points - 1) for j in range(points)]
    cell = F.floor((v - F.lit(a)) / F.lit(h / 2))
    values = df.where(v.isNotNull()).select(cell.alias("_cell"), v.alias("_v"))
    away = (F.col("_v") - F.lit(a)) / F.lit(h) - (F.col("_cell") + 0.5) / 2
    moments = F.array(*[F.sum(F.pow(away, F.lit(k))) / F.lit(float(math.factorial(k))) for k in range(KDE_MOMENTS)])
    cells = values.groupBy("_cell").agg(moments.alias("_m"))
    u = (F.col("x") - F.lit(a)) / F.lit(h) - (F.col("_cell") + 0.5) / 2
    zero = F.lit(0.0)
    series = F.aggregate(
        "_m", F.struct(zero.alias("before"), F.lit(1.0).alias("hermite"), zero.alias("total"), zero.alias("k")),
        lambda s, m: F.struct(s.hermite.alias("before"), (F.col("_u") * s.hermite - s.k * s.before).alias("hermite"),
                              (s.total + m * s.hermite).alias("total"), (s.k + 1.0).alias("k")),
        lambda s: s.total)
    grid_col = F.array(*[F.lit(g) for g in grid])
    contrib = cells.select("_cell", "_m", F.posexplode(grid_col).alias("j", "x")).withColumn("_u", u).select(
        "j", "x", (F.exp(-F.col("_u") * F.col("_u") / 2) * series).alias("_w"))
    norm = n * h * math.sqrt(2 * math.pi)
    dens = contrib.groupBy("j", "x").agg((F.sum("_w") / F.lit(norm)).alias("density"))
    return dens.select(F.col("j").cast("int").alias("j"), "x", "density",
                       (F.col("density") * F.lit(n * (b - a) / bins)).alias("scaled"))


def group_mean_se(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, mean and standard error (sample std / √n; NULL when n = 1)."""
    kept = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    out = kept.groupBy(F.col(group).alias("group_value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd"))
    return out.select("group_value", "n", "mean",
                      F.when(F.col("n") > 1, F.col("_sd") / F.sqrt("n")).alias("se"))


def box_stats(df: DataFrame, group_expr, value: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier count per group.

    Quartiles come from the exact rank selection per group; whiskers and
    outliers from one more aggregate against the per-group fences.
    """
    kept = df.select(group_expr.alias("group_value"), F.col(value).alias("_v")).where(
        F.col("group_value").isNotNull() & F.col("_v").isNotNull())
    q = exact_quantiles(kept, "_v", [0.25, 0.5, 0.75], by=["group_value"])
    wide = q.groupBy("group_value").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("group_value", "q1", "median", "q3").withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    wide = wide.checkpoint(eager=True)
    joined = kept.join(sized(wide, wide.count()), "group_value")
    fences = joined.groupBy("group_value").agg(
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("upper_whisker"),
        F.count(F.when((F.col("_v") < lo_f) | (F.col("_v") > hi_f), F.lit(1))).alias("outliers"))
    return wide.join(fences, "group_value").select(
        "group_value", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"))


def crosstab_counts(df: DataFrame, row: str, col: str, rows: DataFrame | None = None,
                    cols: DataFrame | None = None) -> DataFrame:
    """Dense (row level, column level) counts, zeros included.

    Levels are those of the rows with both values, or the given one-column tables
    ``rows`` and ``cols``. The grid of all pairs of levels is the result itself, so it
    is built from the two tables of levels, never from data rows.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("count")).checkpoint(eager=True)
    rows = counts.select(row).distinct() if rows is None else rows
    cols = counts.select(col).distinct() if cols is None else cols
    return rows.crossJoin(cols).join(counts, [row, col], "left").fillna(0, ["count"])


def crosstab_share(df: DataFrame, category: str, within: str) -> DataFrame:
    """Dense counts of ``category`` × ``within`` and each count's share within its ``within`` level."""
    counts = crosstab_counts(df, within, category)
    shared = with_share(counts, within=[within])
    return shared.withColumn("share", F.coalesce(F.col("share"), F.lit(0.0)))


def standardized_covariance(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[list[float | None]]]:
    """Sample covariance of population-standardised columns (correlation · n/(n−1)).

    One aggregate with Spark's numerically stable co-moment merges; a constant
    column gives zeros. Returns ``(n, matrix)``; entries are None when n < 2.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    kept = df.where(cond)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    aggs += [F.corr(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    row = kept.agg(*aggs).first()
    n = row["n"]
    d = len(columns)
    mat: list[list[float | None]] = [[None] * d for _ in range(d)]
    if n < 2:
        return n, mat
    scale = n / (n - 1)
    for i, j in pairs:
        if not row[f"sd_{i}"] or not row[f"sd_{j}"]:
            val = 0.0
        elif i == j:
            val = scale
        else:
            c = row[f"c_{i}_{j}"]
            val = 0.0 if c is None or math.isnan(c) else c * scale
        mat[i][j] = mat[j][i] = val
    return n, mat


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long-form standardised covariance: one row per ordered column pair."""
    _, mat = standardized_covariance(df, columns)
    rows = [(a, b, mat[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "row_feature string, col_feature string, value double")


def percent_labels(shares: DataFrame, key: str, share: str = "share") -> DataFrame:
    """Share rounded to 2 places, percentage to 1 place and integer percent text.

    Rounding is half to even on the decimal value (0.125 gives 0.12 and '12%').
    """
    share2 = F.bround(F.col(share), 2)
    pct = F.bround(share2 * 100, 1)
    text = F.concat(F.bround(pct, 0).cast("long").cast("string"), F.lit("%"))
    return shares.select(F.col(key), share2.alias("share2"), pct.alias("percentage"), text.alias("bar_text"))


def repeatability(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """One-way analysis of variance per column: the share of the variance that lies between groups.

    Uses the mean squares between and within groups and the group size adjusted for
    unequal groups. The result is not clamped, so noise can make it negative. One row
    per column; figures that the number of groups or rows does not allow are null.
    """
    values = df.unpivot([group], list(columns), "measure", "_v").where(F.col("_v").isNotNull())
    groups = values.groupBy("measure", group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_v").alias("_m"),
        (F.var_pop("_v") * F.count(F.lit(1))).alias("_ss")).checkpoint(eager=True)
    # The mean of equal means is exactly that mean, so groups that agree differ by exactly 0.
    mean = F.greatest(F.min("_m"), F.least(F.max("_m"), F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")))
    means = groups.groupBy("measure").agg(mean.alias("_mean"))  # a row per column
    sums = groups.join(F.broadcast(means), "measure").groupBy("measure").agg(
        F.count(F.lit(1)).alias("people"), F.sum("_n").alias("photos"), F.sum("_ss").alias("_within"),
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_mean"), F.lit(2))).alias("_between"),
        F.sum(F.col("_n").cast("double") * F.col("_n")).alias("_squares"))
    k, n = F.col("people"), F.col("photos")
    all_columns = df.sparkSession.createDataFrame([(c,) for c in columns], "measure string")
    out = all_columns.join(sums, "measure", "left").fillna(0, ["people", "photos"])
    out = out.withColumns({"between": F.when(k > 1, F.col("_between") / (k - 1)),
                           "within": F.when(n > k, F.col("_within") / (n - k)),
                           "_size": F.when(k > 1, (n - F.col("_squares") / n) / (k - 1))})
    divisor = F.col("between") + (F.col("_size") - 1) * F.col("within")
    return out.select("measure", "people", "photos", "between", "within",
                      F.when(divisor != 0, (F.col("between") - F.col("within")) / divisor).alias("repeatability"))
