"""Feature preparation: imputers, scaler, one-hot encoding and the classifier's pipeline.

Every estimator is fitted on one DataFrame and applied to another, so held-out
rows use training statistics. Fitted statistics are a handful of numbers and
category levels per fitted set; they are applied as literal or broadcast
columns inside one ``select``.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phiscope.functions.measures import safe_ratio
from phiscope.operators.ranks import exact_quantiles, quantile_dict


def fill_values(df: DataFrame, columns: Sequence[str], strategy: str = "median") -> dict:
    """Column mean or exact median over non-null values; None for an empty column."""
    if strategy == "mean":
        row = df.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in columns]).first()
        return {c: row[c] for c in columns}
    if strategy == "median":
        q = quantile_dict(df, list(columns), [0.5])
        return {c: q[c][0] for c in columns}
    raise ValueError("strategy must be 'mean' or 'median'")


def impute_numeric(df: DataFrame, columns: Sequence[str], fills: dict) -> DataFrame:
    """Replace NULLs with the fitted fill values; a column without one stays NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c]).cast("double")) for c in columns})


def modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value per column, ties to the first in code-point order."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mode(df: DataFrame, columns: Sequence[str], fills: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c])) for c in columns})


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> dict:
    """Mean and population standard deviation per column (σ = 0 is stored as 1)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        s = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], 1.0 if not s else s)
    return out


def scaled(col: Column, mean: float | None, sd: float) -> Column:
    return (col - F.lit(mean)) / F.lit(sd)


def standard_scale(df: DataFrame, columns: Sequence[str], stats: dict, prefix: str = "") -> DataFrame:
    """(x − mean) / σ with fitted statistics."""
    return df.withColumns({f"{prefix}{c}": scaled(F.col(c), *stats[c]) for c in columns})


def levels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values: the levels of a model, which holds a coefficient for each."""
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def one_hot(df: DataFrame, column: str, fitted: DataFrame, key: str = "id") -> DataFrame:
    """Long form: one row per row and level of ``fitted`` with a 0.0/1.0 indicator.

    NULL and levels that ``fitted`` lacks give zeros only.
    """
    known = fitted.where(F.col(column).isNotNull()).select(F.col(column).alias("level")).distinct()
    return df.select(key, column).crossJoin(known).select(
        key, "level", F.when(F.col(column) == F.col("level"), 1.0).otherwise(0.0).alias("indicator"))


def relative_ratios(df: DataFrame) -> DataFrame:
    """face_ratio recomputed, and nose and mouth width over face width (zero-guarded)."""
    return df.withColumns({
        "face_ratio": safe_ratio(F.col("face_height"), F.col("face_width")),
        "nose_to_face_ratio": safe_ratio(F.col("nose_width"), F.col("face_width")),
        "mouth_to_face_ratio": safe_ratio(F.col("mouth_width"), F.col("face_width")),
    })


# ---------------------------------------------------------------------------
# The classifier's preprocessing, fitted for many training sets at once.

NUMERIC = ["face_ratio", "mouth_nose_ratio", "eye_ratio"]
CATEGORICAL = ["race", "gender"]


def fit_preprocess(sets: DataFrame, strategy: str, numeric: Sequence[str] = NUMERIC,
                   categorical: Sequence[str] = CATEGORICAL, set_col: str = "_set") -> DataFrame:
    """Fit imputers, scaler and one-hot levels for every training set in one go.

    ``sets`` holds training rows tagged with ``set_col`` (a row may appear in
    several sets). Returns a small table, one row per set: fill, mean and σ of
    each numeric column, and mode and sorted levels of each categorical one.
    """
    spark = sets.sparkSession
    if strategy == "median":
        med = exact_quantiles(sets, list(numeric), [0.5], by=[set_col]).collect()
        fills = {(r[set_col], r["column_name"]): r["value"] for r in med}
    elif strategy == "mean":
        row_aggs = [F.avg(c).alias(c) for c in numeric]
        fills = {}
        for r in sets.groupBy(set_col).agg(*row_aggs).collect():
            for c in numeric:
                fills[(r[set_col], c)] = r[c]
    else:
        raise ValueError("strategy must be 'mean' or 'median'")
    # Moments of the non-null values and null counts; the imputed moments follow.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in numeric:
        aggs += [F.count(c).alias(f"{c}__k"), F.avg(c).alias(f"{c}__avg"), F.var_pop(c).alias(f"{c}__var"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    moments = {r[set_col]: r for r in sets.groupBy(set_col).agg(*aggs).collect()}
    stacked = sets.select(set_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_val")) for c in categorical
    ])).alias("_s")).select(set_col, "_s.*").where(F.col("_val").isNotNull())
    cat_counts: dict = {}
    for r in stacked.groupBy(set_col, "_col", "_val").count().collect():
        cat_counts.setdefault((r[set_col], r["_col"]), {})[r["_val"]] = r["count"]
    rows = []
    for s, m in moments.items():
        n = m["_n"]
        out = [s]
        for c in numeric:
            fill = fills.get((s, c))
            k = m[f"{c}__k"]
            if fill is None or n == 0:
                out += [fill, None, 1.0]
                continue
            own = m[f"{c}__avg"]
            mean = (k * own + (n - k) * fill) / n
            var = (k * (m[f"{c}__var"] + (own - mean) ** 2) + (n - k) * (fill - mean) ** 2) / n
            constant = m[f"{c}__min"] == m[f"{c}__max"] and (k == n or fill == m[f"{c}__min"])
            sd = 1.0 if constant or var == 0 else math.sqrt(var)
            out += [fill, mean, sd]
        for c in categorical:
            counts = cat_counts.get((s, c), {})
            mode = min(counts, key=lambda v: (-counts[v], v)) if counts else None
            out += [mode, sorted(counts)]
        rows.append(tuple(out))
    fields = [sets.schema[set_col]]
    for c in numeric:
        fields += [T.StructField(f"{c}__fill", T.DoubleType()), T.StructField(f"{c}__mean", T.DoubleType()),
                   T.StructField(f"{c}__sd", T.DoubleType())]
    for c in categorical:
        fields += [T.StructField(f"{c}__mode", T.StringType()),
                   T.StructField(f"{c}__levels", T.ArrayType(T.StringType()))]
    return spark.createDataFrame(rows, T.StructType(fields))


def apply_preprocess(df: DataFrame, params: DataFrame, numeric: Sequence[str] = NUMERIC,
                     categorical: Sequence[str] = CATEGORICAL, set_col: str = "_set",
                     name: str = "features") -> DataFrame:
    """Features = [scaled imputed numerics, one-hot of each mode-imputed category].

    ``params`` (one row per fitted set, from :func:`fit_preprocess`) is
    broadcast: its size is the number of fitted sets.
    """
    joined = df.join(F.broadcast(params), set_col)
    parts = [F.array(*[((F.coalesce(F.col(c), F.col(f"{c}__fill")) - F.col(f"{c}__mean"))
                        / F.col(f"{c}__sd")) for c in numeric])]
    for c in categorical:
        filled = F.coalesce(F.col(c).cast("string"), F.col(f"{c}__mode"))
        parts.append(F.transform(F.col(f"{c}__levels"), _indicator(filled)))
    drop = [c for c in params.columns if c != set_col]
    return joined.withColumn(name, F.concat(*parts)).drop(*drop)


def _indicator(value: Column):
    """Element function for ``transform``: 1.0 where the level equals ``value``."""
    def fn(level: Column) -> Column:
        return F.when(value == level, 1.0).otherwise(0.0)
    return fn
