"""Quantile binning of a score: codes, dashboard labels and notebook labels.

Edges are exact quantiles brought to the driver (a handful of numbers), so a
row's bin is a chain of literal comparisons inside whole-stage codegen.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phiscope.operators.ranks import quantile_dict

#: Dashboard labels by number of bins, lowest scores first.
DASHBOARD_LABELS = {
    3: ["Close", "Moderate", "Far"],
    4: ["Very Close", "Close", "Moderate", "Far"],
    5: ["Very Close", "Close", "Moderate", "Far", "Very Far"],
}

#: Notebook labels for the five left-closed quintile bins, lowest scores first.
NOTEBOOK_LABELS = ["Very Far", "Far", "Moderate", "Close", "Very Close"]


class EqualEdgesError(ValueError):
    """Two quantile edges coincide, so the bins are not well defined."""


def inner_edges(df: DataFrame, column: str, q: int) -> list[float] | None:
    """The q − 1 inner quantile edges i/q of a column; None when it has no values."""
    probs = [i / q for i in range(1, q)]
    edges = quantile_dict(df, column, probs)[column]
    if any(e is None for e in edges):
        return None
    for a, b in zip(edges, edges[1:]):
        if a == b:
            raise EqualEdgesError(f"quantile edges of {column} coincide at {a}")
    return edges


def qcut_many(df: DataFrame, specs: dict) -> DataFrame:
    """Add several quantile-code columns, ``{column: (q, name)}``, fitting all edges in one pass."""
    probs = sorted({i / q for q, _ in specs.values() for i in range(1, q)})
    found = quantile_dict(df, list(specs), probs)
    out = df
    for column, (q, name) in specs.items():
        vals = dict(zip(probs, found[column]))
        edges = [vals[i / q] for i in range(1, q)]
        if any(e is None for e in edges):
            out = out.withColumn(name, F.lit(None).cast("int"))
            continue
        for a, b in zip(edges, edges[1:]):
            if a == b:
                raise EqualEdgesError(f"quantile edges of {column} coincide at {a}")
        out = out.withColumn(name, right_closed_code(F.col(column), edges))
    return out


def right_closed_code(value: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below the value; NULL stays NULL."""
    code = F.lit(0)
    for e in edges:
        code = code + F.when(value > F.lit(e), 1).otherwise(0)
    return F.when(value.isNotNull(), code.cast("int"))


def left_closed_code(value: Column, edges: Sequence[float]) -> Column:
    """Number of edges at or below the value; NULL stays NULL."""
    code = F.lit(0)
    for e in edges:
        code = code + F.when(value >= F.lit(e), 1).otherwise(0)
    return F.when(value.isNotNull(), code.cast("int"))


def qcut_codes(df: DataFrame, column: str, q: int = 3, edges: Sequence[float] | None = None,
               name: str = "code") -> DataFrame:
    """Add right-closed quantile codes 0..q−1 (minimum in 0); edges fitted on ``df``."""
    if edges is None:
        edges = inner_edges(df, column, q)
    if edges is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    return df.withColumn(name, right_closed_code(F.col(column), edges))


def label_of(code: Column, labels: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), code + 1)


def quantile_labels(df: DataFrame, column: str = "golden_score", bins: int = 5) -> DataFrame:
    """Dashboard labels: right-closed quantile bins, the first label at the lowest scores."""
    if bins not in DASHBOARD_LABELS:
        raise ValueError("bins must be 3, 4 or 5")
    edges = inner_edges(df, column, bins)
    if edges is None:
        return df.withColumn("bin", F.lit(None).cast("int")).withColumn("label", F.lit(None).cast("string"))
    code = right_closed_code(F.col(column), edges)
    return df.withColumn("bin", code).withColumn("label", label_of(F.col("bin"), DASHBOARD_LABELS[bins]))


def quintile_thresholds(df: DataFrame, column: str = "golden_score") -> list[float | None]:
    return quantile_dict(df, column, [0.2, 0.4, 0.6, 0.8])[column]


def threshold_labels(df: DataFrame, column: str = "golden_score") -> DataFrame:
    """Notebook labels: left-closed quintiles, 'Very Close' at the highest scores.

    A score equal to a threshold takes the higher label. The thresholds are
    repeated on every row as t20..t80.
    """
    t = quintile_thresholds(df, column)
    out = df
    for name, val in zip(["t20", "t40", "t60", "t80"], t):
        out = out.withColumn(name, F.lit(val).cast("double"))
    if any(v is None for v in t):
        return out.withColumn("label", F.lit(None).cast("string"))
    code = left_closed_code(F.col(column), t)
    return out.withColumn("label", label_of(code, NOTEBOOK_LABELS))


def label_binarize(df: DataFrame, label: str, classes: Sequence[str], key: str = "id") -> DataFrame:
    """One row per row and class with a 0/1 indicator of the row's label."""
    arr = F.array(*[F.lit(c) for c in classes])
    return df.select(key, label, F.explode(arr).alias("class")).select(
        key, "class", (F.col(label) == F.col("class")).cast("int").alias("indicator"))
