"""Principal components of standardised columns.

The covariance is one distributed aggregate (d×d numbers); the eigen
decomposition runs on the driver; scores are plain column expressions.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phiscope.operators.cleaning import complete_rows
from phiscope.operators.stats import standardized_covariance

#: Eigenvalues smaller than this in magnitude are reported as 0.
EIGEN_FLOOR = 1e-12


def fit(df: DataFrame, columns: Sequence[str]) -> dict:
    """Means, population σ, eigenvalues (descending) and sign-fixed unit eigenvectors.

    Each eigenvector's largest-magnitude entry is made positive (first entry
    on ties), so components are stable across runs.
    """
    kept = df.where(complete_rows(columns))
    row = kept.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    n, cov = standardized_covariance(kept, columns)
    d = len(columns)
    if n < 2:
        return {"n": n, "columns": list(columns), "mean": [None] * d, "sd": [1.0] * d,
                "values": [None] * d, "vectors": np.full((d, d), np.nan)}
    vals, vecs = np.linalg.eigh(np.array(cov, dtype=float))
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for k in range(d):
        v = vecs[:, k]
        top = int(np.argmax(np.abs(v) >= np.abs(v).max() - 1e-15))
        if v[top] < 0:
            vecs[:, k] = -v
    vals = np.where(np.abs(vals) < EIGEN_FLOOR, 0.0, vals)
    means = [row[f"m{i}"] for i in range(d)]
    sds = [row[f"s{i}"] if row[f"s{i}"] else None for i in range(d)]
    return {"n": n, "columns": list(columns), "mean": means, "sd": sds, "values": vals.tolist(),
            "vectors": vecs}


def standardized(model: dict, i: int) -> Column:
    c = model["columns"][i]
    sd = model["sd"][i]
    if sd is None:
        return F.lit(0.0)
    return (F.col(c) - F.lit(model["mean"][i])) / F.lit(sd)


def score(model: dict, k: int) -> Column:
    """Score on component k (0-based) of a row: its standardised values times the eigenvector."""
    terms = [standardized(model, i) * F.lit(float(model["vectors"][i, k])) for i in range(len(model["columns"]))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def components(model: dict) -> list[tuple[int, str, float, float]]:
    """(component 1..d, feature, eigenvalue, entry) rows."""
    out = []
    for k, lam in enumerate(model["values"]):
        for i, c in enumerate(model["columns"]):
            entry = model["vectors"][i, k]
            out.append((k + 1, c, lam, None if lam is None or math.isnan(entry) else float(entry)))
    return out


def loadings(df: DataFrame, model: dict, n_components: int = 2) -> list[tuple[str, int, float, float]]:
    """(feature, component, loading, biplot vector) for the first components.

    Both are null without two complete rows. loading = entry·√max(λ, 0); vector = loading·0.8·m, where m is the larger
    of the largest component-1 and component-2 scores of the complete rows.
    """
    kept = df.where(complete_rows(model["columns"]))
    mx = kept.agg(*[F.max(score(model, k)).alias(f"s{k}") for k in range(n_components)]).first()
    m = max((mx[f"s{k}"] for k in range(n_components) if mx[f"s{k}"] is not None), default=None)
    out = []
    for i, c in enumerate(model["columns"]):
        for k in range(n_components):
            lam = model["values"][k]
            if m is None or lam is None or math.isnan(lam):  # fewer than two complete rows
                out.append((c, k + 1, None, None))
                continue
            load = float(model["vectors"][i, k]) * math.sqrt(max(lam, 0.0))
            out.append((c, k + 1, load, load * 0.8 * m))
    return out
