"""Least squares and ridge regression from distributed moments.

One aggregate gathers the sufficient statistics (counts, sums, cross
products) per fold; every fit, every penalty and every held-out score is then
a d×d computation on the driver. The target is shifted by a rough centre
before summing, so squares do not lose precision to a large mean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Penalties searched by the cross-validated ridge: 10^(−3 + 6i/49), i = 0..49.
RIDGE_ALPHAS = [10 ** (-3 + 6 * i / 49) for i in range(50)]


@dataclass
class Moments:
    """Sufficient statistics of (X, y): n, Σx, Σxxᵀ, Σxy, Σy, Σy² (y shifted by ``shift``)."""
    n: float
    sx: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    sy: float
    syy: float
    shift: float = 0.0

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sxx + o.sxx, self.sxy + o.sxy,
                       self.sy + o.sy, self.syy + o.syy, self.shift)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sxx - o.sxx, self.sxy - o.sxy,
                       self.sy - o.sy, self.syy - o.syy, self.shift)


def moments_by(df: DataFrame, features: Sequence[str], target: str, by: str | None = None,
               shift: float = 0.0) -> dict:
    """Moments per value of ``by`` (or one entry under None) in one aggregate."""
    d = len(features)
    y = F.col(target) - F.lit(shift)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(f).alias(f"sx{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(f) * y).alias(f"sxy{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"sxx{i}_{j}")
             for i in range(d) for j in range(i, d)]
    grouped = df.groupBy(by) if by else df.groupBy()
    out = {}
    for r in grouped.agg(*aggs).collect():
        sxx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"] or 0.0
        out[r[by] if by else None] = Moments(
            float(r["n"]), np.array([r[f"sx{i}"] or 0.0 for i in range(d)]), sxx,
            np.array([r[f"sxy{i}"] or 0.0 for i in range(d)]), r["sy"] or 0.0, r["syy"] or 0.0, shift)
    return out


def ridge_solve(m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising Σ(y − b − x·w)² + α‖w‖² (intercept free)."""
    mx = m.sx / m.n
    my = m.sy / m.n
    cxx = m.sxx - m.n * np.outer(mx, mx)
    cxy = m.sxy - m.n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    b = my - mx @ w + m.shift
    return w, float(b)


def sse(m: Moments, w: np.ndarray, b: float) -> float:
    """Σ(y − b − x·w)² over the rows summarised by ``m``."""
    b0 = b - m.shift
    return float(m.syy - 2 * b0 * m.sy - 2 * w @ m.sxy + m.n * b0 * b0 + 2 * b0 * (w @ m.sx) + w @ m.sxx @ w)


def sst(m: Moments) -> float:
    return float(m.syy - m.sy * m.sy / m.n)


def r2(m: Moments, w: np.ndarray, b: float) -> float:
    total = sst(m)
    err = sse(m, w, b)
    if total <= 0:
        return 1.0 if err <= 0 else 0.0
    return 1.0 - err / total


def ridge_cv(folds: dict, alphas: Sequence[float] = RIDGE_ALPHAS) -> list[tuple[int, float, float | None]]:
    """Mean held-out R² per penalty from per-fold moments: [(i, alpha, mean_r2)], None with fewer than two folds."""
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    out = []
    for i, a in enumerate(alphas):
        scores = []
        for m in folds.values() if len(folds) > 1 else ():
            w, b = ridge_solve(total - m, a)
            scores.append(r2(m, w, b))
        out.append((i, a, float(np.mean(scores)) if scores else None))
    return out


def best_alpha(cv: list[tuple[int, float, float]]) -> tuple[int, float]:
    """Largest mean R², ties to the smaller penalty."""
    i, a, _ = max(cv, key=lambda t: (t[2] or 0.0, -t[1]))
    return i, a


def simple_ols(df: DataFrame, features: Sequence[str], target: str) -> dict:
    """Per feature: slope, intercept and training R² of y on that feature alone.

    A constant feature gives slope 0 and the mean as intercept; with SST = 0
    the R² is 1 when the fit is exact, else 0.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("my"), F.var_pop(target).alias("vy")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.var_pop(f).alias(f"v{i}"), F.covar_pop(f, target).alias(f"c{i}")]
    r = df.agg(*aggs).first()
    out = {}
    for i, f in enumerate(features):
        vx, c, vy = r[f"v{i}"], r[f"c{i}"], r["vy"]
        if r["n"] == 0:
            out[f] = (None, None, None)
            continue
        slope = c / vx if vx else 0.0
        intercept = r["my"] - slope * r[f"m{i}"]
        explained = slope * c
        if not vy:
            fit = 1.0
        else:
            fit = min(1.0, max(explained / vy, 0.0)) if vx else 0.0
        out[f] = (slope, intercept, fit)
    return out


def held_out_metrics(df: DataFrame, actual: str, predicted: str) -> tuple[float | None, float | None]:
    """Test R² (1 − SSE/SST around the test mean; may be negative) and RMSE."""
    res = F.col(actual) - F.col(predicted)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(res * res).alias("sse"),
               F.var_pop(actual).alias("v")).first()
    if not r["n"] or r["sse"] is None:
        return None, None
    total = r["v"] * r["n"]
    score = (1.0 if r["sse"] == 0 else 0.0) if total == 0 else 1.0 - r["sse"] / total
    return score, math.sqrt(r["sse"] / r["n"])
