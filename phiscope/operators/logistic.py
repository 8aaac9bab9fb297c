"""Multinomial logistic regression with an L2 penalty, fitted by Newton steps.

The objective is Σ −log softmax(W·x + c)_y + ‖W‖²/(2C) over training rows,
intercepts unpenalised; they are centred to sum to zero. Each step takes one pass:
tasks sum the gradient and the second derivatives of their rows, so what reaches
the driver depends on the numbers of features and classes only. Predictions are
plain column expressions over the fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest change of a coefficient at which the fit has converged.
TOLERANCE = 1e-10
MAX_STEPS = 100
_ROWS = 4096


def _derivatives(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Loss, gradient and second derivatives of a task's rows (class y, inputs x), as numbered sums."""
    classes, width = weights.shape
    total = np.zeros(1 + classes * width + (classes * width) ** 2)
    loss, gradient, second = np.split(total, [1, 1 + classes * width])
    gradient, second = gradient.reshape(classes, width), second.reshape(classes, width, classes, width)
    for batch in batches:
        inputs = batch.column("x").flatten().to_numpy().reshape(-1, width - 1)
        labels = batch.column("y").to_numpy()
        for i in range(0, len(labels), _ROWS):
            y = labels[i:i + _ROWS]
            x = np.column_stack([inputs[i:i + _ROWS], np.ones(len(y))])
            z = x @ weights.T
            z -= z.max(axis=1, keepdims=True)
            log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
            p = np.exp(log_p)
            loss -= log_p[np.arange(len(y)), y].sum()
            gradient += (p - (y[:, None] == np.arange(classes))).T @ x
            for k in range(classes):
                for j in range(classes):
                    second[k, :, j] += (x * (p[:, k] * ((k == j) - p[:, j]))[:, None]).T @ x
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])


def fit(train: DataFrame, feature_cols: Sequence[str], label: str, C: float = 1.0, names: Sequence[str] | None = None) -> dict:
    """Fit on ``train``; classes are the labels present there, sorted alphabetically.

    ``names`` are the features' names in results, if the columns have others. No rows give no classes.
    """
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    size, width = len(classes), len(feature_cols) + 1
    weights = np.zeros((size, width))
    y = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1 if classes else F.lit(0).cast("long")
    rows = train.select(y.alias("y"), F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("x"))
    penalty = np.append(np.full(width - 1, 1.0 / C), 0.0)
    step, last = np.zeros_like(weights), np.inf
    for _ in range(MAX_STEPS if size > 1 else 0):
        sums = rows.mapInArrow(lambda batches, at=weights + step: _derivatives(batches, at), "at long, part double")
        parts = np.zeros(1 + size * width + (size * width) ** 2)
        for at, part in sums.groupBy("at").agg(F.sum("part")).collect():
            parts[at] = part
        loss = parts[0] + ((weights + step) ** 2 * penalty).sum() / 2
        if loss > last + 1e-9 * abs(last):
            step /= 2
            continue
        weights, last = weights + step, loss
        gradient = parts[1:1 + size * width] + (weights * penalty).ravel()
        second = parts[1 + size * width:].reshape(size * width, -1) + np.diag(np.tile(penalty, size))
        # moving all intercepts together changes nothing, so the shortest solution keeps their sum at zero
        step = -np.linalg.lstsq(second, gradient, rcond=1e-12)[0].reshape(size, width)
        if np.abs(step).max() <= TOLERANCE:
            break
    return {"classes": classes, "columns": list(feature_cols), "features": list(names or feature_cols),
            "W": weights[:, :-1], "c": weights[:, -1]}


def logits(model: dict) -> list[Column]:
    out = []
    for k in range(len(model["classes"])):
        z = F.lit(float(model["c"][k]))
        for j, f in enumerate(model["columns"]):
            z = z + F.lit(float(model["W"][k, j])) * F.col(f)
        out.append(z)
    return out


def probabilities(model: dict) -> Column:
    """Softmax over classes in alphabetical order (shifted by the max for stability)."""
    z = logits(model)
    if not z:
        return F.lit(None).cast("array<double>")
    top = F.greatest(*z) if len(z) > 1 else z[0]
    ez = [F.exp(zk - top) for zk in z]
    total = ez[0]
    for e in ez[1:]:
        total = total + e
    return F.array(*[e / total for e in ez])


def predicted_class(model: dict, probs: Column) -> Column:
    """Class with the largest probability, ties to the first alphabetically."""
    names = F.array(*[F.lit(c) for c in model["classes"]]).cast("array<string>")
    return F.element_at(names, F.array_position(probs, F.array_max(probs)).cast("int"))


def coefficient_rows(model: dict) -> list[tuple[str, str, float]]:
    rows = []
    for k, cls in enumerate(model["classes"]):
        for j, f in enumerate(model["features"]):
            rows.append((cls, f, float(model["W"][k, j])))
        rows.append((cls, "intercept", float(model["c"][k])))
    return rows


def importance(model: dict) -> list[tuple[str, float, int]]:
    """Features by mean absolute coefficient over classes; rank 1 is the largest."""
    if not model["classes"]:
        return []
    imp = [(f, float(np.mean(np.abs(model["W"][:, j])))) for j, f in enumerate(model["features"])]
    imp.sort(key=lambda t: (-t[1], t[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(imp)]
