"""Regression tab: one-feature least squares and cross-validated ridge on face lengths.

Rows are successful measurements with the score and all four lengths; a
seeded 25% hold-out is the test set. Ridge uses lengths standardised with
training statistics (fitted once, outside the folds) and picks its penalty by
five-fold cross-validated R² computed from per-fold moments in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.operators import features, regression
from phiscope.operators import splits as split_ops
from phiscope.plans.cohorts import regression_rows
from phiscope.sources.tables import SIZE, measurements

TARGET = "golden_score"
SEED = 42
TEST_FRACTION = 0.25
FOLDS = 5


@dataclass
class RegressionSetup:
    rows: DataFrame          # id, score, lengths, z_lengths, split
    scaler: dict
    target_mean: float | None


def prepare(spark: SparkSession, base_dir: str, seed: int = SEED) -> RegressionSetup:
    rows = regression_rows(measurements(spark, base_dir)).select("id", TARGET, *SIZE)
    rows = split_ops.train_test_split(rows, TEST_FRACTION, seed).checkpoint(eager=True)
    fit = features.fit_scaler(rows.where(F.col("split") == "train"), SIZE + [TARGET])
    scaler = {c: fit[c] for c in SIZE}
    rows = features.standard_scale(rows, SIZE, scaler, prefix="z_")
    return RegressionSetup(rows, scaler, fit[TARGET][0])


def _z() -> list[str]:
    return [f"z_{c}" for c in SIZE]


def ridge_search(setup: RegressionSetup, seed: int = SEED) -> tuple[list, dict]:
    """Cross-validated R² per penalty, and the per-fold moments it came from."""
    train = setup.rows.where(F.col("split") == "train")
    folded = split_ops.cv_folds(train, FOLDS, seed)
    moms = regression.moments_by(folded, _z(), TARGET, by="fold", shift=setup.target_mean or 0.0)
    return regression.ridge_cv(moms), moms


def ridge_model(setup: RegressionSetup, alpha: float | None = None, seed: int = SEED):
    """(alpha, weights, intercept): the given penalty, or the cross-validated one.

    Without training rows all are None.
    """
    if alpha is None:
        cv, moms = ridge_search(setup, seed)
        alpha = regression.best_alpha(cv)[1]
        total = None
        for m in moms.values():
            total = m if total is None else total + m
    else:
        train = setup.rows.where(F.col("split") == "train")
        total = regression.moments_by(train, _z(), TARGET, shift=setup.target_mean or 0.0)[None]
    if total is None or not total.n:
        return None, [None] * len(SIZE), None
    w, b = regression.ridge_solve(total, alpha)
    return alpha, w.tolist(), b


def _linear(w: list, b: float | None, cols: list[str]):
    if b is None:
        return F.lit(None).cast("double")
    expr = F.lit(b)
    for wi, c in zip(w, cols):
        expr = expr + F.lit(wi) * F.col(c)
    return expr


def ols_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slope, intercept and training R² of the score on each face length alone."""
    setup = prepare(spark, base_dir)
    fits = regression.simple_ols(setup.rows.where(F.col("split") == "train"), SIZE, TARGET)
    return spark.createDataFrame([(f, *fits[f]) for f in SIZE],
                                 "feature string, slope double, intercept double, train_r2 double")


def ridge_fit(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients (standardised units) and intercept for a given penalty."""
    _, w, b = ridge_model(prepare(spark, base_dir), alpha)
    rows = [(f"coef_{c}", wi) for c, wi in zip(SIZE, w)] + [("intercept", b)]
    return spark.createDataFrame(rows, "term string, value double")


def ridge_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean five-fold R² for each of the 50 penalties, with the chosen one flagged."""
    cv, _ = ridge_search(prepare(spark, base_dir))
    best = regression.best_alpha(cv)[0]
    return spark.createDataFrame([(i, a, s, i == best) for i, a, s in cv],
                                 "i int, alpha double, mean_r2 double, chosen boolean")


def _predictions(setup: RegressionSetup, model: str, feature: str):
    if model == "ols":
        slope, intercept, _ = regression.simple_ols(
            setup.rows.where(F.col("split") == "train"), [feature], TARGET)[feature]
        return F.lit(intercept) + F.lit(slope) * F.col(feature)
    _, w, b = ridge_model(setup)
    return _linear(w, b, _z())


def residuals(spark: SparkSession, base_dir: str, model: str = "ols", feature: str = "face_height") -> DataFrame:
    """Per test row: actual, predicted, residual and the joint plot range."""
    setup = prepare(spark, base_dir)
    test = setup.rows.where(F.col("split") == "test").select(
        "id", F.col(TARGET).alias("actual"), _predictions(setup, model, feature).alias("predicted"))
    rng = test.agg(F.least(F.min("actual"), F.min("predicted")).alias("lo"),
                   F.greatest(F.max("actual"), F.max("predicted")).alias("hi")).first()
    return test.select("id", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"),
                       F.lit(rng["lo"]).cast("double").alias("lo"), F.lit(rng["hi"]).cast("double").alias("hi"))


def fitted_line(spark: SparkSession, base_dir: str, feature: str = "face_height", points: int = 100) -> DataFrame:
    """The one-feature fit at evenly spaced points across the feature's test range."""
    setup = prepare(spark, base_dir)
    slope, intercept, _ = regression.simple_ols(
        setup.rows.where(F.col("split") == "train"), [feature], TARGET)[feature]
    r = setup.rows.where(F.col("split") == "test").agg(F.min(feature).alias("a"), F.max(feature).alias("b")).first()
    rows = []
    if r["a"] is not None and slope is not None:
        for j in range(points):
            x = r["a"] + j * (r["b"] - r["a"]) / (points - 1)
            rows.append((j, x, intercept + slope * x))
    return spark.createDataFrame(rows, "j int, x double, y double")


def _test_metrics(setup: RegressionSetup, pred) -> tuple:
    test = setup.rows.where(F.col("split") == "test").select(
        F.col(TARGET).alias("a"), pred.alias("p"))
    return regression.held_out_metrics(test, "a", "p")


def held_out(spark: SparkSession, base_dir: str, feature: str = "face_height") -> DataFrame:
    """Test R² and RMSE of the one-feature and the ridge model."""
    setup = prepare(spark, base_dir)
    ols = _test_metrics(setup, _predictions(setup, "ols", feature))
    ridge = _test_metrics(setup, _predictions(setup, "ridge", feature))
    return spark.createDataFrame([("ols", *ols), ("ridge", *ridge)], "model string, r2 double, rmse double")


def regression_report(spark: SparkSession, base_dir: str, feature: str = "face_height") -> DataFrame:
    """Long-form report of both models: fitted terms and test metrics."""
    setup = prepare(spark, base_dir)
    slope, intercept, train_r2 = regression.simple_ols(
        setup.rows.where(F.col("split") == "train"), [feature], TARGET)[feature]
    o_r2, o_rmse = _test_metrics(setup, F.lit(intercept) + F.lit(slope) * F.col(feature))
    alpha, w, b = ridge_model(setup)
    r_r2, r_rmse = _test_metrics(setup, _linear(w, b, _z()))
    rows = [("ols", "slope", slope), ("ols", "intercept", intercept), ("ols", "train_r2", train_r2),
            ("ols", "test_r2", o_r2), ("ols", "test_rmse", o_rmse), ("ridge", "alpha", alpha)]
    rows += [("ridge", f"coef_{c}", wi) for c, wi in zip(SIZE, w)]
    rows += [("ridge", "intercept", b), ("ridge", "test_r2", r_r2), ("ridge", "test_rmse", r_rmse)]
    return spark.createDataFrame(rows, "model string, term string, value double")
