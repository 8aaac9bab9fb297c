"""The dashboard's start-up: load the cohort table and fit its models once.

Fits the cross-validated ridge model, runs the neighbour grid search and fits
the five-bin logistic model, and reports what the tabs need first as
(model, metric, value) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.operators import regression
from phiscope.plans import knn_jobs, logistic_jobs, regression_jobs


def startup(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = []
    setup = regression_jobs.prepare(spark, base_dir)
    alpha, w, b = regression_jobs.ridge_model(setup)
    r2, rmse = regression_jobs._test_metrics(setup, regression_jobs._linear(w, b, regression_jobs._z()))
    rows += [("ridge", "alpha", alpha), ("ridge", "test_r2", r2), ("ridge", "test_rmse", rmse)]
    grid = knn_jobs.ranked_grid(knn_jobs.grid_scores(knn_jobs.split_rows(spark, base_dir)))
    best = next(g for g in grid if g[5])
    rows += [("knn", "best_k", float(best[0])), ("knn", "best_median_imputer", float(best[1] == "median")),
             ("knn", "cv_balanced_accuracy", best[2])]
    lsetup = logistic_jobs.prepare(spark, base_dir, 5)
    scored = logistic_jobs._scored(lsetup)
    acc = {r["split"]: r["a"] for r in scored.groupBy("split").agg(
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("a")).collect()}
    rows += [("logistic", "train_accuracy", acc.get("train")), ("logistic", "test_accuracy", acc.get("test")),
             ("logistic", "classes", float(len(lsetup.model["classes"])))]
    return spark.createDataFrame(rows, "model string, metric string, value double")
