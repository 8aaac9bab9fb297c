"""Evaluation jobs on fixed predictions and scores derived from the measurement table.

Predictions: score terciles as truth against mouth-nose-ratio terciles.
Scores: a softmax of fixed linear weights of two ratios over three classes.
Both come from :mod:`phiscope.plans.cohorts` and exercise the metrics on
every row of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.operators import metrics
from phiscope.plans.cohorts import fixed_predictions, fixed_scores
from phiscope.sources.tables import measurements

CLASSES = [0, 1, 2]


def tercile_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.accuracy(fixed_predictions(measurements(spark, base_dir)), "truth", "predicted")


def tercile_balanced_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.balanced_accuracy(fixed_predictions(measurements(spark, base_dir)), "truth", "predicted")


def tercile_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(fixed_predictions(measurements(spark, base_dir)), "truth", "predicted", CLASSES)


def tercile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(fixed_predictions(measurements(spark, base_dir)), "truth", "predicted")


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = metrics.one_vs_rest(fixed_scores(measurements(spark, base_dir)), "truth", "scores", len(CLASSES))
    return pairs.checkpoint(eager=True)


def class_roc_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-rest ROC points per class."""
    return metrics.roc_points(_pairs(spark, base_dir), ["class"], "label", "score")


def class_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under each class's one-vs-rest curve; every class 0..2 reported."""
    auc = metrics.roc_auc(_pairs(spark, base_dir), ["class"], "label", "score")
    grid = spark.createDataFrame([(c,) for c in CLASSES], "class int")
    return grid.join(auc, "class", "left").select("class", "auc")


def averaged_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro (all row-class pairs in one curve) and macro (mean of class areas) AUC."""
    pairs = _pairs(spark, base_dir)
    micro = metrics.roc_auc(pairs, [], "label", "score").first()
    per_class = {r["class"]: r["auc"] for r in metrics.roc_auc(pairs, ["class"], "label", "score").collect()}
    vals = [per_class.get(c) for c in CLASSES]
    macro = None if any(v is None for v in vals) else sum(vals) / len(vals)
    return spark.createDataFrame([("micro", micro["auc"] if micro else None), ("macro", macro)],
                                 "average string, auc double")


# Reference SQL (DuckDB dialect) of the fixed-prediction metrics.
_FIXED_CODES = """
WITH e AS (SELECT quantile_cont(golden_score, 1/3) AS t1, quantile_cont(golden_score, 2/3) AS t2,
                  quantile_cont(mouth_nose_ratio, 1/3) AS p1, quantile_cont(mouth_nose_ratio, 2/3) AS p2
           FROM measurements),
c AS (SELECT CAST(golden_score > t1 AS INTEGER) + CAST(golden_score > t2 AS INTEGER) AS truth,
             CAST(mouth_nose_ratio > p1 AS INTEGER) + CAST(mouth_nose_ratio > p2 AS INTEGER) AS predicted
      FROM measurements, e WHERE golden_score IS NOT NULL AND mouth_nose_ratio IS NOT NULL)
"""

TERCILE_ACCURACY_SQL = _FIXED_CODES + """
SELECT count(*) AS n, avg(CAST(truth = predicted AS DOUBLE)) AS accuracy FROM c
"""

TERCILE_CONFUSION_SQL = _FIXED_CODES + """
, g AS (SELECT t.truth, p.predicted FROM range(3) t(truth), range(3) p(predicted))
SELECT CAST(g.truth AS INTEGER) AS truth, CAST(g.predicted AS INTEGER) AS predicted,
       count(c.truth) AS count
FROM g LEFT JOIN c ON g.truth = c.truth AND g.predicted = c.predicted
GROUP BY g.truth, g.predicted
"""
