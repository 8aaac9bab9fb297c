"""Model evaluation: accuracy, balanced accuracy, confusion, report, ROC and AUC."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phiscope.operators.ordering import running_totals
from phiscope.operators.sides import sized


def accuracy(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """n and the share of rows whose prediction equals the truth (NULL when n = 0)."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("accuracy"))


def class_counts(df: DataFrame, truth: str, predicted: str) -> dict:
    """{(truth, predicted): count} — one entry per occurring pair."""
    return {(r[0], r[1]): r[2] for r in df.groupBy(truth, predicted).count().collect()}


def balanced_accuracy_value(counts: dict) -> tuple[int, float | None]:
    classes = sorted({t for t, _ in counts})
    recalls = []
    for c in classes:
        total = sum(v for (t, _), v in counts.items() if t == c)
        recalls.append(counts.get((c, c), 0) / total)
    return len(classes), (sum(recalls) / len(recalls) if recalls else None)


def balanced_accuracy(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Plain mean of per-class recall over the classes present in the truth."""
    k, value = balanced_accuracy_value(class_counts(df, truth, predicted))
    return df.sparkSession.createDataFrame([(k, value)], "classes int, balanced_accuracy double")


def confusion_matrix(df: DataFrame, truth: str, predicted: str, classes: Sequence) -> DataFrame:
    """Dense true × predicted counts over the given classes, zeros included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(truth).alias("truth"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    dtype = df.schema[truth].dataType.simpleString()
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], f"truth {dtype}, predicted {dtype}")
    return grid.join(counts, ["truth", "predicted"], "left").select(
        "truth", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_report(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted rows.

    A ratio with a zero denominator is 0.
    """
    counts = class_counts(df, truth, predicted)
    classes = sorted({t for t, _ in counts} | {p for _, p in counts})
    total = sum(counts.values())
    rows = []
    per = []
    for c in classes:
        tp = counts.get((c, c), 0)
        pred = sum(v for (_, p), v in counts.items() if p == c)
        sup = sum(v for (t, _), v in counts.items() if t == c)
        p = tp / pred if pred else 0.0
        r = tp / sup if sup else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        per.append((p, r, f, sup))
        rows.append((str(c), p, r, f, sup))
    correct = sum(counts.get((c, c), 0) for c in classes)
    acc = correct / total if total else 0.0
    rows.append(("accuracy", None, None, acc, total))
    k = len(per)
    macro = [sum(x[i] for x in per) / k if k else 0.0 for i in range(3)]
    weighted = [sum(x[i] * x[3] for x in per) / total if total else 0.0 for i in range(3)]
    rows.append(("macro avg", *macro, total))
    rows.append(("weighted avg", *weighted, total))
    return df.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support bigint")


def _score_groups(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score.

    Callers checkpoint it: the running totals read it several times.
    """
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))


def roc_points(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """ROC points per group, thinned of collinear points and starting at (0, 0).

    ``label`` is 0/1. For each distinct score (descending) tp and fp count the
    rows scoring at least that much. Returns ``(*by, step, threshold, fpr, tpr)``;
    groups without positives or negatives have no rows.
    """
    grouped = _score_groups(df, by, label, score).checkpoint(eager=True)
    run = running_totals(grouped, by, "score", ["pos", "neg"])
    totals = grouped.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).checkpoint(eager=True)
    run = run.join(sized(totals, totals.count()), list(by)).where((F.col("P") > 0) & (F.col("N") > 0))
    same = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    collinear = (F.col("step") > 0) & F.coalesce(same, F.lit(False))
    kept = run.where(~collinear).withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"})
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by, F.lit(float("inf")).alias("score"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"), "P", "N")
    points = origin.unionByName(kept.select(*by, "score", "tp", "fp", "P", "N"))
    ordered = running_totals(points.withColumn("_one", F.lit(1)), by, "score", ["_one"])
    return ordered.select(*by, F.col("step").cast("int").alias("step"), F.col("score").alias("threshold"),
                          (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))


def roc_auc(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Trapezoid area under each group's ROC curve (ties count one half).

    Per distinct score s with pos_s positives and neg_s negatives, the area
    adds neg_s·(positives scoring above s + pos_s/2); divided by P·N.
    Returns ``(*by, auc)`` with NULL when a group lacks positives or negatives.
    """
    grouped = _score_groups(df, by, label, score).checkpoint(eager=True)
    run = running_totals(grouped, by, "score", ["pos"])
    part = (F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0))
    agg = run.groupBy(*by).agg(F.sum(part).alias("_a"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                  F.col("_a") / (F.col("P") * F.col("N"))).alias("auc"))


def one_vs_rest(df: DataFrame, truth: str, scores: str, n_classes: int) -> DataFrame:
    """Explode per class c: label = (truth == c), score = scores[c]."""
    return df.select(truth, scores, F.posexplode(scores).alias("class", "_s")).select(
        F.col("class").cast("int").alias("class"), (F.col(truth) == F.col("class")).cast("int").alias("label"),
        F.col("_s").alias("score"))
