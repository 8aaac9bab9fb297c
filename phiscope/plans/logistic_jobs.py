"""Logistic tab: bin the score into 3 to 5 labels and fit a multinomial model.

Rows are successful measurements with width, height and score. Inputs are
five size-free ratios (NULLs filled with the median over these rows) and
normalised gender indicators, all standardised with training statistics
from a seeded 20% hold-out split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.functions.text import normalize_category
from phiscope.operators import binning, features, logistic, metrics
from phiscope.operators import splits as split_ops
from phiscope.operators.ranks import quantile_dict
from phiscope.plans.cohorts import success_rows
from phiscope.sources.tables import measurements

RATIOS = ["face_ratio", "nose_to_face_ratio", "mouth_to_face_ratio", "mouth_nose_ratio", "eye_ratio"]
SEED = 42
TEST_FRACTION = 0.2


@dataclass
class LogisticSetup:
    rows: DataFrame
    feature_cols: list
    model: dict


def prepare(spark: SparkSession, base_dir: str, bins: int = 5, seed: int = SEED) -> LogisticSetup:
    rows = success_rows(measurements(spark, base_dir))
    rows = binning.quantile_labels(rows, "golden_score", bins)
    rows = features.relative_ratios(rows).withColumn("gender", normalize_category("gender"))
    medians = quantile_dict(rows, RATIOS, [0.5])
    rows = features.impute_numeric(rows, RATIOS, {c: medians[c][0] for c in RATIOS})
    levels = features.levels(rows, "gender")
    # numbered columns: a level may hold any characters, which only the features' names repeat
    dummies = {f"gender__{i}": F.when(F.col("gender") == F.lit(lv), 1.0).otherwise(0.0) for i, lv in enumerate(levels)}
    rows = rows.withColumns(dummies)
    names = RATIOS + [f"gender_{lv}" for lv in levels]
    cols = RATIOS + list(dummies)
    rows = split_ops.train_test_split(rows.select("id", "label", *cols), TEST_FRACTION, seed).checkpoint(eager=True)
    stats = features.fit_scaler(rows.where(F.col("split") == "train"), cols)
    rows = features.standard_scale(rows, cols, stats)
    model = logistic.fit(rows.where(F.col("split") == "train"), cols, "label", names=names)
    return LogisticSetup(rows, cols, model)


def coefficients(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """Coefficient per (class, feature), intercepts included."""
    setup = prepare(spark, base_dir, bins)
    return spark.createDataFrame(logistic.coefficient_rows(setup.model),
                                 "class string, feature string, coefficient double")


def _scored(setup: LogisticSetup) -> DataFrame:
    probs = logistic.probabilities(setup.model)
    out = setup.rows.withColumn("probabilities", probs)
    return out.withColumn("predicted", logistic.predicted_class(setup.model, F.col("probabilities")))


def predictions(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """Class probabilities and predicted class for every row, train and test."""
    return _scored(prepare(spark, base_dir, bins)).select("id", "split", "probabilities", "predicted")


def importance(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """Features ranked by mean absolute coefficient across classes."""
    setup = prepare(spark, base_dir, bins)
    return spark.createDataFrame(logistic.importance(setup.model), "feature string, importance double, rank int")


def transposed_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coefficient table with a row per feature and a column per score label, intercepts left out."""
    setup = prepare(spark, base_dir)
    table = spark.createDataFrame(logistic.coefficient_rows(setup.model), "class string, feature string, value double")
    labels = ["Very Close", "Close", "Moderate", "Far", "Very Far"]
    wide = table.where(F.col("feature").isin(setup.model["features"])).groupBy("feature").pivot("class", labels).agg(F.first("value"))
    return wide.toDF("feature", *[label.lower().replace(" ", "_") for label in labels])


def roc_curves(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """ROC points and area on the test rows, per score label and over all (row, label) pairs as 'micro'."""
    setup = prepare(spark, base_dir, bins)
    names = F.array(*[F.lit(c) for c in setup.model["classes"]]).cast("array<string>")
    scored = _scored(setup).where(F.col("split") == "test").select("label", F.posexplode("probabilities").alias("k", "score"))
    name = F.get(names, F.col("k"))
    pairs = scored.select(F.explode(F.array(name, F.lit("micro"))).alias("class"),
                          (F.col("label") == name).cast("int").alias("y"), "score").checkpoint(eager=True)
    areas = metrics.roc_auc(pairs, ["class"], "y", "score").select("class", "auc")
    return metrics.roc_points(pairs, ["class"], "y", "score").join(areas, "class")


def report(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """Long form (section, class, key, value): accuracy, confusion counts,
    ROC points, per-class and averaged AUC, and coefficients."""
    setup = prepare(spark, base_dir, bins)
    # Scored rows feed several metrics; materialise them once.
    scored = _scored(setup).select("id", "split", "label", "probabilities", "predicted").checkpoint(eager=True)
    classes = setup.model["classes"]
    test = scored.where(F.col("split") == "test")
    parts = []
    acc = scored.groupBy("split").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("v"))
    parts.append(acc.select(F.lit("accuracy").alias("section"), F.lit(None).cast("string").alias("class"),
                            F.col("split").alias("key"), F.col("v").alias("value")))
    conf = metrics.confusion_matrix(test, "label", "predicted", classes)
    parts.append(conf.select(F.lit("confusion").alias("section"), F.col("truth").alias("class"),
                             F.col("predicted").alias("key"), F.col("count").cast("double").alias("value")))
    names = F.array(*[F.lit(c) for c in classes]).cast("array<string>")
    pairs = test.select("label", F.posexplode("probabilities").alias("k", "score")).select(
        F.element_at(names, F.col("k") + 1).alias("class"),
        (F.col("label") == F.element_at(names, F.col("k") + 1)).cast("int").alias("y"), "score")
    roc = metrics.roc_points(pairs, ["class"], "y", "score")
    parts.append(roc.select(F.lit("roc_fpr").alias("section"), "class",
                            F.col("step").cast("string").alias("key"), F.col("fpr").alias("value")))
    parts.append(roc.select(F.lit("roc_tpr").alias("section"), "class",
                            F.col("step").cast("string").alias("key"), F.col("tpr").alias("value")))
    auc = metrics.roc_auc(pairs, ["class"], "y", "score")
    parts.append(auc.select(F.lit("auc").alias("section"), "class", F.lit("class").alias("key"),
                            F.col("auc").alias("value")))
    micro = metrics.roc_auc(pairs, [], "y", "score")
    parts.append(micro.select(F.lit("auc").alias("section"), F.lit(None).cast("string").alias("class"),
                              F.lit("micro").alias("key"), F.col("auc").alias("value")))
    coef = spark.createDataFrame(logistic.coefficient_rows(setup.model), "class string, key string, value double")
    parts.append(coef.select(F.lit("coefficient").alias("section"), "class", "key", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
