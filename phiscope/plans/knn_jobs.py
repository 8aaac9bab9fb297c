"""Neighbour tab: distance-weighted k-nearest-neighbour classifier of score terciles.

Rows are those with a score; the class is the score's tercile code. Inputs
are three ratios (imputed, standardised) and one-hot race and gender, all
fitted on training rows of a stratified 25% hold-out split. The grid search
tunes k and the numeric imputer by four-fold stratified cross-validation on
balanced accuracy; each fold and imputer is one search problem, and all of
them run in the same Spark jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.operators import features, knn
from phiscope.operators import splits as split_ops
from phiscope.operators.metrics import balanced_accuracy_value
from phiscope.plans.cohorts import tercile_rows
from phiscope.session import kept
from phiscope.sources.tables import measurements

SEED = 42
TEST_FRACTION = 0.25
FOLDS = 4
K_GRID = list(range(1, 20, 2))
STRATEGIES = ["mean", "median"]
CLASSES = 3
COLUMNS = ["id", "class", "face_ratio", "mouth_nose_ratio", "eye_ratio", "race", "gender"]


def split_rows(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    rows = tercile_rows(measurements(spark, base_dir)).select(*COLUMNS)
    return kept(split_ops.stratified_split(rows, "class", TEST_FRACTION, seed), "split")


def preprocessed(rows: DataFrame, strategy: str) -> DataFrame:
    """Features of every row, fitted on the training rows (problem 0)."""
    train = rows.where(F.col("split") == "train").withColumn("_set", F.lit(0))
    params = features.fit_preprocess(train, strategy)
    return features.apply_preprocess(rows.withColumn("_set", F.lit(0)), params).drop("_set")


def preprocess_query(spark: SparkSession, base_dir: str, strategy: str = "mean") -> DataFrame:
    """The classifier's feature vector per row, with its split."""
    return preprocessed(split_rows(spark, base_dir), strategy).select("id", "split", "features")


def _neighbours(feats: DataFrame, k: int, answer: Column, exact: bool = True) -> DataFrame:
    train = feats.where(F.col("split") == "train").select(
        F.lit(0).alias("problem"), F.col("id").alias("tid"), F.col("class").alias("cls"), F.col("features").alias("x"))
    query = feats.where(F.col("split") == "test").select(
        F.lit(0).alias("problem"), F.col("id").alias("qid"), F.col("features").alias("x"))
    return knn.nearest_lists(train, query, k, exact, answer)


def classify(spark: SparkSession, base_dir: str, k: int = 5, strategy: str = "mean",
             exact: bool = True) -> DataFrame:
    """Predicted tercile of every test row from its k nearest training rows."""
    rows = split_rows(spark, base_dir)
    feats = kept(preprocessed(rows, strategy), "features")
    pred = _neighbours(feats, k, knn.winner("near", k, CLASSES).alias("predicted"), exact)
    test = feats.where(F.col("split") == "test").select("id", F.col("class").alias("actual"))
    return test.join(pred.select(F.col("qid").alias("id"), "predicted"), "id", "left")


def classify_approx(spark: SparkSession, base_dir: str, k: int = 5, strategy: str = "mean") -> DataFrame:
    """As :func:`classify`, searching only each row's grid neighbourhood."""
    return classify(spark, base_dir, k, strategy, exact=False)


def grid_scores(rows: DataFrame, seed: int = SEED) -> list[tuple]:
    """[(k, strategy, mean_score, std_score)] over the stratified folds of the training rows."""
    spark = rows.sparkSession
    train = split_ops.cv_folds(rows.where(F.col("split") == "train"), FOLDS, seed, by=["class"])
    train = kept(train, "folds")
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    sets = train.withColumn("_set", F.explode(others))
    feats = []
    for si, strategy in enumerate(STRATEGIES):
        params = features.fit_preprocess(sets, strategy)
        params = params.withColumn("_set", F.col("_set") * len(STRATEGIES) + si)
        tr = sets.withColumn("_set", F.col("_set") * len(STRATEGIES) + si)
        te = train.withColumn("_set", F.col("fold") * len(STRATEGIES) + si)
        feats.append(features.apply_preprocess(tr, params).withColumn("_role", F.lit("train")))
        feats.append(features.apply_preprocess(te, params).withColumn("_role", F.lit("test")))
    allf = feats[0]
    for f in feats[1:]:
        allf = allf.unionByName(f)
    allf = allf.select(F.col("_set").cast("int").alias("problem"), "id", "class", "features", "_role")
    allf = kept(allf, "fold_features")
    t = allf.where(F.col("_role") == "train").select("problem", F.col("id").alias("tid"),
                                                     F.col("class").alias("cls"), F.col("features").alias("x"))
    q = allf.where(F.col("_role") == "test").select("problem", F.col("id").alias("qid"), F.col("features").alias("x"))
    truth = allf.where(F.col("_role") == "test").select("problem", F.col("id").alias("qid"), F.col("class").alias("truth"))
    winners = F.array(*[F.struct(F.lit(k).alias("k"), knn.winner("near", k, CLASSES).alias("predicted")) for k in K_GRID])
    preds = knn.nearest_lists(t, q, max(K_GRID), answer=winners.alias("winners"))
    counts = preds.join(knn.fresh_columns(truth), ["problem", "qid"]).select(
        "problem", "truth", F.inline("winners")).groupBy("problem", "k", "truth", "predicted").count().collect()
    table: dict = {}
    for r in counts:
        table.setdefault((r["problem"], r["k"]), {})[(r["truth"], r["predicted"])] = r["count"]
    out = []
    for k in K_GRID:
        for si, strategy in enumerate(STRATEGIES):
            scores = [balanced_accuracy_value(table.get((f * len(STRATEGIES) + si, k), {}))[1] or 0.0
                      for f in range(FOLDS)]
            mean = sum(scores) / FOLDS
            std = math.sqrt(sum((s - mean) ** 2 for s in scores) / FOLDS)
            out.append((k, strategy, mean, std))
    return out


def ranked_grid(scores: list[tuple]) -> list[tuple]:
    """Rank 1 = highest mean score, ties to the earlier candidate in grid order."""
    order = sorted(range(len(scores)), key=lambda i: (-scores[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(*s, rank[i], rank[i] == 1) for i, s in enumerate(scores)]


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and std of fold balanced accuracy for k = 1, 3, ..., 19 × {mean, median}."""
    rows = split_rows(spark, base_dir)
    return spark.createDataFrame(ranked_grid(grid_scores(rows)),
                                 "k int, strategy string, mean_score double, std_score double, rank int, best boolean")


def report(spark: SparkSession, base_dir: str, k_requested: int | None = None) -> DataFrame:
    """Best (k, imputer) from the grid search, refitted on all training rows, and a
    requested k, each with test accuracy and balanced accuracy."""
    rows = split_rows(spark, base_dir)
    grid = ranked_grid(grid_scores(rows))
    best_k, best_strategy = next((g[0], g[1]) for g in grid if g[5])
    k_req = best_k if k_requested is None else k_requested
    feats = kept(preprocessed(rows, best_strategy), "features")
    sources = {"best": best_k, "requested": k_req}
    winners = F.struct(*[knn.winner("near", k, CLASSES).alias(source) for source, k in sources.items()]).alias("winners")
    neigh = _neighbours(feats, max(sources.values()), winners)
    truth = feats.where(F.col("split") == "test").select(F.col("id").alias("qid"), F.col("class").alias("truth"))
    out = []
    for source, k in sources.items():
        pred = neigh.select("qid", F.col(f"winners.{source}").alias("predicted")).join(knn.fresh_columns(truth), "qid")
        counts = {(r[0], r[1]): r[2] for r in pred.groupBy("truth", "predicted").count().collect()}
        n = sum(counts.values())
        acc = sum(v for (t, p), v in counts.items() if t == p) / n if n else None
        out += [(source, "k", float(k)), (source, "accuracy", acc),
                (source, "balanced_accuracy", balanced_accuracy_value(counts)[1])]
    return spark.createDataFrame(out, "k_source string, metric string, value double")
