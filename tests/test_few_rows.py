import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from phiscope.operators import features, logistic, splits
from phiscope.plans import cluster_jobs, logistic_jobs, pca_jobs, regression_jobs
from phiscope.sources.tables import measurements


@pytest.fixture
def no_successes(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/measurements.parquet").where("status <> 'Success'")
    rows.write.parquet(f"{tmp_path}/measurements.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [cluster_jobs.kmeans_fit, cluster_jobs.kmeans_elbow, cluster_jobs.silhouette,
                                 cluster_jobs.cluster_profile, cluster_jobs.cluster_count_selection,
                                 cluster_jobs.kmeans_centres, cluster_jobs.score_boxes, logistic_jobs.coefficients,
                                 logistic_jobs.importance, logistic_jobs.predictions])
def test_no_complete_rows_give_no_result_rows(spark, no_successes, job):
    assert job(spark, no_successes).count() == 0


def test_loadings_without_complete_rows_are_null(spark, no_successes):
    rows = pca_jobs.loadings(spark, no_successes).collect()
    assert rows and all(r[2] is None and r[3] is None for r in rows)


@pytest.mark.parametrize("job", [regression_jobs.ridge_fit, regression_jobs.regression_report, regression_jobs.held_out])
def test_regressions_without_training_rows_are_null(spark, no_successes, job):
    rows = job(spark, no_successes).collect()
    assert rows and all(r[-1] is None for r in rows)


def test_equal_remainders_go_to_the_smaller_class():
    assert splits.class_quotas({0: 4, 1: 4, 2: 1}, 0.25) == {0: 2, 1: 1, 2: 0}


def test_constant_column_keeps_its_scale(spark):
    rows = spark.range(1000).select(F.lit(0).alias("_set"), F.lit(1.1).alias("a"), (F.col("id") * 1e-3 + 1e6).alias("b"),
                                    F.lit("x").alias("race"))
    fitted = features.fit_preprocess(rows, "mean", ["a", "b"], ["race"]).first()
    assert fitted["a__sd"] == 1.0
    assert fitted["b__sd"] == pytest.approx(np.std(np.arange(1000) * 1e-3), rel=1e-6)


def test_gender_values_may_hold_any_characters(spark, sf0001, tmp_path):
    odd = F.array(*map(F.lit, ["n.a.", "it's", "back`tick", 'quo"te', "a b"]))
    rows = spark.read.parquet(f"{sf0001}/measurements.parquet").withColumn("gender", F.get(odd, (F.col("id") % 5).cast("int")))
    rows.write.parquet(f"{tmp_path}/measurements.parquet")
    base = str(tmp_path)
    names = {r.feature for r in logistic_jobs.coefficients(spark, base).collect()}
    assert len([n for n in names if n.startswith("gender_")]) == 5 and any("." in n for n in names)
    wide = logistic_jobs.transposed_coefficients(spark, base)
    assert wide.count() == len(names) - 1
    assert logistic_jobs.predictions(spark, base).where("predicted is null").isEmpty()


def test_logistic_coefficients_minimise_the_objective(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 2))
    y = np.array(["a", "b", "c"])[np.argmax(x @ rng.normal(size=(2, 3)) + rng.gumbel(size=(600, 3)), axis=1)]
    rows = spark.createDataFrame([(float(a), float(b), str(c)) for (a, b), c in zip(x, y)], "x1 double, x2 double, y string")
    model = logistic.fit(rows.repartition(5), ["x1", "x2"], "y", C=0.5)
    z = x @ model["W"].T + model["c"]
    p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    apart = p - (y[:, None] == np.array(model["classes"]))
    assert np.abs(apart.T @ x + model["W"] / 0.5).max() < 1e-7 and np.abs(apart.sum(axis=0)).max() < 1e-7
    assert math.isclose(model["c"].sum(), 0, abs_tol=1e-9)
