import numpy as np
import pytest

from phiscope.functions.text import lower_text
from phiscope.operators import cluster
from phiscope.operators.linkage import name_containment_join
from phiscope.operators.ranks import exact_quantiles, quantile_targets, select_ranks
from phiscope.plans import cluster_jobs, logistic_jobs
from phiscope.sources.tables import CLUSTER_RATIOS


def test_centres_are_the_means_of_their_members(spark, sf0001):
    rows = cluster_jobs.complete(spark, sf0001)
    found = cluster_jobs.kmeans_centres(spark, sf0001, kmax=4).toPandas()
    x = rows.select(*CLUSTER_RATIOS).toPandas().to_numpy()
    for k, own in found.groupby("k"):
        centres = own.sort_values("cluster")[CLUSTER_RATIOS].to_numpy()
        near = (((x[:, None] - centres) / x.std(axis=0)) ** 2).sum(axis=2).argmin(axis=1)
        assert len(own) == k and np.bincount(near).tolist() == own.sort_values("cluster")["n"].tolist()
        assert np.allclose(centres, [x[near == c].mean(axis=0) for c in range(k)])
    assert cluster.fit(rows.limit(0).selectExpr("id", "array(face_ratio) z"), [2]) == {}


def test_boxes_by_cluster_and_gender(spark, sf0001):
    boxes = cluster_jobs.score_boxes(spark, sf0001).toPandas()
    whole = boxes[boxes["gender"].isna()]
    scored = cluster_jobs.complete(spark, sf0001).where("golden_score is not null").count()
    assert whole["n"].sum() == scored and sorted(whole["cluster"]) == [0, 1]
    assert (boxes["lower_whisker"] <= boxes["q1"]).all() and (boxes["q3"] <= boxes["upper_whisker"]).all()


def test_logistic_curves_and_turned_table(spark, sf0001):
    curves = logistic_jobs.roc_curves(spark, sf0001).toPandas()
    assert "micro" in set(curves["class"])
    for _, own in curves.groupby("class"):
        own = own.sort_values("step")
        assert own["fpr"].is_monotonic_increasing and own["tpr"].is_monotonic_increasing
        assert np.trapezoid(own["tpr"], own["fpr"]) == pytest.approx(own["auc"].iloc[0])
        assert own[["fpr", "tpr"]].to_numpy()[[0, -1]].tolist() == [[0, 0], [1, 1]]
    turned = logistic_jobs.transposed_coefficients(spark, sf0001).toPandas().set_index("feature")
    assert np.allclose(turned.fillna(0).sum(axis=1), 0, atol=1e-6)
    for r in logistic_jobs.coefficients(spark, sf0001).collect():
        if r["feature"] != "intercept":
            column = r["class"].lower().replace(" ", "_")
            assert turned.loc[r["feature"], column] == pytest.approx(r["coefficient"], abs=1e-6)


def test_sigma_is_lowered_alike_everywhere_and_long_names_match(spark):
    long = "x" * 5000
    people = spark.createDataFrame([("ΟΔΟΣ", 1), (long, 2), ("Li", 3), ("Linda May", 0)], "name string, roster_ord long")
    people = people.selectExpr("*", "'' email", "'' race", "'' gender")
    photos = spark.createDataFrame([("a", "ΟΔΟΣΑ 1"), ("b", long + "1"), ("c", "anna linda may"), ("d", "linda m"), ("e", "none")],
                                   "path string, s string").withColumn("stem_lower", lower_text("s"))
    found = {r.path: r.name for r in name_containment_join(photos, people).collect()}
    assert found == {"a": "ΟΔΟΣ", "b": long, "c": "Linda May", "d": "Li", "e": "Unknown"}


def test_narrowing_starts_from_the_band_and_stays_exact(spark):
    values = [float(i % 7000) ** 2 for i in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.31, 0.5, 1.0]
    found = select_ranks(df, "x", quantile_targets(probs), accuracy=50, band_limit=20).collect()
    ordered = sorted(values)
    assert len(found) == 8 and all(r["value"] == ordered[r["r"]] for r in found)
    assert [r["value"] for r in exact_quantiles(df, "x", probs).orderBy("p").collect()] == pytest.approx(np.quantile(values, probs))
