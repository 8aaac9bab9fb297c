"""Roster coverage, photo placement and repeatability against pandas."""

import numpy as np
import pandas as pd
import pytest

from phiscope.operators.stats import repeatability
from phiscope.plans import cohort_quality, exploration, extraction


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_coverage_counts_every_photo_once(spark, base):
    photos = extraction.build_measurements(spark, base).toPandas()
    people = {r.name: r.email for r in extraction.people(spark, base).collect()}
    got = cohort_quality.roster_coverage(spark, base).toPandas()
    named = got[got.name.notna()].set_index("name")
    assert named.email.to_dict() == people
    assert got.photos.sum() == len(photos)
    (nobody,) = got[got.name.isna()].itertuples()
    assert nobody.state == "unmatched"
    for name, own in photos[photos.name != "Unknown"].groupby("name"):
        row = named.loc[name]
        assert (row.photos, row.measured) == (len(own), (own.status == "Success").sum())
        assert np.isclose(row.mean_score, own.golden_score.mean(), equal_nan=True)
        assert row.state == ("measured" if row.measured else "not measured")
    assert (named.state == "no photo").sum() == (named.photos == 0).sum() > 0


def test_placement_follows_the_cohort(spark, base):
    m = pd.read_parquet(f"{base}/measurements.parquet")
    kept = m[(m.status == "Success") & m[["face_width", "face_height", "golden_score"]].notna().all(axis=1)]
    scores = np.sort(kept.golden_score.to_numpy())
    photos = extraction.build_measurements(spark, base).where("golden_score is not null").toPandas()
    got = cohort_quality.photo_placement(spark, base).toPandas().set_index("path")
    assert sorted(got.index) == sorted(photos.path)
    edges = np.quantile(scores, [0.2, 0.4, 0.6, 0.8])
    labels = ["Very Close", "Close", "Moderate", "Far", "Very Far"]
    for row in photos.itertuples():
        assert got.share_below[row.path] == np.searchsorted(scores, row.golden_score) / len(scores)
        assert got.label[row.path] == labels[np.searchsorted(edges, row.golden_score)]


def test_share_below_an_empty_cohort_is_null(spark):
    values = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    known = spark.createDataFrame([(1.0,), (1.0,), (3.0,)], "x double")
    assert dict(cohort_quality.share_below(values, known, "x").collect()) == {1.0: 0.0, 2.0: 2 / 3}
    assert dict(cohort_quality.share_below(values, known.limit(0), "x").collect()) == {1.0: None, 2.0: None}


def test_repeatability_of_the_cohort(spark, base):
    m = pd.read_parquet(f"{base}/measurements.parquet")
    m = m[(m.status == "Success") & (m.name != "Unknown")].drop(columns="id").drop_duplicates()
    for row in cohort_quality.measurement_repeatability(spark, base).collect():
        x = m[["name", row.measure]].dropna()
        groups = x.groupby("name")[row.measure]
        n, k = len(x), groups.ngroups
        between = (groups.size() * (groups.mean() - x[row.measure].mean()) ** 2).sum() / (k - 1)
        within = ((x[row.measure] - groups.transform("mean")) ** 2).sum() / (n - k)
        size = (n - (groups.size() ** 2).sum() / n) / (k - 1)
        assert (row.people, row.photos) == (k, n)
        want = [between, within, (between - within) / (between + (size - 1) * within)]
        assert np.allclose([row.between, row.within, row.repeatability], want)


def test_repeatability_edge_cases(spark):
    def measured(rows):
        return repeatability(spark.createDataFrame(rows, "name string, x double"), "name", ["x"]).first()[1:]

    assert measured([("a", 0.1), ("a", 0.1), ("b", 0.3), ("b", 0.3)])[-1] == 1
    assert measured([("a", 0.1), ("a", 0.1), ("b", 0.1)]) == (2, 3, 0, 0, None)
    assert measured([("a", 0.1), ("a", 0.1)]) == (1, 2, None, 0, None)
    assert measured([("a", 0.1), ("b", 0.2)])[3:] == (None, None)
    assert measured([("a", None)]) == (0, 0, None, None, None)
