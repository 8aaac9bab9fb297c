"""Jobs over the measurement table against pandas and NumPy on the same rows."""

import numpy as np
import pandas as pd
import pytest

from phiscope.operators import metrics
from phiscope.plans import exploration, logistic_jobs, regression_jobs

PHI = 1.618


@pytest.fixture(scope="module")
def m(sf0001):
    return pd.read_parquet(f"{sf0001}/measurements.parquet").set_index("id")


@pytest.fixture(scope="module")
def labels(m):
    rows = m[(m.status == "Success") & m[["face_width", "face_height", "golden_score"]].notna().all(axis=1)]
    edges = np.quantile(rows.golden_score, [0.2, 0.4, 0.6, 0.8])
    names = np.array(["Very Close", "Close", "Moderate", "Far", "Very Far"])  # from the lowest scores up
    return pd.Series(names[np.searchsorted(edges, rows.golden_score)], rows.index)


def indexed(df, key="id"):
    return df.toPandas().set_index(key).sort_index()


def test_normalized_categories(spark, sf0001, m):
    out = indexed(exploration.normalized_categories(spark, sf0001))
    for name in ["race", "gender"]:
        want = m[name].map(lambda v: v.strip().lower(), na_action="ignore").sort_index()
        assert out[name].fillna("?").tolist() == want.fillna("?").tolist()


def test_score_follows_from_the_ratios(spark, sf0001, m):
    out, m = indexed(exploration.score_check(spark, sf0001)), m.sort_index()
    want = 100 * (1 - ((m.face_ratio - PHI).abs() + (m.mouth_nose_ratio - PHI).abs()) / (2 * PHI))
    assert np.allclose(out.score, want, equal_nan=True)
    both = want.notna() & m.golden_score.notna()
    assert (out.agrees[both].astype(bool) == np.isclose(want, m.golden_score, rtol=1e-9, atol=0)[both]).all()
    assert out.agrees[~both].isna().all()


def test_centred_scores_reach_every_row(spark, sf0001, m):
    out = indexed(exploration.centred_scores(spark, sf0001))
    scores = m.dropna(subset=["face_ratio", "eye_ratio", "mouth_nose_ratio", "golden_score"]).golden_score
    assert np.allclose(out.row_score, (scores - scores.mean()).reindex(out.index), equal_nan=True)
    assert len(out) == len(m)


def test_label_indicators_and_one_persons_label(spark, sf0001, m, labels):
    out = exploration.score_label_indicators(spark, sf0001).toPandas()
    assert (out.indicator == (out["class"] == labels.loc[out.id].to_numpy())).all()
    assert len(out) == 5 * len(labels)
    name = m.name[labels.index[len(labels) // 2]]
    first = labels[m.name[labels.index] == name].sort_index().iloc[0]
    assert exploration.person_bin(spark, sf0001, name).first().label == first
    assert exploration.person_bin(spark, sf0001, "Nobody at all").first().label is None


def test_report_by_hand(spark):
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 1)] * 2 + [(2, 1)] * 2
    found = {r.label: r for r in metrics.classification_report(
        spark.createDataFrame(rows, "truth int, predicted int"), "truth", "predicted").collect()}
    assert (found["0"].precision, found["0"].recall, found["0"].support) == (1.0, 0.75, 4)
    assert (found["1"].precision, found["1"].recall) == (0.4, 1.0)
    assert (found["2"].precision, found["2"].recall, found["2"].f1) == (0.0, 0.0, 0.0)
    assert found["accuracy"].f1 == 5 / 8 and found["macro avg"].recall == pytest.approx(1.75 / 3)
    assert found["weighted avg"].precision == pytest.approx((4 * 1.0 + 2 * 0.4) / 8)


def test_line_residuals_and_held_out_metrics(spark, sf0001, m):
    test = indexed(regression_jobs.residuals(spark, sf0001))
    rows = m.dropna(subset=["face_height", "face_width", "nose_width", "mouth_width", "golden_score"])
    train = rows.drop(test.index)
    slope, start = np.polyfit(train.face_height, train.golden_score, 1)
    assert np.allclose(test.actual, rows.golden_score[test.index])
    assert np.allclose(test.predicted, start + slope * rows.face_height[test.index])
    assert np.allclose(test.residual, test.actual - test.predicted)

    line = indexed(regression_jobs.fitted_line(spark, sf0001), "j")
    heights = rows.face_height[test.index]
    assert np.allclose(line.x, np.linspace(heights.min(), heights.max(), 100))
    assert np.allclose(line.y, start + slope * line.x)

    held = regression_jobs.held_out(spark, sf0001).toPandas().set_index("model").loc["ols"]
    assert held.rmse == pytest.approx(np.sqrt((test.residual ** 2).mean()))
    assert held.r2 == pytest.approx(1 - (test.residual ** 2).sum() / ((test.actual - test.actual.mean()) ** 2).sum())


def test_logistic_predictions_are_the_likeliest_labels(spark, sf0001, labels):
    out = indexed(logistic_jobs.predictions(spark, sf0001))
    chances = np.array(out.probabilities.tolist())
    assert np.allclose(chances.sum(axis=1), 1)
    assert out.predicted.tolist() == np.array(sorted(set(labels)))[chances.argmax(axis=1)].tolist()
    assert (out.predicted == labels[out.index]).mean() > 0.4
