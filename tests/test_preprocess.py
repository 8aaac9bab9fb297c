"""The classifier's feature vectors against a pandas re-computation."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from phiscope.plans import knn_jobs

NUM = ["face_ratio", "mouth_nose_ratio", "eye_ratio"]


def split(m):
    rows = m.dropna(subset=["golden_score"]).copy()
    e = np.quantile(rows["golden_score"], [1 / 3, 2 / 3])
    rows["class"] = (rows["golden_score"].to_numpy()[:, None] > e).sum(axis=1)
    n = len(rows)
    n_test = math.ceil(0.25 * n)
    counts = rows["class"].value_counts().to_dict()
    exact = {c: n_test * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:n_test - sum(quota.values())]:
        quota[c] += 1
    test = set()
    for c in counts:
        ids = sorted(rows.loc[rows["class"] == c, "id"],
                     key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        test |= set(ids[:quota[c]])
    rows["split"] = np.where(rows["id"].isin(test), "test", "train")
    return rows


@pytest.mark.parametrize("strategy", ["mean", "median"])
def test_features(spark, sf001, strategy):
    m = pd.read_parquet(f"{sf001}/measurements.parquet")
    rows = split(m)
    train = rows[rows.split == "train"]
    feats = []
    for c in NUM:
        fill = train[c].mean() if strategy == "mean" else train[c].median()
        tr = train[c].fillna(fill)
        mu, sd = tr.mean(), tr.std(ddof=0) or 1.0
        feats.append((rows[c].fillna(fill) - mu) / sd)
    for c in ["race", "gender"]:
        counts = train[c].value_counts()
        mode = min(counts.index, key=lambda v: (-counts[v], v))
        filled = rows[c].fillna(mode)
        for lv in sorted(counts.index):
            feats.append((filled == lv).astype(float))
    want = dict(zip(rows["id"], np.stack([f.to_numpy() for f in feats], axis=1)))
    got = knn_jobs.preprocess_query(spark, sf001, strategy).collect()
    assert len(got) == len(want)
    for r in got:
        assert np.allclose(r["features"], want[r["id"]], rtol=1e-9, atol=1e-12)
