"""Models and metrics against NumPy closed forms and direct implementations."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from phiscope.plans import evaluation, logistic_jobs, pca_jobs, regression_jobs

SIZE = ["face_height", "face_width", "nose_width", "mouth_width"]


@pytest.fixture(scope="module")
def m(sf001):
    return pd.read_parquet(f"{sf001}/measurements.parquet")


def order(ids, seed=42):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))


@pytest.fixture(scope="module")
def reg(m):
    rows = m[(m.status == "Success") & m[["golden_score"] + SIZE].notna().all(axis=1)].set_index("id")
    o = order(list(rows.index))
    test = set(o[:math.ceil(0.25 * len(o))])
    train = rows.loc[[i for i in rows.index if i not in test]]
    return rows, train, rows.loc[sorted(test)]


def ridge(X, y, a):
    mx, my = X.mean(axis=0), y.mean()
    w = np.linalg.solve((X - mx).T @ (X - mx) + a * np.eye(X.shape[1]), (X - mx).T @ (y - my))
    return w, my - mx @ w


def test_ols_and_ridge(spark, sf001, reg):
    _, train, _ = reg
    got = {r["feature"]: r for r in regression_jobs.ols_fits(spark, sf001).collect()}
    y = train["golden_score"].to_numpy()
    for f in SIZE:
        slope, icpt = np.polyfit(train[f].to_numpy(), y, 1)
        assert got[f]["slope"] == pytest.approx(slope, rel=1e-8)
        assert got[f]["intercept"] == pytest.approx(icpt, rel=1e-8)
    X = train[SIZE].to_numpy()
    Z = (X - X.mean(axis=0)) / X.std(axis=0)
    w, b = ridge(Z, y, 1.0)
    terms = {r["term"]: r["value"] for r in regression_jobs.ridge_fit(spark, sf001, 1.0).collect()}
    assert [terms[f"coef_{c}"] for c in SIZE] == pytest.approx(list(w), rel=1e-7)
    assert terms["intercept"] == pytest.approx(b, rel=1e-9)


def test_ridge_cv(spark, sf001, reg):
    _, train, _ = reg
    X = train[SIZE].to_numpy()
    Z = pd.DataFrame((X - X.mean(axis=0)) / X.std(axis=0), index=train.index)
    y = train["golden_score"]
    o = order(list(train.index))
    k, n = 5, len(o)
    sizes = [n // k + (1 if f < n % k else 0) for f in range(k)]
    fold = {}
    pos = 0
    for f, s in enumerate(sizes):
        for i in o[pos:pos + s]:
            fold[i] = f
        pos += s
    folds = pd.Series(fold)
    got = {r["i"]: r for r in regression_jobs.ridge_cv(spark, sf001).collect()}
    for i in (0, 25, 49):
        a = 10 ** (-3 + 6 * i / 49)
        scores = []
        for f in range(k):
            tr, te = folds[folds != f].index, folds[folds == f].index
            w, b = ridge(Z.loc[tr].to_numpy(), y.loc[tr].to_numpy(), a)
            pred = Z.loc[te].to_numpy() @ w + b
            yt = y.loc[te].to_numpy()
            scores.append(1 - ((yt - pred) ** 2).sum() / ((yt - yt.mean()) ** 2).sum())
        assert got[i]["mean_r2"] == pytest.approx(np.mean(scores), rel=1e-8)
    assert sum(r["chosen"] for r in got.values()) == 1


def test_pca_against_numpy(spark, sf001, m):
    x = m.dropna(subset=SIZE)[SIZE].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals = np.sort(np.linalg.eigvalsh(z.T @ z / (len(x) - 1)))[::-1]
    got = pca_jobs.components(spark, sf001).collect()
    lam = sorted({(r["component"], r["eigenvalue"]) for r in got})
    assert [v for _, v in lam] == pytest.approx(list(vals), rel=1e-8)
    assert sum(v for _, v in lam) == pytest.approx(4 * len(x) / (len(x) - 1), rel=1e-9)
    for comp in range(1, 5):
        vec = np.array([r["entry"] for r in sorted(got, key=lambda r: r["feature"]) if r["component"] == comp])
        assert np.linalg.norm(vec) == pytest.approx(1.0, rel=1e-9)
        assert vec[np.argmax(np.abs(vec))] > 0


def test_logistic_is_optimal(spark, sf001):
    setup = logistic_jobs.prepare(spark, sf001, 5)
    train = setup.rows.where(F.col("split") == "train").toPandas()
    X = train[setup.feature_cols].to_numpy()
    classes = setup.model["classes"]
    Y = np.eye(len(classes))[[classes.index(v) for v in train["label"]]]
    W, c = setup.model["W"], setup.model["c"]
    z = X @ W.T + c
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    grad_w = (p - Y).T @ X + W
    grad_c = (p - Y).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3 * len(X) ** 0.5
    assert np.abs(grad_c).max() < 1e-3 * len(X) ** 0.5
    assert abs(c.sum()) < 1e-8


def fixed(m):
    e_t = np.quantile(m["golden_score"].dropna(), [1 / 3, 2 / 3])
    rows = m.dropna(subset=["face_ratio", "mouth_nose_ratio", "golden_score"])
    truth = (rows["golden_score"].to_numpy()[:, None] > e_t).sum(axis=1)
    u = rows["face_ratio"].to_numpy() + 2 * rows["mouth_nose_ratio"].to_numpy()
    t = np.stack([(c - 1) * u for c in range(3)], axis=1)
    s = np.exp(t) / np.exp(t).sum(axis=1, keepdims=True)
    return truth, s


def auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    gt = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return gt / (len(pos) * len(neg))


def roc(y, s):
    """Rates at each distinct score, without points that lie as far from the one before as from the next."""
    counts = [(int((y[s >= x] == 0).sum()), int((y[s >= x] == 1).sum())) for x in sorted(set(s), reverse=True)]
    corners = [(0, 0)]
    for i, (fp, tp) in enumerate(counts):
        inner = 0 < i < len(counts) - 1
        if not inner or (2 * fp, 2 * tp) != tuple(map(sum, zip(counts[i - 1], counts[i + 1]))):
            corners.append((fp, tp))
    return [fp / (y == 0).sum() for fp, _ in corners], [tp / (y == 1).sum() for _, tp in corners]


def test_roc_and_auc(spark, sf001, m):
    truth, s = fixed(m)
    got = {r["class"]: r["auc"] for r in evaluation.class_roc_auc(spark, sf001).collect()}
    for c in range(3):
        assert got[c] == pytest.approx(auc((truth == c).astype(int), s[:, c]), rel=1e-12)
    curves = evaluation.class_roc_curves(spark, sf001).collect()
    for c in range(3):
        pts = sorted((r["step"], r["fpr"], r["tpr"]) for r in curves if r["class"] == c)
        fpr, tpr = roc((truth == c).astype(int), s[:, c])
        assert [p[1] for p in pts] == pytest.approx(list(fpr))
        assert [p[2] for p in pts] == pytest.approx(list(tpr))
    avg = {r["average"]: r["auc"] for r in evaluation.averaged_roc_auc(spark, sf001).collect()}
    y_all = np.concatenate([(truth == c).astype(int) for c in range(3)])
    assert avg["micro"] == pytest.approx(auc(y_all, np.concatenate([s[:, c] for c in range(3)])), rel=1e-12)
    assert avg["macro"] == pytest.approx(np.mean([got[c] for c in range(3)]), rel=1e-12)


def test_fixed_prediction_metrics(spark, sf001, m):
    e_t = np.quantile(m["golden_score"].dropna(), [1 / 3, 2 / 3])
    e_p = np.quantile(m["mouth_nose_ratio"].dropna(), [1 / 3, 2 / 3])
    rows = m.dropna(subset=["golden_score", "mouth_nose_ratio"])
    t = (rows["golden_score"].to_numpy()[:, None] > e_t).sum(axis=1)
    p = (rows["mouth_nose_ratio"].to_numpy()[:, None] > e_p).sum(axis=1)
    acc = evaluation.tercile_accuracy(spark, sf001).first()
    assert acc["n"] == len(t) and acc["accuracy"] == pytest.approx((t == p).mean())
    bal = evaluation.tercile_balanced_accuracy(spark, sf001).first()
    assert bal["balanced_accuracy"] == pytest.approx(np.mean([(p[t == c] == c).mean() for c in range(3)]))
    conf = {(r["truth"], r["predicted"]): r["count"] for r in evaluation.tercile_confusion(spark, sf001).collect()}
    assert conf == {(a, b): int(((t == a) & (p == b)).sum()) for a in range(3) for b in range(3)}


def test_pca_loadings(spark, sf001, m):
    x = m.dropna(subset=SIZE)[SIZE].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(z.T @ z / (len(x) - 1))
    idx = np.argsort(-vals)
    vals, vecs = vals[idx], vecs[:, idx]
    for k in range(4):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] *= -1
    scores = z @ vecs
    top = max(scores[:, 0].max(), scores[:, 1].max())
    got = {(r["feature"], r["component"]): r for r in pca_jobs.loadings(spark, sf001).collect()}
    for i, f in enumerate(SIZE):
        for k in range(2):
            load = vecs[i, k] * math.sqrt(max(vals[k], 0))
            assert got[(f, k + 1)]["loading"] == pytest.approx(load, rel=1e-7, abs=1e-10)
            assert got[(f, k + 1)]["vector"] == pytest.approx(load * 0.8 * top, rel=1e-7, abs=1e-10)
