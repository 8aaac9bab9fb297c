"""Exploration jobs against straightforward pandas / NumPy computations."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from phiscope.plans import exploration as ex

MEASURES = ["golden_score", "face_ratio", "mouth_nose_ratio", "eye_ratio",
            "face_height", "face_width", "nose_width", "mouth_width"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, pd.read_parquet(f"{base}/measurements.parquet")


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_describe(spark, case):
    base, m = case
    got = {r["column_name"]: r for r in rows(ex.describe_measures(spark, base))}
    for c in MEASURES:
        v = m[c].dropna().to_numpy()
        r = got[c]
        assert r["count"] == len(v)
        assert r["mean"] == pytest.approx(v.mean(), rel=1e-12)
        assert r["std"] == pytest.approx(v.std(ddof=1), rel=1e-9)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert r[name] == pytest.approx(np.quantile(v, p), rel=1e-12)
        assert (r["min"], r["max"]) == (v.min(), v.max())


def test_quantiles_and_approx(spark, case):
    base, m = case
    v = np.sort(m["golden_score"].dropna().to_numpy())
    for r in rows(ex.score_quantiles(spark, base)):
        assert r["value"] == pytest.approx(np.quantile(v, r["p"]), rel=1e-12)
    for r in rows(ex.score_quantiles_approx(spark, base)):
        assert r["value"] in set(v)
        rank = np.searchsorted(v, r["value"], side="right")
        assert abs(rank - r["p"] * len(v)) <= 0.001 * len(v) + 1


def test_value_counts_and_grouped_counts(spark, case):
    base, m = case
    got = {r["value"]: r for r in rows(ex.category_counts(spark, base, "gender"))}
    want = m["gender"].value_counts()
    assert set(got) == set(want.index)
    for k, n in want.items():
        assert got[k]["count"] == n
        assert got[k]["share"] == pytest.approx(n / want.sum())
    pairs = {(r["race"], r["gender"]): r["count"] for r in rows(ex.race_gender_counts(spark, base))}
    assert pairs == m.dropna(subset=["race", "gender"]).groupby(["race", "gender"]).size().to_dict()


def test_histogram_and_kde(spark, case):
    base, m = case
    v = m["golden_score"].dropna().to_numpy()
    a, b = v.min(), v.max()
    edges = [a + i * (b - a) / 12 for i in range(13)]
    hist = sorted(rows(ex.score_histogram(spark, base)), key=lambda r: r["bin"])
    want = [int(((v >= edges[i]) & ((v < edges[i + 1]) | ((i == 11) & (v == b)))).sum()) for i in range(12)]
    assert [r["count"] for r in hist] == want
    dens = sorted(rows(ex.score_density(spark, base)), key=lambda r: r["j"])
    h = v.std(ddof=1) * len(v) ** (-0.2)
    for r in dens[::37]:
        g = a + r["j"] * (b - a) / 199
        d = np.exp(-(((g - v) / h) ** 2) / 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(d, rel=1e-9)
        assert r["scaled"] == pytest.approx(d * len(v) * (b - a) / 12, rel=1e-9)


def test_group_mean_se_and_boxes(spark, case):
    base, m = case
    kept = m.dropna(subset=["gender", "golden_score"])
    got = {r["group_value"]: r for r in rows(ex.score_mean_by_group(spark, base))}
    for g, sub in kept.groupby("gender"):
        v = sub["golden_score"].to_numpy()
        assert got[g]["n"] == len(v)
        assert got[g]["mean"] == pytest.approx(v.mean())
        if len(v) > 1:
            assert got[g]["se"] == pytest.approx(v.std(ddof=1) / math.sqrt(len(v)))
    boxes = {r["group_value"]: r for r in rows(ex.score_boxes(spark, base))}
    kept = kept.assign(g=kept["gender"].str.strip())
    for g, sub in kept.groupby("g"):
        v = sub["golden_score"].to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        r = boxes[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["lower_whisker"] == v[v >= q1 - 1.5 * iqr].min()
        assert r["upper_whisker"] == v[v <= q3 + 1.5 * iqr].max()
        assert r["outliers"] == int(((v < q1 - 1.5 * iqr) | (v > q3 + 1.5 * iqr)).sum())


def test_crosstab_share_is_dense(spark, case):
    base, m = case
    kept = m.assign(gender=m["gender"].str.strip()).dropna(subset=["gender", "race"])
    got = {(r["gender"], r["race"]): r for r in rows(ex.gender_share_by_race(spark, base))}
    genders, races = set(kept["gender"]), set(kept["race"])
    assert set(got) == {(g, r) for g in genders for r in races}
    for (g, r), row in got.items():
        n = int(((kept["gender"] == g) & (kept["race"] == r)).sum())
        assert row["count"] == n
        assert row["share"] == pytest.approx(n / int((kept["race"] == r).sum()))


def test_covariance(spark, case):
    base, m = case
    cols = ["face_height", "face_width", "nose_width", "mouth_width"]
    x = m.dropna(subset=cols)[cols].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    want = z.T @ z / (len(x) - 1)
    for r in rows(ex.size_covariance(spark, base)):
        assert r["value"] == pytest.approx(want[cols.index(r["row_feature"]), cols.index(r["col_feature"])],
                                           rel=1e-9, abs=1e-12)


def test_percent_labels_hand_cases(spark):
    from phiscope.operators.stats import percent_labels
    df = spark.createDataFrame([("a", 0.125), ("b", 0.135), ("c", 0.5)], "status string, share double")
    got = {r["status"]: r for r in rows(percent_labels(df, "status"))}
    assert (got["a"]["share2"], got["a"]["percentage"], got["a"]["bar_text"]) == (0.12, 12.0, "12%")
    assert got["c"]["bar_text"] == "50%"


def test_sort_and_distinct(spark, case):
    base, m = case
    got = {r["id"]: r["position"] for r in rows(ex.ranked_rows(spark, base))}
    order = sorted(m.itertuples(), key=lambda t: (
        math.isnan(t.golden_score) if t.golden_score is not None else True,
        -(t.golden_score if t.golden_score == t.golden_score else 0),
        t.name is None, t.name or "", t.id))
    assert [got[t.id] for t in order] == list(range(1, len(order) + 1))
    levels = rows(ex.category_levels(spark, base, "name"))
    names = sorted(set(m["name"].dropna()))
    assert sorted(levels, key=lambda r: r["rank"]) == [{"value": n, "rank": i + 1} for i, n in enumerate(names)]


def test_dedup_first_and_page(spark, case):
    base, m = case
    got = {r["name"]: r["id"] for r in rows(ex.first_row_per_name(spark, base))}
    want = m.sort_values("id").groupby("name", dropna=False)["id"].first().to_dict()
    assert {(k if k == k else None): v for k, v in want.items()} == got
    page = rows(ex.table_page(spark, base, page=2, size=10))
    assert [r["id"] for r in page] == sorted(m["id"])[20:30]


def test_score_codes_and_labels(spark, case):
    base, m = case
    v = m["golden_score"]
    edges = np.quantile(v.dropna(), [1 / 3, 2 / 3])
    got = {r["id"]: r["code"] for r in rows(ex.score_codes(spark, base))}
    for i, x in zip(m["id"], v):
        want = None if x != x else int((x > edges).sum())
        assert got[i] == want
    ok = m[(m.status == "Success") & m[["face_width", "face_height", "golden_score"]].notna().all(axis=1)]
    t = np.quantile(ok["golden_score"], [0.2, 0.4, 0.6, 0.8])
    names = ["Very Far", "Far", "Moderate", "Close", "Very Close"]
    lab = {r["id"]: r for r in rows(ex.score_quintile_labels(spark, base))}
    assert len(lab) == len(ok)
    for i, x in zip(ok["id"], ok["golden_score"]):
        assert lab[i]["label"] == names[int((x >= t).sum())]
    e5 = np.quantile(ok["golden_score"], [0.2, 0.4, 0.6, 0.8])
    dash = ["Very Close", "Close", "Moderate", "Far", "Very Far"]
    lab5 = {r["id"]: r["label"] for r in rows(ex.score_labels(spark, base, 5))}
    for i, x in zip(ok["id"], ok["golden_score"]):
        assert lab5[i] == dash[int((x > e5).sum())]


def md5_order(ids, seed=42):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))


def test_train_test_split(spark, case):
    base, m = case
    got = {r["id"]: r["split"] for r in rows(ex.regression_split(spark, base))}
    order = md5_order(list(m["id"]))
    n_test = math.ceil(0.25 * len(order))
    assert {i for i in order[:n_test]} == {i for i, s in got.items() if s == "test"}


def test_stratified_split_and_folds(spark, case):
    base, m = case
    scored = m.dropna(subset=["golden_score"])
    edges = np.quantile(scored["golden_score"], [1 / 3, 2 / 3])
    cls = {i: int((x > edges).sum()) for i, x in zip(scored["id"], scored["golden_score"])}
    n = len(cls)
    n_test = math.ceil(0.25 * n)
    counts = {c: sum(1 for v in cls.values() if v == c) for c in set(cls.values())}
    exact = {c: n_test * k / n for c, k in counts.items()}
    quota = {c: math.floor(e) for c, e in exact.items()}
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:n_test - sum(quota.values())]:
        quota[c] += 1
    want = {}
    for c in counts:
        order = md5_order([i for i, v in cls.items() if v == c])
        for j, i in enumerate(order):
            want[i] = "test" if j < quota[c] else "train"
    got = {r["id"]: r["split"] for r in rows(ex.tercile_split(spark, base))}
    assert got == want
    folds = {r["id"]: r["fold"] for r in rows(ex.fold_numbers(spark, base, stratified=True))}
    for c in counts:
        order = md5_order([i for i, v in cls.items() if v == c and want[i] == "train"])
        k = 4
        sizes = [len(order) // k + (1 if f < len(order) % k else 0) for f in range(k)]
        expect = [f for f in range(k) for _ in range(sizes[f])]
        assert [folds[i] for i in order] == expect


def test_standard_scale(spark, case):
    base, m = case
    got = pd.DataFrame(rows(ex.scaled_lengths(spark, base)))
    train = got[got.split == "train"]
    for c in ["z_face_height", "z_face_width", "z_nose_width", "z_mouth_width"]:
        assert abs(train[c].mean()) < 1e-9
        assert train[c].std(ddof=0) == pytest.approx(1.0, rel=1e-9)


def test_imputers(spark, case):
    base, m = case
    got = pd.DataFrame(rows(ex.imputed_ratios(spark, base))).set_index("id").loc[m["id"]]
    for c in ["face_ratio", "mouth_nose_ratio", "eye_ratio"]:
        want = m[c].fillna(m[c].median()).to_numpy()
        assert np.allclose(got[c].to_numpy(), want, rtol=1e-12)
    modes = pd.DataFrame(rows(ex.imputed_categories(spark, base))).set_index("id").loc[m["id"]]
    for c in ["race", "gender"]:
        counts = m[c].value_counts()
        top = min(counts.index, key=lambda v: (-counts[v], v))
        assert list(modes[c]) == list(m[c].fillna(top))
