"""K-means laws, silhouette and nearest-neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from phiscope.operators import cluster, knn


def test_silhouette_hand_case(spark):
    pts = spark.createDataFrame([(1, [0.0], [0]), (2, [1.0], [0]), (3, [10.0], [1])],
                                "id long, x array<double>, labels array<int>")
    values = cluster.silhouettes(pts, pts, [2])
    assert values.agg(F.avg("s")).first()[0] == pytest.approx((0.9 + 8 / 9 + 0) / 3)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(5)
    blobs = np.concatenate([rng.normal(loc, 0.3, size=(60, 3)) for loc in (0.0, 3.0, 6.0)])
    blobs = np.concatenate([blobs, blobs[:10]])  # repeated rows count as points
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(blobs)], "id long, z array<double>")
    centres, inertia = cluster.fit(df, [3], restarts=4, seed=7)[3]
    labels = np.array([r["cluster"] for r in cluster.assign(df, centres).orderBy("id").collect()])
    c = np.array(centres)
    assert [tuple(x) for x in c] == sorted(tuple(x) for x in c)
    d = ((blobs[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert (labels == d.argmin(axis=1)).all()
    for j in range(3):
        assert np.allclose(blobs[labels == j].mean(axis=0), c[j], atol=1e-8)
    assert inertia == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    xt = rng.normal(size=(700, 5))
    xt[50:60] = xt[40]  # exact duplicates: ties broken by id
    xq = rng.normal(size=(120, 5))
    xq[:5] = xt[40]
    cls = rng.integers(0, 3, size=700)
    train = spark.createDataFrame([(0, i, int(c), [float(v) for v in x]) for i, (x, c) in enumerate(zip(xt, cls))],
                                  "problem int, tid long, cls int, x array<double>")
    query = spark.createDataFrame([(0, 1000 + i, [float(v) for v in x]) for i, x in enumerate(xq)],
                                  "problem int, qid long, x array<double>")
    got = knn.nearest(train, query, 7).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["rank"], r["tid"]))
    for i, x in enumerate(xq):
        d = np.sqrt(((xt - x) ** 2).sum(axis=1))
        want = list(np.lexsort((np.arange(700), d))[:7])
        assert [t for _, t in sorted(by_q[1000 + i])] == want
    votes = {r["qid"]: r["predicted"] for r in knn.vote(knn.nearest(train, query, 3), 3, 3).collect()}
    for i, x in enumerate(xq):
        d = np.sqrt(((xt - x) ** 2).sum(axis=1))
        top = np.lexsort((np.arange(700), d))[:3]
        w = np.zeros(3)
        if (d[top] == 0).any():
            for t in top[d[top] == 0]:
                w[cls[t]] += 1
        else:
            for t in top:
                w[cls[t]] += 1 / d[t]
        assert votes[1000 + i] == int(np.argmax(w))


def test_nearest_far_from_the_crowd_and_in_small_sets(spark):
    rng = np.random.default_rng(3)
    crowd = rng.normal(0, 0.01, size=(3000, 3))
    sets = {0: np.concatenate([crowd, [[9.0, 9, 9], [-40, 0, 0]]]), 1: crowd[:4]}
    asked = np.array([[0.0, 0, 0], [5, 5, 5], [-300, 20, 0]])
    train = spark.createDataFrame([(p, i, 0, x.tolist()) for p, xs in sets.items() for i, x in enumerate(xs)],
                                  "problem int, tid long, cls int, x array<double>")
    query = spark.createDataFrame([(p, i, x.tolist()) for p in (0, 1, 2) for i, x in enumerate(asked)],
                                  "problem int, qid long, x array<double>")
    found = {}
    for r in knn.nearest(train, query, 6).orderBy("rank").collect():
        found.setdefault((r["problem"], r["qid"]), []).append(r["tid"])
    assert found == {(p, i): np.argsort(np.linalg.norm(xs - x, axis=1), kind="stable")[:6].tolist()
                     for p, xs in sets.items() for i, x in enumerate(asked)}
    assert knn.nearest(train.limit(0), query, 6).count() == 0


def test_rare_groups_meet_only_close_rows_of_others(spark, monkeypatch):
    rng = np.random.default_rng(12)
    group = np.where(rng.random(6000) < 0.999, 0, rng.integers(1, 4, 6000))
    x = np.column_stack([rng.normal(size=(6000, 3)), np.eye(4)[group]])
    asked = np.concatenate([np.flatnonzero(group)[:6], np.arange(20)])
    train = spark.createDataFrame([(0, i, 0, v.tolist()) for i, v in enumerate(x)], "problem int, tid long, cls int, x array<double>")
    query = spark.createDataFrame([(0, int(i), (x[i] + [0.01, 0, 0, 0, 0, 0, 0]).tolist()) for i in asked],
                                  "problem int, qid long, x array<double>")
    met = []
    search = knn._search

    def counted(t, q, keys, k, dims):
        met.append(q.join(t.groupBy(*keys).count(), keys).groupBy().sum("count").first()[0])
        return search(t, q, keys, k, dims)

    monkeypatch.setattr(knn, "_search", counted)
    found = {}
    for r in knn.nearest(train, query, 9).orderBy("rank").collect():
        found.setdefault(r["qid"], []).append(r["tid"])
    shift = np.array([0.01, 0, 0, 0, 0, 0, 0])
    assert found == {int(i): np.argsort(np.linalg.norm(x - x[i] - shift, axis=1), kind="stable")[:9].tolist() for i in asked}
    assert sum(met) < 0.75 * len(asked) * len(x)


def test_restarts_on_cells_reach_the_inertia_of_those_on_points(spark, monkeypatch):
    rng = np.random.default_rng(8)
    z = np.concatenate([rng.normal(size=(3000, 2)) + centre for centre in ((0, 0), (4, 1), (1, 5))] + [[[900.0, 0]]])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(z)], "id long, z array<double>").persist()
    exact = cluster.fit(points, [4], restarts=3)[4]
    monkeypatch.setattr(cluster, "FEW_POINTS", 1000)
    monkeypatch.setattr(cluster, "ENOUGH_CELLS", 500)
    summary = cluster.cells(points)
    assert 500 <= summary.count() < 4500 and summary.agg(F.sum("weight")).first()[0] == len(z)
    centres, inertia = cluster.fit(points, [4], restarts=3)[4]
    near = ((z[:, None] - np.array(centres)) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centres, [z[near == c].mean(axis=0) for c in range(4)])
    assert inertia <= exact[1] * 1.01


def test_queries_visit_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(0, i, 0, v.tolist()) for i, v in enumerate(rng.random((20_000, 3)) * 4)],
                                 "problem int, tid long, cls int, x array<double>")
    sent = []
    search = knn._search

    def counted(t, q, *rest):
        sent.append(q.count())
        return search(t, q, *rest)

    monkeypatch.setattr(knn, "_search", counted)
    assert knn.nearest_lists(rows, rows.select("problem", F.col("tid").alias("qid"), "x"), 5).count() == 20_000
    assert sum(sent) < 5 * 20_000


def test_searches_return_one_row_for_each_query_row(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.random((8000, 3))
    x[2000:5000] = x[0]  # a crowd in one place, more than a box holds
    rows = spark.createDataFrame([(0, i, i % 3, v.tolist()) for i, v in enumerate(x)],
                                 "problem int, tid long, cls int, x array<double>")
    returned = []
    search = knn._search

    def counted(*given):
        found = search(*given)
        returned.append(found.count())
        return found

    monkeypatch.setattr(knn, "_search", counted)
    lists = knn.nearest_lists(rows, rows.select("problem", F.col("tid").alias("qid"), "x"), 7).collect()
    assert len(lists) == len(x) and sum(returned) < 2 * len(x)
    near = {r["qid"]: [one["tid"] for one in r["near"]] for r in lists}
    for i in (0, 1, 1999, 2000, 4999, 5000, 7999):
        assert near[i] == np.argsort(np.linalg.norm(x - x[i], axis=1), kind="stable")[:7].tolist()


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_points_far_from_borders_are_summed_once(spark, monkeypatch, few):
    monkeypatch.setattr(cluster, "FEW_NEAR_BORDERS", few)
    rng = np.random.default_rng(4)
    z = rng.normal(size=(6000, 3)) * (1, 1, 0.5)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(z)], "id long, z array<double>").persist()
    begin = {k: z[:k].tolist() for k in (1, 3, 5)}
    passes, full = [], []
    want = cluster.lloyd(points, begin, trace=passes)
    found = cluster.settle(points, {k: want[k][0] if k == 1 else (np.array(want[k][0]) + 0.004).tolist() for k in begin}, trace=full)
    for k, (centres, inertia, sizes) in found.items():
        near = ((z[:, None] - np.array(centres)) ** 2).sum(axis=2)
        own = near.argmin(axis=1)
        assert np.allclose(centres, [z[own == j].mean(axis=0) for j in range(k)], atol=1e-8)
        assert sizes == np.bincount(own, minlength=k).tolist()
        assert np.isclose(inertia, near.min(axis=1).sum(), rtol=1e-9) and inertia <= want[k][1] * 1.001
    assert len(full) < 6 < len(passes)
