import numpy as np
import pytest

from phiscope.operators import silhouette


def brute_force(x, labels):
    """Sum of silhouettes by cluster, from all distances."""
    apart = np.linalg.norm(x[:, None] - x, axis=2)
    clusters = np.unique(labels)
    sums = np.stack([apart[:, labels == c].sum(axis=1) for c in clusters], axis=1)
    sizes = np.array([(labels == c).sum() for c in clusters])
    out = {int(c): [0, 0.0] for c in clusters}
    for i, own in enumerate(np.searchsorted(clusters, labels)):
        value = 0.0
        if sizes[own] > 1 and len(clusters) > 1:
            a = sums[i, own] / (sizes[own] - 1)
            b = min(np.delete(sums[i] / sizes, own))
            value = (b - a) / max(a, b) if max(a, b) else 0.0
        out[int(clusters[own])][0] += 1
        out[int(clusters[own])][1] += value
    return out


@pytest.mark.parametrize("dims, outlier", [(3, False), (2, True), (1, False)])
def test_sums_match_all_distances(spark, monkeypatch, dims, outlier):
    monkeypatch.setattr(silhouette, "LARGEST", 60)
    rng = np.random.default_rng(dims)
    x = np.concatenate([rng.normal(c, 0.4, (500, dims)) for c in (0, 1, 3)] + [np.full((300, dims), 0.25)])
    if outlier:
        x[0] = 5_000
    labels = np.stack([np.clip(x[:, 0] // 1.2, 0, 2), x[:, -1] > 0.25, np.zeros(len(x))], axis=1).astype(int)
    labels[7, 2] = 1  # alone in its cluster
    points = spark.createDataFrame(list(zip(x.tolist(), labels.tolist())), "x array<double>, labels array<int>")
    found = {(r.labeling, r.cluster): (r.n, r.total) for r in silhouette.silhouette_sums(points, [3, 4, 2]).collect()}
    expected = {(k, c): v for k in range(3) for c, v in brute_force(x, labels[:, k]).items()}
    assert found.keys() == expected.keys()
    for key, (n, total) in expected.items():
        assert found[key][0] == n
        assert found[key][1] / n == pytest.approx(total / n, abs=1e-6)


def test_no_points_and_one_place(spark):
    rows = [([1.0, 2.0], [0])] * 3 + [([1.0, 2.0], [1])] * 2
    points = spark.createDataFrame(rows, "x array<double>, labels array<int>")
    assert {tuple(r) for r in silhouette.silhouette_sums(points, [2]).collect()} == {(0, 0, 3, 0.0), (0, 1, 2, 0.0)}
    assert silhouette.silhouette_sums(points.limit(0), [2]).count() == 0


def test_adjacent_cubes_meet_in_few_blocks(spark):
    cells = [[x, y, z] for x in range(4) for y in range(4) for z in range(4)]
    rows = spark.createDataFrame([(c,) for c in cells], "cell array<int>")
    blocks = {}
    for r in silhouette._to_blocks(rows, rows["cell"], 3).collect():
        blocks.setdefault(tuple(r.to), []).append(r.cell)
    assert sum(map(len, blocks.values())) == 8 * len(cells)
    for cell in cells:
        adjacent = [c for c in cells if np.abs(np.subtract(c, cell)).max() < 2]
        assert all(c in blocks[tuple(i // 2 for i in cell)] for c in adjacent)
