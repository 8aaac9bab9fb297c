import numpy as np
import pytest

from phiscope.operators.stats import kde


@pytest.mark.parametrize("outlier", [3.0, 400.0])
def test_density_equals_the_direct_sum(spark, outlier):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(1, 0.2, 3000), draw.normal(2, 0.05, 500), [1.5] * 200, [outlier]])
    rows = spark.createDataFrame([(float(v),) for v in x] + [(None,), (float("nan"),)], "v double")
    found = kde(rows, "v").orderBy("j").toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    direct = np.exp(-((grid[:, None] - x) / h) ** 2 / 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert list(found.j) == list(range(200))
    assert np.abs(found.density - direct).max() < 1e-9
    assert np.abs(found.scaled - direct * len(x) * (x.max() - x.min()) / 12).max() < 1e-5
