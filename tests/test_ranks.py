import numpy as np
import pytest
from pyspark.sql import functions as F

from phiscope.operators.ranks import Target, band_counts, exact_quantiles, quantile_values, select_ranks


def test_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert quantile_values(df, "v", [0.25]) == [1.75]


def test_matches_numpy_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(2000, 0.5), rng.integers(0, 5, 1000)])
    rows = [(float(v),) for v in vals] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.6, 0.8, 1.0]
    got = quantile_values(df, "v", probs)
    want = np.quantile(vals, probs)
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_grouped_and_multi_column(spark):
    rng = np.random.default_rng(3)
    data = [(g, float(rng.normal()), float(rng.uniform())) for g in "abc" for _ in range(400)]
    data += [("d", 1.0, None)]
    df = spark.createDataFrame(data, "g string, x double, y double")
    out = exact_quantiles(df, ["x", "y"], [0.25, 0.5], by=["g"]).collect()
    for r in out:
        sub = [d[1 if r["column_name"] == "x" else 2] for d in data if d[0] == r["g"]]
        sub = [s for s in sub if s is not None]
        assert r["value"] == pytest.approx(float(np.quantile(sub, r["p"])), abs=1e-12)
    assert {(r["g"], r["column_name"]) for r in out} >= {("d", "x")}
    assert ("d", "y") not in {(r["g"], r["column_name"]) for r in out}


def test_narrowing_path_is_exact(spark, monkeypatch):
    # A tiny sketch and band limit force the histogram narrowing rounds.
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.exponential(size=5000), np.full(3000, 2.0)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    targets = [Target(p, (lambda p=p: F.floor(F.lit(p) * (F.col("n") - 1)))) for p in (0.1, 0.5, 0.9)]
    out = select_ranks(df, "v", targets, accuracy=10, band_limit=20).orderBy("t").collect()
    srt = np.sort(vals)
    for r in out:
        assert r["value"] == srt[r["r"]]
        assert r["below"] == int(np.sum(srt < r["value"]))


def test_empty_input(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert quantile_values(df, "v", [0.5]) == [None]


def test_only_values_inside_a_band_are_kept_apart(spark):
    values = spark.range(1000).selectExpr("0 as g", "cast(id % 500 as double) as _k")
    bands = spark.createDataFrame([(0, 0, 10.0, 12.0)], "g int, t int, a double, b double")
    found = {r["_k"]: r["c"] for r in band_counts(values, bands, ["g"]).collect()}
    assert found == {None: 20, 10.0: 2, 11.0: 2, 12.0: 2}


def test_narrowing_separates_extreme_values(spark):
    top = np.finfo(float).max
    vals = [-np.inf] * 30 + [-top, -1.0, 0.0, 5e-324, 1e-323, 1.0, top] * 30 + [np.inf] * 30
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    targets = [Target(r / 270, (lambda r=r: F.lit(r))) for r in range(5, 270, 30)]
    found = select_ranks(df, "v", targets, accuracy=5, band_limit=2).collect()
    assert {r["r"]: r["value"] for r in found} == {r: sorted(vals)[r] for r in range(5, 270, 30)}
