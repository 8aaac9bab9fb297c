"""Cluster profile shares recomputed in pandas from the job's own assignment."""

import glob

import pandas as pd
import pytest

from phiscope.plans import cluster_jobs
from phiscope.session import work_path


def half_even(x, places):
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def test_profile_shares(spark, sf001):
    out = work_path(spark, "profile_test")
    got = {(r["kind"], r["cluster"], r["level"]): r for r in cluster_jobs.cluster_profile(spark, sf001, 3, out).collect()}
    people = pd.read_parquet(out)
    for c in range(3):
        sub = people[(people["cluster"] == c) & people["gender"].notna()]
        for g in people["gender"].dropna().unique():
            share = (sub["gender"] == g).mean() if len(sub) else 0.0
            r = got[("gender", c, g)]
            assert r["share"] == pytest.approx(half_even(share, 2))
            assert r["bar_text"] == f"{int(half_even(half_even(r['share'] * 100, 1), 0))}%"
    for race in people["race"].dropna().unique():
        sub = people[people["race"] == race]
        for c in range(3):
            assert got[("race", c, race)]["share"] == pytest.approx(half_even((sub["cluster"] == c).mean(), 2))
    assert "nan" in set(people["gender"])  # people without a gender count
    assert len(people) == people["name"].nunique(dropna=False)
