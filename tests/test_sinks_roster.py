"""Round trips of the sinks, validation rules and roster merging."""

import json
import math

import pyarrow.parquet as pq
import pytest

from phiscope.plans import validation
from phiscope.sources.tables import MEASUREMENTS, roster


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_csv_round_trip(spark, base):
    want = {r["id"]: r for r in pq.read_table(f"{base}/measurements.parquet").to_pylist()}
    got = {r["id"]: r.asDict() for r in validation.csv_round_trip(spark, base).collect()}
    assert set(got) == set(want)
    for i, row in want.items():
        for c, v in row.items():
            expected = None if v == "" else (None if isinstance(v, float) and math.isnan(v) else v)
            assert same(got[i][c], expected), (i, c, v, got[i][c])


def test_json_records_round_trip(spark, base):
    want = {r["id"]: r for r in pq.read_table(f"{base}/measurements.parquet").to_pylist()}
    for r in validation.records_export(spark, base).collect():
        rec = json.loads(r["record"])
        assert list(rec) == [f.name for f in MEASUREMENTS.fields]
        for c, v in want[r["id"]].items():
            if isinstance(v, float) and math.isnan(v):
                v = None
            assert rec[c] == v


def test_validation_reasons(spark, base):
    rows = pq.read_table(f"{base}/measurements.parquet").to_pylist()
    got = {r["id"]: r["reason"] for r in validation.measurements_validate(spark, base).collect()}
    measures = ["golden_score", "face_ratio", "mouth_nose_ratio", "eye_ratio",
                "face_height", "face_width", "nose_width", "mouth_width"]
    first_seen = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        key = tuple((k, v) for k, v in r.items() if k != "id")
        vals = [r[c] for c in measures]
        present = [v is not None and not (isinstance(v, float) and math.isnan(v)) for v in vals]
        reason = None
        if r["status"] not in ("Success", "No Face Detected", "Corrupt File"):
            reason = "bad status"
        elif r["status"] != "Success" and any(present):
            reason = "measures on failure"
        elif r["status"] == "Success" and not all(present):
            reason = "missing measure"
        else:
            fr, mnr, gs = r["face_ratio"], r["mouth_nose_ratio"], r["golden_score"]
            if None not in (fr, mnr, gs):
                s = (1 - (abs(fr - 1.618) / 1.618 + abs(mnr - 1.618) / 1.618) / 2) * 100
                if abs(s - gs) > 1e-9 * max(abs(s), abs(gs)):
                    reason = "score mismatch"
            if reason is None and r["name"] != "Unknown" and r["name"].lower() not in r["filename"].lower():
                reason = "name not in file"
            if reason is None and key in first_seen:
                reason = "repeat"
        first_seen.setdefault(key, r["id"])
        assert got[r["id"]] == reason, (r["id"], reason, got[r["id"]])
