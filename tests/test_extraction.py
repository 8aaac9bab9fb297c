"""Extraction jobs against plain-Python versions of the same rules."""

import math

import pyarrow.parquet as pq
import pytest

from phiscope.plans import extraction as ex

EXTS = ["jpg", "jpeg", "png", "bmp", "tiff", "webp"]
USED = [10, 33, 61, 102, 133, 152, 234, 263, 291, 292, 362, 454, 468, 473]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    load = lambda t: pq.read_table(f"{base}/{t}.parquet").to_pylist()
    return base, load("roster"), load("image_files"), load("landmarks")


def is_photo(path):
    fn = path.rsplit("/", 1)[-1]
    if fn.startswith("."):
        return False
    return any(fn.endswith("." + e) or fn.endswith("." + e.upper()) for e in EXTS)


def stem(fn):
    i = fn.rfind(".")
    return fn if i <= 0 else fn[:i]


def py_people(roster):
    people = {}
    for r in sorted(roster, key=lambda r: r["id"]):
        name = (r["name"] or "").strip()
        if r["name"] is None or name == "" or name.lower() == "nan":
            continue
        rec = {"email": (r["email"].strip() if r["email"] is not None else ""),
               "race": (r["race"].strip() if r["race"] is not None else "Unknown"),
               "gender": (r["gender"].strip() if r["gender"] is not None else "Unknown")}
        if name in people:
            people[name].update(rec)
        else:
            people[name] = {"roster_ord": r["id"], **rec}
    return people


def test_roster_and_people(spark, case):
    base, roster, _, _ = case
    want = py_people(roster)
    got = {r["name"]: r.asDict() for r in ex.people(spark, base).collect()}
    assert set(got) == set(want)
    for name, rec in want.items():
        for k, v in rec.items():
            assert got[name][k] == v, (name, k)


def test_scan_parts_and_union(spark, case):
    base, _, files, _ = case
    got = {r["path"] for r in ex.photo_scan(spark, base).collect()}
    assert got == {f["path"] for f in files if is_photo(f["path"])}
    parts = {r["path"]: r for r in ex.photo_path_parts(spark, base).collect()}
    for f in files:
        fn = f["path"].rsplit("/", 1)[-1]
        r = parts[f["path"]]
        assert r["filename"] == fn
        assert r["stem_lower"] == stem(fn).lower()
        i = fn.rfind(".")
        assert r["extension"] == ("" if i <= 0 else fn[i + 1:])
    union = [r["path"] for r in ex.photo_union(spark, base).collect()]
    assert len(union) == len(set(union))
    assert set(union) == {f["path"] for f in files
                          if any(f["path"].rsplit("/", 1)[-1].endswith("." + s)
                                 for e in EXTS for s in (e, e.upper()))}


def test_name_containment_first_match(spark, case):
    base, roster, files, _ = case
    people = sorted(py_people(roster).items(), key=lambda kv: kv[1]["roster_ord"])
    got = {r["path"]: r.asDict() for r in ex.matched_names(spark, base).collect()}
    for f in files:
        if not is_photo(f["path"]):
            continue
        st = stem(f["path"].rsplit("/", 1)[-1]).lower()
        hit = next(((n, rec) for n, rec in people if n.lower() in st), None)
        r = got[f["path"]]
        if hit is None:
            assert (r["name"], r["email"], r["race"], r["gender"]) == ("Unknown", "", "", "")
        else:
            assert (r["name"], r["email"], r["race"], r["gender"]) == (
                hit[0], hit[1]["email"], hit[1]["race"], hit[1]["gender"])


def dist(lm, w, h, a, b):
    pa, pb = lm[a], lm[b]
    return math.sqrt((pa["x"] * w - pb["x"] * w) ** 2 + (pa["y"] * h - pb["y"] * h) ** 2)


def test_status_and_measures(spark, case):
    base, _, files, lms = case
    latest = {}
    for r in lms:
        if r["path"] not in latest or r["detected_at"] > latest[r["path"]]["detected_at"]:
            latest[r["path"]] = r
    got = {r["path"]: r.asDict() for r in ex.build_measurements(spark, base).collect()}
    for f in files:
        if not is_photo(f["path"]):
            continue
        g = got[f["path"]]
        r = latest.get(f["path"])
        lm = r and r["landmarks"]
        if r is None:
            assert g["status"] == "Corrupt File"
            continue
        if lm is None or len(lm) < 474 or any(lm[i] is None or lm[i]["x"] is None or lm[i]["y"] is None for i in USED):
            assert g["status"] == "No Face Detected"
            continue
        w, h = r["width"], r["height"]
        eye = (dist(lm, w, h, 33, 133) + dist(lm, w, h, 263, 362)) / 2
        nose = dist(lm, w, h, 102, 292)
        if eye == 0 or nose == 0:
            assert g["status"] == "No Face Detected"
            continue
        assert g["status"] == "Success"
        fh, fw = dist(lm, w, h, 10, 152), dist(lm, w, h, 234, 454)
        mouth = dist(lm, w, h, 61, 291)
        assert g["face_height"] == pytest.approx(fh, rel=1e-12)
        assert g["nose_width"] == pytest.approx(nose, rel=1e-12)
        mnr = mouth / nose
        assert g["mouth_nose_ratio"] == pytest.approx(mnr, rel=1e-12)
        assert g["eye_ratio"] == pytest.approx(dist(lm, w, h, 468, 473) / eye, rel=1e-12)
        if fw == 0:
            assert g["face_ratio"] is None and g["golden_score"] is None
        else:
            fr = fh / fw
            score = (1 - (abs(fr - 1.618) / 1.618 + abs(mnr - 1.618) / 1.618) / 2) * 100
            assert g["golden_score"] == pytest.approx(score, rel=1e-12)


def test_status_reasons(spark, case):
    base, _, files, lms = case
    latest = {}
    for r in lms:
        if r["path"] not in latest or r["detected_at"] > latest[r["path"]]["detected_at"]:
            latest[r["path"]] = r
    got = {r["path"]: (r["status"], r["reason"]) for r in ex.extraction_status(spark, base).collect()}
    for f in files:
        if not is_photo(f["path"]):
            continue
        r = latest.get(f["path"])
        lm = r and r["landmarks"]
        if r is None:
            want = ("Corrupt File", "unreadable")
        elif lm is None:
            want = ("No Face Detected", "no face")
        elif len(lm) < 474 or any(lm[i] is None or lm[i]["x"] is None or lm[i]["y"] is None for i in USED):
            want = ("No Face Detected", "missing points")
        else:
            w, h = r["width"], r["height"]
            eye = (dist(lm, w, h, 33, 133) + dist(lm, w, h, 263, 362)) / 2
            if eye == 0:
                want = ("No Face Detected", "zero eye width")
            elif dist(lm, w, h, 102, 292) == 0:
                want = ("No Face Detected", "zero nose width")
            else:
                want = ("Success", None)
        assert got[f["path"]] == want, f["path"]
