import numpy as np
from pyspark.sql import functions as F

from phiscope.operators import linkage


def brute(photos, people):
    out = {}
    for path, stem in photos:
        held = [(n, name) for n, name in people if name and name.lower() in (stem or "")]
        out[path] = min(held)[1] if held else "Unknown"
    return out


def matched(spark, photos, people):
    left = spark.createDataFrame(photos, "path string, stem_lower string").repartition(4)
    right = spark.createDataFrame([(n, name, "", "", "") for n, name in people],
                                  "roster_ord long, name string, email string, race string, gender string")
    return linkage.name_containment_join(left, right)


def test_thousands_of_names_with_one_beginning(spark):
    rng = np.random.default_rng(6)
    # made-up names that all begin alike, at several depths
    people = [(n, f"Person {'of the same long family ' * (n % 3)}{n:05d}") for n in range(20_000)] + [(30_000, "Person"), (30_001, "Al")]
    photos = [(f"p{i}", f"img {people[j][1].lower()} {i}") for i, j in enumerate(rng.integers(0, len(people), 300))]
    photos += [("q1", "person"), ("q2", "person 0000"), ("q3", "al"), ("q4", "x"), ("q5", ""), ("q6", None),
               ("q7", "person 00003 person 00000 person")]
    found = {r.path: r.name for r in matched(spark, photos, people).collect()}
    lowered = {name.lower(): n for n, name in people}
    expected = {}
    for path, stem in photos:  # try every part of a stem instead of every name
        parts = {stem[i:j] for i in range(len(stem or "")) for j in range(i + 1, len(stem) + 1)} if stem else set()
        held = [lowered[p] for p in parts if p in lowered]
        expected[path] = dict(people)[min(held)] if held else "Unknown"
    assert found == expected


def test_places_meet_few_names(spark):
    names = spark.range(5000).select(F.format_string("person %05d", "id").alias("_needle"), F.col("id").alias("roster_ord"),
                                     *[F.lit("").alias(c) for c in ("name", "email", "race", "gender")])
    spots = spark.range(100).select(F.col("id").alias("path"), F.format_string("person %05d", "id").alias("_stem"), F.lit(1).alias("_at"))
    for length in (6, 12):
        found, spots, names = linkage._compare(spots, names, "path", length)
        assert found.count() == (0 if length == 6 else 100) and spots.count() == (100 if length == 6 else 0)
    assert names.isEmpty()


def test_random_names_and_stems(spark):
    rng = np.random.default_rng(7)

    def word(n):
        return "".join(rng.choice(list("abÉ "), n))

    people = [(n, word(k)) for n, k in enumerate(rng.integers(1, 14, 800))]
    photos = [(f"p{i}", word(k).lower()) for i, k in enumerate(rng.integers(0, 40, 200))]
    assert {r.path: r.name for r in matched(spark, photos, people).collect()} == brute(photos, people)


def test_pieces_of_stems_are_never_broadcast(spark):
    names = spark.createDataFrame([("al", 1, "Al", "", "", "")], "_needle string, roster_ord long, name string, email string, race string, gender string")
    spots = spark.createDataFrame([("p", "al", 1)], "path string, _stem string, _at int")
    found, _, _ = linkage._compare(spots, names, "path", 6)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert found.count() == 1
