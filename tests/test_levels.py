"""Tables over category levels, however many there are."""

from phiscope.operators import features, stats


def test_grid_holds_every_pair_of_levels(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", None)], "x string, y int")
    assert {r[:2]: r["count"] for r in stats.crosstab_counts(rows, "x", "y").collect()} == {
        ("a", 1): 2, ("a", 2): 0, ("b", 1): 0, ("b", 2): 1}
    given = spark.createDataFrame([(1,), (9,)], "y int")
    assert {r[:2]: r["count"] for r in stats.crosstab_counts(rows, "x", "y", cols=given).collect()} == {
        ("a", 1): 2, ("a", 9): 0, ("b", 1): 0, ("b", 9): 0}
    assert stats.crosstab_counts(rows.limit(0), "x", "y").count() == 0


def test_many_levels(spark):
    rows = spark.range(12_000).selectExpr("id", "cast(id as string) as x", "1 as one")
    assert stats.crosstab_share(rows, "x", "one").where("share = 1 / 12000").count() == 12_000
    assert len(features.levels(rows, "x")) == 12_000


def test_indicators_of_fitted_levels(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "new")], "id long, x string")
    got = {r[:2]: r["indicator"] for r in features.one_hot(rows, "x", rows.where("id < 4")).collect()}
    assert got == {(i, level): float((i, level) in {(1, "a"), (2, "b")}) for i in range(1, 5) for level in "ab"}
