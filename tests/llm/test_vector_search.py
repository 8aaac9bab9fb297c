import numpy as np
from pyspark.sql import functions as F

from phiscope.llm.vector_search import scaled, top_k


def brute(vectors, k):
    out = []
    for q, v in vectors.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors.items() if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


def test_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-9, 9, 40).tolist() for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 330)} | {330: [0] * 40, 331: [5], 332: [], 335: [2**40] * 40}
    df = spark.createDataFrame(list(vectors.items()) * 2 + [(1000, None), (None, [1])], "vec_id long, vector array<long>")
    found = top_k(df, F.col("vec_id") % 5 == 0, k=4, block=60)
    assert sorted(map(tuple, found.collect())) == brute(vectors, 4)


def test_few_candidates_no_queries_and_scaling(spark):
    df = spark.createDataFrame([(0, [1.5, -0.001]), (1, [float("nan")]), (2, [None, 1.0]), (3, None), (4, [2.0])],
                               "vec_id long, vector array<float>").withColumn("vector", scaled("vector"))
    assert df.first().vector == [384, -1] and df.where("vector is null").count() == 3
    assert top_k(df, F.col("vec_id") == 0).collect() == [(0, 1, 4, 384 * 512)]
    assert top_k(df, F.lit(False)).count() == 0 and top_k(df.limit(0), F.lit(True)).count() == 0


def test_blocks_are_not_broadcast(spark):
    df = spark.range(400).selectExpr("id vec_id", "array(id, 400 - id) vector")
    found = top_k(df, F.col("vec_id") % 50 == 0, block=50)
    assert len(found.collect()) == 40
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
