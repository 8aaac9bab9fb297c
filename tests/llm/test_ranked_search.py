import math
import re
from collections import Counter

import numpy as np
import pytest

from phiscope.llm import ranked_search


def brute(docs, items, k):
    """Score every document for every item."""
    def terms(text):
        text = (text or "").translate({i: i + 32 for i in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    held = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in held:
            m = 25 + 75 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("queries", [2000, 7])
def test_scores_match_those_of_every_document(spark, queries):
    rng = np.random.default_rng(3)
    vocabulary = np.array([f"w{i}" for i in range(300)] + ["É", "é", "Straße", "x_y", "a-b", "the"] * 2)
    odds = 1 / np.arange(1, len(vocabulary) + 1)

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=odds / odds.sum()))

    docs = [(i, text(rng.integers(1, 60))) for i in range(400)] + [(i, "w1 w200 W200") for i in range(400, 420)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, text(5000))]
    items = [(i, text(rng.integers(1, 30))) for i in range(25)] + [(30, None), (31, "..."), (32, "unseen"), (33, "w200 w200")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                 spark.createDataFrame(items * 2, "item_id long, text string"), k=6, queries=queries)
    assert found.schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    assert sorted(map(tuple, found.collect())) == brute(docs, items, 6)


def test_no_accumulator_is_added_for_common_terms():
    rows = np.arange(1000)
    lists = {0: (rows[:20], np.full(20, 900)), 1: (rows, np.full(1000, 500))}
    scores = ranked_search.accumulate(ranked_search.Query(np.array([0, 1]), np.array([50, 1])), lists.get,
                                      np.array([900, 500]), 1000, 10, 0)
    assert (scores[:20] == 45_500).all() and not scores[20:].any()


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (7, "hen")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [4, None]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_benchmark_items_of_the_tables(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    found = ranked_search.rank_for_benchmark(spark, sf0001)
    assert sorted(map(tuple, found.collect())) == brute(
        docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)
