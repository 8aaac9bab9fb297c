import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from phiscope.llm.mixing import cumulative_poisson, mix
from phiscope.llm.sharding import shard

SCHEMA = "doc_id long, text string, source string, shard string"


def test_every_shard_has_the_mixture_and_slots_have_no_gaps(spark):
    rows = [(i, "x" * (i % 5), "hot" if i % 3 else f"s{i % 7}", "old") for i in range(1000)]
    rows += [(5, "copy", "hot", "old")] * 3 + [(None, None, None, None)] * 2
    out = shard(spark.createDataFrame(rows, SCHEMA), shards=7).collect()
    assert out[0].asDict().keys() == {"doc_id", "text", "source", "shard", "slot"}
    assert Counter((r.doc_id, r.text, r.source) for r in out) == Counter(r[:3] for r in rows)
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in out:
        slots[r.shard].append(r.slot)
        sources[r.shard][r.source] += 1
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r[2] for r in rows).items():
        assert all(abs(found[source] - n / 7) <= 2 for found in sources.values())


def test_sharding_repeats_exactly_and_takes_an_empty_table(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    assert sorted(shard(docs, 4).collect()) == sorted(shard(docs.repartition(3), 4).collect())
    assert shard(docs.limit(0), 4).count() == 0


@pytest.mark.parametrize("rate", [0.3, 4.0, 1500.0])
def test_cumulative_poisson(rate):
    steps = cumulative_poisson(rate)
    direct = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(steps))]
    assert steps[-1] == 1 and steps == sorted(steps)
    assert sum(1 - s for s in steps) == pytest.approx(rate, rel=1e-6)
    assert steps[len(steps) // 2] == pytest.approx(sum(direct[:len(steps) // 2 + 1]))


def test_mixing_meets_target_weights(spark):
    rows = [(i, "word " * 4, "big" if i % 10 else "small") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("x"))
    out = mix(docs, {"big": 1.0, "small": 1.0}).collect()
    found = Counter(r.source for r in out)
    assert found["small"] == pytest.approx(3000, rel=0.1) and found["big"] == pytest.approx(3000, rel=0.1)
    copies = defaultdict(list)
    for r in out:
        copies[r.doc_id].append(r.copy)
    assert all(sorted(c) == list(range(len(c))) for c in copies.values())
    ids = [r.doc_id for r in out]
    assert ids != sorted(ids)
    assert Counter(out) == Counter(mix(docs.repartition(5), {"big": 1.0, "small": 1.0}).collect())


def test_mixing_handles_nulls_unlisted_sources_and_empty_tables(spark):
    rows = [(None, "a", "s"), (1, None, None), (2, "", None)] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert set(mix(docs).select("doc_id", "text", "source").collect()) <= set(docs.collect())
    assert {r.source for r in mix(docs, {"s": 1.0}).collect()} <= {"s"}
    assert mix(docs.limit(0)).count() == 0
