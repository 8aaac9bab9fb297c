from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from phiscope.llm.frames import table


def test_all_stages_on_a_small_corpus(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    out = corpus_pipeline.run(spark, sf0001)
    rows = out.collect()
    assert out.columns == [*docs.columns, "shard", "slot"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert rows and all(texts[r.doc_id] == r.text for r in rows)
    assert len({r.text for r in rows}) == len({r.doc_id for r in rows})
    sizes = Counter(r.shard for r in rows).values()
    assert max(sizes) - min(sizes) <= 1


def test_stages_keep_columns_with_names_of_their_own(spark, sf0001):
    docs = table(spark, sf0001, "documents").withColumns({"score": F.col("doc_id") + 1, "copy": F.col("doc_id") + 2,
                                                          "a.b": F.col("doc_id") + 3})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001)
        assert out.columns[:len(docs.columns)] == docs.columns, name
        wrong = out.where("score <> doc_id + 1 or copy <> doc_id + 2 or `a.b` <> doc_id + 3")
        assert wrong.isEmpty() and not out.isEmpty(), name


def test_documents_stay_if_no_language_can_be_learnt(spark, sf0001):
    docs = table(spark, sf0001, "documents").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, sf0001).count() == docs.count()
