import numpy as np
from pyspark.sql import functions as F

from phiscope.llm import language, toxicity

ALPHABETS = {"aa": "abcdeé", "bb": "lmnopqß", "cc": "жзиклм"}


def test_languages_of_unseen_texts(spark, prose):
    rows = [(i, lang, prose(30, letters)) for i in range(60) for lang, letters in ALPHABETS.items()]
    docs = spark.createDataFrame(rows + [(99, None, "abc"), (98, "aa", None)], "doc_id long, lang string, text string")
    filters = language.fit(docs.where("doc_id % 4 > 0"))
    odd = [(1, "bb", None), (2, None, ""), (3, "aa", "12 !?"), (4, "aa", "ΩΨ"), (5, "cc", "abcde " * 50_000)]
    tested = docs.where("doc_id % 4 = 0 and lang is not null").union(spark.createDataFrame(odd, docs.schema))
    out = language.predict(tested.withColumn("SCORE", F.lit("x")), filters).collect()
    assert all(0 <= r.score <= 1 for r in out)
    found = {r.doc_id: r.lang_pred for r in out if r.doc_id < 6 and r.doc_id % 4}
    assert found[1] == found[2] == found[3] == "und" and found[5] == "aa"
    judged = [r for r in out if r.doc_id % 4 == 0 and r.doc_id > 4]
    assert judged and all(r.lang_pred == r.lang for r in judged)
    assert language.fit(docs.limit(0)) is None
    assert {r.lang_pred for r in language.predict(docs, None).collect()} == {"und"}


def test_a_rare_language_is_learnt_beside_a_common_one(spark, prose):
    rows = [("aa", prose(30, ALPHABETS["aa"])) for _ in range(3000)] + [("bb", prose(2000, "lmno")) for _ in range(3)]
    filters = language.fit(spark.createDataFrame(rows, "lang string, text string"), texts=100)
    unseen = spark.createDataFrame([(prose(200, "lmno"),), (prose(200, ALPHABETS["aa"]),)], "text string")
    assert [r.lang_pred for r in language.predict(unseen, filters).collect()] == ["bb", "aa"]


def test_false_positives_are_taken_off():
    rng = np.random.default_rng(0)
    slots = (rng.random((language.SLOTS, 1)) < 0.5).astype(np.uint64)
    filters = language.Filters(["aa"], slots, np.array([0.25]), 0)
    block = next(language.text_blocks(language.pa.array(["".join(rng.choice(list("abcdefghij"), 40_000))])))
    assert language.scores(block, filters)[1][0] < 0.02


def test_few_toxic_labels_flag_their_share_only():
    output = np.arange(50.0)
    toxic = np.zeros(50)
    toxic[[3, 44]] = 1
    assert (output >= toxicity.best_threshold(output, toxic, 0.1)).sum() == 5
    toxic[-25:] = 1
    assert (output >= toxicity.best_threshold(output, toxic, 0.1)).sum() == 25
    assert toxicity.best_threshold(output[:0], toxic[:0], 0.1) == 0


def test_toxic_words_of_unseen_texts_are_found(spark, prose, rng):
    bad = ["grubbel", "fnordic", "zwackel"]  # invented insults
    rows = []
    for i in range(400):
        words = prose(60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 4 == 0), "aa"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.fit(docs, docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "fnordic"), (1003, prose(9) + " " + "lorem " * 60_000)], "doc_id long, text string")
    out = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 300").select("doc_id", "text").union(odd), model).collect()}
    hits = [(out[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(hits) > 0.95
    assert out[1000] == out[1001] < toxicity.THRESHOLD <= out[1002]
    assert toxicity.fit(docs, docs.limit(0)) is None
    assert [r.score for r in toxicity.score(odd, None).collect()] == [0, 0, 0, 0]


def test_every_labelled_text_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 50)
    seen = []
    monkeypatch.setattr(toxicity, "_count", lambda *a, real=toxicity._count: seen.append(real(*a)) or seen[0])
    docs = spark.range(0, 900, 1, 6).selectExpr(
        "id doc_id", "concat('common w', id, repeat(' filler', 9000)) text", "int(id % 9 = 0) toxic", "if(id % 2 = 0, 'aa', 'bb') lang")
    model = toxicity.fit(docs, docs)
    counts = seen[0]
    common, filler = (toxicity.encode(next(toxicity.text_blocks(toxicity.pa.array([w]))))[0][0, 0] for w in ("common", "filler"))
    assert counts[common].tolist() == [900, 100, 450, 450]
    assert counts[filler].tolist() == [900, 100, 450 * 9000, 450 * 9000]
    assert len(model.thresholds) == 2


def test_only_labelled_texts_are_moved(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "concat('text ', id) text", "'aa' lang")
    found = toxicity.coded_texts(docs, docs.where("doc_id % 20 = 0").selectExpr("doc_id", "0 toxic"))
    assert [r.doc_id for r in found.select("doc_id").orderBy("doc_id").collect()] == list(range(0, 2000, 20))
    assert toxicity.coded_texts(docs, docs.limit(0)).count() == 0
