import re
from collections import Counter

import numpy as np
import pytest

from phiscope.llm import collocations


def brute(docs, frequent, best, absorbed=80):
    """Count every phrase of every length by itself."""
    counts, words = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = (text or "").translate({i: i + 32 for i in range(65, 91)})
        f = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            f.update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= frequent}
        gone = {p[i:i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= absorbed * f[p[i:i + n]]}
        rows = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank + 1, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def made_up_texts():
    rng = np.random.default_rng(5)
    words = np.array(["New", "york", "É", "é", "of", "the", "it's", "a", "b", "und", "ß", "x"])
    texts = ["".join(w + s for w, s in zip(rng.choice(words, n), rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r\f"], n)))
             for n in rng.integers(0, 80, 300)]
    langs = rng.choice(np.array(["en", "de", "", None], object), 300)
    docs = list(zip(langs.tolist(), texts)) + [("en", "new york city hall") for _ in range(40)]
    return docs + [("en", None), (None, None), ("fr", ""), ("nl", " .,"), ("en", "salt and pepper " * 3000)]


@pytest.mark.parametrize("frequent, best", [(30, 2000), (4, 50)])
def test_equals_separate_counts_of_every_phrase(spark, frequent, best):
    docs = made_up_texts()
    df = spark.createDataFrame(docs, "lang string, text string").repartition(7)
    found = collocations.collocations(df, frequent, best=best)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "string"] + ["bigint"] * 5
    assert sorted(map(tuple, found.collect())) == brute(docs, frequent, best)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_documents_of_the_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, collocations.document_collocations(spark, sf0001).collect())) == brute(docs, 30, 2000)
