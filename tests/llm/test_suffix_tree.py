import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from phiscope.llm import suffix_tree


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute(train, texts, depth, context, next_count, divergence):
    """Walk a tree of plain dictionaries for every word."""
    counts = [defaultdict(Counter) for _ in range(depth + 1)]
    for text in train:
        w = ["$", *words_of(text), "$"]
        for i in range(1, len(w)):
            for size in range(min(depth, i) + 1):
                counts[size][tuple(w[i - size:i])][w[i]] += 1
    single = counts[0][()]
    total, distinct = single.total(), len(single)
    states = {}

    def p(state, word):
        while state and state not in states:
            state = state[1:]
        if not state:
            return (single[word] + 1) / (total + distinct + 1)
        own, held = states[state]
        return own.get(word, 0) + held * p(state[1:], word)

    for size in range(1, depth + 1):
        for state, following in counts[size].items():
            n = following.total()
            own = {w: (c - 0.75) / n for w, c in following.items() if c >= next_count}
            if n < context * total or not own:
                continue
            held = 1 - sum(own.values())
            seen = {w: (own[w] + held * p(state[1:], w), p(state[1:], w)) for w in own}
            saved = sum(a * math.log(a / b) for a, b in seen.values())
            saved += held * (1 - sum(b for _, b in seen.values())) * math.log(held)
            if n * saved >= divergence:
                states[state] = own, held
    out = []
    for text in texts:
        w = ["$", *words_of(text), "$"]
        out.append((len(w) - 1, sum(x in single for x in w[1:]), sum(math.log10(p((), x)) for x in w[1:]),
                    sum(math.log10(p(tuple(w[max(0, i - depth):i]), w[i])) for i in range(1, len(w)))))
    return out, len(states)


@pytest.mark.parametrize("depth, slots", [(2, 1 << 20), (2, 4), (1, 64), (3, 64)])
def test_equals_a_tree_of_dictionaries(spark, monkeypatch, depth, slots):
    monkeypatch.setattr(suffix_tree.nearby, "__defaults__", (slots,))
    rng = np.random.default_rng(2)
    phrases = ["the Red fox", "a red hen", "the old grey fox ran", "of", "É é", "on the old hill.", "hen"]
    texts = [" ".join(rng.choice(phrases, n)) + "\n" for n in rng.integers(0, 30, 300)] + [None, "", "the " * 500]
    others = ["the red hen", "unseen words the old", None, "", " \t"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    new = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    model, total, distinct = suffix_tree.fit(df, depth, context=0.005, next_count=2, divergence=3.0)
    found = suffix_tree.score(new, model, total, distinct, depth).orderBy("doc_id").collect()
    expected, states = brute(texts, texts + others, depth, 0.005, 2, 3.0)
    assert states > 10 and len(found) == len(expected)
    for row, (tokens, known, base, score) in zip(found, expected):
        assert (row.n_tokens, row.n_known) == (tokens, known)
        assert row.base_score == pytest.approx(base, abs=1e-8) and row.score == pytest.approx(score, abs=1e-8)


def test_contexts_help_on_texts_kept_out_of_training(spark, sf001):
    rows = suffix_tree.score_documents(spark, sf001)
    assert rows.count() == 1000
    held = rows.where("held_out").toPandas()
    assert held.score.sum() > 0.97 * held.base_score.sum()
    assert (held.score < 0).all() and rows.where("n_known > n_tokens or score is null").isEmpty()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model, total, distinct = suffix_tree.fit(docs.limit(0))
    assert (total, distinct) == (0, 0)
    rows = suffix_tree.score(docs, model, total, distinct).collect()
    assert sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in rows) == [(1, 0, 0.0, 0.0), (3, 0, 0.0, 0.0)]
    assert suffix_tree.score(docs.limit(0), *suffix_tree.fit(docs)).count() == 0
