import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from phiscope.llm import decontaminate as d
from phiscope.llm.words import hash_words, text_blocks


@pytest.mark.parametrize("bounds", [1, 100, d.BOUNDS])
def test_pruned_search_retrieves_what_scoring_everything_does(prose, monkeypatch, bounds):
    monkeypatch.setattr(d, "BOUNDS", bounds)
    items = [(i, prose(20 + 3 * i, "abc") + ". " + prose(4, "abc")) for i in range(30)]
    index = d.build_index(items)
    texts = [prose(n, "abc") for n in (1, 50, 400)] + ["", prose(70) + " " + items[3][1] + " " + prose(90), items[29][1]]
    for block in text_blocks(pa.array(texts)):
        words = hash_words(block)
        found = {(int(t), int(i)): s for t, i, s in zip(*d.retrieve(words, index))}
        expected = {}
        weights = [{} for _ in index.items]
        for t, value in enumerate(index.terms.tolist()):
            for e in range(index.segments.starts[t], index.segments.starts[t + 1]):
                weights[index.segments.targets[e]][value] = index.segments.weights[e]
        for text in range(len(texts)):
            own = words.values[words.starts[text]:words.starts[text + 1]].tolist()
            for at in range(-d.SEGMENT, len(own), d.SEGMENT):
                passage = set(own[max(at, 0):at + d.PASSAGE])
                for segment, item in enumerate(index.items.tolist()):
                    score = sum(w for v, w in weights[segment].items() if v in passage)
                    if score >= d.SCORE:
                        expected[text, item] = max(score, expected.get((text, item), 0))
        assert found.keys() == expected.keys()
        assert np.allclose([found[k] for k in expected], list(expected.values()))
    assert (4, 3) in found and (5, 29) in found


def test_search_of_a_long_text_needs_little_memory(prose):
    index = d.build_index([(i, prose(60)) for i in range(200)])
    block, = text_blocks(pa.array([prose(100_000)]))
    words = hash_words(block)
    tracemalloc.start()
    d.retrieve(words, index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_leaks_are_found_and_clean_documents_stay(spark, prose):
    items = [(i, prose(25) + ". " + prose(12) + ".") for i in range(8)] + [(90, None), (91, "?"), (0, None)]
    edited = items[2][1].split()
    edited[9] = "changed"
    docs = [(1, prose(200)), (2, prose(90) + " " + items[1][1].upper() + " " + prose(300)), (3, " ".join(edited)), (4, None),
            (5, ""), (2, prose(50)), (6, " ".join(items[4][1].split()[:8]) + prose(80)), (None, items[5][1])]
    docs = spark.createDataFrame([(*x, 0.5) for x in docs], "doc_id long, text string, score double")
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in d.find_leaks(docs, tests).collect()} == {(2, 1), (3, 2), (None, 5)}
    assert sorted(r.text or "" for r in d.without_leaks(docs, tests).collect()) == sorted(
        r.text or "" for i, r in enumerate(docs.collect()) if i not in (1, 2, 7))
    question = items[6][1].split(". ")[0]
    alone = spark.createDataFrame([(7, prose(40) + " " + question + ". " + prose(60))], "doc_id long, text string")
    assert d.find_leaks(alone, tests).count() == 0  # the answer is not there
    assert d.find_leaks(docs, tests.limit(0)).count() == 0 and d.find_leaks(docs.limit(0), tests).count() == 0
