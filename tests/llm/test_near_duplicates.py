import random
import re
from itertools import combinations

import numpy as np

from phiscope.llm.components import components
from phiscope.llm.near_duplicates import aligned_share, near_duplicates, without_near_duplicates


def shingle_set(text):
    words = re.findall("[a-z]+", text)
    seen, out = {}, set()
    for i in range(max(len(words) - 4, 1)):
        gram = tuple(words[i:i + 5])
        seen[gram] = seen.get(gram, 0) + 1
        out.add((gram, seen[gram]))
    return out


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_classes_match_comparing_all_pairs(spark, prose, rng):
    passage = prose(40)  # stands in many documents that are no copies
    texts = {i: prose(rng.randint(60, 200)) for i in range(60)}
    texts |= {100 + i: prose(40) + " " + passage + " " + prose(30) for i in range(40)}
    for i in range(200, 420):
        words = texts[rng.choice([7, 7, 7, *range(20), 101])].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["new", "other"])
        texts[i] = " ".join(words)
    sets = {i: shingle_set(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == roots_of(texts, links)


def test_an_original_holds_its_copies_together(spark, prose, rng):
    original = prose(500).split()
    texts = [" ".join(original)]
    for _ in range(600):  # similar to the original, but not to each other
        words = list(original)
        for k in range(8):
            words[k * 62 + rng.randrange(5, 57)] = prose(1, "vwxyz")
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {1}


def test_finds_pairs_that_no_leader_joins(spark, prose):
    passage = prose(200)  # all texts share it, so they meet under its keys
    texts = []
    for _ in range(600):
        own = prose(100)
        texts += [f"{passage} {own} {prose(5)}", f"{passage} {own} {prose(5)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.class_id == r.doc_id // 2 * 2 for r in near_duplicates(docs).collect())


def test_odd_rows(spark, prose):
    long = prose(30_000)
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "!!"), (6, "!?"), (7, "one two"), (8, "One, two."), (9, "one"), (None, "one"),
            (10, long), (11, long + " end"), (10, long), (12, "one two"), (13, "ha " * 300), (14, "ha " * 301), (15, "ha " * 30)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, None: None, 10: 10, 11: 10,
                                                     12: 7, 13: 13, 14: 13, 15: 15}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7, 9, 10, 13, 15]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_one_id_are_judged_apart(spark, prose):
    one, other, third = prose(80), prose(80), prose(80)
    docs = spark.createDataFrame([(3, one), (7, one), (7, other), (8, third), (8, third), (9, None), (9, None)], "doc_id long, text string")
    kept = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (7, other), (8, third), (9, None), (9, None)], key=str)


def test_alignment_respects_order():
    a = np.arange(100, dtype=np.uint64)
    assert aligned_share(a, a) == 1
    assert aligned_share(a, np.concatenate([a[90:], a[:90]])) == 90 / 110
    assert aligned_share(a, np.concatenate([a[50:], a[:50]])) < 0.8
    assert aligned_share(a, a[:70]) == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(2)
    path = [(i, i + 1) for i in range(1000, 1060)]
    links = path + [(5, i) for i in range(10, 300)] + [(7, 7)] + [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    nodes = {n for link in links for n in link}
    expected = {n: r for n, r in roots_of(nodes, links).items() if n != r}
    found = components(spark.createDataFrame(links + path, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)
