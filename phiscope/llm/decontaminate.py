"""Benchmark decontamination: a BM25 index of test items, searched with every passage of a corpus.

Items are indexed in segments short enough to lie whole within some passage.
A segment's weights are divided by its score for itself, so 1 means that a passage
holds the whole segment. As in block-max WAND, each term keeps its largest weight per
block of segments; only blocks whose bound reaches the threshold are scored exactly.
Terms so common that they make up little of any segment enter the bound as a constant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import lookup, stored, table
from phiscope.llm.words import Ragged, hash_words, shingles, text_blocks

SEGMENT = 32  # words
PASSAGE = 64  # words; passages start every SEGMENT words
BLOCK = 4  # segments
K1, B = 1.2, 0.75
#: Share of its own score that a segment must reach in a passage.
SCORE = 0.5
#: Share of an item's words that must stand in the text in runs of GRAM words.
OVERLAP = 0.6
GRAM = 5
#: The same for answers, which are short: one changed word must not hide them.
ANSWER_GRAM = 2
#: Bounds of passages and blocks held at once (8 MB), so that long texts need no more memory.
BOUNDS = 1 << 20
#: Items in one index; more items are searched in several passes over the corpus.
ITEMS = 20_000


class Postings(NamedTuple):
    """Weights by term: term t has the entries starts[t]:starts[t + 1]."""

    starts: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


class Index(NamedTuple):
    terms: np.ndarray  # sorted word hashes
    segments: Postings
    blocks: Postings
    common: np.ndarray  # by term: left out of ``blocks``
    slack: np.ndarray  # by block: the most that common terms add
    items: np.ndarray  # item position of each segment
    ids: list[int]
    questions: list[np.ndarray]  # word hashes
    answers: list[np.ndarray]


def _postings(term: np.ndarray, target: np.ndarray, weight: np.ndarray, n: int) -> Postings:
    order = np.lexsort((target, term))
    return Postings(np.searchsorted(term[order], np.arange(n + 1)), target[order], weight[order])


def split_item(text: str) -> tuple[str, str]:
    """The question and the answer: the last sentence, if there are several."""
    parts = re.split(r"(?<=[.?!])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _words(texts: list[str]) -> list[np.ndarray]:
    return [words.values[words.starts[i]:words.starts[i + 1]] for block in text_blocks(pa.array(texts, pa.string()))
            for words in [hash_words(block)] for i in range(len(words.starts) - 1)]


def build_index(items: list[tuple[int, str]]) -> Index | None:
    """Index items given as id and text; None if no item has a word."""
    halves = [split_item(text) for _, text in items]
    questions, answers = _words([q for q, _ in halves]), _words([a for _, a in halves])
    segments, owner = [], []
    for i, words in enumerate(map(np.concatenate, zip(questions, answers))):
        if len(words):
            parts = np.array_split(words, -(-len(words) // SEGMENT))
            segments += parts
            owner += [i] * len(parts)
    if not segments:
        return None
    sizes = np.array([len(s) for s in segments])
    terms, term = np.unique(np.concatenate(segments), return_inverse=True)
    pairs, times = np.unique(np.stack([term, np.repeat(np.arange(len(segments)), sizes)]), axis=1, return_counts=True)
    term, segment = pairs
    found = np.bincount(term)
    rarity = np.log(1 + (len(segments) - found + 0.5) / (found + 0.5))
    weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[segment] / sizes.mean()))
    weight /= np.bincount(segment, weight)[segment]
    common = _common_terms(term, segment, weight, found)
    slack = np.bincount(segment, weight * common[term], len(segments))
    slack = np.maximum.reduceat(slack, np.arange(0, len(segments), BLOCK))
    rare = ~common[term]
    keys, at = np.unique(np.stack([term, segment // BLOCK])[:, rare], axis=1, return_inverse=True)
    largest = np.zeros(keys.shape[1])
    np.maximum.at(largest, at.ravel(), weight[rare])
    return Index(terms, _postings(term, segment, weight, len(terms)), _postings(*keys, largest, len(terms)), common, slack,
                 np.array(owner), [i for i, _ in items], questions, answers)


def _common_terms(term: np.ndarray, segment: np.ndarray, weight: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The most frequent terms, as many as leave each segment half the threshold at least."""
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(-found, kind="stable")] = np.arange(len(found))
    order = np.lexsort((rank[term], segment))
    first = np.searchsorted(segment[order], np.arange(segment.max() + 1))
    total = np.cumsum(weight[order])
    before = np.repeat(total[first] - weight[order][first], np.bincount(segment))
    over = total - before > SCORE / 2
    return rank < rank[term[order]][over].min(initial=len(found))


def _entries(group: np.ndarray, term: np.ndarray, postings: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, target and weight of all postings of the groups' terms."""
    first = postings.starts[term]
    sizes = postings.starts[term + 1] - first
    entry = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.repeat(group, sizes), postings.targets[entry], postings.weights[entry]


def retrieve(words: Ragged, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a text and an item with a passage that scores at least SCORE for a segment."""
    at = np.minimum(np.searchsorted(index.terms, words.values), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words.values)
    term, row = at[known], words.rows[known]
    # Strides are numbered across texts. A passage is a stride and the one after it.
    first = np.concatenate(([0], np.cumsum(np.diff(words.starts) // SEGMENT + 2)))
    stride = first[row] + (known - words.starts[row]) // SEGMENT + 1
    span = max(BOUNDS // len(index.slack), 1)
    found = []
    for start in range(0, first[-1], span):
        part = slice(*np.searchsorted(stride, (start, start + span + 1)))
        if part.start < part.stop:
            passage, segment, score = _scored(stride[part] - start, term[part], span, index)
            found.append((passage + start, segment, score))
    passage, segment, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    text = np.searchsorted(first, passage, "right") - 1
    pairs, at = np.unique(np.stack([text, index.items[segment]]), axis=1, return_inverse=True)
    best = np.zeros(pairs.shape[1])
    np.maximum.at(best, at.ravel(), score)
    return *pairs, best


def _scored(stride: np.ndarray, term: np.ndarray, passages: int, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, segment and score of all that reach SCORE among the passages that start in the first strides."""
    rare, blocks = ~index.common[term], len(index.slack)
    where, block, weight = _entries(stride[rare], term[rare], index.blocks)
    bound = np.bincount(where * blocks + block, weight, (passages + 1) * blocks).reshape(-1, blocks)
    hopeful = bound[:-1] + bound[1:] + index.slack >= SCORE

    start = np.concatenate([stride - 1, stride])
    alive = np.append(hopeful.any(axis=1), False)[start] & (start >= 0)
    passage, term = np.divmod(np.unique(start[alive] * len(index.terms) + np.tile(term, 2)[alive]), len(index.terms))
    where, segment, weight = _entries(passage, term, index.segments)
    inside = hopeful[where, segment // BLOCK]
    pair, at = np.unique(where[inside] * len(index.items) + segment[inside], return_inverse=True)
    score = np.bincount(at, weight[inside], len(pair))
    where, segment = np.divmod(pair, len(index.items))
    good = score >= SCORE
    return where[good], segment[good], score[good]


def overlap(part: np.ndarray, text: np.ndarray, gram: int = GRAM) -> float:
    """Share of a part's words in runs of ``gram`` words (all words, if fewer) that the text holds."""
    if not len(part):
        return 0.0
    size = min(gram, len(part))
    runs = [shingles(Ragged(x, np.array([0, len(x)])), size).values for x in (part, text)]
    hits = np.flatnonzero(np.isin(*runs))
    return len(np.unique(hits[:, None] + np.arange(size))) / len(part)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    Every passage of every text is searched. A retrieved item counts if at least
    OVERLAP of its question and as much of its answer, if it has one, stand in the text.
    Returns doc_id, item_id, score (of the best passage), question_overlap and
    answer_overlap. Null texts and items without a word match nothing; repeated rows
    give repeated pairs. Items are indexed ITEMS at a time, so an index stays small.
    """
    spark = docs.sparkSession
    numbered = stored(items.where("text is not null").select("item_id", "text").distinct())
    parts = -(-numbered.count() // ITEMS)
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    for part in range(parts):
        own = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text")
        index = build_index([tuple(r) for r in own.collect()])
        if index:
            found = found.union(docs.select("doc_id", "text").mapInArrow(_search(spark.sparkContext.broadcast(index)), found.schema))
    return found


def _search(held):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in batches:
            rows = []
            for block in text_blocks(batch.column("text")):
                words = hash_words(block)
                for text, item, score in zip(*retrieve(words, index)):
                    own = words.values[words.starts[text]:words.starts[text + 1]]
                    question, answer = index.questions[item], index.answers[item]
                    shares = overlap(question, own), overlap(answer, own, ANSWER_GRAM)
                    if all(share >= OVERLAP for share, part in zip(shares, (question, answer)) if len(part)):
                        rows.append((block.first + text, index.ids[item], score, *shares))
            at, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int64()),
                 *[pa.array(c, pa.float64()) for c in columns[1:]]],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return search


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without a doc_id are judged by their text."""
    kept = find_leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items)
    leaks = lookup(kept.select(F.col("doc_id").alias("leak__")).distinct())
    return docs.join(leaks, F.xxhash64("text") == F.col("leak__"), "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
