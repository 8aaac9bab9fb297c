"""Ranked search of a set of short texts in all documents, term at a time with few accumulators.

Every task scores its own documents. For each query it goes through the terms from
the rarest to the most common and keeps a partial score, an accumulator, for each
document met. Once all terms left together could not lift a new document to the
k-th partial score, no accumulator is added; those that exist get their exact
score. Common words, whose lists are long, thus touch few documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phiscope.llm.frames import stored, table
from phiscope.llm.tokens import characters, tokens

#: All of ASCII but digits and letters.
SEPARATORS = characters("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
BLOCK_BYTES = 8 << 20
#: Queries that are searched in one pass over the documents.
QUERIES = 2_000
_LAST = 2**63 - 1  # stands for a null id, which comes after all others


class Query(NamedTuple):
    """Term numbers from the highest weight to the lowest, and each one's weight times its repeats."""

    terms: np.ndarray
    weights: np.ndarray


def count_terms(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[pa.RecordBatch]:
    """Documents holding each of ``terms``; then documents with any term, and all their terms."""
    found = np.zeros(len(terms) + 2, np.int64)
    for batch in batches:
        for block in tokens(batch.column("text"), SEPARATORS, BLOCK_BYTES):
            words, codes = block.coded()
            term = pc.fill_null(pc.index_in(words, terms), -1).to_numpy()[codes]
            holders = np.unique((block.rows * len(terms) + term)[term >= 0])
            found[:-2] += np.bincount(holders % max(len(terms), 1), minlength=len(terms))
            found[-2:] += np.count_nonzero(np.diff(block.starts)), len(codes)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])


def term_weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def length_norms(lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """25 plus 75 times a document's length over the mean length, in whole numbers of any size."""
    distinct, at = np.unique(lengths, return_inverse=True)
    return np.array([25 + 75 * int(n) * documents // max(words, 1) for n in distinct], np.int64)[at]


def accumulate(query: Query, postings: Callable[[int], tuple[np.ndarray, np.ndarray]], peaks: np.ndarray,
               size: int, k: int, least: int) -> np.ndarray:
    """Scores of ``size`` documents: exact for all that reach the k best and ``least``, else exact or 0.

    ``postings`` gives a term's documents and their parts of the score, of which ``peaks`` holds the highest.
    """
    scores = np.zeros(size, np.int64)
    bounds = np.cumsum((query.weights * peaks[query.terms])[::-1])[::-1]
    adding = True
    for term, weight, bound in zip(query.terms, query.weights, bounds):
        rows, parts = postings(term)
        if adding and size > k:
            least = max(least, np.partition(scores, size - k)[size - k])
        adding = adding and bound >= least
        if not adding:
            old = scores[rows] > 0
            rows, parts = rows[old], parts[old]
        scores[rows] += weight * parts
    return scores


def best_documents(batches: Iterator[pa.RecordBatch], terms: pa.Array, queries: list[Query], documents: int, words: int,
                   k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of a task for each query."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for batch in batches:
        ids = pc.fill_null(batch.column("doc_id"), _LAST).to_numpy()
        for block in tokens(batch.column("text"), SEPARATORS, BLOCK_BYTES):
            strings, codes = block.coded()
            size = len(block.starts) - 1
            term = pc.fill_null(pc.index_in(strings, terms), -1).to_numpy()[codes]
            held, times = np.unique((term * size + block.rows)[term >= 0], return_counts=True)
            term, row = np.divmod(held, size)
            norms = length_norms(np.diff(block.starts), documents, words)
            parts = 1_000_000_000 * times // (1000 * times + 8 * norms[row])
            starts = np.searchsorted(term, np.arange(len(terms) + 1))
            peaks = np.zeros(len(terms), np.int64)
            np.maximum.at(peaks, term, parts)
            for q, query in enumerate(queries):
                old_scores, old_ids = best[q]
                scores = accumulate(query, lambda t: (row[starts[t]:starts[t + 1]], parts[starts[t]:starts[t + 1]]),
                                    peaks, size, k, old_scores[-1] if len(old_scores) == k else 0)
                at = np.flatnonzero(scores)
                scores = np.concatenate([old_scores, scores[at]])
                found = np.concatenate([old_ids, ids[block.first + at]])
                top = np.lexsort((found, -scores))[:k]
                best[q] = scores[top], found[top]
    sizes = [len(scores) for scores, _ in best]
    scores, found = (np.concatenate(side) for side in zip((np.zeros(0, np.int64),) * 2, *best))
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(found), pa.array(scores)],
                                     ["query", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, k: int = 10, queries: int = QUERIES) -> DataFrame:
    """The ``k`` best ``docs`` (doc_id, text) for each of ``items`` (item_id, text), by BM25 in whole numbers.

    Returns item_id, rank from 1, doc_id and score; equal scores go by doc_id, a null one last. Null
    texts have no terms. Each row of ``docs`` is a document; equal rows of ``items`` count once, and
    an item_id with several texts gets ranks for each text. Documents are read twice for every
    ``queries`` items; only those items and their terms pass through the driver.
    """
    items = items.select("item_id", "text").distinct()
    parts = max(1, math.ceil(items.count() / queries))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_search_part(docs.select(F.col("doc_id").cast("long"), "text"), items.where(part == p), k) for p in range(parts)]
    while len(found) > 1:
        found = [a.union(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) // 2 * 2:]
    return found[0]


def _search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.toArrow()
    texts = rows.column("text").combine_chunks()
    cut = [(block.first, block.starts, *block.coded()) for block in tokens(texts, SEPARATORS)]
    terms = pc.unique(pa.concat_arrays([pa.array([], pa.string()), *[words.take(pa.array(codes)) for _, _, words, codes in cut]]))

    counted = docs.select("text").mapInArrow(lambda batches: count_terms(batches, terms), "term long, n long")
    totals = dict(counted.groupBy("term").agg(F.sum("n")).collect())
    documents, words = totals.get(len(terms), 0), totals.get(len(terms) + 1, 0)
    weights = np.array([term_weight(documents, totals.get(t, 0)) for t in range(len(terms))], np.int64)
    queries = []
    for _, starts, strings, codes in cut:
        term = pc.index_in(strings, terms).to_numpy(zero_copy_only=False)[codes].astype(np.int64)
        for i, j in zip(starts[:-1], starts[1:]):
            own, repeats = np.unique(term[i:j], return_counts=True)
            order = np.argsort(-weights[own], kind="stable")
            queries.append(Query(own[order], (weights[own] * repeats)[order]))

    found = stored(docs.mapInArrow(lambda batches: best_documents(batches, terms, queries, documents, words, k),
                                   "query long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame(
        pa.table({"query": pa.array(np.arange(len(rows))), "item_id": rows.column("item_id")}))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query").select(
        "item_id", "rank", F.when(F.col("doc_id") != _LAST, F.col("doc_id")).alias("doc_id"), "score")


def rank_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
