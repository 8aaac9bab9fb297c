"""Language identification with bit-sliced Bloom filters of n-grams.

One table of slots serves all languages: each slot holds a bit per language, and
an n-gram's languages are the bits set in all of its slots. A text belongs to the
language that contains most of its n-grams, after the matches expected from
false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import table
from phiscope.llm.words import Block, mix, text_blocks

GRAM = 5  # bytes of lower-cased UTF-8
SLOTS = 1 << 18
PROBES = 2
#: Most frequent n-grams kept for each language.
GRAMS_PER_LANGUAGE = 20_000
#: About so many labelled texts are read for training; which ones depends on a hash of the text only.
TRAINING_TEXTS = 50_000
UNKNOWN = "und"
_LETTER = np.zeros(256, np.uint64)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = np.arange(97, 123)


class Filters(NamedTuple):
    """``slots`` has a row per slot and a 64-bit word for every 64 languages."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray
    commonest: int


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of a block and each text's offset; all but letters counts as a space."""
    data = _LETTER[block.data]
    n = max(len(data) - GRAM + 1, 0)
    value = np.zeros(n, np.uint64)
    for j in range(GRAM):
        value |= data[j:j + n] << np.uint64(8 * j)
    inside = np.ones(n, bool)
    for j in range(1, GRAM):  # n-grams across two texts
        cut = block.starts[1:-1] - j
        inside[cut[(cut >= 0) & (cut < n)]] = False
    inside &= value != 0
    kept = np.concatenate(([0], np.cumsum(inside)))
    return mix(value[inside]), kept[np.minimum(block.starts, n)]


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(20 * k)) % np.uint64(SLOTS) for k in range(PROBES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (lang,) in {(x,) for x in batch.column("lang").to_pylist()}:
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for block in text_blocks(texts, 4 << 20):
                found, times = np.unique(grams(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)],
                    ["lang", "gram", "times"])


def fit(labelled: DataFrame, texts: int = TRAINING_TEXTS, per_language: int = GRAMS_PER_LANGUAGE) -> Filters | None:
    """Learn the filters from the columns ``text`` and ``lang``; None if no row has both.

    Every language may use an equal part of ``texts`` rows. Of one with more rows, a
    fixed share is used: those with the smallest text hashes.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    parts = 10**15
    shares = {lang: min(parts, int(parts * texts / len(sizes) / n)) for lang, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share)
    counted = chosen.mapInArrow(_count_grams, "lang string, gram long, times long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("times").alias("times")).where("times > 1")
    languages = sorted(sizes)
    slots = np.zeros((SLOTS, (len(languages) + 63) // 64), np.uint64)
    for k, lang in enumerate(languages):
        top = counted.where(F.col("lang") == lang).orderBy(F.desc("times"), "gram").limit(per_language)
        hashes = np.array([r[0] for r in top.select("gram").collect()], np.int64).view(np.uint64)
        for slot in slots_of(hashes):
            slots[slot, k // 64] |= np.uint64(1 << k % 64)
    density = np.array([np.mean(slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))
                        for k in range(len(languages))])
    return Filters(languages, slots, density ** PROBES, int(np.argmax([sizes[x] for x in languages])))


def scores(block: Block, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """Best language and the share of n-grams it contains, for each text of a block."""
    hashes, starts = grams(block)
    shared = np.bitwise_and.reduce([filters.slots[s] for s in slots_of(hashes)])
    total = np.maximum(np.diff(starts), 1)
    share = np.empty((len(total), len(filters.languages)))
    for k, wrong in enumerate(filters.false_positives):
        hits = np.concatenate(([0], np.cumsum(shared[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)))).astype(float)
        share[:, k] = ((hits[starts[1:]] - hits[starts[:-1]]) / total - wrong) / (1 - wrong)
    best = share.argmax(axis=1)
    score = np.clip(share[np.arange(len(best)), best], 0, 1)
    return np.where(score > 0, best, filters.commonest), score


def predict(docs: DataFrame, filters: Filters | None, found: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The input with the language and its score under the two names ``found``, replacing columns of these names.

    The score is the corrected share of the text's n-grams that the language
    contains, 0 to 1. Null texts and texts without a letter get ``und`` and 0;
    a text that no language fits gets the commonest language and 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(filters)
    names = [c for c in docs.columns if c.lower() not in found]
    at = names.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(at)
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            pred, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for block in text_blocks(text) if held.value else ():
                rows = slice(block.first, block.first + len(block.starts) - 1)
                best, score[rows] = scores(block, held.value)
                pred[rows] = np.array(held.value.languages, object)[best]
            pred[~lettered], score[~lettered] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pred, pa.string()), pa.array(score)],
                                             schema.names)

    # Numbered while in Arrow, which takes no names with dots.
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    schema = rows.withColumns({"language": F.lit(""), "share": F.lit(0.0)}).schema
    return rows.mapInArrow(label, schema).toDF(*names, *found)


def fold(identity: str, parts: int) -> Column:
    """A fixed part number from the id's decimal text, for keeping rows out of training."""
    return F.crc32(F.coalesce(F.col(identity).cast("string"), F.lit("")).cast("binary")) % parts


def language_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, base_dir, "documents")
    filters = fit(docs.where(fold("doc_id", 5) != 0))
    return predict(docs.select("doc_id", "text"), filters).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
