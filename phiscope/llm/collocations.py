"""Phrases whose words come together far more often than their parts do, per language.

Every word starts one window of up to ``LONGEST`` words, padded where its piece of
text ends. Only these longest windows are counted; a ROLLUP over their columns sums
them to the counts of all shorter phrases, which are their beginnings. A phrase
cannot be more frequent than any two words in a row of it, so windows also end
before the first rare pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phiscope.llm.frames import stored, table
from phiscope.llm.keysets import contained, key_bits
from phiscope.llm.tokens import Tokens, characters, tokens
from phiscope.llm.words import mix

BREAKS = characters(".,;:!?\n\x0b\x0c\r")
SEPARATORS = BREAKS | characters(" \t")
LONGEST = 4
#: Occurrences that make a phrase a candidate.
FREQUENT = 30
#: A candidate is dropped if a longer one holds it in so many per cent of its occurrences.
ABSORBED = 80
BEST = 2_000
UNKNOWN = "und"
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _languages(batch: pa.RecordBatch) -> pa.DictionaryArray:
    return pc.fill_null(batch.column("lang").cast(pa.string()), UNKNOWN).dictionary_encode()


def _runs(block: Tokens, lang: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Follow runs of words through ``sets`` of the frequent keys for two words, three words and so on.

    Returns the keys of the runs one word longer, and for each length from 2 up to that one the words
    that start such a run in one piece of text, with all of its shorter runs in their sets.
    """
    hashes, n = block.hashes(), len(block.begin)
    part = np.cumsum(BREAKS[block.data])[block.begin] + block.rows  # neither ever falls
    keys, starts = hashes + mix(lang[block.rows]), [np.ones(n, bool)]
    for size in range(2, len(sets) + 3):
        keys = mix(keys[:-1] * np.uint64(3) + hashes[size - 1:])
        before = starts[-1]
        inside = before[:len(keys)] & before[1:len(keys) + 1] & (part[size - 1:] == part[:len(keys)])
        if size < len(sets) + 2:
            inside &= contained(sets[size - 2], keys)
        starts.append(np.append(inside, np.zeros(n - len(inside), bool)))
    return keys.view(np.int64), starts[1:]


def _language_hashes(languages: pa.DictionaryArray) -> np.ndarray:
    names = next(tokens(languages.dictionary, np.zeros(256, bool)), None)
    by_code = np.zeros(len(languages.dictionary), np.uint64)
    if names:  # an empty name has no word and keeps zero
        by_code[names.rows] = names.hashes()
    return by_code[languages.indices.to_numpy()]


def count_runs(batches: Iterator[pa.RecordBatch], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = _language_hashes(_languages(batch))
        for block in tokens(batch.column("text"), SEPARATORS):
            keys, starts = _runs(block, lang[block.first:], sets)
            found, n = np.unique(keys[starts[-1][:len(keys)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])


def count_windows(batches: Iterator[pa.RecordBatch], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = _languages(batch)
        code, hashed = languages.indices.to_numpy(), _language_hashes(languages)
        for block in tokens(batch.column("text"), SEPARATORS):
            words, codes = block.coded()
            starts = _runs(block, hashed[block.first:], sets)[1]
            columns = [code[block.first + block.rows], codes]
            for lead in range(1, LONGEST):  # the word that comes ``lead`` words later, or padding
                later = np.append(codes[lead:], np.zeros(lead, np.int64))[:len(codes)]
                columns.append(np.where(starts[lead - 1], later, -1))
            columns, n = _distinct(columns)
            strings = [words.take(pa.array(c, mask=c < 0)) for c in columns[1:]]
            yield pa.RecordBatch.from_arrays([languages.dictionary.take(pa.array(columns[0])), *strings, pa.array(n)],
                                             ["lang", *_WORDS, "n"])


def _distinct(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of small numbers from -1, and how often each occurs."""
    at = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        at = np.unique(at * (column.max(initial=0) + 2) + column + 1, return_inverse=True)[1]
    _, first, n = np.unique(at, return_index=True, return_counts=True)
    return [column[first] for column in columns], n


def phrase_counts(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Phrases of 1 to ``LONGEST`` words with at least ``frequent`` occurrences ``a`` in a language.

    Returns lang, w1 to w4 (null beyond the phrase), size and a. The row of size 0 counts all words
    of a language and is always there.
    """
    docs = docs.select("lang", "text")
    sets = []
    for _ in range(2, LONGEST):
        runs = docs.mapInArrow(lambda batches, known=tuple(sets): count_runs(batches, known), "key long, n long")
        # most keys of a task are distinct, so they are summed after the shuffle only
        sets.append(key_bits(runs.repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= frequent)))
    schema = "lang string, " + "".join(f"{w} string, " for w in _WORDS) + "n long"
    windows = docs.mapInArrow(lambda batches: count_windows(batches, sets), schema)
    windows = windows.groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    summed = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("a"), F.grouping_id().alias("rolled"))
    size = LONGEST - F.length(F.regexp_replace(F.bin("rolled"), "0", ""))  # rolled columns are set bits
    padded = F.coalesce(*[F.when(F.col("size") == k, F.col(w).isNull()) for k, w in enumerate(_WORDS, 1)], F.lit(False))
    return summed.withColumn("size", size.cast("int")).where(
        (F.col("size") == 0) | (F.col("size") > 0) & ~padded & (F.col("a") >= frequent)).drop("rolled")


def _joined(first: int, last: int) -> Column:
    return F.concat_ws(" ", *_WORDS[first:last])


def best_rows(rows: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``; tasks, then sets of tasks, put forward theirs."""
    rows = rows.withColumn("part", F.spark_partition_id())
    for parts in (F.col("part"), F.col("part") % 64):
        turn = F.row_number().over(Window.partitionBy(group, parts).orderBy(*order))
        rows = rows.withColumn("rank", turn).where(F.col("rank") <= n)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank.cast("long")).where(F.col("rank") <= n).drop("part")


def collocations(docs: DataFrame, frequent: int = FREQUENT, absorbed: int = ABSORBED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words in each language of ``docs`` (lang, text).

    Returns lang, rank, phrase, its occurrences ``a``, those of the two parts ``l`` and ``r`` between
    which it holds together least, all words ``n`` of the language, and ``score``, which is
    2,000,000 * a / (l + r) rounded down. Phrases that mostly occur within a longer frequent one are
    left out. Null languages count as ``und``, null texts as empty; repeated rows all count.
    """
    counts = stored(phrase_counts(docs, frequent))
    known = counts.where("size > 0").select("lang", _joined(0, LONGEST).alias("part"), F.col("a").alias("times"))
    phrases = counts.where("size > 1").withColumn("phrase", _joined(0, LONGEST))

    within = [F.when((F.col("size") >= end) & (F.col("size") > end - first), _joined(first, end))
              for first in range(LONGEST) for end in range(first + 2, LONGEST + 1)]
    longer = phrases.where("size > 2").select("lang", F.col("a").alias("longest"), F.explode(F.array(*within)).alias("phrase"))
    longer = longer.where("phrase is not null").groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    wide = F.lit(100).cast("decimal(10,0)") * F.coalesce("longest", F.lit(0))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where(wide < F.lit(absorbed).cast("decimal(10,0)") * F.col("a"))

    cuts = F.array(*[F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), _joined(0, k).alias("head"),
                                                      _joined(k, LONGEST).alias("tail"))) for k in range(1, LONGEST)])
    cut = phrases.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).where("cut is not null").select(
        "lang", "phrase", "a", "cut.*")
    for part, name in (("head", "l"), ("tail", "r")):
        cut = cut.join(known.select("lang", F.col("part").alias(part), F.col("times").alias(name)), ["lang", part])
    score = F.expr("cast(2000000 as decimal(10,0)) * a div (l + r)")
    weakest = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    top = best_rows(weakest.select("lang", "phrase", "a", "cut.*"), "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], best)
    words = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(table(spark, base_dir, "documents"))
