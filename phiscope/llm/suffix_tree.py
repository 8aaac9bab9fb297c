"""A language model of word contexts of varying length, and the probability it gives to texts.

The model is a probabilistic suffix tree. Its states are the last words of a
context, from none up to ``DEPTH``. A state stays if its next words differ from
those of its shorter suffix by enough; each word is predicted by the longest state
that its context ends in, smoothed with the shorter ones. The tree grows a level at
a time, and only below contexts that are frequent enough.

A state spreads the part of its mass that it holds back over the predictions of its
suffix. So the logarithm of a word's probability is a sum with one value for the word
and one for each run of words that ends in it. The model is a table of these values
by key, as large as the corpus demands, and a text's score a sum over a join with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import stored, table
from phiscope.llm.keysets import contained, key_bits
from phiscope.llm.language import fold
from phiscope.llm.tokens import characters, tokens

SEPARATORS = characters(" \t\n\x0b\x0c\r")
#: Words of the longest context.
DEPTH = 2
#: Share of all words that a context must precede to become a state.
CONTEXT = 3e-5
#: Occurrences that a next word needs to be predicted by a state itself.
NEXT = 3
#: Part of each count that a state holds back for its suffix.
DISCOUNT = 0.75
#: Natural logarithms that a state must save over its suffix, over all its occurrences.
DIVERGENCE = 5.0
#: Slots of the values that every task keeps at hand; the others are joined.
SLOTS = 1 << 20
_BOUNDARY = np.uint64(0x5851F42D4C957F2D)  # stands before and after each text
_TURN = 7


class Nearby(NamedTuple):
    """The most frequent key of each slot, with its values."""

    keys: np.ndarray
    base: np.ndarray
    gain: np.ndarray


def extended(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of states followed by words."""
    return (state << np.uint64(_TURN) | state >> np.uint64(64 - _TURN)) ^ word


def extended_column(state: str, word: str) -> Column:
    return F.shiftleft(state, _TURN).bitwiseOR(F.shiftrightunsigned(state, 64 - _TURN)).bitwiseXOR(F.col(word))


def word_stream(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, word hashes and row offsets of each block; every text begins and ends with the boundary."""
    for block in tokens(texts, SEPARATORS):
        sizes = np.diff(block.starts) + 2
        starts = np.concatenate(([0], np.cumsum(sizes)))
        words = np.full(starts[-1], _BOUNDARY)
        words[np.arange(len(block.begin)) + 2 * block.rows + 1] = block.hashes()
        yield block.first, words, starts


def runs(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words within one text, and where each ends; the first boundary is no run."""
    last = np.arange(max(size, 2) - 1, len(words))
    keys = words[last - size + 1]
    for back in range(size - 2, -1, -1):
        keys = extended(keys, words[last - back])
    first = np.repeat(starts[:-1], np.diff(starts))[last]
    inside = last - first >= max(size - 1, 1)
    return keys[inside], last[inside]


def count_next(batches: Iterator[pa.RecordBatch], size: int, states: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How often each state of ``size`` words is followed by each word; also its shorter suffix."""
    for batch in batches:
        for _, words, starts in word_stream(batch.column("text")):
            keys, last = runs(words, starts, size + 1)
            if size:
                state = keys ^ words[last]
                state = state >> np.uint64(_TURN) | state << np.uint64(64 - _TURN)
                used = contained(states, state)
                keys, last, state = keys[used], last[used], state[used]
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            last = last[first]
            suffix = np.zeros(len(last), np.uint64)
            for back in range(size - 1, 0, -1):
                suffix = extended(suffix, words[last - back])
            columns = [state[first] if size else suffix, suffix, words[last]]
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)],
                                             ["state", "suffix", "word", "n"])


def _counts(docs: DataFrame, size: int, states: np.ndarray | None) -> DataFrame:
    rows = docs.select("text").mapInArrow(lambda batches: count_next(batches, size, states),
                                          "state long, suffix long, word long, n long")
    return rows.groupBy("state", "suffix", "word").agg(F.sum("n").alias("n"))


def _level(counts: DataFrame, shorter: DataFrame, next_count: int, divergence: float) -> tuple[DataFrame, DataFrame]:
    """Predictions ``key, n, log_p, gain`` of the states in ``counts``, and ``key, gain`` of the states that stay.

    ``shorter`` has the predictions (key, n, log_p) of the states one word shorter. What a state that
    goes would predict is left to its suffix.
    """
    below = shorter.select(F.col("key").alias("below"), F.col("log_p").alias("below_p"))
    totals = shorter.select(F.col("key").alias("state"), F.col("n").alias("total"))
    seen = counts.where(F.col("n") >= next_count).withColumns(
        {"below": extended_column("suffix", "word"), "key": extended_column("state", "word")})
    seen = seen.join(below, "below").join(totals, "state").select(
        "state", "key", "n", "below_p", "total", ((F.col("n") - DISCOUNT) / F.col("total")).alias("own"))
    seen = stored(seen)
    held = seen.groupBy("state").agg((1 - F.sum("own")).alias("held"))
    mixed = seen.join(held, "state").withColumn("p", F.col("own") + F.col("held") * F.exp("below_p"))
    judged = mixed.groupBy("state", "total", "held").agg(
        F.sum(F.col("p") * (F.log("p") - F.col("below_p"))).alias("seen"), F.sum(F.exp("below_p")).alias("known"))
    saved = F.col("total") * (F.col("seen") + F.col("held") * (1 - F.col("known")) * F.log("held"))
    states = stored(judged.where(saved >= divergence).select("state", "held"))
    log_p = F.log(F.col("own") + F.col("held") * F.exp("below_p"))
    entries = seen.join(states, "state", "left").select(
        "key", "n", F.coalesce(log_p, "below_p").alias("log_p"),
        F.coalesce(log_p - F.log("held") - F.col("below_p"), F.lit(0.0)).alias("gain"))
    return entries, states.select(F.col("state").alias("key"), F.log("held").alias("gain"))


def fit(docs: DataFrame, depth: int = DEPTH, context: float = CONTEXT, next_count: int = NEXT,
        divergence: float = DIVERGENCE) -> tuple[DataFrame, int, int]:
    """Learn the model from ``text``. Returns its table, the number of tokens and that of distinct ones.

    The table has ``key``, ``n``, ``base`` (the natural logarithm of a single word's count plus one, else
    null) and ``gain`` (what the key adds to a text's score beyond that). Null texts count as empty.
    """
    words = stored(_counts(docs, 0, None).select(F.col("word").alias("key"), "n"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base = F.log(F.col("n") + 1.0)
    level = words.select("key", "n", (base - F.log(F.lit(total + distinct + 1.0))).alias("log_p"))
    values = words.select("key", "n", base.alias("base"), F.lit(0.0).alias("gain"))
    for size in range(1, depth + 1):
        frequent = level.where(F.col("n") >= context * total).select("key")
        counts = _counts(docs, size, key_bits(frequent)).join(frequent.withColumnRenamed("key", "state"), "state", "left_semi")
        level, states = _level(counts, level, next_count, divergence)
        level = stored(level)
        values = values.union(level.select("key", "n", F.lit(None), "gain")).union(
            states.select("key", F.lit(0), F.lit(None), "gain"))
    model = values.groupBy("key").agg(F.max("n").alias("n"), F.max("base").alias("base"), F.sum("gain").alias("gain"))
    return stored(model.where("base is not null or gain <> 0")), total, distinct


def nearby(model: DataFrame, slots: int = SLOTS) -> Nearby:
    """The values that most words of a text need, one key per slot."""
    slot = F.col("key").bitwiseAND(F.lit(slots - 1))
    best = model.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "key", "base", "gain")).alias("best"))
    rows = best.select("slot", "best.key", "best.base", "best.gain").toArrow()
    out = Nearby(np.arange(1, slots + 1).astype(np.uint64), np.full(slots, np.nan), np.zeros(slots))  # keys of other slots
    at = rows.column("slot").to_numpy()
    out.keys[at] = rows.column("key").to_numpy().view(np.uint64)
    out.base[at], out.gain[at] = (rows.column(c).to_numpy() for c in ("base", "gain"))
    return out


def _sums(batches: Iterator[pa.RecordBatch], depth: int, near: Nearby, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per text, the sum of the values at hand and the keys to be joined."""
    for batch in batches:
        for first, words, starts in word_stream(batch.column("text")):
            size = len(starts) - 1
            row_of = np.repeat(np.arange(size), np.diff(starts))
            sums, rest = np.zeros((3, size)), []
            for length in range(1, depth + 2):
                keys, last = runs(words, starts, length)
                used = contained(known, keys)
                keys, rows = keys[used], row_of[last[used]]
                slot = (keys & np.uint64(len(near.keys) - 1)).astype(np.int64)
                hit = near.keys[slot] == keys
                slot, hit_rows = slot[hit], rows[hit]
                base = near.base[slot]
                sums[0] += np.bincount(hit_rows, ~np.isnan(base), size)
                sums[1] += np.bincount(hit_rows, np.nan_to_num(base), size)
                sums[2] += np.bincount(hit_rows, near.gain[slot], size)
                rest.append((rows[~hit], keys[~hit]))
            rows, keys = (np.concatenate(side) for side in zip(*rest))
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(size + 1)).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64)))
            held = batch.slice(first, size).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array(np.diff(starts) - 1), *map(pa.array, sums), keys],
                                             [*held.schema.names, "n_tokens", "known", "base", "gain", "keys"])


def score(docs: DataFrame, model: DataFrame, total: int, distinct: int, depth: int = DEPTH) -> DataFrame:
    """Base-10 log probabilities of every text of ``docs`` (doc_id, text) under ``fit``'s model.

    Returns doc_id, n_tokens (words and one end), n_known (tokens the model was trained on),
    base_score (by single words alone) and score. A null text is empty. Every row is scored.
    """
    near, known = nearby(model), key_bits(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    sums = stored(rows.mapInArrow(
        lambda batches: _sums(batches, depth, near, known),
        "row long, doc_id long, n_tokens long, known double, base double, gain double, keys array<long>"))
    missing = sums.select("row", F.explode("keys").alias("key")).join(model, "key").groupBy("row").agg(
        F.count("base").alias("more_known"), F.sum("base").alias("more_base"), F.sum("gain").alias("more_gain"))
    all_known, base, gain = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "gain"))
    base = base - F.col("n_tokens") * F.log(F.lit(total + distinct + 1.0))
    return sums.drop("keys").join(missing, "row", "left").select(
        "doc_id", "n_tokens", all_known.cast("long").alias("n_known"), (base / F.log(F.lit(10.0))).alias("base_score"),
        ((base + gain) / F.log(F.lit(10.0))).alias("score"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model, total, distinct = fit(docs.where(fold("doc_id", 7) != 2))
    scored = score(docs, model, total, distinct)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
