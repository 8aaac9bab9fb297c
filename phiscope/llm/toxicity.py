"""Toxicity scores from a convolutional text classifier with hashed word embeddings."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import stored, table
from phiscope.llm.keysets import contained, key_bits
from phiscope.llm.language import fold
from phiscope.llm.words import Block, hash_words, text_blocks

#: Embedding rows; each word has one for itself and one for its first PREFIX bytes.
BUCKETS = 1 << 17
PREFIX = 5
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
RATE = 0.1
#: Passes over the training texts: about STEPS texts in all, but no fewer and no more passes than these.
STEPS = 60_000
LEAST_TURNS, MOST_TURNS = 2, 6
#: Texts that a task learns from, if there are so many.
TASK_TEXTS = 8_000
#: Training texts in which a bucket must occur to get an embedding.
SEEN = 3
#: Steps in one unit of output when thresholds are chosen.
FINE = 256
#: Toxic texts that a threshold is fitted to at least.
ENOUGH = 20
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
_LEARNT = "place int, values array<float>"


class Model(NamedTuple):
    embeddings: np.ndarray  # BUCKETS + 1 rows; the last, for no word, stays 0
    filters: list[np.ndarray]  # per width: width x SIZE x FILTERS
    bias: np.ndarray
    output: np.ndarray
    offset: float
    languages: np.ndarray  # log probability of each bucket by language
    thresholds: np.ndarray  # logit by language


def encode(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket pairs of the words of a block and each text's offset."""
    words, prefixes = hash_words(block, PREFIX)
    own = words.values % np.uint64(BUCKETS // 2)
    start = prefixes % np.uint64(BUCKETS // 2) + np.uint64(BUCKETS // 2)
    return np.stack([own, start], axis=1).astype(np.int32), words.starts


def padded(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put empty words after each text, so that no filter spans two texts."""
    gap = max(WIDTHS)
    out = np.full((len(codes) + gap * (len(starts) - 1), 2), BUCKETS, np.int32)
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    out[np.arange(len(codes)) + rows * gap] = codes
    return out, starts + np.arange(len(starts)) * gap


def convolve(vectors: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """Filter responses at each position, for all widths side by side."""
    out = []
    for weights in filters:
        response = vectors @ weights[0]
        for j in range(1, len(weights)):
            response[:-j] += vectors[j:] @ weights[j]
        out.append(response)
    return np.concatenate(out, axis=1)


def logits(codes: np.ndarray, starts: np.ndarray, model: Model) -> np.ndarray:
    """Classifier output of each text, relative to its language's threshold."""
    codes, starts = padded(codes, starts)
    vectors = model.embeddings[codes].sum(axis=1)
    pooled = np.maximum(np.maximum.reduceat(convolve(vectors, model.filters), starts[:-1]) + model.bias, 0)
    language = np.add.reduceat(model.languages[codes[:, 0]], starts[:-1]).argmax(axis=1)
    return pooled @ model.output + model.offset - model.thresholds[language]


def best_threshold(output: np.ndarray, toxic: np.ndarray, share: float, texts: np.ndarray | None = None) -> float:
    """The cut with the best F1 score, halfway to the next text below it.

    With fewer than ENOUGH toxic texts that score says little, and the cut is where ``share`` of the texts lie above.
    An output may stand for several ``texts``, of which ``toxic`` are toxic.
    """
    order = np.argsort(-output)
    hits, above = np.cumsum(toxic[order]), np.cumsum((np.ones(len(output)) if texts is None else texts)[order])
    if not len(hits):
        return 0.0
    if hits[-1] < ENOUGH:
        best = int(np.searchsorted(above, max(round(share * above[-1]), 1)))
    else:
        best = int(np.argmax(2 * hits / (above + hits[-1])))
    ranked = output[order]
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


class Parts(NamedTuple):
    """Views of all that is learnt, in one table of rows that tasks can average."""

    embeddings: np.ndarray
    spread: np.ndarray  # summed squared slopes of each bucket; infinite where a bucket is too rare to be learnt
    filters: list[np.ndarray]
    filter_sums: list[np.ndarray]
    dense: np.ndarray  # bias, output and offset
    dense_sums: np.ndarray


def parts(learnt: np.ndarray) -> Parts:
    rest, found, at = learnt[BUCKETS + 1:].reshape(-1), [], 0
    shapes = [(w, SIZE, FILTERS) for w in WIDTHS] * 2 + [(2 * FILTERS * len(WIDTHS) + 1,)] * 2
    for shape in shapes:
        found.append(rest[at:at + int(np.prod(shape))].reshape(shape))
        at += int(np.prod(shape))
    n = len(WIDTHS)
    return Parts(learnt[:BUCKETS + 1, :SIZE], learnt[:BUCKETS + 1, SIZE], found[:n], found[n:2 * n], *found[2 * n:])


def beginning(seen: np.ndarray, positive: np.ndarray, share: float, seed: int = 5) -> np.ndarray:
    """What learning starts from: ``seen`` and ``positive`` count the texts and toxic texts with each bucket."""
    rng = np.random.default_rng(seed)
    numbers = 2 * (sum(WIDTHS) * SIZE * FILTERS + 2 * FILTERS * len(WIDTHS) + 1)
    learnt = np.zeros((BUCKETS + 1 - numbers // -(SIZE + 1), SIZE + 1), np.float32)
    own = parts(learnt)
    # The first dimension starts as the bucket's log odds; a little noise elsewhere breaks ties.
    odds = np.log((positive + share) / (seen - positive + 1 - share)) - np.log(share / max(1 - share, 1e-6))
    frequent = seen >= SEEN
    own.embeddings[:] = rng.normal(0, 0.01, (BUCKETS + 1, SIZE)) * frequent[:, None]
    own.embeddings[:, 0] += np.where(frequent, odds / 4, 0)
    own.embeddings[BUCKETS] = 0
    own.spread[:] = np.where(frequent, 1e-2, np.inf)
    for weights, sums in zip(own.filters, own.filter_sums):
        weights[:] = rng.normal(0, 0.2, weights.shape)
        weights[:, 0] = np.abs(weights[:, 0])
        sums[:] = 1e-2
    width = FILTERS * len(WIDTHS)
    own.dense[width:-1], own.dense[-1], own.dense_sums[:] = 0.5, -2, 1e-6
    return learnt


def learn(own: Parts, text: np.ndarray, toxic: int, share: float) -> None:
    """Move the weights by one text; both classes weigh alike."""
    width = FILTERS * len(WIDTHS)
    codes = np.concatenate([text, np.full((max(WIDTHS), 2), BUCKETS, np.int32)])
    vectors = own.embeddings[codes[:, 0]] + own.embeddings[codes[:, 1]]
    response = convolve(vectors, own.filters)
    at = response.argmax(axis=0)
    pooled = np.maximum(response[at, np.arange(width)] + own.dense[:width], 0)
    output = own.dense[width:-1]
    chance = 1 / (1 + np.exp(-np.clip(pooled @ output + own.dense[-1], -30, 30)))
    error = (chance - toxic) * (0.5 / share if toxic else 0.5 / (1 - share))
    back = np.where(pooled > 0, error * output, 0)
    slope = np.concatenate([back, error * pooled, [error]])
    own.dense_sums[:] += slope ** 2
    own.dense[:] -= RATE * slope / np.sqrt(own.dense_sums)
    buckets, moves = [], []
    for k, (weights, sums) in enumerate(zip(own.filters, own.filter_sums)):
        mine = slice(k * FILTERS, (k + 1) * FILTERS)
        place = np.minimum(at[mine] + np.arange(len(weights))[:, None], len(codes) - 1)
        buckets.append(codes[place].reshape(-1, 2))
        moves.append((weights * back[mine]).transpose(0, 2, 1).reshape(-1, SIZE))
        slope = vectors[place].transpose(0, 2, 1) * back[mine]
        sums += slope ** 2
        weights -= RATE * slope / np.sqrt(sums)
    bucket, moved = np.concatenate(buckets).T.ravel(), np.tile(np.concatenate(moves), (2, 1))
    np.add.at(own.spread, bucket, (moved ** 2).mean(axis=1))
    np.add.at(own.embeddings, bucket, -RATE * moved / np.sqrt(own.spread[bucket])[:, None])


def coded_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts as the bucket pairs of their words, packed to take less room than the text.

    Documents without a row in ``labels`` are left out before anything is moved; a few may slip through.
    """
    key = F.xxhash64(F.col("doc_id").cast("long")).alias("key")
    held = docs.sparkSession.sparkContext.broadcast(key_bits(labels.select(key)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(contained(held.value, batch.column("key").to_numpy())))
            codes = [zlib.compress(pairs[starts[i]:starts[i + 1]].tobytes(), 1)
                     for block in text_blocks(batch.column("text"))
                     for codes, starts in [encode(block)] for pairs in [(codes % (BUCKETS // 2)).astype(np.uint16)]
                     for i in range(len(starts) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.binary()), batch.column("lang")],
                                             ["doc_id", "codes", "lang"])

    return docs.where("text is not null").select("doc_id", "text", "lang", key).mapInArrow(
        run, "doc_id long, codes binary, lang string")


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    shift = np.array([0, BUCKETS // 2], np.int32)
    return [np.frombuffer(zlib.decompress(codes.as_buffer()), np.uint16).reshape(-1, 2) + shift
            for codes in batch.column("codes")]


def _rows(places: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(list(values), pa.list_(pa.float32()))],
                                      ["place", "values"])


def _combined(rows: DataFrame, width: int, how: Callable[[Column], Column]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all tasks put together by place."""
    found = rows.groupBy("place").agg(*[how(F.col("values")[i]).alias(f"v{i}") for i in range(width)]).toArrow()
    return found.column(0).to_numpy(), np.stack([c.to_numpy() for c in found.columns[1:]], axis=1)


def _count(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """For each bucket, the texts and toxic texts that have it, and its occurrences as a word by language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BUCKETS + 1, 2 + len(languages)))
        for batch in batches:
            words: dict = {}
            for text, toxic, lang in zip(_texts(batch), batch.column("toxic").to_pylist(), batch.column("lang").to_pylist()):
                counts[np.unique(text), :2] += (1, toxic)
                words.setdefault(lang, []).append(text[:, 0])
            for k, lang in enumerate(languages):
                if lang in words:
                    counts[:, 2 + k] += np.bincount(np.concatenate(words[lang]), minlength=BUCKETS + 1)
        used = np.flatnonzero(counts[:, 0])
        yield _rows(used, counts[used])

    places, values = _combined(texts.mapInArrow(run, _LEARNT), 2 + len(languages), F.sum)
    counts = np.zeros((BUCKETS + 1, 2 + len(languages)))
    counts[places] = values
    return counts


def _improve(texts: DataFrame, learnt: np.ndarray, share: float, turn: int) -> np.ndarray:
    """One pass over all texts: every task learns from its own, and each weight becomes the mean of those that moved it."""
    held = texts.sparkSession.sparkContext.broadcast(learnt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, rng = held.value.copy(), np.random.default_rng(turn)
        own = parts(mine)
        for batch in batches:
            found, toxic = _texts(batch), batch.column("toxic").to_pylist()
            for i in rng.permutation(len(found)):
                learn(own, found[i], toxic[i], share)
        moved = np.flatnonzero((mine != held.value).any(axis=1))
        yield _rows(moved, mine[moved])

    places, values = _combined(texts.mapInArrow(run, _LEARNT), SIZE + 1, F.avg)
    held.destroy()
    out = learnt.copy()
    out[places] = values
    return out


def _thresholds(texts: DataFrame, model: Model, languages: list[str], share: float) -> np.ndarray:
    """The best cut of each language over all ``texts``; outputs are told apart to 1 / FINE."""
    held = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [round(float(logits(t, np.array([0, len(t)]), held.value)[0]) * FINE) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(out, pa.int64())],
                                             ["lang", "toxic", "output"])

    found = texts.mapInArrow(run, "lang string, toxic int, output long").groupBy("lang", "output").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).orderBy("output", "lang").toPandas()

    def cut(rows: pd.DataFrame) -> float:
        rows = rows.groupby("output", as_index=False)[["toxic", "texts"]].sum()
        toxic, texts = rows["toxic"].to_numpy(), rows["texts"].to_numpy()
        own = toxic.sum() / max(texts.sum(), 1) or share
        return best_threshold(rows["output"].to_numpy() / FINE, toxic, own, texts)

    by_language = [found[found["lang"] == lang] for lang in languages]
    return np.array([cut(own if own["toxic"].sum() >= ENOUGH else found) for own in by_language] or [cut(found)])


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Train on ``docs`` (doc_id, text, lang) with ``labels`` (doc_id, toxic: 0 or 1); None without labelled texts.

    All labelled texts are used. A fifth of them, chosen by hash, only sets the
    thresholds of each language; few texts are gone through more often than many.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    texts = stored(coded_texts(docs, labels).join(labels, "doc_id").select(
        "codes", "toxic", "lang", (F.pmod(F.xxhash64("codes"), F.lit(5)) == 0).alias("held")))
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    if not sizes:
        return None
    languages = sorted(r["lang"] for r in sizes if r["lang"] is not None)
    total = sum(r["n"] for r in sizes)
    share = min(max(sum(r["toxic"] for r in sizes) / total, 1e-6), 1 - 1e-6)
    texts = texts.coalesce(max(total // TASK_TEXTS, 1))
    counts = _count(texts, languages)
    learnt = beginning(counts[:, 0], counts[:, 1], share)
    for turn in range(int(np.clip(STEPS // total, LEAST_TURNS, MOST_TURNS))):
        learnt = _improve(texts.where("not held"), learnt, share, turn)
    profile = counts[:, 2:] + 0.1 if languages else np.ones((BUCKETS + 1, 1))
    profile = np.log(profile / profile.sum(axis=0)).astype(np.float32)
    profile[BUCKETS] = 0
    own, width = parts(learnt), FILTERS * len(WIDTHS)
    model = Model(np.ascontiguousarray(own.embeddings), own.filters, own.dense[:width], own.dense[width:-1],
                  float(own.dense[-1]), profile, np.zeros(profile.shape[1]))
    return model._replace(thresholds=_thresholds(texts.where("held"), model, languages, share))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """The doc_id and ``score`` (0 to 1) of every text; from THRESHOLD on a text counts as toxic.

    Scores are shifted so that this one threshold fits each language, which is told
    from the text's words. Null texts are empty; without a model all scores are 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    even = np.log(THRESHOLD / (1 - THRESHOLD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for block in text_blocks(batch.column("text")) if held.value else ():
                value = logits(*encode(block), held.value) + even
                out[block.first:block.first + len(value)] = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, base_dir, "documents")
    labels = table(spark, base_dir, "labels").select("doc_id", "toxic").where(fold("doc_id", 4) != 2)
    model = fit(docs.where(fold("doc_id", 4) != 2), labels)
    return score(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
