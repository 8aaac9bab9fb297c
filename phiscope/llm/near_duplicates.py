"""Near-duplicate classes by Order MinHash, verified by banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it came
before, so all are distinct. A sketch takes the shingles with the smallest hashes
and keeps them in text order; texts share a sketch the more often, the more
shingles they have in common in the same order. Texts that share one are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phiscope.llm.components import components
from phiscope.llm.frames import lookup, stored, table
from phiscope.llm.keysets import contained, key_bits
from phiscope.llm.words import Ragged, hash_words, label_repeats, mix, shingles, text_blocks

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
#: Shingles per sketch.
DEPTH = 4
#: 64-bit words of a text's parity, which bounds its similarity to others.
WORDS = 16
#: Texts under one key that are searched together.
BLOCK = 500
#: Texts that are aligned with another in one group.
PARTNERS = 100
#: Size of the key set that picks the texts to fetch, as a power of two.
TEXT_BITS = 24
_POSITION = np.uint64(2**24 - 1)


def sketch(items: Ragged, sketches: int = SKETCHES, depth: int = DEPTH) -> np.ndarray:
    """Order MinHash values, a row per text; texts without a shingle get zeros."""
    out = np.zeros((len(items.starts) - 1, sketches), np.int64)
    filled = np.flatnonzero(np.diff(items.starts))
    if not len(filled):
        return out
    starts = items.starts[:-1][filled]
    place = np.arange(len(items.values)) - np.repeat(starts, np.diff(np.append(starts, len(items.values))))
    place = place.astype(np.uint64) & _POSITION
    for s in range(sketches):
        drawn = (mix(items.values + np.uint64((s * 2 + 1) * 0xA0761D6478BD642F % 2**64)) & ~_POSITION) | place
        at = np.empty((len(starts), depth), np.int64)
        for d in range(depth):
            least = np.minimum.reduceat(drawn, starts)
            at[:, d] = starts + (least & _POSITION).astype(np.int64)
            used = least == np.uint64(2**64 - 1)  # fewer shingles than the depth
            at[used, d] = -1
            drawn[at[~used, d]] = np.uint64(2**64 - 1)
        at.sort(axis=1)
        value = np.full(len(starts), s, np.uint64)
        for d in range(depth):
            value = mix(value * np.uint64(3) + np.where(at[:, d] < 0, np.uint64(0), items.values[at[:, d]]))
        out[filled, s] = value.view(np.int64)
    return out


def parity(items: Ragged) -> np.ndarray:
    """A row of WORDS words per text: each bit tells if an odd number of its shingles hash there."""
    out = np.zeros((len(items.starts) - 1) * WORDS, np.uint64)
    row = np.repeat(np.arange(len(items.starts) - 1), np.diff(items.starts))
    drawn = mix(items.values)
    word = (drawn >> np.uint64(6)) % np.uint64(WORDS)
    np.bitwise_xor.at(out, row * WORDS + word.astype(np.int64), np.uint64(1) << (drawn & np.uint64(63)))
    return out.view(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that a banded alignment matches, as a share of all shingles of both texts.

    All shingles of a text are distinct, so the best alignment is the longest
    increasing run of matched positions. Matches further from the diagonal than a
    text with similarity ``least`` allows are outside the band.
    """
    band = int((1 - least) * max(len(a), len(b))) + 1
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at, other = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - other) <= band
    other = other[near][np.argsort(at[near])]
    length = len(other)
    if length / (len(a) + len(b) - length) >= least and (np.diff(other) < 0).any():
        tails: list[int] = []
        for x in other.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        length = len(tails)
    return length / (len(a) + len(b) - length)


def _shingled(texts: pa.Array) -> Iterator[tuple[int, Ragged]]:
    for block in text_blocks(texts):
        yield block.first, label_repeats(shingles(hash_words(block), SHINGLE))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(sketch(items).ravel(), parity(items), np.diff(items.starts)) for _, items in _shingled(batch.column("text"))]
        sketches, parities, sizes = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else [
            np.zeros(0, np.int64)] * 3
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * n, pa.int32()), pa.array(values))
                 for n, values in ((SKETCHES, sketches), (WORDS, parities))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists, pa.array(sizes)],
                                         ["id", "print", "check", "sketch", "parity", "size"])


def _shingle_lists(texts: pa.Table) -> dict[int, np.ndarray]:
    ids = texts.column("id").to_pylist()
    return {ids[first + i]: items.values[items.starts[i]:items.starts[i + 1]]
            for first, items in _shingled(texts.column("text")) for i in range(len(items.starts) - 1)}


def _align_group(leader: pa.Table, others: pa.Table) -> pa.Table:
    """Align one text with many."""
    a, b = _shingle_lists(leader), _shingle_lists(others)
    found = [(i, j, aligned_share(x, y)) for i, x in a.items() for j, y in b.items()]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"a": pa.array(columns[0], pa.int64()), "b": pa.array(columns[1], pa.int64()),
                     "share": pa.array(columns[2], pa.float64())})


def _search_cell(cell: pa.Table, similarity: float, most: int) -> pa.Table:
    """Pairs of texts of different classes that may be similar, at most ``most`` for two classes.

    The bits in which two parities differ are no more than the shingles that only
    one of the texts has, so no similar pair is passed over. ``more`` marks classes
    with further pairs.
    """
    ids, classes, sizes, block = (cell.column(c).to_numpy() for c in ("id", "class", "size", "block"))
    bits = np.unpackbits(cell.column("parity").combine_chunks().flatten().to_numpy().view(np.uint8)).reshape(len(ids), -1)
    bits = bits.astype(np.float32)
    ones = bits.sum(axis=1)
    apart = np.maximum(ones[:, None] + ones - 2 * (bits @ bits.T), np.abs(sizes[:, None] - sizes))
    near = apart <= (sizes[:, None] + sizes) * ((1 - similarity) / (1 + similarity)) + 1e-6
    near &= classes[:, None] < classes
    if (block != block[0]).any():  # pairs within a block have a cell of their own
        near &= block[:, None] != block
    i, j = np.nonzero(near)
    order = np.lexsort((apart[i, j], classes[j], classes[i]))
    i, j = i[order], j[order]
    first = np.ones(len(i), bool)
    first[1:] = (classes[i][1:] != classes[i][:-1]) | (classes[j][1:] != classes[j][:-1])
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(i)))
    kept = np.arange(len(i)) - np.repeat(starts, lengths) < most
    more = np.repeat(lengths > most, lengths)[kept]
    i, j = ids[i[kept]], ids[j[kept]]
    return pa.table({"a": np.minimum(i, j), "b": np.maximum(i, j), "more": more})


def _between_classes(texts: DataFrame, similarity: float, most: int) -> DataFrame:
    """Search all texts under each key for similar pairs of different classes.

    ``texts`` has turn, key, the key's number of texts ``n``, id, class, size and
    parity. Large keys are cut into blocks, and every two blocks meet in a cell.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    cells = texts.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return cells.select("turn", "key", "low", "high", "id", "class", "size", "block", "parity").groupBy(
        "turn", "key", "low", "high").applyInArrow(
        lambda cell: _search_cell(cell, similarity, most), "a long, b long, more boolean")


def _aligned(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The similarity ``share`` of each pair ``a, b`` of document ids; ``a`` should be the one with more partners.

    Only the texts of these pairs are shuffled. That of ``a`` is sent once for every ``PARTNERS`` pairs.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("n"))
    pairs = stored(pairs.join(partners, "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / PARTNERS)).alias("part")))
    needed = key_bits(pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("key")), TEXT_BITS)
    names = ["id", "text", "key"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(contained(needed, batch.column("key").to_numpy(), TEXT_BITS))).select(names[:2])

    texts = docs.select("id", "text", F.xxhash64("id").alias("key")).mapInArrow(fetch, "id long, text string")
    leaders, others = (
        pairs.select(F.col("a").alias(group), F.col("part").alias(part), F.col(side).alias("id")).distinct()
        .join(texts, "id").dropDuplicates([group, part, "id"])
        .select(group, part, "id", F.col("text").alias("text"))
        for group, part, side in (("a", "part", "a"), ("with", "chunk", "b")))
    grouped = leaders.groupBy("a", "part").cogroup(others.groupBy("with", "chunk"))
    return stored(grouped.applyInArrow(_align_group, "a long, b long, share double"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are in different classes."""
    for side in ("a", "b"):
        pairs = pairs.join(roots.toDF(side, f"class_{side}"), side, "left")
    return pairs.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b"))


def similar_texts(sketched: DataFrame, docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` that connect all similar texts among ``id, sketch, size, parity``, and the classes they make.

    ``docs`` holds id and text. Classes are ``node, root`` as in ``components``.

    First every text is compared with one leader, that of the texts it shares a key with which meets
    most others, such as the original of many copies. Then all texts under a key are searched for
    pairs of different classes, until every pair that may be similar is compared or in one class.
    """
    keys = sketched.select("id", F.posexplode("sketch").alias("turn", "key")).where("key <> 0")
    shared = stored(keys.join(keys.groupBy("turn", "key").agg(F.count("*").alias("n")).where("n > 1"), ["turn", "key"]))
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    leaders = shared.join(met, "id").groupBy("turn", "key").agg(F.max(F.struct("met", "id")).alias("leader"))
    led = shared.join(leaders, ["turn", "key"]).groupBy("id").agg(F.max("leader").alias("leader"))
    compared = _aligned(led.select(F.col("leader.id").alias("a"), F.col("id").alias("b")).where("a <> b"), docs)
    similar = F.col("share") >= similarity
    roots = components(compared.where(similar).select("a", "b"))
    most = 4  # a few pairs join most classes; only those still apart need all of theirs
    while True:
        rest = shared.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
            "turn", "key", "id", F.coalesce("root", "id").alias("class"))
        mixed = rest.groupBy("turn", "key").agg(
            F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        rest = rest.join(mixed.select("turn", "key", "n"), ["turn", "key"]).join(sketched.drop("sketch"), "id")
        found = stored(_between_classes(rest, similarity, most))
        both = compared.select("a", "b").union(compared.select("b", "a"))
        fresh = stored(found.select("a", "b").distinct().join(both, ["a", "b"], "left_anti"))
        if not fresh.isEmpty():
            checked = _aligned(fresh, docs)
            compared = compared.union(checked)
            roots = components(roots.union(checked.where(similar).select("a", "b")).toDF("a", "b"))
        if _apart(found.where("more"), roots).isEmpty():
            links = compared.where(similar).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            return links.distinct(), roots
        most *= 1_000


def _classified(docs: DataFrame, similarity: float) -> DataFrame:
    """The class of every row with doc_id and text, as ``near_duplicates`` returns it, with two hashes of the text."""
    usable = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), F.xxhash64(F.lit(1), "text").alias("check"),
        "text")
    sketched = stored(usable.mapInArrow(_sketch_batches, "id long, print long, check long, sketch array<long>, "
                                                "parity array<long>, size long"))
    prints = stored(sketched.groupBy("print", "check").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    once = stored(sketched.join(prints, ["print", "check"]).where("id = first_id").dropDuplicates(["id"]).select(
        "id", "print", "check", "sketch", "parity", "size"))
    links, roots = similar_texts(once.drop("print", "check"), usable, similarity)
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    joined = degrees.join(roots.withColumnRenamed("node", "id"), "id", "left").join(
        once.select("id", "print", "check"), "id").drop("id")
    return sketched.select("id", "print", "check").join(prints.join(joined, ["print", "check"], "left"), ["print", "check"]).select(
        F.col("id").alias("doc_id"), F.coalesce("root", "first_id").alias("class_id"), "copies",
        F.coalesce("links", F.lit(0)).alias("links"), "print", "check")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of documents whose texts are equal or nearly equal.

    ``docs`` has doc_id and text. Returns, for every row, doc_id, class_id (the
    class's smallest doc_id), ``copies`` (rows with the very same text) and ``links``
    (other texts that this text was compared with and found similar).

    Each distinct text is compared once, however many copies it has. Texts are
    linked if their ordered shingles agree to ``similarity``, and a class joins all
    texts that links connect. Texts without a word are similar to equal texts only.
    A row with a null text or doc_id is alone: its class is its own doc_id. Of
    different texts whose smallest doc_id is the same, one is compared with others.
    """
    alone = docs.where("doc_id is null or text is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).alias("copies"), F.lit(0).alias("links"))
    return _classified(docs, similarity).drop("print", "check").union(alone)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every class.

    Rows that share a doc_id are judged by their own texts; of rows with equal doc_id
    and text one stays. Rows with a null doc_id or text all stay. Texts are shuffled only
    where such repeated rows have to meet, or where the rows to drop are too many to broadcast.
    """
    classes = _classified(docs.select("doc_id", "text"), SIMILARITY)
    names = ["doc_id__", "print__", "check__"]
    found = classes.groupBy("doc_id", "print", "check").agg(
        F.min(F.col("doc_id") == F.col("class_id")).alias("stays"), F.count("*").alias("rows"))
    found = stored(found.where("rows > 1 or not stays").toDF(*names, "stays", "rows"))
    own = [F.col("doc_id"), F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    same = reduce(and_, [value == F.col(name) for value, name in zip(own, names)])
    kept = docs.join(lookup(found.select(*names)), same, "left_anti")
    repeated = docs.join(lookup(found.where("stays")), same).withColumn(
        "turn__", F.row_number().over(Window.partitionBy(*names).orderBy(F.lit(0)))).where("turn__ = 1")
    return kept.union(repeated.select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(table(spark, base_dir, "documents"))
