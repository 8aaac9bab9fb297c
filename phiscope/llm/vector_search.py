"""Exact top-k search by inner product: columnar branch and bound over blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phiscope.llm.frames import table

#: Vectors in a block of candidates or queries; bounds the memory of a task.
BLOCK = 2048
#: Dimensions that are added up between two rounds of pruning.
STEP = 16


def best_in_block(query: np.ndarray, own: np.ndarray, columns: np.ndarray, ids: np.ndarray, rest: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of a query's k best candidates, ties to the smaller id.

    ``columns`` holds the candidates by dimension and ``rest[b]`` their remaining
    lengths after b steps. After each step a candidate whose score so far plus
    the product of the remaining lengths is below the k-th best lower bound can
    no longer win, and only the others are carried on.
    """
    alive = np.flatnonzero(~own)
    score = np.zeros(len(alive), columns.dtype)
    for b, at in enumerate(range(0, len(query), STEP)):
        part = query[at:at + STEP]
        score = score + part @ columns[at:at + STEP, alive]
        if len(alive) > k:
            left = query[at + STEP:].astype(float)
            margin = np.sqrt(left @ left) * rest[b + 1][alive] * (1 + 1e-9) + 1e-6
            floor = np.partition(score - margin, len(alive) - k)[len(alive) - k]
            keep = score + margin >= floor
            if not keep.all():
                alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                width = max(max(map(len, row.queries)), max(map(len, row.vectors)))
                queries, vectors = matrix(row.queries, width), matrix(row.vectors, width)
                largest = np.sqrt(float((queries.astype(float) ** 2).sum(1).max()) * (vectors.astype(float) ** 2).sum(1).max())
                if largest < 2**52:  # every sum is exact in floating point, which is faster
                    queries, vectors = queries.astype(float), vectors.astype(float)
                columns = np.ascontiguousarray(vectors.T)
                squares = columns.astype(float) ** 2
                rest = [np.sqrt(squares[at:].sum(0)) for at in range(0, width + STEP, STEP)]
                ids = np.asarray(row.vec_ids)
                found = []
                for query_id, query in zip(row.query_ids, queries):
                    at, score = best_in_block(query, ids == query_id, columns, ids, rest, k)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at], "score": score.astype(np.int64)}))
                yield pd.concat(found)

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The k largest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` picks the
    queries. Queries and candidates are dealt into blocks of about ``block`` rows, and
    each pair of blocks is searched in a task of its own; the winners are then merged.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    A shorter vector counts as padded with zeros. Rows with a null id or vector take
    no part, and repeated rows count once. Rows that share an id are no candidates for each other.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("asks")).dropna(subset=["vec_id", "vector"])
    rows = rows.dropDuplicates(["vec_id", "vector"])
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = (max(1, -(-n // block)) for n in sizes)
    place = F.xxhash64("vec_id", "vector")

    def dealt(part: DataFrame, own: str, n: int, other: str, m: int, names: tuple[str, str]) -> DataFrame:
        """Each block once for every block of the other side."""
        packed = part.groupBy(F.pmod(place, F.lit(n)).alias(own)).agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("all"))
        return packed.select(own, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
                             F.col("all.vec_id").alias(names[0]), F.col("all.vector").alias(names[1]))

    left = dealt(rows, "across", across, "down", down, ("vec_ids", "vectors"))
    right = dealt(rows.where("asks"), "down", down, "across", across, ("query_ids", "queries"))
    # A block is joined once per block of the other side: far more than its table, and too much to broadcast.
    pairs = left.join(right.withColumnsRenamed({"across": "a", "down": "d"}).hint("merge"),
                      (F.col("across") == F.col("a")) & (F.col("down") == F.col("d")))
    found = pairs.select("vec_ids", "vectors", "query_ids", "queries").mapInPandas(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def scaled(vector: str, factor: int = 256) -> Column:
    """floor(factor * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings most like every fiftieth one."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
