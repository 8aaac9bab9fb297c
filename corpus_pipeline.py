"""Prepare a training corpus: five stages from raw documents to mixed shards.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. ``run`` writes a
stage's result as Parquet and reads it back for the next, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm import decontaminate, language, mixing, near_duplicates, sharding
from phiscope.llm.frames import table
from phiscope.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language; the others get the predicted one as ``lang``.

    If no document has a ``lang`` to learn from, all stay as they are.
    """
    filters = language.fit(docs)
    if filters is None:
        return docs
    labelled = language.predict(docs, filters, ("lang__", "score__")).where(F.col("lang__") != language.UNKNOWN)
    return labelled.withColumn("lang", F.col("lang__")).drop("lang__", "score__")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that the sources meet their target weights."""
    return mixing.mix(docs, number="copy__").drop("copy__")


def deal_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Deal the corpus to equal shards with one mixture."""
    return sharding.shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
