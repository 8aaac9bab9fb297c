"""Proportional stratified interleaving: equal shards that all hold the source mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import group_key, lookup, numbered, positions, table, utf8_crc32

SHARDS = 24
BUCKETS = 1024


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = 17, stratum: str = "source",
          identity: str = "doc_id", buckets: int = BUCKETS) -> DataFrame:
    """Deal rows to ``shards`` parts whose sizes differ by one row at most.

    Rows are shuffled by a seeded hash of ``identity`` within each ``stratum``
    and ranked; ordering everything by rank / stratum size spreads each stratum
    evenly, so every contiguous cut has the mixture of the whole.

    Returns the input's columns with ``shard`` (from 0) and ``slot`` (gapless
    from 0 within the shard); input columns of these names are replaced. A null
    stratum is a stratum of its own, null or repeated ids are rows like any
    other, and an empty table gives an empty result. ``buckets`` bounds the
    rows that meet in one task to about rows / buckets.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), group_key(stratum).alias("stratum"),
                       F.xxhash64(F.lit(seed), F.col(identity)).alias("draw"))
    rows = rows.withColumn("part", F.pmod("draw", F.lit(buckets)))
    sizes = lookup(rows.groupBy("stratum").agg(F.count("*").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0

    ranked = positions(rows, ["stratum", "part"], ["draw"], "rank").join(sizes, "stratum")
    ranked = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("size"))
    ranked = ranked.withColumn("part", F.expr(f"(2 * rank + 1) * {buckets} div (2 * size)"))
    # How many ranks of a stratum lie before a bucket follows from its size, so nothing is counted again.
    before = F.expr(f"(2 * size * part + {buckets - 1}) div {2 * buckets}")
    offsets = sizes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    offsets = offsets.groupBy("part").agg(F.sum(before).alias("before"))
    placed = numbered(ranked.drop("rank", "size"), ["part"], ["fraction", "stratum", "draw"], "position", offsets)
    number = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", number).withColumn("slot", F.col("position") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document: its size in UTF-8 bytes plus 8, text checksum, shard and slot."""
    docs = table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        utf8_crc32(F.col("text")).alias("text_crc32"))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"), "source")
