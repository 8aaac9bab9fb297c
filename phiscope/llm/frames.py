"""Small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phiscope.session import ensure_checkpoint_dir

#: Rows that a lookup table may hold to be broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 50_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage through the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup(df: DataFrame) -> DataFrame:
    """A stored lookup table of narrow rows, broadcast in joins only when it is small."""
    df = stored(df)
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def utf8_crc32(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def group_key(column: str) -> Column:
    """A text key that is never null: null and every value get keys of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def positions(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 by bucket, then ``order``.

    ``keys`` are the columns of the group and, last, the bucket; none may be null.
    Only the rows of one bucket meet in one task: their numbers start after the
    sizes of the group's earlier buckets, which come from a count.
    """
    earlier = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).count().select(
        *keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return numbered(rows, keys, order, name, offsets)


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str, offsets: DataFrame) -> DataFrame:
    """Number the rows under each key by ``order``, from the key's ``before`` in ``offsets``."""
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    rows = rows.withColumn(name, within).join(lookup(offsets), keys)
    return rows.withColumn(name, F.col(name) + F.col("before")).drop("before")
