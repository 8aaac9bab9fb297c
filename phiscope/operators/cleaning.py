"""Projection, cleaning, de-duplication, ordering and reshaping operators."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phiscope.functions.text import is_blank_name, normalize_category, trim_ws
from phiscope.sources.tables import FEATURE_SETS

#: Rows that are sorted to show a page.
PAGE_ROWS = 100_000
#: Ranges of the order column that are counted at once.
PAGE_RANGES = 10_000


def select_features(df: DataFrame, feature_set: str = "Size", key: str = "id") -> DataFrame:
    """Key plus a named feature set, cast to double and renamed f1..fN."""
    cols = FEATURE_SETS[feature_set]
    return df.select(key, *[F.col(c).cast("double").alias(f"f{i + 1}") for i, c in enumerate(cols)])


def column_groups(schema: T.StructType, exclude: Sequence[str] = ("id",)) -> list[tuple[str, int, str]]:
    """Split columns into 'numeric' (integer, floating, boolean) and 'categorical' (text)."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType, T.BooleanType)
    out = []
    for f in schema.fields:
        if f.name in exclude:
            continue
        group = "numeric" if isinstance(f.dataType, numeric) else "categorical"
        out.append((f.name, len(out) + 1, group))
    return out


def select_by_type(df: DataFrame, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """One row per column: name, 1-based position and type group; reads the schema only."""
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("group", T.StringType())])
    return df.sparkSession.createDataFrame(column_groups(df.schema, exclude), schema)


def complete_rows(columns: Sequence[str]):
    """Condition: every column non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows complete (non-null, non-NaN) in ``columns``; repeated rows stay."""
    return df.where(complete_rows(columns))


def roster_clean(roster: DataFrame) -> DataFrame:
    """Trim the form fields, drop rows without a usable name, fill defaults.

    Blank names, and the text 'nan' in any case, are dropped. A missing email
    becomes '', a missing race or gender 'Unknown'; a value that trims to ''
    stays ''.
    """
    return roster.where(~is_blank_name("name")).select(
        "id",
        trim_ws("name").alias("name"),
        F.coalesce(trim_ws("email"), F.lit("")).alias("email"),
        F.coalesce(trim_ws("race"), F.lit("Unknown")).alias("race"),
        F.coalesce(trim_ws("gender"), F.lit("Unknown")).alias("gender"),
    )


def dedup_keep_last(cleaned: DataFrame, key: str = "name", order: str = "id",
                    values: Sequence[str] = ("email", "race", "gender")) -> DataFrame:
    """One row per key: first position (smallest ``order``) and the last row's values.

    A grouped aggregate with map-side partial results, so a key repeated a
    million times costs one partial row per task.
    """
    latest = F.max_by(F.struct(*values), F.col(order))
    return cleaned.groupBy(key).agg(F.min(order).alias("roster_ord"), latest.alias("_last")).select(
        key, "roster_ord", *[F.col(f"_last.{v}").alias(v) for v in values])


def dedup_keep_first(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     order: str = "id") -> DataFrame:
    """The row with the smallest ``order`` per key; NULL keys form one group."""
    first = F.min_by(F.struct(order, *[c for c in columns if c not in keys and c != order]), F.col(order))
    out = df.groupBy(*keys).agg(first.alias("_first"))
    return out.select(*keys, "_first.*")


def normalize_categories(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Key plus each column trimmed of Unicode white space and lower-cased."""
    return df.select(key, *[normalize_category(c).alias(c) for c in columns])


def global_positions(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add a 1-based position under a total ``order`` without a single-task window.

    The frame is range-partitioned by the order (a distributed sort); each
    row's id then carries its partition and its place inside it, and a table
    with one row per partition turns partition starts into global offsets.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(part, 33)
    sizes = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per Spark partition, so this small window is cheap.
    w = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(w, F.lit(0)).alias("_offset"))
    out = sorted_df.join(F.broadcast(offsets), part == F.col("_part"))
    return out.select(*df.columns, (F.col("_offset") + local + 1).alias(name))


def sort_rows(df: DataFrame) -> DataFrame:
    """Score descending (nulls last), then name by code point, then id; with positions."""
    order = [F.col("golden_score").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    return global_positions(df.select("id", "golden_score", "name"), order)


def page_rows(df: DataFrame, page: int = 0, size: int = 10, order: str = "id",
              columns: Sequence[str] = ("id", "filename", "name", "status", "golden_score")) -> DataFrame:
    """Rows ``page·size .. page·size + size − 1`` by the whole-number column ``order``, nulls first.

    Early pages come from a top-k sort. For later ones, counts per id range tell where
    the page lies, so that only the rows around it are sorted.
    """
    first, last, skipped = page * size, (page + 1) * size, 0
    if last > PAGE_ROWS:
        low, high = df.agg(F.min(order), F.max(order)).first()
        at = F.coalesce(order, F.lit((low or 0) - 1))
        low, high = (low or 0) - 1, high or 0
        while high - low >= PAGE_RANGES:
            width = (high - low) // PAGE_RANGES + 1
            part = F.call_function("div", at - F.lit(low), F.lit(width))
            counts = sorted(df.where(at.between(low, high)).groupBy(part).count().collect())
            ends = list(accumulate((n for _, n in counts), initial=skipped))
            held = [i for i in range(len(counts)) if ends[i] < last and ends[i + 1] > first]
            if not held:
                return df.select(*columns).limit(0)
            low, high, skipped = low + counts[held[0]][0] * width, low + (counts[held[-1]][0] + 1) * width - 1, ends[held[0]]
            if ends[held[-1] + 1] - skipped <= PAGE_ROWS or len(held) == len(counts):
                break
        df = df.where(at.between(low, high))
    return df.orderBy(order).select(*columns).offset(first - skipped).limit(size)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and value column, NULLs kept."""
    return df.unpivot(list(ids), list(values), variable, value)


def distinct_sorted(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their 1-based rank in code-point order."""
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return global_positions(values, [F.col("value").asc()], name="rank")


def attach_results(source: DataFrame, derived: DataFrame, key: str = "id") -> DataFrame:
    """Align derived values to every source row by key; rows without one get NULL."""
    return source.join(derived, key, "left")


def union_distinct(listings: Sequence[DataFrame]) -> DataFrame:
    """Union of listings with each row once."""
    return reduce(DataFrame.unionByName, listings).distinct()
