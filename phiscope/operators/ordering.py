"""Running totals in a global order without a one-task window.

A window partitioned only by a class key puts a whole class in one task. Here rows
are sorted into Spark's own ranges, whose number grows with the table. Each range is
summed by itself; a table with one row per group and range adds the totals of the
earlier ranges and passes on the first row of the next.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, by: Sequence[str], order: str, sums: Sequence[str],
                   descending: bool = True) -> DataFrame:
    """Add to each row its 0-based ``step`` in its group, and for each column of ``sums`` two more.

    ``cum_<column>`` is the sum up to and with this row, ``next_<column>`` the following
    row's value (null in the last row). ``df`` must hold one row per (group, ``order``
    value). Rows are ordered by ``order`` (descending by default) within each group.
    """
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    ranged = df.orderBy(*by, ordering).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    keys = [*by, "_range"]
    first = (F.max_by if descending else F.min_by)(F.struct(*sums), order)
    totals = ranged.groupBy(*keys).agg(F.count("*").alias("_rows"), first.alias("_first"),
                                       *[F.sum(c).alias(f"_sum_{c}") for c in sums])
    ranges = Window.partitionBy(*by).orderBy("_range")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.lead("_first").over(ranges).alias("_following"), *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before{c}") for c in ("_rows", *(f"_sum_{c}" for c in sums))])

    within = Window.partitionBy(*keys).orderBy(ordering)
    local = ranged.withColumns({"step": F.row_number().over(within) - 1} | {
        f"cum_{c}": F.sum(c).over(within.rowsBetween(Window.unboundedPreceding, 0)) for c in sums} | {
        f"next_{c}": F.lead(c).over(within) for c in sums})
    return local.join(offsets, keys).select(
        *df.columns, (F.col("step") + F.col("_before_rows")).alias("step"),
        *[(F.col(f"cum_{c}") + F.col(f"_before_sum_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.coalesce(f"next_{c}", f"_following.{c}").alias(f"next_{c}") for c in sums])
