"""Exact order statistics without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one group holds a third of a large table.
``select_ranks`` finds the value at given ranks in two scans instead:

1. one aggregate gives each group's count and a ``percentile_approx`` sketch
   band around every target rank (sketches merge map-side, so a hot group
   costs no more than a cold one);
2. one aggregate counts, per band, the values below it and each distinct
   value inside it; a small window over those few values picks the exact
   value at the rank.

A band with too many distinct values for one window is narrowed first, by
equal-width histograms over its value range. The answer is exact either way;
the sketch only bounds the work of step 2.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phiscope.operators.sides import sized

#: Relative accuracy of the sketch: rank error at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10000
#: Most distinct values a band may hold before it is narrowed further.
BAND_LIMIT = 50000
#: Buckets per narrowing pass.
HISTOGRAM_BUCKETS = 1024

_GROUP = "_grp"


@dataclass(frozen=True)
class Target:
    """A rank to select in every group.

    ``fraction`` approximates rank / n and places the sketch band; ``rank``
    builds the exact zero-based rank from the group's ``n`` (and any column
    of the ``group_info`` table).
    """
    fraction: float
    rank: Callable[[], Column]


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_GROUP, F.lit(0))


def select_ranks(values: DataFrame, key: str, targets: Sequence[Target], by: Sequence[str] = (),
                 group_info: DataFrame | None = None, accuracy: int = SKETCH_ACCURACY,
                 band_limit: int = BAND_LIMIT) -> DataFrame:
    """Value of ``key`` at each target rank, per group.

    ``values`` holds the group columns ``by`` and a non-null numeric ``key``.
    Returns ``(*by, t, r, n, value, below)``, one row per group and target
    whose rank lies in ``[0, n)``: ``value`` is the key at zero-based rank
    ``r`` in ascending order and ``below`` the count of keys smaller than it.
    """
    groups = list(by) or [_GROUP]
    vals = _with_group(values.select(*by, F.col(key).cast("double").alias("_k")), by)
    info = None if group_info is None else _with_group(group_info, by)
    bands = _sketch_bands(vals, targets, groups, info, accuracy).checkpoint(eager=True)
    size = bands.count()
    counts = band_counts(vals, sized(bands, size), groups).checkpoint(eager=True)

    inside = F.col("_k").isNotNull()
    summary = counts.groupBy(*groups, "t").agg(
        F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("below"),
        F.sum(F.when(inside, F.col("c")).otherwise(0)).alias("inside"), F.count("_k").alias("distinct"))
    judged = bands.join(summary, [*groups, "t"])
    early, late = F.col("r") < F.col("below"), F.col("r") >= F.col("below") + F.col("inside")
    open_ = early | late | (F.col("distinct") > band_limit)
    picked = _pick(counts.where(inside), judged.where(~open_), groups)
    wide = judged.where(open_).select(
        *groups, "t", "r", "n", F.when(early, F.col("_kmin")).otherwise(F.col("a")).alias("a"),
        F.when(early, F.col("a")).when(late, F.col("_kmax")).otherwise(F.col("b")).alias("b"),
        F.when(early, 0).otherwise(F.col("below")).alias("below"))
    if not wide.isEmpty():
        narrow = _narrowed(vals, wide, groups, band_limit, size)
        counts = band_counts(vals, sized(narrow, size), groups).where(inside)
        picked = picked.unionByName(_pick(counts, narrow, groups))
    return picked if by else picked.drop(_GROUP)


def _sketch_bands(vals: DataFrame, targets: Sequence[Target], groups: list[str], info: DataFrame | None,
                  accuracy: int) -> DataFrame:
    """Per group and target: the rank ``r`` and the values ``a`` to ``b`` that surround it."""
    delta = 3.0 / accuracy
    fractions = [f for t in targets for f in (max(t.fraction - delta, 0.0), min(t.fraction + delta, 1.0))]
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.min("_k").alias("_kmin"), F.max("_k").alias("_kmax"),
        F.percentile_approx("_k", fractions, accuracy).alias("_sk"))
    if info is not None:
        stats = stats.join(info, groups, "left")
    each = F.explode(F.array(*[
        F.struct(F.lit(i).alias("t"), t.rank().cast("long").alias("r"),
                 F.col("_sk")[2 * i].alias("a"), F.col("_sk")[2 * i + 1].alias("b"))
        for i, t in enumerate(targets)]))
    return stats.select(*groups, "n", "_kmin", "_kmax", each.alias("_t")).select(
        *groups, "n", "_kmin", "_kmax", "_t.*").where("r >= 0 and r < n")


def band_counts(vals: DataFrame, bands: DataFrame, groups: list[str]) -> DataFrame:
    """Rows per band and distinct value ``_k`` inside it; those below it share a null ``_k``.

    Values above a band are dropped before anything is shuffled, and those below it
    are one row per task.
    """
    placed = vals.join(bands.select(*groups, "t", "a", "b"), groups).where(F.col("_k") <= F.col("b"))
    value = F.when(F.col("_k") >= F.col("a"), F.col("_k"))
    return placed.groupBy(*groups, "t", value.alias("_k")).agg(F.count(F.lit(1)).alias("c"))


def _pick(counts: DataFrame, targets: DataFrame, groups: list[str]) -> DataFrame:
    """From distinct values with counts, the one covering each target's rank."""
    w = Window.partitionBy(*groups, "t").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(targets.select(*groups, "t", "r", "n", "below"), [*groups, "t"]).withColumn(
        "_cum", F.sum("c").over(w))
    start = F.col("below") + F.col("_cum") - F.col("c")
    hit = ranked.where((start <= F.col("r")) & (F.col("r") < F.col("below") + F.col("_cum")))
    return hit.select(*groups, "t", "r", "n", F.col("_k").alias("value"), start.alias("below"))


def _bucket() -> Column:
    """Equal-width bucket of ``_k`` between ``a`` and ``b``; these two never share one unless equal.

    Halved and finite positions keep the width finite for any pair of doubles.
    """
    def place(name: str) -> Column:
        return F.greatest(F.least(F.col(name), F.lit(sys.float_info.max)), F.lit(-sys.float_info.max)) / 2

    width = place("b") - place("a")
    inner = F.when(width > 0, F.floor((place("_k") - place("a")) / width * HISTOGRAM_BUCKETS)).otherwise(0)
    return F.when(F.col("_k") == F.col("a"), 0).when(F.col("_k") == F.col("b"), HISTOGRAM_BUCKETS - 1).otherwise(
        F.least(inner, F.lit(HISTOGRAM_BUCKETS - 1)))


def _narrowed(vals: DataFrame, bands: DataFrame, groups: list[str], band_limit: int, size: int) -> DataFrame:
    """Cut each band to the histogram bucket with its rank until it has few rows or one value."""
    bands = bands.withColumn("done", F.lit(False)).checkpoint(eager=True)
    w = Window.partitionBy(*groups, "t").orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("below") + F.col("_cum") - F.col("c")
    while not bands.where("not done").isEmpty():
        rows = vals.join(sized(bands.where("not done"), size), groups).where("_k between a and b")
        hist = rows.groupBy(*groups, "t", "r", "n", "below", _bucket().alias("_bk")).agg(
            F.count(F.lit(1)).alias("c"), F.min("_k").alias("a"), F.max("_k").alias("b"))
        chosen = hist.withColumn("_cum", F.sum("c").over(w)).where(
            (start <= F.col("r")) & (F.col("r") < F.col("below") + F.col("_cum")))
        done = (F.col("c") <= band_limit) | (F.col("a") == F.col("b"))
        chosen = chosen.select(*groups, "t", "r", "n", "a", "b", start.alias("below"), done.alias("done"))
        bands = bands.where("done").unionByName(chosen).checkpoint(eager=True)
    return bands


def quantile_targets(probs: Sequence[float]) -> list[Target]:
    """Two targets per probability: ranks floor and ceil of p·(n − 1)."""
    out = []
    for p in probs:
        def h(p=float(p)) -> Column:
            return F.lit(p) * (F.col("n") - 1)
        out.append(Target(float(p), lambda h=h: F.floor(h())))
        out.append(Target(float(p), lambda h=h: F.ceil(h())))
    return out


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation as NumPy computes it (exact at both ends)."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, columns: Sequence[str] | str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Quantiles interpolated linearly at zero-based position p·(n − 1).

    NULL and NaN values are skipped; repeated rows count. Several columns are
    handled in the same two scans by stacking them under ``column_name``.
    Returns ``(*by, column_name, p, value)``; groups without values are absent.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    stacked = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in cols
    ])).alias("_s")).select(*by, "_s.*")
    stacked = stacked.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    keys = list(by) + ["column_name"]
    picked = select_ranks(stacked, "_v", quantile_targets(probs), by=keys)
    pairs = picked.groupBy(*keys, F.expr("t div 2").alias("t")).agg(
        F.first("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    p = F.get(F.array(*[F.lit(float(p)) for p in probs]), F.col("t"))
    h = p * (F.col("n") - 1)
    return pairs.select(*keys, p.alias("p"), lerp(F.col("low"), F.col("high"), h - F.floor(h)).alias("value"))


def quantile_dict(df: DataFrame, columns: Sequence[str] | str, probs: Sequence[float]) -> dict:
    """Exact quantiles as ``{column: [value per p]}`` on the driver (None when empty)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    got = {(r["column_name"], r["p"]): r["value"] for r in exact_quantiles(df, cols, probs).collect()}
    return {c: [got.get((c, float(p))) for p in probs] for c in cols}


def quantile_values(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one column as a driver-side list (None when empty)."""
    return quantile_dict(df, column, probs)[column]
