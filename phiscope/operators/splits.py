"""Seeded, layout-independent hold-out splits and cross-validation folds.

Rows are ordered by the MD5 of '<seed>:<id>' (then by id), so a row's side
depends only on the seed and its id, never on partitioning. Exact sizes need
the key at a few ranks: the first 13 hex digits of the hash (52 bits, exact
as a double) go through the exact rank selection, and the rare rows tying on
that prefix are ordered by the full hash and id.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phiscope.operators.ranks import Target, select_ranks


def hash_key(seed: int, id_col: str = "id") -> tuple[Column, Column]:
    """(numeric prefix, full hex MD5) of '<seed>:<id>'."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    prefix = F.conv(F.substring(h, 1, 13), 16, 10).cast("long").cast("double")
    return prefix, h


def _keyed(df: DataFrame, seed: int, id_col: str, by: Sequence[str]) -> DataFrame:
    prefix, h = hash_key(seed, id_col)
    return df.select(*by, F.col(id_col).alias("_id"), prefix.alias("_hn"), h.alias("_h"))


def _key_struct(seed: int, id_col: str) -> Column:
    prefix, h = hash_key(seed, id_col)
    return F.struct(prefix.alias("a"), h.alias("b"), F.col(id_col).cast("long").alias("c"))


def boundaries(df: DataFrame, seed: int, targets: Sequence[Target], id_col: str = "id",
               by: Sequence[str] = (), group_info: DataFrame | None = None) -> dict:
    """Full order key (prefix, hash, id) at each target rank, per group.

    Returns ``{(*group, t): (prefix, hash, id)}``; targets outside ``[0, n)``
    are absent.
    """
    keyed = _keyed(df, seed, id_col, by)
    picked = select_ranks(keyed, "_hn", targets, by=by, group_info=group_info).collect()
    if not picked:
        return {}
    prefixes = sorted({r["value"] for r in picked})
    ties = keyed.where(F.col("_hn").isin(prefixes)).select(*by, "_hn", "_h", "_id").collect()
    grouped: dict[tuple, list] = {}
    for r in ties:
        grouped.setdefault(tuple(r[g] for g in by) + (r["_hn"],), []).append((r["_h"], r["_id"]))
    out = {}
    for r in picked:
        g = tuple(r[c] for c in by)
        tied = sorted(grouped[g + (r["value"],)])
        h, i = tied[r["r"] - r["below"]]
        out[g + (r["t"],)] = (r["value"], h, i)
    return out


def _le(key: Column, bound: tuple) -> Column:
    return key <= F.struct(F.lit(bound[0]).alias("a"), F.lit(bound[1]).alias("b"),
                           F.lit(bound[2]).cast("long").alias("c"))


def test_size(fraction: float, n: int) -> int:
    """ceil(f·n) with f·n in double precision (0.2·15 gives 4)."""
    return int(math.ceil(fraction * n))


def train_test_split(df: DataFrame, fraction: float = 0.25, seed: int = 42, id_col: str = "id",
                     name: str = "split") -> DataFrame:
    """Add 'test' to the first ceil(f·n) rows in hash order, 'train' to the rest."""
    rank = Target(fraction, lambda: F.ceil(F.lit(float(fraction)) * F.col("n")) - 1)
    bound = boundaries(df, seed, [rank], id_col).get((0,))
    key = _key_struct(seed, id_col)
    if bound is None:
        return df.withColumn(name, F.lit("train"))
    return df.withColumn(name, F.when(_le(key, bound), "test").otherwise("train"))


def class_quotas(counts: dict, fraction: float) -> dict:
    """Test rows per class: floor shares of ceil(f·n), remainders by largest fraction."""
    n = sum(counts.values())
    n_test = test_size(fraction, n)
    quota = {c: n_test * k // n for c, k in counts.items()}
    left = n_test - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(n_test * counts[c] % n), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str, fraction: float = 0.25, seed: int = 42,
                     id_col: str = "id", name: str = "split") -> DataFrame:
    """Per class, its quota of rows first in hash order is 'test'; classes keep their shares."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    counts.pop(None, None)
    if not counts:
        return df.withColumn(name, F.lit(None).cast("string"))
    quota = class_quotas(counts, fraction)
    spark = df.sparkSession
    info = spark.createDataFrame([(c, q) for c, q in quota.items()],
                                 f"{label} {df.schema[label].dataType.simpleString()}, quota long")
    rank = Target(fraction, lambda: F.col("quota") - 1)
    bounds = boundaries(df.where(F.col(label).isNotNull()), seed, [rank], id_col, by=[label], group_info=info)
    key = _key_struct(seed, id_col)
    cond = F.lit(False)
    for (cls, _), b in bounds.items():
        cond = F.when(F.col(label) == F.lit(cls), _le(key, b)).otherwise(cond)
    return df.withColumn(name, F.when(F.col(label).isNull(), F.lit(None))
                         .when(cond, "test").otherwise("train"))


def fold_starts(k: int) -> list[Target]:
    """Targets at the last row of folds 0..k−2 (fold j + 1 starts after it)."""
    out = []
    for j in range(1, k):
        def rank(j=j) -> Column:
            n = F.col("n")
            return F.floor(n / k) * j + F.least(F.lit(j).cast("long"), n % k) - 1
        out.append(Target(j / k, rank))
    return out


def cv_folds(df: DataFrame, k: int = 5, seed: int = 42, id_col: str = "id",
             by: Sequence[str] = (), name: str = "fold") -> DataFrame:
    """Contiguous folds 0..k−1 of the hash order; the first m mod k folds get one more row.

    With ``by`` the rule is applied within each group (stratified folds).
    """
    bounds = boundaries(df, seed, fold_starts(k), id_col, by=by)
    key = _key_struct(seed, id_col)
    per_group: dict[tuple, list] = {}
    for gk, b in bounds.items():
        per_group.setdefault(gk[:-1], []).append(b)
    fold = F.lit(0)
    for g, bs in per_group.items():
        count = F.lit(0)
        for b in bs:
            count = count + F.when(~_le(key, b), 1).otherwise(0)
        if by:
            match = F.lit(True)
            for c, v in zip(by, g):
                match = match & (F.col(c) == F.lit(v))
            fold = F.when(match, count).otherwise(fold)
        else:
            fold = count
    return df.withColumn(name, fold.cast("int"))
