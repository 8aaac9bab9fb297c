"""Source mixing by Poisson replication: each document repeats so that sources meet their target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import group_key, lookup, table

#: Exponent that flattens the source sizes when no weights are given.
TEMPERATURE = 0.5


def cumulative_poisson(rate: float | None) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the tail is below double precision."""
    if not rate:
        return [1.0]
    out, total = [], 0.0
    last = int(rate + 12 * math.sqrt(rate) + 40)
    for k in range(last + 1):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        out.append(min(total, 1.0))
    return [*out[:-1], 1.0]


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, stratum: str = "source",
                     size: str = "text", factor: float = 1.0) -> DataFrame:
    """Mean repetitions per source: target share of the output / share of the input, times ``factor``.

    Shares are of characters. Without ``weights`` the targets are the input
    shares to the power 0.5. Sources that ``weights`` leaves out get weight 0.
    """
    sizes = docs.groupBy(group_key(stratum).alias("stratum")).agg(
        F.first(stratum, ignorenulls=True).cast("string").alias("name"),
        F.sum(F.coalesce(F.length(size), F.lit(0)) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERATURE)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()],
                                                  "name string, weight double")
        sizes = sizes.join(given, "name", "left").fillna(0.0, ["weight"])
    sizes = lookup(sizes)
    whole = sizes.agg(F.sum("size"), F.sum("weight")).first()
    total, weight = whole[0] or 0.0, whole[1] or 1.0
    rate = F.col("weight") / F.lit(weight) * F.lit(total) / F.col("size") * F.lit(factor)
    return sizes.select("stratum", rate.alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 29, stratum: str = "source",
        identity: str = "doc_id", text: str = "text", factor: float = 1.0, number: str = "copy") -> DataFrame:
    """Repeat each row a Poisson number of times with its source's rate, then shuffle everything.

    The count inverts the Poisson distribution at a hash of ``seed`` and
    ``identity``, so it does not depend on the layout or on retries. Returns the
    input's columns with the copy's ``number`` (from 0; an input column of that
    name is replaced). A null source is a source of its own. Rows with equal ids repeat
    equally often; null ids share one draw per text.
    """
    names = [c for c in docs.columns if c.lower() != number]
    rates = repetition_rates(docs, weights, stratum, text, factor)
    steps = F.udf(cumulative_poisson, "array<double>")
    rates = lookup(rates.withColumn("steps", steps("rate")))
    draw = F.when(F.col(identity).isNull(), uniform(F.lit(seed), F.col(text))).otherwise(
        uniform(F.lit(seed), F.col(identity)))
    named = F.coalesce(F.col(identity).cast("string"), F.col(text))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), group_key(stratum).alias("stratum"),
                       draw.alias("draw"), F.xxhash64(F.lit(seed + 1), named).alias("place"))
    times = F.size(F.filter("steps", lambda p: p <= F.col("draw")))
    copies = (rows.join(rates, "stratum").withColumn("times", times).where("times > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("times") - 1))))
    place = F.xxhash64("place", "copy")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (copies.select("row", "copy", place.alias("place")).repartition(parts, "place")
            .sortWithinPartitions("place").select("row.*", F.col("copy").alias(number)))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in shuffled order."""
    return mix(table(spark, base_dir, "documents"))
