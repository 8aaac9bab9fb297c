"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phiscope.llm.frames import stored

#: Links per task. A pass over a small graph takes few tasks, however many partitions shuffles have.
LINKS = 50_000


def _hooked(links: DataFrame, tasks: int) -> DataFrame:
    """Link each node's neighbours under column ``a`` to the smallest node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(least, "a").coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected links ``a, b`` with the smallest node they are connected to.

    Returns node and root, without the roots themselves. Large and small stars
    alternate until the links no longer change, a number of passes that grows
    with the logarithm of the longest path. No step gathers a node's links in
    one task: minima are combined before they are shuffled.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = 1 + links.count() // LINKS
    links = links.coalesce(tasks)
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _hooked(both, tasks).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct().coalesce(tasks)
        small = _hooked(large, tasks)
        links = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct().coalesce(tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
