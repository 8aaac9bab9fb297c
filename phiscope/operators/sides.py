"""Join sides that are usually small: broadcast after a look at their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow rows that a side may hold to be broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 100_000


def sized(side: DataFrame, rows: int) -> DataFrame:
    """``side``, which holds at most ``rows`` rows, marked for broadcast if these are few."""
    return F.broadcast(side) if rows <= BROADCAST_ROWS else side
