"""Sets of 64-bit keys as bits of a fixed size, small enough for every task to hold.

A set may also report keys that are not in it, the more the fuller it is, but never
misses one. It only spares work; exact counts decide afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def key_bits(keys: DataFrame, bits: int = BITS) -> np.ndarray:
    """A set of the values of column ``key`` in 2 to the power of ``bits`` bits (16 MB)."""
    place = F.shiftrightunsigned("key", 64 - bits)
    parts = keys.groupBy(F.shiftright(place, 15).alias("at")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(2**15 - 1))).alias("part"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for at, part in parts.toLocalIterator():
        out[at << 12:(at + 1) << 12] = np.frombuffer(part, np.uint8)
    return out


def contained(found: np.ndarray, keys: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Whether each key may be in the set."""
    place = keys.view(np.uint64) >> np.uint64(64 - bits)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
