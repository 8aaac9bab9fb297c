"""Words of whole Arrow columns, as 64-bit hashes or as numbers into a list of distinct words.

Only the letters A to Z are lower-cased, and words are cut at given ASCII
characters, so a word is the very text between two separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phiscope.llm.words import mix

BLOCK_BYTES = 2 << 20
_HASHED_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Tokens(NamedTuple):
    """Words between the bytes ``begin`` and ``end`` of ``data``; text i of the block has words starts[i] to starts[i + 1]."""

    first: int  # the block's first row in the column
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def hashes(self) -> np.ndarray:
        """A hash per word that depends on its bytes only."""
        out = np.empty(len(self.begin), np.uint64)
        cuts = np.unique(np.append(np.searchsorted(self.begin, np.arange(0, len(self.data), _HASHED_BYTES)), len(out)))
        for i, j in zip(cuts[:-1], cuts[1:]):
            first, last = self.begin[i], self.end[j - 1]
            size = 1 << int(last - first).bit_length()
            powers, inverse = (_powers(base, size) for base in (_STEP, pow(_STEP, -1, 2**64)))
            total = np.zeros(last - first + 1, np.uint64)
            np.cumsum(_CODES[self.data[first:last]] * powers[:last - first], out=total[1:])
            begin, end = self.begin[i:j] - first, self.end[i:j] - first
            out[i:j] = mix((total[end] - total[begin]) * inverse[begin])
        return out

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Distinct strings and the number of each word in them."""
        # words and the gaps between them follow each other, so they are strings over the same bytes
        bounds = np.stack([self.begin, self.end], axis=1).ravel()
        strings = pa.LargeStringArray.from_buffers(max(len(bounds) - 1, 0), pa.py_buffer(np.append(bounds, 0)),
                                                   pa.py_buffer(self.data)).dictionary_encode()
        return strings.dictionary.cast(pa.string()), strings.indices.to_numpy()[::2].astype(np.int64)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def characters(chars: str) -> np.ndarray:
    """A flag per byte value, set for the given ASCII characters."""
    flags = np.zeros(256, bool)
    flags[list(chars.encode("ascii"))] = True
    return flags


def tokens(texts: pa.Array, separators: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[Tokens]:
    """Cut a text column into words, in blocks of about ``limit`` bytes; a text is never split, null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        part = pa.concat_arrays([pc.ascii_lower(texts.slice(first, stop - first))])
        offsets = np.frombuffer(part.buffers()[1], np.int64, stop - first + 1, part.offset * 8)
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        word = ~separators[data]
        begins, ends_here = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends_here[:-1] &= ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]  # words also end where a text ends
        begins[inner], ends_here[inner - 1] = word[inner], word[inner - 1]
        begin = np.flatnonzero(begins)
        yield Tokens(first, data, begin, np.flatnonzero(ends_here) + 1, np.searchsorted(begin, offsets))
        first = stop
