"""Vectorised word hashing for whole Arrow columns of text.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; letters are compared in lower case. Texts are processed in blocks of
bounded size, so memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[128:] = True
_IS_WORD[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]] = True


class Ragged(NamedTuple):
    """Values of consecutive rows: row i holds values[starts[i]:starts[i + 1]]."""

    values: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


class Block(NamedTuple):
    first: int
    data: np.ndarray  # lower-cased UTF-8 bytes
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; nulls count as empty, texts stay whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < n:
        before = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
        part = pa.concat_arrays([pc.utf8_lower(texts.slice(first, end - first))])
        starts = np.frombuffer(part.buffers()[1], np.int64, end - first + 1, part.offset * 8)
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        yield Block(first, data[starts[0]:starts[-1]], starts - starts[0])
        first = end


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each word, and the row offsets into them."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = _IS_WORD[block.data]
    word, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    filled = block.starts[:-1][np.diff(block.starts) > 0]
    before[filled] = False
    after[filled[filled > 0] - 1] = False
    begin = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    return begin, end, np.searchsorted(begin, block.starts)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(block: Block, prefix: int | None = None) -> Ragged | tuple[Ragged, np.ndarray]:
    """A 64-bit hash per word; with ``prefix`` also one of each word's first bytes."""
    begin, end, starts = word_bounds(block)
    n = len(block.data)
    powers, undo = _powers(_STEP, n), _powers(_STEP_INVERSE, n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[block.data] * powers[:n], out=total[1:])

    def of(stop: np.ndarray) -> np.ndarray:
        return mix((total[stop] - total[begin]) * undo[begin])

    words = Ragged(of(end), starts)
    return words if prefix is None else (words, of(np.minimum(end, begin + prefix)))


def shingles(words: Ragged, size: int) -> Ragged:
    """Hashes of ``size`` consecutive words; a shorter, non-empty text is one shingle."""
    n, counts = len(words.values), np.diff(words.starts)
    first, last = np.repeat(words.starts[:-1], counts), np.repeat(words.starts[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        total[:n - j] += np.where(at[:n - j] + j < last[:n - j], words.values[j:] * _FACTORS[j], np.uint64(0))
    keep = (at + size <= last) | (at == first)
    sizes = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return Ragged(mix(total[keep]), np.concatenate(([0], np.cumsum(sizes))))


def label_repeats(items: Ragged) -> Ragged:
    """Make the values of each row distinct by hashing in how often a value came before in the row."""
    n = len(items.values)
    if not n:
        return items
    keys = mix(items.values + items.rows.astype(np.uint64) * _STEP)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    run = np.flatnonzero(fresh)
    seen = np.empty(n, np.uint64)
    seen[order] = np.arange(n) - np.repeat(run, np.diff(np.append(run, n)))
    return Ragged(np.where(seen > 0, mix(items.values ^ (seen * _STEP)), items.values), items.starts)
