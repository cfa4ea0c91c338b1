"""Vectorised 64-bit hashes of words and word windows over Arrow text columns.

A word is a run of bytes other than space and the controls 0x09-0x0D, so the work
runs on UTF-8 bytes without decoding. A word's hash is a polynomial of random
per-byte values modulo 2^64; a window's hash is a polynomial of its words' hashes,
taken from one running sum, so its cost does not depend on the window's length.
Equal words and windows always hash alike; different ones do with a chance near 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_WHITE = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Odd, so that they have inverses modulo 2^64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


class Words(NamedTuple):
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    rows: range
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the index of its text within these texts."""
        return np.repeat(np.arange(len(self.rows)), np.diff(self.first))


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    values[_WHITE] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=12)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``."""
    return _powers(base, max(CHUNK_BYTES, 1 << (n - 1).bit_length() if n > 1 else 1))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets into them; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[range]:
    """Runs of whole texts of about ``size`` bytes; a longer text is a run of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield range(i, min(j, n))
        i = min(j, n)


def words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Hashed words of every text, a chunk of texts at a time. ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    for rows in chunks(offsets):
        lo, hi = int(offsets[rows.start]), int(offsets[rows.stop])
        part, edges = data[lo:hi], offsets[rows.start : rows.stop + 1] - lo
        if not len(part):
            yield Words(rows, np.zeros(len(rows) + 1, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), part)
            continue
        values = _byte_values(fold_case)[part]
        solid = values != 0
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        at = edges[:-1][np.diff(edges) > 0]
        begins[at] = solid[at]
        starts = np.flatnonzero(begins)
        hashes = np.zeros(0, np.uint64)
        if len(starts):
            hashes = np.add.reduceat(values * powers(_BYTE_BASE, len(part)), starts)
            hashes = mix(hashes * powers(pow(_BYTE_BASE, -1, 2**64), len(part))[starts])
        yield Words(rows, np.searchsorted(starts, edges), hashes, starts, part)


def window_hashes(hashes: np.ndarray, width: int, at: np.ndarray, variant: int = 0) -> np.ndarray:
    """Hash of the ``width`` words from each position in ``at``; ``variant`` picks one of two independent hashes."""
    base = _WORD_BASES[variant]
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base, len(hashes)), out=total[1:])
    return mix((total[at + width] - total[at]) * powers(pow(base, -1, 2**64), len(hashes) + 1)[at])
