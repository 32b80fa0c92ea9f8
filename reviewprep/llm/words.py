"""Hashes of words and of word shingles for whole Arrow text columns, with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. All hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the SplitMix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds in them. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and each text's bounds in the list of words."""
    inside = ~SPACES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[:-1] < bounds[1:]
    first[bounds[:-1][full]] |= inside[bounds[:-1][full]]
    last[bounds[1:][full] - 1] |= inside[bounds[1:][full] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes, by differences of one running polynomial sum."""
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's bounds in them."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends, words = word_spans(data, bounds)
    return span_hashes(data, starts, ends), words


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every window of ``size`` words, its first word, and each text's bounds in them.

    A text with fewer words, but at least one, has one window of all its words.
    """
    scales = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for i, scale in enumerate(scales):
        sums += padded[i : i + len(words)] * scale
    n = np.diff(bounds)
    for text in np.flatnonzero((n > 0) & (n < size)):
        a, b = bounds[text], bounds[text + 1]
        sums[a] = (words[a:b] * scales[: b - a]).sum(dtype=np.uint64)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], count)
    return mix(sums[at]), at, out
