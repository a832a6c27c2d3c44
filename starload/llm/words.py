"""Word and shingle hashes of Arrow text columns, computed a slice of texts at a time.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, newline, vertical tab, form feed, carriage return).  They are all
single bytes, so the UTF-8 bytes can be cut without decoding them.  A caller may name
more ASCII characters that part words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Working arrays take about 100 times as much.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_KEYS = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of ``n_texts`` texts in order: each one's text, hash, first byte and length in bytes."""

    n_texts: int
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    n_bytes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, index: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Counts (or sums of ``weights``) by text."""
        return np.bincount(index, weights, self.n_texts).astype(np.int64)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one text."""
        last = len(self.hash) - n + 1
        if last <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        start = np.flatnonzero(self.text[:last] == self.text[n - 1:])
        h = np.zeros(len(start), np.uint64)
        for i in range(n):
            h = mix(h * _BASE + self.hash[start + i])
        return start, h


def slices(texts: pa.Array, lower: bool = False, apart: bytes = b"") -> Iterator[Words]:
    """The words of consecutive texts, about ``SLICE_BYTES`` at a time; null counts as empty.

    The characters ``apart`` part words as white space does.
    """
    space = _SPACE.copy()
    space[list(apart)] = True
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    buffers = values.buffers()
    if not len(values):
        return
    offsets = np.frombuffer(buffers[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = max(first + 1, last)
        own = offsets[first:last + 1]
        yield _words(data[own[0]:own[-1]], own - own[0], lower, space)
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between stages


def _words(data: np.ndarray, offsets: np.ndarray, lower: bool, space: np.ndarray) -> Words:
    inside = ~space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    n_texts = len(offsets) - 1
    if not len(starts):
        none = np.empty(0, np.int64)
        return Words(n_texts, none, none.astype(np.uint64), none, none, data, offsets)
    n_bytes = np.add.reduceat(inside, starts, dtype=np.int64)
    chars = data[inside]
    at = np.cumsum(n_bytes) - n_bytes
    place = np.arange(len(chars)) - np.repeat(at, n_bytes)
    powers = np.cumprod(np.full(int(n_bytes.max()), _BASE), dtype=np.uint64)
    keys = _BYTE_KEYS[_LOWER[chars]] if lower else _BYTE_KEYS[chars]
    hashes = mix(np.add.reduceat(keys * powers[place], at) + n_bytes.astype(np.uint64))
    return Words(n_texts, np.searchsorted(offsets, starts, "right") - 1, hashes, starts, n_bytes,
                 data, offsets)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct ``n``-word shingle, ordered by text, then hash.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    start, h = words.windows(n)
    text = words.text[start]
    counts = words.per_text(words.text)
    for k in range(1, n):
        if (short := np.flatnonzero(counts == k)).size:
            own, own_h = words.windows(k)
            few = np.isin(words.text[own], short)
            text, h = np.append(text, words.text[own][few]), np.append(h, mix(own_h[few], k))
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    if len(h):
        new = np.ones(len(h), bool)
        new[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1])
        text, h = text[new], h[new]
    return text, h
