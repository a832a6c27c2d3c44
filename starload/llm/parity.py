"""Parity sketches: bits whose Hamming distance never exceeds how much two sets differ.

Every member of a set flips one bit, so members that two sets share cancel out when their sketches
are compared, and each other member changes the distance by one at most.  A sketch
is as long as its set needs; folding halves it, so that sketches of different lengths compare.
"""

from __future__ import annotations

import numpy as np

#: Bits per member, at least; fewer would let differences meet and vanish.
SPARE = 4
_AT_ONCE = 1 << 17


def parity_sketches(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A sketch for each of several sets; ``hashes`` holds the members of one after the other."""
    bits = np.maximum(64, 2 ** np.ceil(np.log2(np.maximum(SPARE * sizes, 1))).astype(np.int64))
    first = np.cumsum(bits) - bits
    place = (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(np.repeat(first, sizes) + place, minlength=int(bits.sum()))
    packed = np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[a // 8:(a + b) // 8] for a, b in zip(first.tolist(), bits.tolist(), strict=True)]


def most_difference(percent: int, total: np.ndarray) -> np.ndarray:
    """How many members two sets of ``total`` members together may differ in, and still be similar."""
    return (100 - percent) * total // (100 + percent)


class Sketches:
    """Sketches of several sets, as matrices of one length each."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray):
        self.sizes = sizes
        length = np.array([len(s) for s in sketches])
        self.matrices = {}
        for k in np.unique(length).tolist():
            own = np.flatnonzero(length == k)
            rows = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
            self.matrices[k] = own, rows

    def may_be_similar(self, others: Sketches, percent: int) -> np.ndarray:
        """For each set and each other one, whether their Jaccard similarity can reach ``percent``."""
        n, m = self.sizes[:, None], others.sizes[None, :]
        possible = 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
        limit = most_difference(percent, n + m)
        for own, rows in self.matrices.values():
            for other, columns in others.matrices.values():
                if not possible[np.ix_(own, other)].any():
                    continue
                a, b = _folded(rows, columns.shape[1]), _folded(columns, rows.shape[1])
                step = max(1, _AT_ONCE // b.size)
                for i in range(0, len(own), step):
                    apart = np.bitwise_count(a[i:i + step, None, :] ^ b).sum(2, dtype=np.int64)
                    at = np.ix_(own[i:i + step], other)
                    possible[at] &= apart <= limit[at]
        return possible


def _folded(rows: np.ndarray, width: int) -> np.ndarray:
    while rows.shape[1] > width:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows
