"""Sort suffixes of a byte string by comparing hashes of their prefixes.

One pass of running sums gives the polynomial hash of any stretch, so the length of the common start of two suffixes
is found by binary search, and the next byte orders them: a comparison takes a logarithmic number of steps. Merge
sort runs on all groups of suffixes at once.
"""

from __future__ import annotations

import numpy as np

from kinesync.llm.textblocks import mix

_CODES = [np.random.default_rng(s).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for s in (11, 12)]
_BASES = [np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)]


class PrefixHashes:
    """Hashes of any stretch of ``data``; ``which`` picks one of two independent hash functions."""

    def __init__(self, data: np.ndarray, which: int = 0):
        base, n = _BASES[which], len(data) + 1
        powers, inverse = np.full(n, base, np.uint64), np.full(n, pow(int(base), -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.data = data
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_CODES[which][data] * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])
        self.inverse = np.multiply.accumulate(inverse)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return ((self.sums[a + length] - self.sums[a]) * self.inverse[a]) == ((self.sums[b + length] - self.sums[b]) * self.inverse[b])

    def compare(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """-1, 0 or 1 as the ``length`` bytes from ``a`` come before, equal or come after those from ``b``."""
        out = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(~self.equal(a, b, length))
        a, b = a[differ], b[differ]
        common, most = np.zeros(len(a), np.int64), np.full(len(a), length - 1)
        while (common < most).any():
            middle = (common + most + 1) // 2
            same = self.equal(a, b, middle)
            common, most = np.where(same, middle, common), np.where(same, most, middle - 1)
        out[differ] = np.where(self.data[a + common] < self.data[b + common], -1, 1)
        return out


def sort_suffixes(hashes: PrefixHashes, at: np.ndarray, group_first: np.ndarray, length: int) -> np.ndarray:
    """``at`` with each group sorted by the ``length`` bytes from there; group ``g`` is ``group_first[g]:group_first[g + 1]``.

    Merges runs of 1, 2, 4, ... suffixes. Every suffix finds its place in the neighbouring run by binary search.
    """
    at, sizes = at.copy(), np.diff(group_first)
    width = 1
    while width < sizes.max(initial=0):
        busy = sizes > width
        size = np.repeat(sizes[busy], sizes[busy])
        first = np.repeat(group_first[:-1][busy], sizes[busy])
        local = np.arange(len(size)) - np.repeat(np.cumsum(sizes[busy]) - sizes[busy], sizes[busy])
        run = local // width
        own = at[first + local]
        other = np.minimum((run ^ 1) * width, size)
        low, high = other.copy(), np.minimum(other + width, size)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            order = hashes.compare(at[first[open_] + middle], own[open_], length)
            before = (order < 0) | ((order == 0) & (run[open_] % 2 == 1))
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        at[first + run // 2 * 2 * width + local % width + low - other] = own
        width *= 2
    return at


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from ``a`` and ``b`` are equal, compared byte by byte.

    Where the pair one byte earlier is also in the list, only the last byte is new.
    """
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    goes_on = np.zeros(len(a), bool)
    goes_on[1:] = (a[1:] == a[:-1] + 1) & (b[1:] == b[:-1] + 1)
    right = data[a + length - 1] == data[b + length - 1]
    for i in np.flatnonzero(~goes_on):
        right[i] = np.array_equal(data[a[i]:a[i] + length], data[b[i]:b[i] + length])
    if not right.all():  # a wrong byte spoils all pairs that hold it
        for i in np.flatnonzero(goes_on):
            right[i] = np.array_equal(data[a[i]:a[i] + length], data[b[i]:b[i] + length])
    out = np.empty(len(a), bool)
    out[order] = right
    return out
