"""Internal pattern matching: where does a part of a text occur again nearby?

``TextIndex`` sorts all suffixes of a text of whole numbers by prefix doubling.
The name that each doubling round gives to the symbols from a place on is kept, so two places are
compared in logarithmic time. A wavelet tree over the suffix array finds, among the
occurrences of a pattern, the next one from any place on. All queries take arrays
and are answered together.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts and selects by value within any slice of a sequence of 0..n-1."""

    def __init__(self, values: np.ndarray):
        self.bits = range(len(values).bit_length() - 1, -1, -1)
        self.zeros = []  # per level, the zero bits before each place
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def less(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the values from ``first`` to before ``last`` are below ``value``, which is n at most."""
        count = np.zeros(len(first), dtype=np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            one = (value >> bit & 1).astype(bool)
            a, b = zeros[first], zeros[last]
            count += np.where(one, b - a, 0)
            first = np.where(one, zeros[-1] + first - a, a)
            last = np.where(one, zeros[-1] + last - b, b)
        return count

    def nth(self, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in the slice; ``n`` is less than its length."""
        value = np.zeros(len(first), dtype=np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[first], zeros[last]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value |= one.astype(np.int64) << bit
            first = np.where(one, zeros[-1] + first - a, a)
            last = np.where(one, zeros[-1] + last - b, b)
        return value


class TextIndex:
    """Index of a text whose last symbol occurs nowhere else in it."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.names: list[np.ndarray] = []  # names[k][i]: first place in the suffix array of the 2**k symbols from i
        self.stops: list[np.ndarray] = []  # and the place after their last
        key, width = symbols.astype(np.int64), 1
        while True:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            sizes = np.diff(np.append(first, n))
            name, stop = np.empty(n, dtype=np.int32), np.empty(n, dtype=np.int32)
            name[order], stop[order] = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
            self.names.append(name)
            self.stops.append(stop)
            if len(first) == n:
                break
            key = name.astype(np.int64) * (n + 1)
            key[:n - width] += name[width:] + 1
            width *= 2
        self.tree = WaveletTree(order)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from the places ``a`` and ``b`` on, which differ."""
        start, last = a, len(self.names[0]) - 1
        for k in range(len(self.names) - 1, -1, -1):
            same = self.names[k][np.minimum(a, last)] == self.names[k][np.minimum(b, last)]
            same &= (a <= last) & (b <= last)
            a, b = a + (same << k), b + (same << k)
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols before the places ``a`` and ``b``, which differ."""
        start = a
        for k in range(len(self.names) - 1, -1, -1):
            i, j = a - (1 << k), b - (1 << k)
            same = (i >= 0) & (j >= 0) & (self.names[k][np.maximum(i, 0)] == self.names[k][np.maximum(j, 0)])
            a, b = a - (same << k), b - (same << k)
        return start - a

    def occurrences(self, k: int, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Occurrences of the 2**k symbols from ``at`` that begin from ``low`` to before ``high``.

        Returns their number, the first (where there is one) and the second (where there are two).
        """
        n = len(self.names[0])
        first, last = self.names[k][at].astype(np.int64), self.stops[k][at].astype(np.int64)
        before = self.tree.less(first, last, np.minimum(low, n))
        count = self.tree.less(first, last, np.minimum(high, n)) - before
        one, two = (self.tree.nth(first, last, np.minimum(before + i, last - first - 1)) for i in (0, 1))
        return count, one, two
