"""Sorting suffixes by comparing hashes.

How far two suffixes agree is found by binary search over the hashes of
their prefixes, so one comparison takes logarithmic time. The sort is a
mergesort in which all runs are merged at once: each suffix finds its place
in the neighbouring run by binary search.
"""

from __future__ import annotations

import numpy as np

from tracklake.llm.hashing import Prefixes

HEAD = 8


class Suffixes:
    """Suffixes of some bytes, compared up to ``limit`` bytes, which each of them must have."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, limit: int):
        self.data, self.starts, self.limit = data, starts, limit
        self.hashes = Prefixes(data)

    def common(self, a: np.ndarray, b: np.ndarray, known: int = 0) -> np.ndarray:
        """How many leading bytes the suffixes numbered a and b share; the first ``known`` are known to agree."""
        x, y = self.starts[a], self.starts[b]
        length = np.full(len(a), known)
        step = 1 << (self.limit - known).bit_length()
        while step := step >> 1:
            longer = length + step
            fits = np.flatnonzero(longer <= self.limit)
            same = self.hashes.of(x[fits], x[fits] + longer[fits]) == self.hashes.of(y[fits], y[fits] + longer[fits])
            length[fits[same]] = longer[fits[same]]
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as each suffix a comes before, equals or comes after b."""
        length = self.common(a, b, HEAD)
        ends = length == self.limit
        at = np.where(ends, 0, length)
        order = np.sign(self.data[self.starts[a] + at].astype(np.int16) - self.data[self.starts[b] + at])
        order[ends] = 0
        return order

    def order(self) -> np.ndarray:
        """The suffixes' numbers in byte order."""
        heads = self.data[self.starts[:, None] + np.arange(HEAD)].copy().view(">u8").ravel().astype(np.uint64)
        order = np.argsort(heads, kind="stable")
        # Only suffixes with the same first bytes are left to sort, group by group.
        new = np.append(True, heads[order][1:] != heads[order][:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(order)))
        first, sizes = np.repeat(first, sizes), np.repeat(sizes, sizes)
        width = 1
        while (active := np.flatnonzero(sizes > width)).size:
            start, size = first[active], sizes[active]
            place = active - start
            run = place // width
            other = (run ^ 1) * width
            low = np.minimum(other, size)
            high = np.minimum(other + width, size)
            base, own = low.copy(), order[active]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                sign = self.before(order[start[open_] + middle], own[open_])
                # Equal suffixes keep their order: those of the left run come first.
                earlier = (sign < 0) | ((sign == 0) & (run[open_] % 2 == 1))
                low[open_[earlier]] = middle[earlier] + 1
                high[open_[~earlier]] = middle[~earlier]
            order[start + (run & ~1) * width + place % width + low - base] = own
            width *= 2
        return order

    def groups(self, order: np.ndarray) -> np.ndarray:
        """The places in ``order`` where a suffix differs from the one before; equal hashes are checked by bytes."""
        if not len(order):
            return np.empty(0, np.int64)
        same = self.common(order[:-1], order[1:]) == self.limit
        for k in range(0, len(order), 1 << 16):
            pairs = k + np.flatnonzero(same[k:k + (1 << 16)])
            ours, next_ones = (self.data[self.starts[order[pairs + d]][:, None] + np.arange(self.limit)] for d in (0, 1))
            same[pairs] = (ours == next_ones).all(1)
        return np.flatnonzero(np.append(True, ~same))
