"""64-bit hashes of words, word windows and byte windows, for many texts at once.

The hash of a byte string is a polynomial in an odd base modulo 2**64. Sums
over prefixes give the hash of any substring with one subtraction and one
multiplication by a power of the base's inverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
# Bytes hashed at once; a longer text is a block of its own.
BLOCK = 1 << 18
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK:
            _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, in place."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    h ^= h >> np.uint64(32)
    return h


class Prefixes:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=self.sums[1:])
        self.inverse = powers(len(data) + 1, pow(BASE, -1, 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes, by its start; its bits are yet to be ``mixed``."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.empty(0, np.uint64)


def flat(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes, and where each text begins and the last ends."""
    parts = pc.cast(texts, pa.large_string()).chunks
    joined = pa.concat_arrays(parts) if parts else pa.array([], pa.large_string())
    if not len(joined):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts, about ``BLOCK`` bytes at a time: the first one's number, the bytes, and the texts' bounds in them."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(texts: pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin and the last text's end."""
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in blocks(*flat(texts)):
        inside = ~IS_SPACE[data]
        begins, closes = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        begins[1:] = ~inside
        closes[:-1] = ~np.append(inside[1:], False)
        begins[offsets] = True
        closes[offsets - 1] = True
        starts = np.flatnonzero(inside & begins[:-1])
        ends = np.flatnonzero(inside & closes[:-1]) + 1
        hashes.append(Prefixes(LOWER[data] if lower else data).of(starts, ends))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def word_windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` neighbouring words, by the first; windows may cross texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for place, factor in enumerate(powers(size + 1)[1:]):
        total += words[place:place + n] * factor
    return mixed(total)


def groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, with the least and greatest value of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    if not len(keys):
        return keys, values, values
    return keys[heads], np.minimum.reduceat(values, heads), np.maximum.reduceat(values, heads)
