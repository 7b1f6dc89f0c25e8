"""Hashes of words and of word windows over many texts at once, with NumPy."""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    table = np.full(max(n, 1), base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in a byte array; words end at white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    letters = data[~SPACE[data]].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    letters *= powers(base, int(sizes.max()))[np.arange(len(letters)) - np.repeat(first, sizes)]
    return mix(np.add.reduceat(letters, first))


def window_hashes(values: np.ndarray, n: int, base: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive values, put together from runs of 1, 2, 4, ..."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    count = len(values) - n + 1
    total, done, part, size = None, 0, values, 1
    while True:
        if n & size:
            piece = part[done : done + count]
            total = piece if total is None else total * np.uint64(pow(base, size, 1 << 64)) + piece
            done += size
        if done == n:
            return mix(total)
        part = part[: len(part) - size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2


def smallest_in_window(values: np.ndarray, n: int) -> np.ndarray:
    """For every run of ``n`` consecutive values, the smallest of them, by doubling."""
    low, reach = values, 1
    while 2 * reach <= n:
        low = np.minimum(low[: len(low) - reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(values) - n + 1], low[n - reach : n - reach + len(values) - n + 1])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after another."""
    total = int(sizes.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
