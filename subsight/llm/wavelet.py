"""A wavelet matrix: how often a symbol stands before a place, in a few steps however long the text is."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class WaveletMatrix:
    """Counts of symbols below ``2**bits`` before any place of a sequence.

    Each level holds one bit of every symbol, from the highest, and passes the symbols on with
    those of bit 0 first. A symbol's stretch is so narrowed level by level, each time by counting
    ones before its two ends. The ones are counted before every 64th place and found by
    ``bitwise_count`` in between, so the whole takes about ``1.5 * bits`` bits for each symbol.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size, self.bits = len(symbols), bits
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = symbols >> shift & 1
            packed = np.zeros(len(ones) // 64 + 1, "<u8")
            small = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(small)] = small
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            high = ones.astype(bool)
            self.levels.append((packed, before, len(ones) - int(ones.sum(dtype=np.int64))))
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``places``, which run from 0 to the size."""
        start, end = np.zeros_like(places), places
        for shift, (packed, before, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            ones = [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (start, end)]
            start, end = (zeros + ones[0], zeros + ones[1]) if symbol >> shift & 1 else (start - ones[0], end - ones[1])
        return end - start

    def ranks(self, symbols: Iterable[int], places: np.ndarray) -> np.ndarray:
        """How many symbols of a set stand before each of ``places``."""
        return sum((self.rank(s, places) for s in symbols), np.zeros_like(places))

    def last_place(self, symbols: Iterable[int], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """By bisection: the last place from ``low`` to ``high`` before which at most ``counts`` of the set stand."""
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.ranks(symbols, middle) <= counts
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low
