"""Repeated strings of a minimum length, from a Burrows-Wheeler transform.

The intervals of all strings of one length are widened by one character to the
left at a time. An interval's border that no shorter string has drawn yet marks
two neighbouring suffixes whose common prefix ends there, so common prefixes
come out by increasing length. The search stops at the minimum length: suffixes
that no border parts by then share at least that many characters.
"""

from __future__ import annotations

import numpy as np


def _suffix_order(symbols: np.ndarray, bits: int, depth: int) -> np.ndarray:
    """Start positions, sorted by the next ``depth`` symbols at least (the end
    goes on at the start), by repeated doubling."""
    n = len(symbols)
    reach = 62 // bits
    key = np.zeros(n, dtype=np.int64)
    wide = symbols.astype(np.int64)
    for i in range(reach):
        key = (key << bits) | np.roll(wide, -i)
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if reach >= depth or rank[order[-1]] == n - 1:
            return order
        key = rank * n + np.roll(rank, -reach)
        reach *= 2


class _Transform:
    """The transform of a text with the counts that a step to the left needs."""

    def __init__(self, symbols: np.ndarray, order: np.ndarray, bits: int):
        last = symbols[order - 1]
        n = len(last)
        by_symbol = np.argsort(last, kind="stable")
        self.step = np.empty(n, dtype=np.int64)  # rank of the suffix one symbol longer
        self.step[by_symbol] = np.arange(n)
        self.run = np.cumsum(np.r_[0, last[1:] != last[:-1]])
        self.first = np.r_[0, np.cumsum(np.bincount(last, minlength=1 << bits))]
        self.zeros, rows = [], last
        for bit in range(bits - 1, -1, -1):
            one = (rows >> bit) & 1
            self.zeros.append(np.r_[0, np.cumsum(1 - one.astype(np.int32), dtype=np.int32)])
            rows = np.concatenate([rows[one == 0], rows[one == 1]])
        self.bottom = np.zeros(1 << bits, dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        self.bottom[rows[starts]] = starts

    def widen(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The non-empty intervals one symbol to the left of each [low, high)."""
        same = self.run[low] == self.run[high - 1]
        lows, highs = [self.step[low[same]]], [self.step[high[same] - 1] + 1]
        low, high = low[~same], high[~same]
        if len(low):
            code = np.zeros(len(low), dtype=np.int64)
            for zeros in self.zeros:  # one bit of the symbol at a time
                a, b, total = zeros[low], zeros[high], zeros[-1]
                left, right = b > a, high - low > b - a
                low = np.concatenate([a[left], (total + low - a)[right]]).astype(np.int64)
                high = np.concatenate([b[left], (total + high - b)[right]]).astype(np.int64)
                code = np.concatenate([code[left] << 1, (code[right] << 1) | 1])
            shift = self.first[code] - self.bottom[code]
            lows.append(low + shift)
            highs.append(high + shift)
        return np.concatenate(lows), np.concatenate(highs)


def repeated_starts(strings: list[bytes], copies: np.ndarray, origins: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string a mask of the starts (every offset of its bytes) of
    ``length`` bytes that also start somewhere else: at another place of these
    strings, or in another copy of the string. ``origins`` numbers the places
    strings were taken from, so that one place seen twice is no repeat."""
    sizes = np.array([len(s) for s in strings])
    raw = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    begins = np.cumsum(np.r_[0, sizes[:-1] + 1])
    raw[begins + sizes] = 0  # parts the strings; real zero bytes are 1
    used = np.flatnonzero(np.bincount(raw, minlength=257))
    codes = np.zeros(257, dtype=np.uint16)
    codes[used] = np.arange(len(used))
    symbols, bits = codes[raw], max(1, int(len(used) - 1).bit_length())
    order = _suffix_order(symbols, bits, length)
    transform, n = _Transform(symbols, order, bits), len(symbols)
    parted = np.zeros(n + 1, dtype=bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        low, high = transform.widen(low, high)
        new = ~parted[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        parted[high] = True
    starts = np.flatnonzero(parted[:-1])
    owner = np.repeat(np.arange(len(strings)), sizes + 1)[order]
    place = origins[owner] + (order - begins[owner]).astype(np.uint64)
    elsewhere = np.maximum.reduceat(place, starts) != np.minimum.reduceat(place, starts)
    elsewhere |= np.maximum.reduceat(copies[owner], starts) > 1
    found = np.empty(n, dtype=bool)
    found[order] = np.repeat(elsewhere, np.diff(np.r_[starts, n]))
    masks = []
    for begin, size in zip(begins, sizes):
        mask = found[begin:begin + size].copy()
        mask[max(0, size - length + 1):] = False
        masks.append(mask)
    return masks
