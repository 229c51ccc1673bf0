"""Counting quotient filters for n-grams of word numbers: compact, lossless, mergeable.

Two to five word numbers fill a key of two halves. A Feistel network permutes
the keys, which spreads them evenly and can be undone. The leading bits of a
permuted key, its quotient, are not stored: a filter keeps one bit per
quotient that occurs and one bit per entry that ends the entries of its
quotient. The remaining bits are stored in full, so unlike a hash table of
fingerprints, a filter never confuses two n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words of the longest n-gram.
SLOTS = 5
#: Bits of the quotient below those that choose the part.
RUN_BITS = 12
#: Spark columns of a stored filter.
SCHEMA = "part int, occupied binary, run_ends binary, remainders binary, counts binary, large binary"

_ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _scramble(half: np.ndarray, constant: int) -> np.ndarray:
    h = (half + np.uint64(constant)) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(29))


@dataclass(frozen=True)
class Layout:
    """Bits per word number, bits that choose the part a key belongs to, and words of the longest n-gram."""

    bits: int
    part_bits: int
    words: int = SLOTS

    @property
    def half(self) -> int:
        """Bits of each half of a key; at least enough for the quotient."""
        needed = self.bits if self.words == 2 else 2 * self.bits + (self.bits + 1) // 2
        return max(needed, self.part_bits + RUN_BITS)

    def permute(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spread packed keys over the whole key space, one to one."""
        mask = np.uint64((1 << self.half) - 1)
        for constant in _ROUNDS:
            high, low = low, high ^ (_scramble(low, constant) & mask)
        return high, low

    def restore(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Undo ``permute``."""
        mask = np.uint64((1 << self.half) - 1)
        for constant in reversed(_ROUNDS):
            high, low = low ^ (_scramble(high, constant) & mask), high
        return high, low

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Permuted keys of n-grams given as one column per word, zero behind the last word."""
        if self.words == 2:
            return self.permute(*(w.astype(np.uint64) for w in words))
        b, lower = np.uint64(self.bits), np.uint64(self.bits // 2)
        w1, w2, w3, w4, w5 = (w.astype(np.uint64) for w in words)
        high = ((w1 << b | w2) << (b - lower)) | (w3 >> lower)
        low = (((w3 & ((np.uint64(1) << lower) - np.uint64(1))) << b | w4) << b) | w5
        return self.permute(high, low)

    def unpack(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Word numbers of permuted keys, one row per key."""
        high, low = self.restore(high, low)
        if self.words == 2:
            return np.stack([high, low], 1).astype(np.int64)
        b, lower = np.uint64(self.bits), np.uint64(self.bits // 2)
        word = (np.uint64(1) << b) - np.uint64(1)
        upper = b - lower
        third = ((high & ((np.uint64(1) << upper) - np.uint64(1))) << lower) | (low >> (b + b))
        return np.stack([high >> (upper + b), (high >> upper) & word, third, (low >> b) & word, low & word], 1).astype(np.int64)


def tally(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts (or how often they occur)."""
    order = np.argsort(high)
    high, low = high[order], low[order]
    same = high[1:] == high[:-1]
    if (same & (low[1:] != low[:-1])).any():
        again = np.lexsort((low, high))
        order, high, low = order[again], high[again], low[again]
        same = high[1:] == high[:-1]
    start = np.flatnonzero(np.r_[len(high) > 0, ~(same & (low[1:] == low[:-1]))][: len(high)])
    if counts is None:
        total = np.diff(np.r_[start, len(high)])
    else:
        total = np.add.reduceat(counts[order], start) if len(start) else counts
    return high[start], low[start], total


def _narrow(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of each value as rows of bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (bits + 7) // 8]


def _widen(rows: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(rows), 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    return wide.view("<u8").ravel().astype(np.uint64)


def store(high: np.ndarray, low: np.ndarray, counts: np.ndarray, layout: Layout) -> list[tuple]:
    """Filters of sorted distinct keys, one row of ``SCHEMA`` for each part that holds any."""
    rest = layout.half - layout.part_bits - RUN_BITS
    quotient = high >> np.uint64(rest)
    part = (quotient >> np.uint64(RUN_BITS)).astype(np.int64)
    edges = np.r_[np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    ends = np.r_[quotient[1:] != quotient[:-1], True]
    slot = (quotient & np.uint64((1 << RUN_BITS) - 1)).astype(np.int64)
    remainders = np.hstack([_narrow(high & np.uint64((1 << rest) - 1), rest), _narrow(low, layout.half)])
    small = counts.clip(0, 255).astype(np.uint8)
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        occupied = np.zeros(1 << RUN_BITS, np.uint8)
        occupied[slot[a:b]] = 1
        large = counts[a:b][small[a:b] == 255].astype("<i8")
        blobs = np.packbits(occupied), np.packbits(ends[a:b]), remainders[a:b], small[a:b], large
        rows.append((int(part[a]), *[x.tobytes() for x in blobs]))
    return rows


def load(row: tuple, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys and counts of one stored filter."""
    part, occupied, run_ends, remainders, counts, large = row
    rest = layout.half - layout.part_bits - RUN_BITS
    counts = np.frombuffer(counts, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, "<i8")
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=len(counts)).astype(np.int64)
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8))).astype(np.uint64)
    quotient = np.uint64(part << RUN_BITS) | slots[np.cumsum(ends) - ends]
    stored = np.frombuffer(remainders, np.uint8).reshape(len(counts), -1)
    cut = (rest + 7) // 8
    return (quotient << np.uint64(rest)) | _widen(stored[:, :cut]), _widen(stored[:, cut:]), counts


def merge(rows: list[tuple], layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sorted run of keys and summed counts from the filters of one part."""
    high, low, counts = (np.concatenate(x) for x in zip(*[load(row, layout) for row in rows]))
    return tally(high, low, counts)
