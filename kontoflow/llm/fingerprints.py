"""Document fingerprints that estimate how much of one text another contains.

A text is the set of its runs of ``SHINGLE`` characters. Its fingerprint keeps
every hash below a fixed share of the hash range, so it grows with the text
and a short text can be looked up in a long one: both keep the same hashes of
what they share. A text too short to leave ``LEAST`` hashes that way keeps its
``LEAST`` smallest ones, or all it has. Two fingerprints are compared below
the smaller of the bounds up to which each is complete.

The fingerprint of joined sets follows from the fingerprints alone, so parts
of a corpus can be summarised on their own and merged later.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a shingle, built from runs of 4 and 8.
SHINGLE = 12
#: Bits of a hash, of which a fingerprint shows eight base64 characters.
BITS = 48
#: Every hash below this bound is kept: one in 64.
BOUND = np.uint64(1 << (BITS - 6))
#: Hashes that a short text keeps at least.
LEAST = 64
#: Characters hashed at a time, so that memory stays bounded for huge texts.
BLOCK = 1 << 20

_EVERYTHING = np.uint64(1 << BITS)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def _shingles(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` code points."""
    pairs = _mix(codes[:-1] << np.uint64(21) | codes[1:])
    fours = _mix(pairs[:-2] + _mix(pairs[2:]))
    eights = _mix(fours[:-4] + _mix(fours[4:]))
    return _mix(_mix(eights[:-4] + _mix(fours[8:]))) >> np.uint64(64 - BITS)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """The part of a set of hashes that its fingerprint keeps, in order."""
    low = np.unique(hashes[hashes < BOUND])
    return low if len(low) >= LEAST else np.unique(hashes)[:LEAST]


def sketch(text: str | None) -> np.ndarray:
    """Kept hashes of a text. A text shorter than a shingle is one shingle; an empty one has none."""
    if not text:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < SHINGLE:
        codes = np.r_[codes, np.full(SHINGLE - len(codes), 0x110000, np.uint64)]
    starts = range(0, len(codes) - SHINGLE + 1, BLOCK)
    return _kept(np.concatenate([_kept(_shingles(codes[i : i + BLOCK + SHINGLE - 1])) for i in starts]))


def merge_sketches(sketches: Iterable[np.ndarray]) -> np.ndarray:
    """The sketch of all texts together."""
    return _kept(np.concatenate([np.empty(0, np.uint64), *sketches]))


def _complete_below(kept: np.ndarray) -> np.uint64:
    """The bound below which a sketch holds every hash of its text."""
    if len(kept) < LEAST:
        return _EVERYTHING
    return max(BOUND, kept[-1] + np.uint64(1)) if len(kept) == LEAST else BOUND


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Comparable hashes of ``a``, of ``b``, and of both."""
    bound = min(_complete_below(a), _complete_below(b))
    a, b = a[: np.searchsorted(a, bound)], b[: np.searchsorted(b, bound)]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def write(kept: np.ndarray) -> str:
    """A sketch as text: eight base64 characters per hash, in ascending order."""
    wide = kept.astype(">u8").view(np.uint8).reshape(-1, 8)
    return base64.b64encode(wide[:, 8 - BITS // 8 :].tobytes()).decode()


def read(fingerprint: str | None) -> np.ndarray:
    """The sketch that ``write`` turned into text."""
    stored = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, BITS // 8)
    wide = np.zeros((len(stored), 8), np.uint8)
    wide[:, 8 - BITS // 8 :] = stored
    return wide.view(">u8").ravel().astype(np.uint64)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each text; '' for a null or empty one."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: write(sketch(t)))

    return of(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the two texts' shingles that stand in both, from 0 to 1; equal fingerprints give 1."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        def share(x: str, y: str) -> float:
            if x == y:
                return 1.0
            in_x, in_y, both = overlap(read(x), read(y))
            return both / max(in_x + in_y - both, 1)

        return pd.Series(map(share, left, right), dtype=float)

    return of(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` holds; null if ``part`` leaves none to compare."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        def share(x: str, y: str) -> float | None:
            in_x, _, both = overlap(read(x), read(y))
            return both / in_x if in_x else None

        return pd.Series(map(share, left, right), dtype=float)

    return of(F.coalesce(part, F.lit("")), F.coalesce(whole, F.lit("")))

