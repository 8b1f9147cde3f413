"""Word and shingle hashes of texts, computed with NumPy inside tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out again modulo 2**64
# Filled in by each task.  A plain dict travels to executors with the functions; functools.cache would need the package there.
_REMEMBERED: dict = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _tables(letters_only: bool):
    """Marks of the bytes between words, and a random value per byte with A-Z equal to a-z."""
    if letters_only in _REMEMBERED:
        return _REMEMBERED[letters_only]
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    if letters_only:
        space[[c for c in range(128) if not chr(c).isalnum()]] = True
    codes = np.arange(256)
    codes[65:91] += 32
    _REMEMBERED[letters_only] = space, mix(codes.astype(np.uint64) + np.uint64(1))
    return _REMEMBERED[letters_only]


def _powers_for(size: int):
    size = max(1 << 14, 1 << (size - 1).bit_length())
    if size in _REMEMBERED:
        return _REMEMBERED[size]
    inverse = pow(_BASE, -1, 1 << 64)
    ones = np.ones(size, np.uint64)
    up, down = ones * np.uint64(_BASE), ones * np.uint64(inverse)
    up[0] = down[0] = 1
    _REMEMBERED[size] = np.cumprod(up), np.cumprod(down)
    return _REMEMBERED[size]


def word_hashes(data: bytes, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end bytes of the white-space separated words of UTF-8 ``data``,
    A-Z taken as a-z.  With ``letters_only``, ASCII punctuation separates words too.  Long texts are worked through in blocks that end between words."""
    space, values = _tables(letters_only)
    raw = np.frombuffer(data, np.uint8)
    parts, at = [], 0
    while at < len(raw):
        stop = min(at + _BLOCK_BYTES, len(raw))
        gaps = space[raw[at:stop]]
        while stop < len(raw) and not gaps.any():
            stop = min(stop + _BLOCK_BYTES, len(raw))
            gaps = space[raw[at:stop]]
        if stop < len(raw):
            stop = at + int(np.flatnonzero(gaps)[-1]) + 1
            gaps = gaps[: stop - at]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gaps, [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            up, down = _powers_for(stop - at + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[raw[at:stop]] * up[: stop - at])))
            parts.append((mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts + at, ends + at))
        at = stop
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    out = np.zeros(max(0, count), np.uint64)
    for i in range(length if count > 0 else 0):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return mix(out)


def shingle_set(data: bytes | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles of a text; fewer words than ``length`` are one shingle, none give none."""
    words = word_hashes(data)[0] if data else np.empty(0, np.uint64)
    return np.unique(windows(words, min(length, len(words)))) if len(words) else words
