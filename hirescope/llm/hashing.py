"""Hashes of the words and word windows of one text, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as UTF-8, so no string is built
per word. Hashes have 64 bits: two different words of a corpus with a billion
distinct words collide with a probability below one in ten.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[list(SPACES)] = 0
IS_SPACE = _CODES == 0
_REACH = 1 << 12
_POWERS = np.cumprod(np.full(_REACH, 0x9E3779B97F4A7C15, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in order."""
    raw = np.frombuffer(data, dtype=np.uint8)
    space = IS_SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    raw = raw[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    values = _CODES[raw] * _POWERS[place & (_REACH - 1)]
    if len(raw) > _REACH:
        values *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return mix(np.add.reduceat(values, starts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` neighbouring words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = (out ^ words[i:n + i]) * np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(29)
    return out


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word windows; a shorter text is one window as a whole."""
    words = word_hashes(data)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))
