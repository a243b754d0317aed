"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of digits, letters and non-ASCII characters, with A-Z lower-cased.  Every
word's hash comes from one running polynomial sum over the text's bytes, so there is no
Python step per word.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SEGMENT = 1 << 20  # bytes hashed at once, so that a huge text needs little memory
_BASE, _MIX, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F

#: Byte to folded byte; separators become a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
             for c in range(256))
_CODES = np.array([0 if c == 32 else c for c in FOLD], np.uint64)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_STEP)
    return values ^ (values >> np.uint64(29))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, 2 * len(_powers))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse = np.cumprod(steps)
    return _powers, _inverse


def _hash_segment(raw: bytes) -> np.ndarray:
    codes = _CODES[np.frombuffer(raw, np.uint8)]
    inside = np.concatenate(([False], codes > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    powers, inverse = _tables(len(codes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[:len(codes)])))
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words have equal hashes.  Null: none."""
    raw = (text or "").encode()
    if len(raw) <= _SEGMENT:
        return _hash_segment(raw)
    parts, at = [], 0
    while at < len(raw):
        end = at + _SEGMENT
        while end < len(raw) and FOLD[raw[end]] != 32:  # cut between words only
            end += 1
        parts.append(_hash_segment(raw[at:end]))
        at = end
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words, in order.

    A text with fewer words is one shingle of all its words, so that short texts match
    only equal ones; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = words[:count].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + words[k:k + count]
    return mix(out)
