"""Vectorised word hashing shared by the text operators.

Inside Spark tasks a text is one NumPy byte array.  A byte table says which
bytes belong to words and another folds case, so finding and hashing every word
takes a few array passes and no Python loop over words.  A word's hash is a
polynomial over its bytes, taken from one running sum, and then mixed; windows
of words combine the hashes of their words.  Equal words always have equal
hashes; different ones collide with a chance near 2**-64.
"""

from __future__ import annotations

import numpy as np

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
BLOCK = 1 << 18  # bytes hashed at a time, so that the working arrays stay in cache

_RADIX = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_COMBINE = np.random.default_rng(20240301).integers(0, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the radix and of its inverse, modulo 2**64."""
    inverse = pow(_RADIX, -1, 1 << 64)
    up, down = np.ones(n + 1, np.uint64), np.ones(n + 1, np.uint64)
    up[1:], down[1:] = _RADIX, inverse
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_UP, _DOWN = _powers(BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Find and hash the words of UTF-8 texts.

    ``separators`` are the bytes between words (white space by default) and
    ``lower`` folds A to Z, and nothing else, to lower case.
    """

    def __init__(self, separators: bytes = SPACE_BYTES, lower: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[np.frombuffer(separators, np.uint8)] = False
        self.terms = _TABLE.copy()
        if lower:
            self.terms[65:91] = _TABLE[97:123]

    def _block(self, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        up, down = (_UP, _DOWN) if len(b) <= BLOCK else _powers(len(b))
        inside = np.zeros(len(b) + 2, bool)
        inside[1:-1] = self.inside[b]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[0::2], edges[1::2]
        running = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(self.terms[b] * up[: len(b)], out=running[1:])
        return mix((running[ends] - running[starts]) * down[starts]), starts, ends

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end byte of every word of ``text``, in order."""
        b = np.frombuffer(text, np.uint8)
        if len(b) <= BLOCK:
            return self._block(b)
        parts, at = [], 0
        while at < len(b):
            end = min(at + BLOCK, len(b))
            while end < len(b):  # cut between words only; a longer word gets a longer block
                gaps = np.flatnonzero(~self.inside[b[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                    break
                end = min(at + 2 * (end - at), len(b))
            h, s, e = self._block(b[at:end])
            parts.append((h, s + at, e + at))
            at = end
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def hashes(self, text: bytes) -> np.ndarray:
        return self.spans(text)[0]


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty if there are fewer."""
    n = len(h) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = h[:n] * _COMBINE[0]
    for j in range(1, size):
        out += h[j : j + n] * _COMBINE[j]
    return mix(out)

