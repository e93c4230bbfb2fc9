"""Words of a text as numbers, for tasks that work on Arrow batches.

Words are runs of bytes other than ASCII white space; A-Z count as a-z. Texts are UTF-8 bytes,
which numpy reads without copying. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LOWER = np.frombuffer(LOWER, np.uint8).astype(np.uint64) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WORD = ~_SPACE
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it can be divided out modulo 2**64
PIECE = 1 << 20


_STEP, _M1, _M2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_S30, _S27, _S31 = (np.uint64(x) for x in (30, 27, 31))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of the splitmix generator)."""
    x = x + _STEP
    x ^= x >> _S30
    x *= _M1
    x ^= x >> _S27
    x *= _M2
    x ^= x >> _S31
    return x


def distinct(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    x = np.sort(x)
    starts = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) if len(x) else np.zeros(0, np.int64)
    return x[starts], np.append(starts[1:], len(x)) - starts if len(x) else starts


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def pieces(text: bytes, limit: int = PIECE) -> Iterator[bytes]:
    """Cut a long text at white space, so that the arrays made for one piece stay small."""
    if len(text) <= limit:
        yield text
        return
    spaces = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8)])
    start = 0
    while start < len(text):
        at = np.searchsorted(spaces, start + limit)
        end = int(spaces[at]) if at < len(spaces) else len(text)
        yield text[start:end]
        start = end


def word_hashes(text: bytes | None, inside_word: np.ndarray = _WORD) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order. `inside_word` tells which bytes words have."""
    found = []
    for piece in pieces(text or b""):
        raw = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = inside_word[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers.upto(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LOWER[raw] * up[:-1], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        runs *= _M1
        runs += words[i: len(words) - width + 1 + i]
    return distinct(mix(runs))[0]
