"""Words of texts as 64-bit numbers, for operators that compare or count words."""

from __future__ import annotations

import string

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Bytes that part words, and bytes that part them once punctuation is dropped.
BLANKS = b" \t\n\v\f\r"
PUNCTUATION = BLANKS + string.punctuation.encode() + bytes(range(9)) + bytes(range(14, 32)) + b"\x7f"
#: An odd number and its inverse modulo 2^64.
BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Words:
    """Finds and hashes the words of texts, byte by byte in whole arrays.

    A word's hash is a polynomial of values drawn for its bytes, taken from
    running sums over the text.  With ``plain``, ASCII punctuation parts words
    and A-Z count as a-z.
    """

    def __init__(self, plain: bool = False):
        self.in_word = np.ones(256, np.bool_)
        self.in_word[list(PUNCTUATION if plain else BLANKS)] = False
        folded = np.arange(256)
        if plain:
            folded[65:91] += 32
        self.values = mix(folded.astype(np.uint64) + MULTIPLIER)
        self.up, self.down = _powers(BASE, 1 << 16), _powers(INVERSE, 1 << 16)

    def places(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end."""
        inside = np.zeros(len(data) + 2, np.bool_)
        inside[1:-1] = self.in_word[data]
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        return turns[::2], turns[1::2]

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = (_powers(base, 2 * len(data)) for base in (BASE, INVERSE))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def of(self, text: str) -> np.ndarray:
        data = as_bytes(text)
        return self.hashes(data, *self.places(data))


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; none if there are fewer.

    Windows double in length: a hash of 2n words joins those of its halves,
    so a window of any size costs a few passes over the text.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    result, done, level, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = level[done:done + n]
            result = part if result is None else mix(result * MULTIPLIER + part)
            done += width
        if done == size:
            return mix(result)
        level = mix(level[:-width] * MULTIPLIER + level[width:])
        width *= 2
