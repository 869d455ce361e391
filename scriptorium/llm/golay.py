"""The binary Golay code (23, 12, 7), used as a fuzzy hash of 23-bit words.

Every word of 23 bits lies within distance 3 of exactly one of the 4096
codewords. Words at distance 3 from theirs have five more codewords at
distance 4. If two words differ in at most one bit, the codeword nearest to
one of them is therefore among those within distance 4 of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
#: The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for shift in range(BITS - 1, 10, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - 11)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits, and the errors of up to 4 bits behind each remainder."""
    low = np.array([_remainder(i) for i in range(1 << 12)], np.int64)
    high = np.array([_remainder(i << 12) for i in range(1 << 11)], np.int64)
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(BITS), weight):
            error = sum(1 << p for p in places)
            found[low[error & 0xFFF] ^ high[error >> 12]].append(error)
    errors = np.full((1 << 11, 6), -1, np.int64)
    for remainder, patterns in enumerate(found):
        errors[remainder, : len(patterns)] = patterns
    return low, high, errors


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within distance 4 of each word: six columns, nearest first, -1 where there are fewer."""
    low, high, errors = _tables()
    found = errors[low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(found < 0, -1, (words[:, None] ^ found) >> 11)
