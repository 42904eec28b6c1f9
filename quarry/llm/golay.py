"""Fuzzy keys from the perfect binary Golay code of length 23.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords. The codewords within 4
bits of a word are one (word within 2 bits of it) or six, and two words that differ in at most 2 bits
always have one of them in common. Their indices therefore serve as join keys that survive bit errors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR = 0b110001110101
CHECK_BITS = 11
LENGTH = 23


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each word, read as a polynomial, by the generator; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """For each syndrome the error patterns of up to 4 bits that cause it; unused places hold -1."""
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(LENGTH), weight)])
        for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist()):
            found[syndrome].append(error)
    return np.array([errors + [-1] * (6 - len(errors)) for errors in found])


ERRORS = _error_patterns()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The indices of the codewords within 4 bits of each word, six columns; -1 where there is none."""
    errors = ERRORS[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)
