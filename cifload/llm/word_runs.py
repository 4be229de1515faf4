"""How far two word sequences stay equal from given places on, for many places at once.

Running sums of polynomial hashes make any two stretches comparable in constant time; the length of the common
stretch is then found by halving. Memory grows with the words, not with the lengths compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PRIMES = (np.uint64(2**31 - 1), np.uint64(2**31 - 19))
BASES = (np.uint64(1_000_003), np.uint64(998_244_353))


@lru_cache(maxsize=4)
def _powers(bits: int) -> list[np.ndarray]:
    """The first 2**bits powers of each base."""
    out = []
    for prime, base in zip(PRIMES, BASES):
        powers, step = np.ones(1, np.uint64), base
        for _ in range(bits):
            powers = np.concatenate([powers, powers * step % prime])
            step = step * step % prime
        out.append(powers.astype(np.uint32))
    return out


class WordRuns:
    """Word sequences, one after another: sequence i holds words[bounds[i]:bounds[i + 1]]."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.bounds = bounds
        self.bits = int(np.diff(bounds).max(initial=1)).bit_length()
        within = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        self.sums = [np.append(np.zeros(1, np.uint32), (np.cumsum(words % prime * powers[within] % prime) % prime).astype(np.uint32))
                     for prime, powers in zip(PRIMES, _powers(self.bits))]

    def room(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words before each place, and from it on, in its own sequence."""
        owner = np.searchsorted(self.bounds, at, side="right") - 1
        return at - self.bounds[owner], self.bounds[owner + 1] - at

    def common(self, at: np.ndarray, other: WordRuns, place: np.ndarray, known: int) -> np.ndarray:
        """How many words are equal from `at` here and `place` there on, at least the `known` ones."""
        (before, left), (other_before, other_left) = self.room(at), other.room(place)
        powers = _powers(max(self.bits, other.bits))
        low, high = np.full(len(at), known), np.minimum(left, other_left)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = np.ones(len(at), dtype=bool)
            for prime, power, mine, theirs in zip(PRIMES, powers, self.sums, other.sums):
                a = (mine[at + middle] + prime - mine[at]) % prime * power[other_before] % prime
                b = (theirs[place + middle] + prime - theirs[place]) % prime * power[before] % prime
                equal &= a == b
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low
