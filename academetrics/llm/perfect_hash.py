"""Minimal perfect hash functions: a number from 0 to n - 1 for each of n known keys.

Each level is a bit array about twice as long as the keys that reach it.  A key
that falls on a place of its own sets the bit there; keys that meet go on to the
next level.  The number of a key is the count of bits before its own, so the
function takes some four bits a key and no key is stored.  A key that was not
among the known ones may get any number or none, so callers keep the keys, or
fingerprints of them, by number and compare.
"""

from __future__ import annotations

import numpy as np

_WORD = 64


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """A well spread 64-bit hash of each 64-bit key."""
    value = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


class PerfectHash:
    """Numbers the distinct 64-bit ``keys`` that it was built from."""

    def __init__(self, keys: np.ndarray) -> None:
        left = np.asarray(keys).astype(np.uint64)
        words: list[np.ndarray] = []
        while len(left):
            count = len(left) * 2 // _WORD + 1
            place = self._place(left, len(words), count)
            alone = np.bincount(place, minlength=count * _WORD) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[place]]
        self._set(np.array([len(level) for level in words], np.int64), np.concatenate(words) if words else np.zeros(0, "<u8"))

    def _set(self, counts: np.ndarray, words: np.ndarray) -> None:
        self.counts, self.words = counts, words  # words of each level, and all of them
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.size = int(self.before[-1])

    def to_bytes(self) -> bytes:
        """The function as bytes, to be stored."""
        return np.array([len(self.counts), *self.counts], "<i8").tobytes() + self.words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """The function that :meth:`to_bytes` stored."""
        levels = int.from_bytes(data[:8], "little")
        number = cls.__new__(cls)
        number._set(np.frombuffer(data[8 : 8 + 8 * levels], "<i8"), np.frombuffer(data[8 + 8 * levels :], "<u8"))
        return number

    @staticmethod
    def _place(keys: np.ndarray, level: int, count: int) -> np.ndarray:
        return (mixed(keys, level) % np.uint64(count * _WORD)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some that are unknown."""
        keys = np.asarray(keys).astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (at, count) in enumerate(zip((np.cumsum(self.counts) - self.counts).tolist(), self.counts.tolist())):
            if not len(left):
                break
            place = self._place(keys[left], level, count)
            word, bit = at + place // _WORD, (place % _WORD).astype(np.uint64)
            bits = self.words[word]
            here = (bits >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(bits[here] & ((np.uint64(1) << bit[here]) - np.uint64(1)))
            found[left[here]] = self.before[word[here]] + lower
            left = left[~here]
        return found
