"""Minimal perfect hashing: n distinct integer keys to the places 0 to n-1, in about 4 bits a key.

A level is a bit array twice as long as the keys left.  Keys that alone hash to a bit set it
and have their place; the others go on to the next level.  A place is the number of bits
set before the key's own.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.wordhash import mix

_STEP = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)


def _bit(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return mix(keys ^ np.uint64((level + 1) * _STEP & (1 << 64) - 1)) % np.uint64(bits)


class PerfectHash:
    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # words of 64 bits
        counts = np.concatenate([np.zeros(1, np.int64), *(np.bitwise_count(words) for words in levels)]).cumsum()
        self.size = int(counts[-1])
        self.before = np.split(counts[:-1], np.cumsum([len(words) for words in levels])[:-1]) if levels else []

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """A function for distinct ``keys`` (uint64)."""
        levels = []
        while len(keys):
            words = len(keys) // 32 + 1
            bit = _bit(keys, len(levels), words * 64).astype(np.int64)
            alone = np.bincount(bit, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[bit]]
        return cls(levels)

    @classmethod
    def load(cls, data: bytes) -> PerfectHash:
        numbers = np.frombuffer(data, np.uint64)
        sizes = numbers[1 : 1 + int(numbers[0])].astype(np.int64)
        return cls(np.split(numbers[1 + len(sizes) :], np.cumsum(sizes)[:-1]) if len(sizes) else [])

    def dump(self) -> bytes:
        return np.concatenate([np.array([len(self.levels), *map(len, self.levels)], np.uint64), *self.levels]).tobytes()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key.  Any other number gets some place or -1, so callers compare the key stored there."""
        place = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            bit = _bit(keys, level, len(words) * 64)
            word, within = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            found = words[word]
            here = (found >> within & _ONE).astype(bool)
            place[left[here]] = before[word[here]] + np.bitwise_count(found[here] & ((_ONE << within[here]) - _ONE))
            left, keys = left[~here], keys[~here]
            if not len(left):
                break
        return place
