"""A cuckoo filter over 64-bit keys that takes and gives up whole arrays of keys.

Each key leaves a 32-bit fingerprint in one of two buckets of four slots.  Unlike in a
Bloom filter, a key can be removed again.  A key that was never inserted is taken for a
member with a probability of about 2 in 10^9.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.wordhash import mix

SLOTS = 4
#: Share of the slots that a new filter fills at most, and rounds of moving before it counts as full.
LOAD, ROUNDS = 0.8, 200
_SALT = np.uint64(0xD6E8FEB86659FD93)


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with the distinct ``keys`` and room for a quarter more."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys) * 1.25 / (SLOTS * LOAD))))))
        while True:
            made = cls(np.zeros(buckets * SLOTS, np.uint32))
            if made.insert(keys):
                return made
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).copy())

    def dump(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of each key."""
        spread = mix(keys ^ _SALT)
        mark = np.maximum(spread >> np.uint64(32), np.uint64(1)).astype(np.uint32)
        one = (spread & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return mark, one, self._other(one, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(keys)
        return ((self.slots[one] == mark[:, None]) | (self.slots[two] == mark[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys that are not in the filter; False if it is too full, after which it must be made anew."""
        mark, bucket, _ = self._places(keys)
        for turn in range(ROUNDS):
            if not len(mark):
                return True
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            nth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)  # among those for the same bucket
            free = self.slots[bucket] == 0
            fits = nth < free.sum(1)
            slot = (np.cumsum(free, 1) == nth[:, None] + 1).argmax(1)
            self.slots[bucket[fits], slot[fits]] = mark[fits]
            out = ~fits & (nth == 0) & (turn > 0)  # one for each full bucket takes the place of another
            slot = (mark[out].astype(np.int64) + turn) % SLOTS
            mark_out = self.slots[bucket[out], slot]
            self.slots[bucket[out], slot] = mark[out]
            mark[out] = mark_out
            mark, bucket = mark[~fits], bucket[~fits]
            bucket = self._other(bucket, mark)
        return not len(mark)

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        mark, one, two = self._places(keys)
        while len(mark):
            same = np.minimum(one, two).astype(np.uint64) << np.uint64(32) | mark
            now = np.unique(same, return_index=True)[1]  # keys that look alike leave one by one
            for bucket in (one, two):
                hit = self.slots[bucket[now]] == mark[now, None]
                found = hit.any(1)
                self.slots[bucket[now[found]], hit[found].argmax(1)] = 0
                left = now[~found]
                if bucket is one:
                    now, done = left, now[found]
                else:
                    now = np.concatenate([done, now])
            mark, one, two = np.delete(mark, now), np.delete(one, now), np.delete(two, now)
