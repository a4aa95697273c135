"""A cuckoo filter over 64-bit hashes: membership that also supports deletion."""

from __future__ import annotations

import numpy as np

from quarry.llm.flat import mix

_SLOTS = 4


class CuckooFilter:
    """16-bit marks in buckets of four; each hash has two buckets it may lie in."""

    def __init__(self, buckets: np.ndarray) -> None:
        self.buckets = buckets

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter at most 3/4 full that holds ``hashes``."""
        size = 1 << max(2, int(np.ceil(np.log2(max(1, len(hashes)) / (0.75 * _SLOTS)))))
        while True:
            new = cls(np.zeros((size, _SLOTS), np.uint16))
            if new.insert(hashes):
                return new
            size *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return marks, (hashes & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add every hash; False when the filter is too full, which leaves it unusable."""
        marks, at = self._places(hashes)
        for turn in range(500):
            for slot in range(_SLOTS):
                free = np.flatnonzero(self.buckets[at, slot] == 0)
                free = free[np.unique(at[free], return_index=True)[1]]
                self.buckets[at[free], slot] = marks[free]
                marks, at = np.delete(marks, free), np.delete(at, free)
            if not len(at):
                return True
            if turn:  # both buckets of the rest are full: push out one mark of each
                push = np.unique(at, return_index=True)[1]
                slot = turn % _SLOTS
                marks[push], self.buckets[at[push], slot] = self.buckets[at[push], slot], marks[push]
            at = self._other(marks, at)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Take out one mark for each hash; all of them must have been inserted."""
        marks, at = self._places(hashes)
        for mark, first, second in zip(marks, at, self._other(marks, at), strict=True):
            for bucket in (self.buckets[first], self.buckets[second]):
                if (held := np.flatnonzero(bucket == mark)).size:
                    bucket[held[0]] = 0
                    break

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash it holds, and for about one in 8,000 others."""
        marks, at = self._places(hashes)
        found = (self.buckets[at] == marks[:, None]).any(1)
        return found | (self.buckets[self._other(marks, at)] == marks[:, None]).any(1)
