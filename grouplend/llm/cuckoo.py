"""A cuckoo filter: a compact set of hashes that also forgets."""

from __future__ import annotations

import numpy as np

from grouplend.llm.word_arrays import mix

SLOTS = 4
MOST_MOVES = 500


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit hashes in one of two buckets each.

    ``holds`` may be true for a hash never added (about one in 8,000), but never
    false for one that was.  Only hashes that were added may be discarded.
    """

    def __init__(self, capacity: int = 64, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / (SLOTS * 0.85)))))
            self._table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        else:
            self._table = np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS).copy()

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = mix(np.asarray(hashes, dtype=np.int64).view(np.uint64))
        print_ = np.maximum(hashes & np.uint64(0xFFFF), np.uint64(1))
        here = (hashes >> np.uint64(16)) & np.uint64(len(self._table) - 1)
        return print_.astype(np.uint16), here.astype(np.int64), self._other(here, print_)

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return ((bucket.astype(np.uint64) ^ mix(print_.astype(np.uint64))) & np.uint64(len(self._table) - 1)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        print_, here, there = self._places(hashes)
        return ((self._table[here] == print_[:, None]) | (self._table[there] == print_[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """False if the filter is too full; it must then be built anew, larger."""
        moves = np.random.default_rng(3)
        for print_, here, there in zip(*self._places(hashes)):
            for bucket in (here, there):
                free = np.flatnonzero(self._table[bucket] == 0)
                if len(free):
                    self._table[bucket, free[0]] = print_
                    break
            else:
                bucket = there
                for _ in range(MOST_MOVES):
                    slot = moves.integers(SLOTS)
                    print_, self._table[bucket, slot] = self._table[bucket, slot], print_
                    bucket = int(self._other(np.array([bucket]), np.array([print_]))[0])
                    free = np.flatnonzero(self._table[bucket] == 0)
                    if len(free):
                        self._table[bucket, free[0]] = print_
                        break
                else:
                    return False
        return True

    def discard(self, hashes: np.ndarray) -> None:
        for print_, here, there in zip(*self._places(hashes)):
            for bucket in (here, there):
                found = np.flatnonzero(self._table[bucket] == print_)
                if len(found):
                    self._table[bucket, found[0]] = 0
                    break
