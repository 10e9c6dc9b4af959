"""Minimal perfect hashing of byte strings, using hash and displace (Belazzougui et al., ESA 2009)."""

import itertools
from collections.abc import Sequence

import numpy as np
import xxhash

from namelink.llm.arrays import mix_hash

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto slots 0 to ``n - 1``. Unknown keys map to an arbitrary slot.

    Keys are hashed into small buckets. Largest first, each bucket is assigned the first seed that maps its
    keys to free slots. Single-key buckets are placed last, by displacing them directly to the remaining slots.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(set(hashes.tolist())) < len(keys):
            raise ValueError(
                "a perfect hash needs at least one key, and keys with distinct hashes"
            )
        self._size = len(keys)
        self._seeds = np.zeros(self._size // _KEYS_PER_BUCKET + 1, np.uint32)
        self._shifts = np.zeros(len(self._seeds), np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._seat(hashes[bucket_sizes == size], occupied)
        is_singleton = bucket_sizes == 1
        self._shifts[buckets[is_singleton]] = np.flatnonzero(~occupied) - self._slots(
            hashes[is_singleton]
        )

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        return self._slots(_hash_keys(keys))

    def _seat(self, hashes: np.ndarray, occupied: np.ndarray) -> None:
        for seed in itertools.count(1):
            if not len(hashes):
                return
            buckets = self._buckets(hashes)
            self._seeds[buckets] = seed
            slots = self._slots(hashes)
            collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets, buckets[collisions])
            occupied[slots[~needs_retry]] = True
            hashes = hashes[needs_retry]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        buckets = self._buckets(hashes)
        base_slots = (mix_hash(hashes + self._seeds[buckets]) % self._size).astype(
            np.int64
        )
        return (base_slots + self._shifts[buckets]) % self._size


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
