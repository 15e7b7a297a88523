"""A minimal perfect hash by "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

import numpy as np

from seatwise.llm.hashing import GOLDEN_RATIO_64, mix64

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps n distinct 64-bit keys to unique slots in ``range(n)``; others get an arbitrary slot."""

    def __init__(self, keys: np.ndarray):
        if not len(keys) or len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        # Each bucket stores a seed that maps its keys to free slots, or ``~slot`` for a single key.
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        buckets = self._buckets(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(keys[bucket_sizes == size], is_free)
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self._seeds)).view(np.int64)

    def _displace(self, keys: np.ndarray, is_free: np.ndarray) -> None:
        """Increment each bucket's seed until its keys map to free slots without collisions."""
        while len(keys):
            buckets = self._buckets(keys)
            self._seeds[buckets] += 1
            slots = self.slots(keys)
            colliding = ~is_free[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets, buckets[colliding])
            is_free[slots[~needs_retry]] = False
            keys = keys[needs_retry]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot index of each key."""
        seeds = self._seeds[self._buckets(keys)]
        displaced = mix64(keys + seeds.view(np.uint64) * GOLDEN_RATIO_64) % self._size
        return np.where(seeds < 0, ~seeds, displaced.view(np.int64))
