"""A cuckoo filter (Fan et al., "Cuckoo filter: practically better than Bloom", CoNEXT 2014).

Stores a 16-bit tag (fingerprint) of each 64-bit hash in one of two four-slot buckets. There are no
false negatives, and the false positive rate is about 1 in 10,000. Deletion is supported only for
hashes that were previously added. All operations are vectorized over arrays of hashes.
"""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class FilterFullError(RuntimeError):
    """Raised when a filter is full. It is then unusable and must be rebuilt with more capacity."""


class CuckooFilter:
    """A hash table of tags with a power-of-two bucket count; 0 marks an empty slot."""

    def __init__(self, content: bytes):
        self._tags = np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def with_room_for(cls, capacity: int) -> "CuckooFilter":
        """Create an empty filter that holds `capacity` hashes at a load factor of at most 0.5."""
        num_buckets = max(8, 1 << (2 * capacity // _SLOTS_PER_BUCKET).bit_length())
        return cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))

    def __bytes__(self) -> bytes:
        return self._tags.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._tags)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible."""
        buckets, tags = self._places(hashes)
        candidate_tags = np.hstack(
            [self._tags[buckets], self._tags[self._other(buckets, tags)]]
        )
        return (candidate_tags == tags[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert hashes. Each bucket accepts one tag per iteration, evicting another if full."""
        if len(self) + len(hashes) > 0.95 * self._tags.size:
            raise FilterFullError
        buckets, tags = self._places(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            target_buckets, tag_indices = np.unique(buckets, return_index=True)
            is_empty = self._tags[target_buckets] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            self._tags[target_buckets, slots], tags[tag_indices] = (
                tags[tag_indices],
                self._tags[target_buckets, slots],
            )
            buckets = self._other(buckets, tags)[tags != 0]
            tags = tags[tags != 0]
            if not len(tags):
                return
        raise FilterFullError

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously added hashes, deleting one tag per hash."""
        buckets, tags = self._places(hashes)
        while len(tags):
            in_bucket = (self._tags[buckets] == tags[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, tags))
            target_buckets, tag_indices = np.unique(buckets, return_index=True)
            matches = self._tags[target_buckets] == tags[tag_indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("a hash to be removed is not in the filter")
            self._tags[target_buckets, matches.argmax(axis=1)] = 0
            buckets = np.delete(buckets, tag_indices)
            tags = np.delete(tags, tag_indices)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = ((hashes >> 40) % 0xFFFF + 1).astype("<u2")
        return hashes & (len(self._tags) - 1), tags

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Compute each tag's alternate bucket from its current one, without the original hash."""
        return (buckets ^ (tags.astype(np.int64) * 0x5BD1E995 >> 8 | 1)) & (
            len(self._tags) - 1
        )
