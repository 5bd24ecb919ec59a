"""A cuckoo filter with four 16-bit fingerprints per bucket (Fan et al., 2014)."""

import random
from dataclasses import dataclass

import numpy as np

from matchmart.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


@dataclass(frozen=True)
class CuckooFilter:
    """An approximate set of 64-bit keys with deletion and a false positive rate of about 0.01%.

    A key's fingerprint is stored in one of two buckets. Each bucket index can be derived from the
    other and the fingerprint, so entries can be relocated without their keys. Zero marks an empty
    slot.
    """

    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from the keys, with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).add(keys):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter produced by ``to_bytes``."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the filter for storage."""
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        buckets, fingerprints = self._locate(keys)
        slots = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        for bucket, fingerprint in zip(
            *(values.tolist() for values in self._locate(keys))
        ):
            if self._replace(bucket, 0, fingerprint):
                continue
            for _ in range(MAX_KICKS):
                bucket = self._other(bucket, fingerprint)
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(SLOTS_PER_BUCKET)
                fingerprint, self.table[bucket, slot] = (
                    int(self.table[bucket, slot]),
                    fingerprint,
                )
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove the keys, which must have been inserted previously."""
        for bucket, fingerprint in zip(
            *(values.tolist() for values in self._locate(keys))
        ):
            if not self._replace(bucket, fingerprint, 0):
                self._replace(self._other(bucket, fingerprint), fingerprint, 0)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = (mix64(keys) >> 1).astype(np.int64)
        return hashes % len(self.table), (hashes >> 32) % 0xFFFF + 1

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8)) % len(self.table)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.table[bucket].tolist()
        if old in slots:
            self.table[bucket, slots.index(old)] = new
        return old in slots
