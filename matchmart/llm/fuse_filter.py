"""A three-wise binary fuse filter with 8-bit fingerprints (Graf and Lemire, 2022)."""

import math
import struct
from dataclasses import dataclass
from itertools import count

import numpy as np

from matchmart.llm.arrays import mix64

_HEADER = struct.Struct("<QQ")


@dataclass(frozen=True)
class FuseFilter:
    """A static filter of 64-bit keys, using 9 to 10 bits per key at a 1/256 false positive rate.

    Each key maps to one cell in each of three consecutive segments, whose XOR is its fingerprint.
    """

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from the keys, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count(1):
            n_segments = max(math.ceil(capacity / segment_length), 3) + seed // 8
            fuse_filter = cls(
                seed, segment_length, np.zeros(n_segments * segment_length, np.uint8)
            )
            if fuse_filter._solve(keys):
                return fuse_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "FuseFilter":
        """Deserialize a filter produced by ``to_bytes``."""
        return cls(
            *_HEADER.unpack_from(data),
            np.frombuffer(data, np.uint8, offset=_HEADER.size)
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter for storage."""
        return _HEADER.pack(self.seed, self.segment) + self.cells.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(self.seed))
        first = ((hashes >> 32) * (len(self.cells) - 2 * self.segment)) >> 32
        second = (first + self.segment) ^ ((hashes >> 18) & (self.segment - 1))
        third = (first + 2 * self.segment) ^ (hashes & (self.segment - 1))
        return np.stack([first, second, third]).astype(np.intp), mix64(hashes).astype(
            np.uint8
        )

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from degree-1 cells, then fill those cells in reverse. Return False on failure."""
        indices, fingerprints = self._locate(keys)
        degrees = np.bincount(indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.intp)
        np.add.at(key_index_sums, indices.ravel(), np.tile(np.arange(len(keys)), 3))

        peel_rounds = []
        singleton_cells = np.flatnonzero(degrees == 1)
        while len(singleton_cells):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_cells], return_index=True
            )
            peel_rounds.append((peeled, singleton_cells[first_indices]))
            affected_cells = indices[:, peeled].ravel()
            np.subtract.at(degrees, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singleton_cells = affected_cells[degrees[affected_cells] == 1]
        if degrees.any():
            return False

        for peeled, assigned_cells in reversed(peel_rounds):
            other_cells_xor = np.bitwise_xor.reduce(self.cells[indices[:, peeled]])
            self.cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
        return True
