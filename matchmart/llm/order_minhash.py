"""Order MinHash (Marçais et al., 2019): sketches that are sensitive to edit similarity."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from matchmart.llm.arrays import mix64, find_runs

_PUNCTUATION = string.punctuation.encode()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANK_BATCH_SIZE = 2**14
_MAX_WORD_BYTES = 64


def tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercase words, removing ASCII punctuation unless nothing else remains.

    Tokens too long to be words, as in scripts written without spaces, are split into characters.
    """
    lowered = text.lower().encode()
    tokens = lowered.translate(None, _PUNCTUATION).split() or lowered.split()
    if max(map(len, tokens), default=0) <= _MAX_WORD_BYTES:
        return tokens
    return [
        word
        for token in tokens
        for word in (
            [token]
            if len(token) <= _MAX_WORD_BYTES
            else map(str.encode, token.decode())
        )
    ]


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash over shingles of ``words`` words, using ``sketches`` random permutations.

    Each permutation selects its ``picks`` lowest-ranked shingles, and its sketch lists them in text
    order. With the defaults, a text shares a sketch with 99.8% of copies that have 10% of their
    words changed at random, and with 70% of copies that have 20% changed.
    """

    words: int = 5
    picks: int = 2
    sketches: int = 32

    def shingles(self, text: str) -> np.ndarray:
        """Return the shingle hashes in text order. A text shorter than a shingle yields one hash."""
        words = tokenize_words(text)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingles)]
            )
        return shingles

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each sketch."""
        occurrence_hashes = _hash_with_occurrence_index(shingles)
        if len(occurrence_hashes) > _RANK_BATCH_SIZE:
            batches = np.array_split(
                occurrence_hashes, len(occurrence_hashes) // _RANK_BATCH_SIZE + 1
            )
            occurrence_hashes = np.concatenate(
                [batch[np.unique(self._picked(batch))] for batch in batches]
            )
        sketch_hashes = np.arange(self.sketches, dtype=np.uint64)
        for selected in occurrence_hashes[self._picked(occurrence_hashes)]:
            sketch_hashes = sketch_hashes * _HASH_MULTIPLIER + selected
        return sketch_hashes.view(np.int64)

    @cached_property
    def _orders(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

    def _picked(self, occurrence_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the lowest-ranked shingles, one column per permutation."""
        ranks = np.outer(self._orders, occurrence_hashes.astype(np.uint32))
        indices = []
        for _ in range(min(self.picks, len(occurrence_hashes))):
            indices.append(ranks.argmin(axis=1))
            ranks[np.arange(self.sketches), indices[-1]] = 2**32 - 1
        return np.sort(indices, axis=0)


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    order = np.argsort(shingles, kind="stable")
    starts, lengths = find_runs(shingles[order])
    occurrence_index = np.empty_like(shingles)
    occurrence_index[order] = np.arange(len(shingles)) - np.repeat(starts, lengths)
    return mix64(shingles + occurrence_index * _HASH_MULTIPLIER)
