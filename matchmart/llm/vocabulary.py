"""Tokenizer file lookup and a per-worker cache of encoded words."""

import os
from collections.abc import Callable, Hashable
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


class BoundedCache(dict):
    """A size-limited cache that memoizes a function by its argument.

    When full, it evicts the newest quarter of its entries, because frequent words tend to appear
    early in a text.
    """

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable):
        result = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(len(self) // 4 + 1):
                self.popitem()
        # Skip long keys: they rarely recur and would make the entry size unbounded.
        if len(key) <= 32:
            self[key] = result
        return result
