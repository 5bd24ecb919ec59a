"""Tests that membership filters have no false negatives and a low false positive rate."""

import numpy as np
import pytest

from matchmart.llm.cuckoo_filter import CuckooFilter
from matchmart.llm.fuse_filter import FuseFilter

ABSENT_KEYS = np.arange(10**9, 10**9 + 100_000, dtype=np.uint64)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_is_accurate_and_compact(size):
    keys = np.arange(size, dtype=np.uint64)
    serialized = FuseFilter.build(np.tile(keys, 2)).to_bytes()
    fuse_filter = FuseFilter.from_bytes(serialized)

    assert fuse_filter.contains(keys).all()
    assert fuse_filter.contains(ABSENT_KEYS).mean() < 0.005
    assert len(serialized) < 500 + 1.2 * size


def test_cuckoo_filter_removes_only_requested_keys():
    keys = np.arange(20_000, dtype=np.uint64)
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.build(keys).to_bytes())
    cuckoo_filter.remove(keys[::2])

    assert cuckoo_filter.contains(keys[1::2]).all()
    assert cuckoo_filter.contains(keys[::2]).mean() < 0.001
    assert cuckoo_filter.contains(ABSENT_KEYS).mean() < 0.001


def test_cuckoo_filter_relocates_entries_until_nearly_full():
    cuckoo_filter = CuckooFilter(np.zeros((256, 4), "<u2"))
    keys = np.arange(1100, dtype=np.uint64)

    assert cuckoo_filter.add(keys[:930]) and cuckoo_filter.contains(keys[:930]).all()
    assert not cuckoo_filter.add(keys[930:])
