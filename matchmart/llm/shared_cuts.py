"""Align two tokenizations of the same bytes at their shared token boundaries.

Each interval is recursively split at a shared boundary near its midpoint. An interval without one
is a leaf: a group of A tokens and B tokens that cover the same bytes. Each step is vectorized over
all pending intervals, so the recursion needs no Python call per interval.
"""

import numpy as np


def find_aligned_groups(
    a_ends: np.ndarray, b_ends: np.ndarray, a_text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive A and B token end indices of each aligned group, in order.

    ``a_ends`` and ``b_ends`` are the ascending byte offsets at which the tokens of several texts
    end. ``a_text_bounds`` holds the number of A tokens before each text, followed by the total.
    """
    b_group_ends = np.zeros(len(a_ends), np.int64)
    non_empty = a_text_bounds[1:] > a_text_bounds[:-1]
    first = a_text_bounds[:-1][non_empty]
    last = a_text_bounds[1:][non_empty] - 1
    b_group_ends[last] = np.searchsorted(b_ends, a_ends[last]) + 1

    # The A tokens in ``[first, last)`` end strictly inside an interval.
    while len(first):
        has_interior = first < last
        first = first[has_interior]
        last = last[has_interior]
        a_idx, b_idx, low, high = _find_shared_cut_near_middle(
            a_ends, b_ends, first, last
        )
        splittable = np.flatnonzero(a_idx >= 0)
        b_group_ends[a_idx[splittable]] = b_idx[splittable] + 1
        first = np.column_stack([first[splittable], high[splittable]]).ravel()
        last = np.column_stack([low[splittable], last[splittable]]).ravel()

    a_last_tokens = np.flatnonzero(b_group_ends)
    return a_last_tokens + 1, b_group_ends[a_last_tokens]


def _find_shared_cut_near_middle(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the indices of the A and B tokens that end at a shared boundary in each interval.

    The A index is -1 for a leaf. A's end offsets are checked from the midpoint outwards, each by
    binary search in B's. The checked range ``[low, high)`` is also returned: it contains no other
    shared boundary and need not be searched again.
    """
    low = (first + last - 1) // 2
    high = low + 1
    a_idx = low.copy()
    b_idx = np.searchsorted(b_ends, a_ends[low])
    pending = np.flatnonzero(b_ends[b_idx] != a_ends[a_idx])
    search_right = True
    while len(pending):
        exhausted = high[pending] - low[pending] == last[pending] - first[pending]
        a_idx[pending[exhausted]] = -1
        pending = pending[~exhausted]
        if search_right:
            a_idx[pending] = high[pending]
            high[pending] += 1
        else:
            low[pending] -= 1
            a_idx[pending] = low[pending]
        offsets = a_ends[a_idx[pending]]
        b_idx[pending] = np.searchsorted(b_ends, offsets)
        pending = pending[b_ends[b_idx[pending]] != offsets]
        search_right = not search_right
    return a_idx, b_idx, low, high


def find_overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of every token pair whose byte ranges overlap, in order.

    Each range between consecutive token boundaries, from either tokenization, yields one pair.
    """
    end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
    end_flags[a_ends] = 1
    end_flags[b_ends] += 2
    end_flags = end_flags[np.flatnonzero(end_flags != 0)]
    is_a_end, is_b_end = end_flags & 1, end_flags >> 1
    return (
        is_a_end.cumsum(dtype=np.int64) - is_a_end,
        is_b_end.cumsum(dtype=np.int64) - is_b_end,
    )
