"""Minimizer-based text segmentation, in which identical windows get identical anchors.

A window's anchor (its minimizer) is the minimum hash of its fixed-length n-grams. It depends only
on the window's content, and adjacent windows usually share it. A segment is a run of consecutive
windows with the same anchor, so every window belongs to exactly one segment.
"""

from collections.abc import Callable

import numpy as np

from matchmart.llm.arrays import mix64, find_runs

_WINDOW_BATCH_SIZE = 2**13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(text: bytes, window_size: int, ngram_size: int) -> np.ndarray:
    """Return one row per segment: its anchor, start, end, and 1 if the anchor repeats within it.

    A segment can contain duplicate windows only if its anchor repeats. ``ngram_size`` must be
    between 8 and ``window_size``.
    """
    segment_batches = [np.zeros((4, 0), np.int64)]
    for offset in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
        chunk = text[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
        base_hashes = mix64(
            np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        )
        hashes = _widen_windows(
            base_hashes,
            8,
            ngram_size,
            lambda left, right: (left ^ (left >> 29)) * _HASH_MULTIPLIER + right,
        )
        minimizers = _widen_windows(
            hashes.view(np.int64),
            ngram_size,
            window_size,
            np.minimum,
            reach=ngram_size - 1,
        )
        starts, lengths = find_runs(minimizers)
        is_repeat = hashes[window_size - ngram_size :].view(np.int64) == minimizers
        is_repeat[starts] = False
        ends = starts + lengths + window_size - 1
        has_repeat = np.logical_or.reduceat(is_repeat, starts)
        segment_batches.append(
            [minimizers[starts], offset + starts, offset + ends, has_repeat]
        )
    return np.concatenate(segment_batches, axis=1).T


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable, reach: int = 0
) -> np.ndarray:
    """Widen sliding-window values from ``width`` to ``target_width`` bytes by repeated doubling.

    Each pair of combined windows overlaps by at least ``reach`` bytes.
    """
    while width < target_width:
        step = min(width - reach, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
