"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp."""

import math
from bisect import insort
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush

# A window's load (total item size) and the indices of its items.
Window = tuple[int, list[int]]


def balance(
    sizes: Sequence[int], items: Iterable[int], num_windows: int
) -> list[Window]:
    """Partition items into at most ``num_windows`` windows of near-equal load, sorted by load.

    Each item starts as its own partial partition. The two partitions with the largest load
    difference are merged, pairing the heaviest windows of one with the lightest of the other, until
    one remains. Empty windows are not stored, so merge cost scales with the smaller partition.
    """
    partitions = [
        (-sizes[item], item, sizes[item], [(sizes[item], [item])]) for item in items
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, first = heappop(partitions)
        _, _, other_max_load, second = heappop(partitions)
        smaller, larger = sorted((first, second), key=len)
        overlap = range(len(smaller) + len(larger) - num_windows)
        ascending, descending = [heappop(larger) for _ in overlap], [
            heappop(smaller) for _ in overlap
        ][::-1]
        merged = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in zip(ascending, descending)
        ]
        for window in smaller + merged:
            heappush(larger, window)
        max_load = max(max_load, other_max_load, *[load for load, _ in merged])
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, larger))
    return sorted(partitions[0][3]) if partitions else []


def pack_windows(
    sizes: Sequence[int], capacity: int, max_partners: int = 128
) -> list[list[int]]:
    """Bin-pack items into windows of at most ``capacity`` and return each window's item indices.

    Items are first balanced over the fewest windows their total size allows. A window over capacity
    is rebalanced with one of the ``max_partners`` lightest windows, or split in two if no such pair
    fits. A lower ``max_partners`` can therefore increase padding but never drops an item.
    Ties between equal sizes or loads go to the lower index.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(
            f"An item of size {max(sizes)} exceeds the capacity of {capacity}."
        )
    pending = balance(
        sizes, range(len(sizes)), max(math.ceil(sum(sizes) / capacity), 1)
    )
    packed = [window for window in pending if window[0] <= capacity]
    del pending[: len(packed)]
    while pending:
        load, items = window = pending.pop()
        if load <= capacity:
            insort(packed, window)
            continue
        for partner in (
            w for w in packed[:max_partners] if load + w[0] <= 2 * capacity
        ):
            pair = balance(sizes, items + partner[1], 2)
            if pair[-1][0] <= capacity:
                packed.remove(partner)
                break
        else:
            pair = balance(sizes, items, 2)
        pending += pair
    return [items for _, items in packed]
