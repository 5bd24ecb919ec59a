"""Non-recursive suffix array construction by Lyndon grouping (GSACA; Baier, 2016).

A suffix's context is the Lyndon word it is known to start with, initially one byte. Suffixes with
the same context form a group. Phase 1 visits the groups in descending order, finds each member's
previous smaller suffix (PSS), and appends the group's context to that suffix's context, which moves
it to a new group just above its old one. Phase 2 fills the array in ascending order: each placed
suffix induces the suffixes whose context ends where it starts, each at the front of its group.

Both phases are sequential within a text, so they are vectorized across many independent texts. The
texts are concatenated into one array, each terminated by a sentinel 0 that occurs nowhere else. A
text's suffixes occupy the same range of slots as its symbols.
"""

import numpy as np

from matchmart.llm.arrays import concat_ranges, find_runs


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as indices into ``symbols``."""
    ends = np.flatnonzero(symbols == 0) + 1
    starts = ends - np.diff(ends, prepend=0)
    group, pss = _lyndon_groups(symbols, starts, ends)
    return _induce_suffix_order(group, pss, starts, ends)


def _lyndon_groups(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group, identified by its first slot, and its PSS (-1 if none)."""
    n = len(symbols)
    sort_keys = np.repeat(starts << 16, ends - starts) + symbols
    initial_order = np.argsort(sort_keys, kind="stable")
    first_slots, sizes = find_runs(sort_keys[initial_order])

    # A group's initial members stay in the buffer, in text order, after moving to another group.
    group, size, buffer_start, buffer_count, group_by_end = np.zeros(
        (5, n + 1), np.intp
    )
    member_buffer = np.concatenate([initial_order, initial_order])
    buffer_end = n

    def add_groups(
        members: np.ndarray, slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> None:
        group[members] = np.repeat(slots, counts)
        size[slots] = buffer_count[slots] = counts
        buffer_start[slots], group_by_end[slots + counts] = offsets, slots

    add_groups(initial_order, first_slots, sizes, first_slots)
    context_end = np.arange(1, n + 1)
    # ``pss[i]`` is the suffix whose context ends at ``i``; final once ``i``'s group is visited.
    pss = np.arange(-1, n)
    pss[starts] = -1

    lowest, current = starts + 1, ends
    while (active := current > lowest).any():
        lowest = lowest[active]
        current = group_by_end[current[active]]
        members = member_buffer[
            concat_ranges(buffer_start[current], buffer_count[current])
        ]
        members = members[group[members] == np.repeat(current, buffer_count[current])]

        # Members with adjacent contexts share the same previous smaller suffix.
        is_adjacent = np.concatenate([[False], pss[members[1:]] == members[:-1]])
        chain_starts, chain_lengths = find_runs(np.cumsum(~is_adjacent))
        parents = pss[members[chain_starts]]
        pss[members] = np.repeat(parents, chain_lengths)
        new_context_end = context_end[members[chain_starts + chain_lengths - 1]]
        pss[new_context_end] = parents

        # The more copies of the context a parent appends, the higher its new group sorts.
        group_keys = group[parents] * n + chain_lengths
        order = np.flatnonzero(parents >= 0)
        order = order[np.argsort(group_keys[order], kind="stable")]
        parents = parents[order]
        context_end[parents] = new_context_end[order]

        old_groups = group[parents]
        old_runs, n_moved = find_runs(old_groups)
        sources = old_groups[old_runs]
        size[sources] -= n_moved
        free_slots = sources + size[sources]
        group_by_end[free_slots[free_slots > sources]] = sources[free_slots > sources]
        new_runs, new_sizes = find_runs(group_keys[order])
        add_groups(
            parents,
            concat_ranges(free_slots, n_moved)[new_runs],
            new_sizes,
            buffer_end + new_runs,
        )
        member_buffer[buffer_end : buffer_end + len(parents)] = parents
        buffer_end += len(parents)
    return group, pss


def _induce_suffix_order(
    group: np.ndarray, pss: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    n = len(group) - 1
    order = np.zeros(n, np.intp)
    next_slot = np.arange(n)
    order[starts] = ends - 1
    # The extra entry handles index -1, and each terminator acts as a sentinel for the next text.
    unplaced = np.ones(n + 1, bool)
    unplaced[ends - 1] = unplaced[-1] = False

    slot, last, candidate = starts, ends - 1, ends - 2
    while len(slot):
        is_new = unplaced[candidate]
        placed = candidate[is_new]
        groups = group[placed]
        order[next_slot[groups]] = placed
        next_slot[groups] += 1
        unplaced[placed] = False

        slot = slot + ~is_new
        if not (active := slot <= last).all():
            slot = slot[active]
            last = last[active]
            candidate = candidate[active]
            is_new = is_new[active]
        candidate = np.where(is_new, pss[candidate], order[slot] - 1)
    return order
