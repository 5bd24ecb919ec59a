"""Edit similarity of two sequences using banded alignment."""

from collections.abc import Hashable, Sequence

_STRIP_SIZE = 256


def is_similar(
    first: Sequence[Hashable], second: Sequence[Hashable], threshold: float
) -> bool:
    """Return whether 1 - edit distance / longer length is at least ``threshold``.

    The result is exact, not an approximation.
    """
    longer, shorter = sorted((first, second), key=len, reverse=True)
    max_distance = int((1 - threshold) * len(longer) + 1e-9)
    max_matches = min(sum(map(set(shorter).__contains__, longer)), len(shorter))
    band = len(longer) - max_matches
    while band <= max_distance:
        band = min(2 * band + 16, max_distance)
        if banded_edit_distance(longer, shorter, band) <= max_distance:
            return True
        band += 1
    return False


def banded_edit_distance(
    rows: Sequence[Hashable], columns: Sequence[Hashable], band: int
) -> int:
    """Return the edit distance if it is at most ``band``, otherwise some value greater than ``band``.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the dynamic programming matrix
    is stored as two bit vectors, ``vp`` and ``vn``, marking its positive and negative vertical
    deltas. Likewise ``hp`` and ``hn`` mark the horizontal deltas, and ``d0`` the zero diagonal
    deltas. The band slides down after each strip of columns.
    """
    if abs(len(rows) - len(columns)) > band or not columns:
        return max(len(rows), len(columns))
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(columns), _STRIP_SIZE):
        strip = columns[start : start + _STRIP_SIZE]
        num_dropped = max(start - band, 0) - top
        num_added = min(start + _STRIP_SIZE + band, len(rows)) - bottom
        vp |= _bit_mask(num_added) << (bottom - top)
        top_distance += len(strip) + _net_delta(
            vp & _bit_mask(num_dropped), vn & _bit_mask(num_dropped)
        )
        vp = vp >> num_dropped
        vn = vn >> num_dropped
        top = top + num_dropped
        bottom = bottom + num_added

        match_masks = dict.fromkeys(strip, 0)
        band_mask = _bit_mask(bottom - top)
        for index, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << index
        for match_mask in map(match_masks.get, strip):
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            hn = (d0 & vp) << 1
            vp = (hn | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return top_distance + _net_delta(vp, vn)


def _bit_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1


def _net_delta(vp: int, vn: int) -> int:
    return vp.bit_count() - vn.bit_count()
