"""Synthetic test feeds whose size is dominated by an incompressible text field."""

import random

from tests.support.rows import make_feed_rows, fixture

CLUBS, MATCHES, TEXT_BYTES = 40, 5, 4000
TOTAL_TEXT_BYTES = CLUBS * MATCHES * TEXT_BYTES


def make_large_fixtures(field):
    """Build one run per club, passing long random text as the ``fixture`` argument ``field``."""
    rng = random.Random(0)

    def make_club_rows(club):
        texts = (rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(MATCHES))
        matches = [
            fixture(match_id, club, 999, **{field: text})
            for match_id, text in enumerate(texts)
        ]
        return make_feed_rows(matches, club=club)

    return [row for club in range(1, CLUBS + 1) for row in make_club_rows(club)]
