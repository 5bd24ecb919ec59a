"""The scope of a data refresh and its defaults."""

from dataclasses import dataclass

# The league name stored with every team, and the number of finished matches with player statistics.
LEAGUE_NAME = "Premier League"
NUM_RECENT_MATCHES = 10


@dataclass(frozen=True)
class Scope:
    """The club, league and season (``None`` for all) to refresh, and the statistics match limit."""

    club_id: int = 49
    league_id: int | None = 39
    season: int | None = 2024
    recent_matches: int = NUM_RECENT_MATCHES
    league_name: str = LEAGUE_NAME


DEFAULT_SCOPE = Scope()
