"""Schemas for the four raw feeds, the API log and the log of staged CSV records."""

from collections.abc import Iterable
from dataclasses import dataclass

CLUB_KEY = ("club_id",)
RUN_KEY = ("club_id", "run_id")
# Identifies one delivery of a run's staged files. A run may arrive late or be redelivered.
DELIVERY_KEY = (*RUN_KEY, "delivery_id")

# ``ord`` is a row's position in fetch order; rows with the same ``ord`` are duplicates. A run is
# one fetch of one club's season.
FETCH_COLUMNS = ("ord", "run_id", "club_id", "fetched_at")
FETCH_SCHEMA = "ord BIGINT, run_id BIGINT, club_id BIGINT, fetched_at TIMESTAMP"

# Maps the flattened name of each player match metric to its (group, field, type) in the feed.
METRICS = {
    "minutes": ("games", "minutes", "INT"),
    "position": ("games", "position", "STRING"),
    "rating": ("games", "rating", "STRING"),
    "goals": ("goals", "total", "INT"),
    "assists": ("goals", "assists", "INT"),
    "saves": ("goals", "saves", "INT"),
    "conceded": ("goals", "conceded", "INT"),
    "shots": ("shots", "total", "INT"),
    "shots_on_target": ("shots", "on", "INT"),
    "passes": ("passes", "total", "INT"),
    "accuracy": ("passes", "accuracy", "STRING"),
    "tackles": ("tackles", "total", "INT"),
    "yellow_cards": ("cards", "yellow", "INT"),
    "red_cards": ("cards", "red", "INT"),
}


@dataclass(frozen=True)
class Feed:
    """A raw feed table: its name and the DDL of the columns after the four fetch columns."""

    name: str
    payload: str

    @property
    def schema(self) -> str:
        """The full schema as a DDL string."""
        return f"{FETCH_SCHEMA}, {self.payload}"


def team_block_schema(metrics: Iterable[str] = METRICS, names: bool = True) -> str:
    """Return the DDL for one team's block of match statistics, limited to the given metrics."""
    fields_by_group: dict[str, list[str]] = {}
    for metric in metrics:
        group, field, data_type = METRICS[metric]
        fields_by_group.setdefault(group, []).append(f"`{field}`: {data_type}")
    stats_ddl = ", ".join(
        f"{group}: STRUCT<{', '.join(fields)}>"
        for group, fields in fields_by_group.items()
    )
    player_ddl = "id: BIGINT, name: STRING" if names else "id: BIGINT"
    player_entry_ddl = (
        f"player: STRUCT<{player_ddl}>, statistics: ARRAY<STRUCT<{stats_ddl}>>"
    )
    return f"team STRUCT<id: BIGINT>, players ARRAY<STRUCT<{player_entry_ddl}>>"


def statistics_feed(metrics: Iterable[str] = METRICS, names: bool = True) -> Feed:
    """Return the statistics feed, limited to the given metrics and optionally without player names.

    Spark does not prune fields inside nested arrays, so callers must list the ones they need.
    """
    block_ddl = team_block_schema(metrics, names)
    return Feed(
        "fixture_player_stats", f"fixture_id BIGINT, stats ARRAY<STRUCT<{block_ddl}>>"
    )


_TEAM_STRUCT = "STRUCT<id: BIGINT, name: STRING, logo: STRING>"

TEAM_INFO = Feed(
    "team_info",
    "team STRUCT<id: BIGINT, name: STRING, founded: INT, logo: STRING>, "
    "venue STRUCT<id: BIGINT, name: STRING, city: STRING, capacity: INT>",
)
SQUADS = Feed(
    "squads",
    "team STRUCT<id: BIGINT>, players ARRAY<STRUCT<id: BIGINT, name: STRING, position: STRING>>",
)
FIXTURES = Feed(
    "fixtures",
    "fixture STRUCT<id: BIGINT, date: STRING, status: STRUCT<short: STRING>, "
    "venue: STRUCT<id: BIGINT, name: STRING, city: STRING>>, "
    "league STRUCT<id: BIGINT, name: STRING, season: INT, round: STRING>, "
    f"teams STRUCT<home: {_TEAM_STRUCT}, away: {_TEAM_STRUCT}>, "
    "goals STRUCT<home: INT, away: INT>",
)
STATISTICS = statistics_feed()
FEEDS = (TEAM_INFO, SQUADS, FIXTURES, STATISTICS)

# The API log without and with response bodies. Streaming reads do not prune declared columns.
API_EXCHANGES = Feed(
    "api_responses",
    "endpoint STRING, fixture_id BIGINT, attempt INT, http_status INT, requests_remaining INT",
)
API_RESPONSES = Feed(API_EXCHANGES.name, f"{API_EXCHANGES.payload}, body STRING")
STAGED_CSV = Feed("staged_csv", "file_name STRING, csv_line STRING")
STAGED_DELIVERIES = Feed(
    "staged_deliveries",
    "delivery_id BIGINT, file_name STRING, header STRING, csv_line STRING",
)

# Each of these endpoints is called once per run; each response item becomes a row of its feed.
RUN_ENDPOINTS = {"teams": TEAM_INFO, "players/squads": SQUADS, "fixtures": FIXTURES}
FIXTURES_ENDPOINT = "fixtures"
# This endpoint is called once per match in a run; each response item is a team's statistics block.
STATISTICS_ENDPOINT = "fixtures/players"
