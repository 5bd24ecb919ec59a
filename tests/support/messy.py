"""Generate small input tables with frequent data quality issues of every kind.

All data is synthetic, including the corrupted JSON and CSV. IDs exceed 32 bits, names repeat,
matches are refetched with different values, and rows are duplicated and shuffled. Half of the
runs are clean enough to load, so that the jobs produce non-empty output.
"""

import csv
import io
import json
import random

from matchmart.schemas.star import TABLES
from tests.support.rows import make_api_response, make_feed_rows, figures

TEAMS = [49, 7, 8, 2**40 + 1, 2**62 + 3]
CLUBS = TEAMS[:4]
MATCHES = [*range(1, 31), *range(2**53 + 1, 2**53 + 11)]
VENUES = [3, 4, 2**35]
STAGED_IDS = {
    "team_id": TEAMS,
    "venue_id": VENUES,
    "player_id": [1, 2, 2**62],
    "match_id": MATCHES,
}
COUNT_FIELDS = (
    "goals assists saves conceded shots shots_on_target tackles yellow_cards red_cards"
)
NAMES = [
    "A. Reed",
    "a. reed",
    "N/A",
    "null",
    ' B, "C" \\',
    "Zoë",
    "Zoë",
    "x\ny",
    "😀",
    "～",
]
DATES = [
    f"202{year}-{month:02d}-1{day}"
    for year in (3, 4)
    for month in (2, 11)
    for day in (1, 2)
]
BAD_DATES = [
    None,
    "",
    "TBD",
    "2023-02-30T10:00",
    "2024-2-1",
    " 2024-02-01",
    "18/08/2023 15:00",
]
EDGE_CASE_WEEKS = [
    None,
    "",
    "7",
    "x - -3",
    "x - 5.0",
    "Last 16",
    "x –4",
    "x -2 ",
    "x - 99999999999",
]
BAD_NUMBERS = ["-", "", "7,1", "100", "85%", "99.95", "1000", "NaN", "10.5"]
BAD_FIELDS = [
    "",
    "",
    "x",
    "2.5",
    "99.95",
    "3000000000",
    "9" * 20,
    "2021-02-30",
    "é" * 151,
    "0",
]


class _RunGenerator:
    """Generate the rows of one run. ``dirt`` is the probability of injecting each defect."""

    def __init__(self, rng, club, dirt):
        self.chance = rng
        self.club = club
        self.dirt = dirt
        self.pick = rng.choice

    def odd(self, valid_value, *bad_values):
        return (
            self.pick(bad_values or [None])
            if self.chance.random() < self.dirt
            else valid_value
        )

    def count(self, max_value):
        return self.pick([None, *range(max_value + 1)])

    def team(self, team_id):
        name = self.odd(self.pick(NAMES), None, "")
        logo = self.pick([None, "a.png", "b.png"])
        return self.odd({"id": self.odd(team_id), "name": name, "logo": logo})

    def venue(self):
        venue_id = self.odd(self.pick(VENUES), 0, None)
        return self.odd(
            {"id": venue_id, "name": self.pick(NAMES), "city": self.pick([None, "C"])}
        )

    def players(self, team_id, n_players):
        start = TEAMS.index(team_id) * 5
        return [
            2**33 + offset
            for offset in self.chance.sample(range(start, start + 7), n_players)
        ]

    def profile(self):
        team = self.team(self.odd(self.club, *TEAMS))
        venue = self.venue()
        return {
            "team": team and {**team, "founded": self.count(3)},
            "venue": venue and {**venue, "capacity": self.count(3)},
        }

    def roster(self):
        def make_entry(player_id):
            name = self.odd(NAMES[player_id % 4], None, *NAMES)
            position = self.odd(
                ["Goalkeeper", "Attacker"][player_id % 2], None, "Defender", "x"
            )
            return self.odd(
                {"id": self.odd(player_id), "name": name, "position": position}
            )

        player_ids = self.players(self.club, 4) + self.players(self.club, 1)
        entries = [make_entry(player_id) for player_id in player_ids if player_id % 7]
        team = self.odd({"id": self.odd(self.club, None, *TEAMS)})
        return {"team": team, "players": self.odd(entries, None, [])}

    def sides(self, match_id):
        return random.Random(match_id).sample(TEAMS, 2)

    def fixture(self, match_id):
        home, away = self.odd(self.sides(match_id), [7, 7], [8, 49])
        kickoff = self.odd(
            self.pick(DATES) + self.pick(["T23:30:00-05:00", ""]), *BAD_DATES
        )
        status = self.odd({"short": self.pick(["FT"] * 12 + ["ft", "AET", "NS", None])})
        match = {
            "id": self.odd(match_id),
            "date": kickoff,
            "status": status,
            "venue": self.venue(),
        }
        league = {
            "id": self.odd(self.pick([39, 39, 2**34])),
            "name": self.pick(["League", "Cup", "", None]),
            "season": self.odd(self.pick([2023, 2024, 2024]), None, 999),
            "round": self.odd(
                f"Regular Season - {self.pick([1, 2, 3, 10])}", *EDGE_CASE_WEEKS
            ),
        }
        goals = {side: self.odd(self.pick(range(4))) for side in ("home", "away")}
        return {
            "fixture": self.odd(match),
            "league": self.odd(league),
            "teams": self.odd({"home": self.team(home), "away": self.team(away)}),
            "goals": self.odd(goals),
        }

    def figures(self):
        metric_groups = figures(
            minutes=self.pick([90, 90, 90, 90, 45, 0, None]),
            position=self.pick(["G", "g", "G ", "D", "d", "F", "F", "", None]),
            rating=self.odd(
                self.pick(["7", "6.5", "7.25", " 8.1 ", "10", None]), *BAD_NUMBERS
            ),
            accuracy=self.odd(self.pick(["80", "66.665", None]), *BAD_NUMBERS),
            passes=self.count(60),
            **{metric: self.count(2) for metric in COUNT_FIELDS.split()},
        )
        return self.odd(
            {name: self.odd(group) for name, group in metric_groups.items()}
        )

    def block(self, team_id):
        def make_player_stats(player_id):
            player = self.odd(
                {"id": self.odd(player_id), "name": self.odd(self.pick(NAMES))}
            )
            entries = self.odd(
                [self.figures()], None, [], [self.figures(), self.figures()]
            )
            return self.odd({"player": player, "statistics": entries})

        player_ids = self.players(team_id, 6) + self.odd([], self.players(team_id, 3))
        player_stats = self.odd(
            [make_player_stats(player_id) for player_id in player_ids], None, []
        )
        return {"team": self.odd({"id": self.odd(team_id)}), "players": player_stats}

    def statistics(self, match_id):
        team_ids = self.sides(match_id) + self.odd([], [self.club])
        team_stats = [self.odd(self.block(team_id)) for team_id in team_ids]
        return {"fixture_id": match_id, "stats": self.odd(team_stats, None, [])}

    def matches(self):
        club_match_ids = [
            match_id for match_id in MATCHES if self.club in self.sides(match_id)
        ]
        sampled_ids = self.chance.sample(
            club_match_ids, min(len(club_match_ids), self.pick([3, 8, 14]))
        )
        return sampled_ids + [
            match_id for match_id in sampled_ids + MATCHES[:3] if self.odd(False, True)
        ]

    def exchanges(self, endpoint, items, match_id=None):
        errors = self.pick(
            [[], {}, "", None, False, 0, "0", "[]", {"plan": "used up"}, [0], True]
        )
        payload = {"get": endpoint, "errors": errors, "response": items}
        body = json.dumps(
            payload, indent=self.pick([None, 1]), ensure_ascii=self.pick([0, 1])
        )
        malformed_bodies = [
            None,
            "<html>",
            body[:-1],
            body + "}",
            f"[{body}]",
            body.replace('"', "'"),
        ]
        bodies_without_items = [
            "{}",
            '{"response": null}',
            '{"response": {"a": 1}}',
            '{"response": "[1]"}',
        ]
        final_attempt = self.odd(200, 429, 500), self.odd(
            body, *malformed_bodies, *bodies_without_items
        )
        attempts = self.pick([[], [], [(429, "{}")], [(200, body), (502, None)]]) + [
            final_attempt
        ]
        return [
            make_api_response(
                endpoint, match_id=match_id, status=status, body=text, attempt=attempt
            )
            | {"requests_remaining": self.count(99)}
            for attempt, (status, text) in enumerate(attempts, 1)
        ]

    def staged_text(self, field, key_index):
        for suffix, ids in STAGED_IDS.items():
            if field.name.endswith(suffix):
                return str(
                    ids[self.pick(range(3)) if key_index is None else key_index]
                ) + self.pick(["", ".0"])
        if field.type == "date":
            return DATES[self.pick(range(4)) if key_index is None else key_index]
        if field.type == "string":
            return self.pick(NAMES)[: field.length]
        values_by_type = {
            "int": ["", "0", "2.0", "-3"],
            "boolean": ["", "True", "fALSE"],
        }
        return self.pick(values_by_type.get(field.type, ["", "7", "7.25", "99.949"]))

    def staged_lines(self, table):
        if len(table.key) == 1:
            keys = [
                (i,) for i in self.chance.sample(range(3), self.pick([0, 2, 3, 3, 3]))
            ]
        else:
            keys = self.chance.sample([(a, b) for a in range(3) for b in range(3)], 2)
        for key in keys + self.odd([], keys[:1]):
            key_indices = dict(zip(table.key, key))
            values = [
                self.staged_text(field, key_indices.get(field.name))
                for field in table.fields
            ]
            corrupt_index = self.pick(range(len(values)))
            values[corrupt_index] = self.odd(values[corrupt_index], *BAD_FIELDS)
            buffer = io.StringIO()
            csv.writer(buffer).writerow(
                self.odd(values, *[values] * 4, values[:-1], [*values, ""])
            )
            yield {"file_name": table.file_name, "csv_line": buffer.getvalue()[:-2]}

    def tables(self):
        match_ids = self.matches()
        profiles = [self.profile() for _ in range(self.pick([0, 1, 1, 1, 2]))]
        rosters = [self.roster() for _ in range(self.pick([0, 1, 1, 1, 2]))]
        fixtures = [self.fixture(match_id) for match_id in match_ids]
        statistics = [self.statistics(match_id) for match_id in match_ids]
        requests = [
            ("teams", profiles),
            ("players/squads", rosters),
            ("fixtures", fixtures),
        ]
        requests += [
            ("fixtures/players", row["stats"], row["fixture_id"]) for row in statistics
        ]
        requests += [("Status/x y", [1, "text", '{"a": 1}', None, [2], {"players": 5}])]
        unknown_file_row = {"file_name": "notes.csv", "csv_line": "1,2"}
        return {
            "team_info": profiles,
            "squads": rosters,
            "fixtures": self.odd(fixtures, []),
            "fixture_player_stats": statistics[: self.pick([0, 2, 5])],
            "api_responses": [
                row for request in requests for row in self.exchanges(*request)
            ],
            "staged_csv": [
                unknown_file_row,
                *(row for t in TABLES for row in self.staged_lines(t)),
            ],
        }


def generate_messy_tables(seed, runs=10):
    """Return generated rows for the input tables, keyed by table name."""
    rng, tables = random.Random(seed), {}
    for run in range(1, runs + 1):
        for club in CLUBS:
            run_tables = _RunGenerator(
                rng, club, dirt=rng.choice([0, 0, 0, 0.003, 0.03, 0.15])
            ).tables()
            for name, items in run_tables.items():
                tables.setdefault(name, []).extend(make_feed_rows(items, run, club))
    for name, rows in tables.items():
        if name != "staged_csv":
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables
