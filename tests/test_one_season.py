"""End-to-end tests of the builders, reports and CLI on one club's short, hand-computed season."""

import json
from datetime import date
from decimal import Decimal

import pytest

from matchmart import cli
from matchmart.catalog import all_queries
from matchmart.plans import club, dashboard, validate
from matchmart.plans.layers import Layers
from matchmart.schemas.feeds import FIXTURES
from matchmart.schemas.star import DIM_TEAM, FACT_GK_STAT
from matchmart.scope import Scope
from matchmart.sources.tables import read_feeds
from matchmart.star.warehouse import read_star
from tests.support.compare import rows_of
from tests.support.rows import (
    block,
    make_api_response,
    make_feed_rows,
    figures,
    fixture,
    listing,
    profile,
    roster,
    statistics,
    team,
    write_tables,
)

QUERIES = all_queries()
HARBOUR = team(1, "Harbour FC")
VALLEY = team(2, "Valley", logo="v.png")
SUMMIT = team(3, "Summit")

PROFILE = profile(
    1, "Harbour", {"id": 10, "name": "Dock Park", "capacity": 30000}, founded=1901
)
ROSTER = roster(
    (101, "A. Reed", "Goalkeeper"),
    (102, "B. Cole", "Attacker"),
    (102, "Listed twice", "Defender"),
    (103, "B. Cole", "Attacker"),
)
SEASON_FIXTURES = [
    fixture(
        1, HARBOUR, VALLEY, (2, 0), "2024-08-18", venue={"id": 10, "name": "Renamed"}
    ),
    fixture(2, SUMMIT, HARBOUR, (3, 1), "2024-08-25T23:30:00-05:00", round="Week - 2"),
    fixture(
        3, team(2, "Valley Utd"), HARBOUR, (1, 1), "2024-08-25", "AET", round="Week - 9"
    ),
    fixture(4, SUMMIT, HARBOUR, (0, 1), "2024-09-01", "2H", round="Quarter-finals"),
    fixture(
        5, HARBOUR, SUMMIT, (None, None), "2025-08-16", "NS", season=2025, round=None
    ),
]
SCORER = listing(102, minutes=90, position="F", rating="7.25", goals=1, shots=3)
STATISTICS = [
    statistics(
        2,
        block(3, listing(301, minutes=90, goals=3)),
        block(
            1,
            listing(101, minutes=90, position="G", saves=4, conceded=3),
            {**SCORER, "statistics": [*SCORER["statistics"], figures(goals=9)]},
            listing(104, "C. Dunn"),
            listing(105, "E. Shaw", position="g"),
        ),
    ),
    statistics(
        1,
        block(
            1,
            listing(101, minutes=90, position="G", saves=2),
            listing(102, minutes=80, position="F", rating="7.0", goals=1, assists=1),
            listing(103, position=None),
            listing(104, "C. Dunn", minutes=90, position="M", rating="6.5", goals=1),
            listing(106, "D. Ames", minutes=0, position="G", saves=0, conceded=0),
        ),
    ),
]


@pytest.fixture(scope="module")
def season_dir(spark, tmp_path_factory):
    responses = [
        make_api_response("teams", [PROFILE]),
        make_api_response("players/squads", [ROSTER]),
    ]
    responses += [make_api_response("fixtures", SEASON_FIXTURES)]
    responses += [
        make_api_response("fixtures/players", row["stats"], row["fixture_id"])
        for row in STATISTICS
    ]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        team_info=make_feed_rows([PROFILE]),
        squads=make_feed_rows([ROSTER]),
        fixtures=make_feed_rows(SEASON_FIXTURES),
        fixture_player_stats=make_feed_rows(STATISTICS),
        api_responses=make_feed_rows(responses),
    )


EXPECTED = {
    "build_dim_team": [
        (1, "Harbour", "Premier League", 1901, None),
        (2, "Valley", "Premier League", None, "v.png"),
        (3, "Summit", "Premier League", None, None),
    ],
    "build_dim_venue": [(10, "Dock Park", None, 30000)],
    "build_dim_date": [
        (date(2024, 8, 18), "2024", 1, "Sunday", 8, 2024),
        (date(2024, 8, 25), "2024", 2, "Sunday", 8, 2024),
        (date(2024, 9, 1), "2024", None, "Sunday", 9, 2024),
        (date(2025, 8, 16), "2025", None, "Saturday", 8, 2025),
    ],
    "build_fact_gk_stat": [
        (1, 101, 90, 2, None, True),
        (1, 106, 0, 0, 0, False),
        (2, 101, 90, 4, 3, False),
        (2, 105, None, None, None, False),
    ],
    "unknown_players": [
        (104, "C. Dunn", None, 2),
        (105, "E. Shaw", "g", 1),
        (106, "D. Ames", "G", 1),
    ],
    "team_record": [
        ("2024", 4, 2, 1, 1, 5, 4, 50.0, "50.0%"),
        ("2025", 0, 0, 0, 0, 0, 0, 0.0, "0.0%"),
        ("Semua", 4, 2, 1, 1, 5, 4, 50.0, "50.0%"),
    ],
    "result_distribution": [("Kalah", 1, 2), ("Menang", 2, 1), ("Seri", 1, 3)],
    "player_totals": [
        ("B. Cole", "Attacker", 2, 170, 2, 1, 3, 0, 0, Decimal("7.15"), 1),
        ("C. Dunn", None, 1, 90, 1, 0, 0, 0, 0, Decimal("6.50"), 2),
    ],
    "keeper_totals": [
        ("A. Reed", 2, 6, 3, 1, 1),
        ("D. Ames", 1, 0, 0, 0, 3),
        ("E. Shaw", 1, None, None, 0, 2),
    ],
    "keeper_grand_totals": [(1, 6, 3)],
    "namesake_players": [("B. Cole", 2, 1, (102, 103))],
    "date_label_conflicts": [(3, date(2024, 8, 25), 2024, 2024, 9, 2)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, season_dir, name):
    assert rows_of(QUERIES[name](spark, season_dir).drop("club_id")) == EXPECTED[name]


def test_published_tables_match_reports_and_respect_season_filter(
    spark, season_dir, tmp_path
):
    dashboard_folder = Layers.under(spark, str(tmp_path)).dashboard

    def read_report_rows(name, *columns):
        return rows_of(
            dashboard.read_report(dashboard_folder.current(), name), *columns
        )

    cli.main(["publish", "--root", str(tmp_path), "--from-tables", season_dir])
    shared_names = "result_distribution goal_trend player_totals top_scorers top_assists keeper_totals"
    query_by_table = {name: name for name in [*shared_names.split(), "keeper_series"]}
    for table, query in {
        **query_by_table,
        "seasons": "season_list",
        "record": "team_record",
    }.items():
        assert read_report_rows(table) == rows_of(QUERIES[query](spark, season_dir))
    assert [
        score for _, score in read_report_rows("match_history", "match_id", "score")
    ] == [*("2 - 0", "3 - 1", "1 - 1", "0 - 1", "- - -")]
    players = read_report_rows("player_totals")
    seasons = read_report_rows("seasons")

    cli.main(
        [
            "publish",
            "--root",
            str(tmp_path),
            "--only-season",
            "2025",
            "--label",
            "score=Skor",
        ]
    )
    assert read_report_rows("match_history", "match_id", "Skor") == [(5, "- - -")]
    assert read_report_rows("record", "season", "played") == [("2025", 0)]
    assert read_report_rows("headline", "matches", "played", "saves") == [(1, 0, 6)]
    assert (read_report_rows("player_totals"), read_report_rows("seasons")) == (
        players,
        seasons,
    )


def test_club_refresh_is_idempotent_and_keeps_rows_with_violations(
    spark, tmp_path, folder
):
    dirty_fixtures = [
        *SEASON_FIXTURES,
        fixture(6, date="2024-10-01", venue={"id": 0}),
        fixture(7, home=8, away=9),
    ]
    malformed_stats = statistics(6, block(1, listing(102, position="F", rating="7,1")))
    data_dir = write_tables(
        tmp_path,
        fixtures=make_feed_rows(dirty_fixtures),
        fixture_player_stats=make_feed_rows([*STATISTICS, malformed_stats]),
    )
    snapshots = []
    for _ in range(2):
        club.refresh_club(
            read_feeds(spark, data_dir), folder, Scope(club_id=1, recent_matches=2)
        )
        snapshots.append([rows_of(df) for df in read_star(folder.current()).values()])

    assert snapshots[0] == snapshots[1]
    matches_df = club.read_club_matches(folder.current(), 1)
    assert rows_of(matches_df, "match_id", "recent", "player_rows", "keeper_rows") == [
        (1, False, 0, 0),
        (2, True, 1, 2),
        (3, False, 0, 0),
        (4, False, 0, 0),
        (6, True, 1, 0),
    ]
    violations = rows_of(
        club.read_violations(folder.current(), 1), "column_name", "problem", "value"
    )
    assert violations == [("rating", "format", "7,1"), ("venue_id", "reference", "0")]


def test_validation_splits_rows_into_valid_and_quarantined(spark, tmp_path, folder):
    rows = make_feed_rows([*SEASON_FIXTURES, fixture(None, date="TBD")])
    validate.validate_feeds(
        read_feeds(spark, write_tables(tmp_path, fixtures=rows + rows)), folder
    )

    valid_df = validate.read_valid_rows(folder.current(), FIXTURES)
    assert rows_of(valid_df, "fixture.id") == [(n,) for n in range(1, 6)]
    quarantined_df = validate.read_quarantined_rows(folder.current(), FIXTURES)
    assert rows_of(quarantined_df, "fixture.date", "rules.rule") == [
        ("TBD", ("fixture_id", "date"))
    ]


@pytest.mark.parametrize(
    "commands",
    [
        ["extract --data {data}", "transform", "load", "compact"],
        ["land --data {data}", "transform --only-new", "load"],
        ["refresh --data {data} --retry-after 0"],
        ["rebuild --data {data}", "load-deliveries --data {data}", "sheets"],
        ["refresh-club --data {data} --club 1 --season all"],
    ],
    ids=lambda commands: commands[0].split()[0],
)
def test_cli_commands_load_a_queryable_warehouse(spark, season_dir, tmp_path, commands):
    root_args = ["--root", str(tmp_path)]
    for command in commands:
        cli.main([*command.format(data=season_dir).split(), *root_args])
    query = """SELECT match_id FROM fact_match m JOIN dim_team t
        ON t.club_id = m.club_id AND team_id = away_team_id WHERE team_name = :name"""
    cli.main(
        [
            "sql",
            query,
            "--bind",
            "name=Summit",
            "--save",
            f"{tmp_path}/answer",
            *root_args,
        ]
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/answer")) == [(5,)]


def test_import_run_loads_json_and_csv_files(spark, tmp_path, capsys):
    feeds = {
        "squad": [ROSTER],
        "fixtures": SEASON_FIXTURES,
        "fixture_player_stats": STATISTICS,
    }
    for name, records in feeds.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(records, indent=2))
    (tmp_path / "dim_team.csv").write_bytes(
        b'team_name,team_id\r\n"Harbour, New",1.0\r\n'
    )
    (tmp_path / "fact_gk_stat.csv").write_text(
        "match_id,player_id,minutes_played\n3,101,90\n"
    )
    (tmp_path / "fact_player_stat.csv").write_text("\n")

    common_args = [
        "--files",
        str(tmp_path),
        "--root",
        f"{tmp_path}/lake",
        "--club",
        "1",
    ]
    for run_id, file_format in enumerate(["json", "csv"]):
        cli.main(["import-run", file_format, "--run-id", str(run_id), *common_args])
        assert "loaded" in capsys.readouterr().out

    tables = read_star(Layers.under(spark, f"{tmp_path}/lake").warehouse.current())
    assert rows_of(tables[DIM_TEAM], "team_name") == [
        ("Harbour, New",),
        ("Summit",),
        ("Valley",),
    ]
    keeper_df = tables[FACT_GK_STAT].filter("player_id = 101")
    assert rows_of(keeper_df, "match_id", "saves") == [(1, 2), (2, 4), (3, 0)]


def test_query_command_prints_result(spark, season_dir, capsys):
    cli.main(["query", "top_scorers", "--data", season_dir])
    assert "B. Cole" in capsys.readouterr().out
