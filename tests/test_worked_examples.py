"""Hand-computed analytics and audit results for two small seasons with ties, nulls and corrections."""

from datetime import date
from decimal import Decimal

import pytest

from matchmart.catalog import all_queries
from tests.support.compare import rows_of
from tests.support.rows import (
    block,
    make_feed_rows,
    fixture,
    listing,
    profile,
    roster,
    statistics,
    write_tables,
)

AUGUST_8 = date(2024, 8, 8)


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Return a query runner for a small league.

    Team 1 beats 2 (first fetched as 0-5) and draws with 3; 3 beats 2; 2 beats 1 in a cup.
    """
    unplayed_kwargs = {"away": 4, "goals": (None, None)}
    unknown_venue_kwargs = {"date": "2024-08-08", "venue": {"id": 0}}
    initial_games = [
        fixture(
            1,
            goals=(0, 5),
            date="2024-08-01",
            venue={"id": 7, "name": "Old", "city": "X"},
        ),
        fixture(2, 3, 1, (1, 1), "2024-08-08", venue={"id": 7}, round="Week - 2"),
        fixture(3, **unplayed_kwargs, date="2024-08-15", status="NS"),
        fixture(6, **unplayed_kwargs, date=None, status="NS"),
        fixture(None, date="2024-08-01"),
    ]
    other_club_games = [
        fixture(1, goals=(0, 5), date="2024-08-01"),
        fixture(4, 2, 3, (0, 2), **unknown_venue_kwargs),
        fixture(
            5,
            2,
            1,
            (1, 0),
            **unknown_venue_kwargs,
            round="Final",
            season=None,
            name=None,
        ),
    ]
    corrected_games = [
        fixture(1, goals=(2, 0), date="2024-08-01", venue={"id": 7, "name": "New"}),
        fixture(3, **unplayed_kwargs, date="2024-08-15", status="PST"),
        fixture(6, **unplayed_kwargs, date="2024-09-01", status="NS"),
    ]
    initial_stats = [
        statistics(1, block(1, listing(10, position="G", goals=9))),
        statistics(2),
    ]
    scorers = [listing(10, goals=1), listing(None, goals=1)]
    duplicate_listings = [listing(11, position="D"), listing(11, position="g")]
    corrected_stats = statistics(
        1, block(1, *scorers, *duplicate_listings), block(2, listing(20, conceded=1))
    )
    rosters = [
        roster(
            (10, "A", "Defender"),
            (11, None, None),
            (None, "B", None),
            (10, "Again", None),
        ),
        roster((10, "A", "Attacker")),
        roster((10, "A", "Attacker"), (11, None, None)),
        roster(),
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("league"),
        fixtures=make_feed_rows(initial_games)
        + make_feed_rows(other_club_games, 2, club=2)
        + make_feed_rows(corrected_games, 3) * 2,
        fixture_player_stats=make_feed_rows(initial_stats)
        + make_feed_rows([corrected_stats], 3),
        squads=[
            row
            for run, squad in enumerate(rosters, 1)
            for row in make_feed_rows([squad], run)
        ],
        team_info=[
            *make_feed_rows([profile(1, "Old", {"id": 8})]),
            *make_feed_rows(
                [profile(1, "Own", {"id": 0, "name": "Unknown"}), profile(9)], 3
            ),
        ],
    )
    return lambda name: all_queries()[name](spark, input_dir)


@pytest.fixture(scope="module")
def series(spark, tmp_path_factory):
    """Return a query runner for six games between teams 1 and 2.

    A correction moves player 10 to the other team for the last game.
    """
    scores = [(1, 0), (0, 1), (1, 0), (0, 0), (1, 0), (0, 0)]
    games = [
        fixture(n, goals=s, date=f"2024-08-0{min(n, 5)}")
        for n, s in enumerate(scores, 1)
    ]
    scorer = listing(10, minutes=90, goals=1, position="F", rating="7.25")
    assister = listing(11, minutes=90, assists=1, rating="-")
    opponent = listing(20, minutes=90, goals=1, position="f", rating="11")
    initial_stats = [
        statistics(n, block(1, scorer, assister), block(2, opponent))
        for n in range(1, 7)
    ]
    corrected_lineup = block(
        1, listing(12, minutes=90, rating="6"), listing(11, minutes=0)
    )
    corrected_stats = statistics(
        6, corrected_lineup, block(2, listing(10, minutes=90, goals=1, position="D"))
    )
    input_dir = write_tables(
        tmp_path_factory.mktemp("series"),
        fixtures=make_feed_rows(games),
        fixture_player_stats=make_feed_rows(initial_stats)
        + make_feed_rows([corrected_stats], 2)
        + make_feed_rows([statistics(6)], 3),
    )
    return lambda name: all_queries()[name](spark, input_dir)


def test_tied_teams_share_rank(league):
    assert rows_of(league("league_table")) == [
        (39, 2024, 1, 2, 1, 1, 0, 3, 1, 4, 1),
        (39, 2024, 2, 2, 0, 0, 2, 0, 4, 0, 3),
        (39, 2024, 3, 2, 1, 1, 0, 3, 1, 4, 1),
    ]


def test_standings_include_teams_without_a_game_in_the_matchweek(league):
    assert rows_of(league("standings_by_matchweek").drop("league_id", "season")) == [
        (1, 1, 1, 3, 2, 1),
        (1, 2, 2, 0, -4, 3),
        (1, 3, 1, 3, 2, 1),
        (2, 1, 2, 4, 2, 1),
        (2, 2, 2, 0, -4, 3),
        (2, 3, 2, 4, 2, 1),
    ]


def test_head_to_head_deduplicates_matches_across_clubs(league):
    assert rows_of(league("head_to_head")) == [
        (1, 2, 2, 1, 0, 1, 2, 1, 5, AUGUST_8),
        (1, 3, 1, 0, 1, 0, 1, 1, 2, AUGUST_8),
        (2, 3, 1, 0, 0, 1, 0, 2, 4, AUGUST_8),
    ]


def test_rolling_form_orders_same_day_games_by_match_id(league):
    assert rows_of(league("rolling_form")) == [
        (1, 1, "", 0, 0, 0, None),
        (1, 2, "W", 3, 2, 0, 7),
        (1, 5, "WD", 4, 3, 1, 0),
        (2, 1, "", 0, 0, 0, None),
        (2, 4, "L", 0, 0, 2, 7),
        (2, 5, "LL", 0, 0, 4, 0),
        (3, 2, "", 0, 0, 0, None),
        (3, 4, "D", 1, 1, 1, 0),
    ]


def test_streak_ties_resolve_to_earliest(league, series):
    assert rows_of(league("result_streaks").filter("team_id = 1").drop("team_id")) == [
        ("clean_sheet", 1, 1, 1, False),
        ("losing", 1, 5, 5, True),
        ("unbeaten", 2, 1, 2, False),
        ("winning", 1, 1, 1, False),
    ]
    assert (1, "winning", 1, 1, 1, False) in rows_of(series("result_streaks"))


def test_equal_scoring_rates_share_rank(series):
    assert rows_of(series("player_per90")) == [
        (10, "F", 540, 1, 0, 0, 0, 1),
        (11, None, 450, 0, 1, 0, 0, 1),
        (20, "F", 450, 1, 0, 0, 0, 1),
    ]


def test_teammate_pairs_exclude_players_without_minutes(series):
    assert rows_of(series("teammate_pairs")) == [(1, 10, 11, 5, 5, 5)]


def test_points_with_and_without_player(series):
    assert rows_of(series("player_on_off").drop("season")) == [
        (1, 10, 5, 10, 1, 1),
        (1, 11, 5, 10, 1, 1),
        (1, 12, 1, 1, 5, 10),
        (2, 10, 1, 1, 5, 4),
        (2, 20, 5, 4, 1, 1),
    ]


def test_detects_transfer_between_same_day_games(series):
    assert rows_of(series("player_transfers")) == [
        (10, 6, 1, 2, *[date(2024, 8, 5)] * 2)
    ]


def test_quantiles_skip_unparseable_and_out_of_range_ratings(series):
    assert rows_of(series("approx_rating_quantiles")) == [
        (1, "", 1, 6, 6, 6),
        (1, "F", 5, *[Decimal("7.3")] * 3),
    ]


def test_change_log_records_each_change_once(league):
    changes_df = league("fixture_change_log")
    assert rows_of(changes_df, "match_id", "field", "old_value", "new_value") == [
        (1, "away_goals", "5", "0"),
        (1, "home_goals", "0", "2"),
        (3, "status", "NS", "PST"),
        (6, "kickoff", None, "2024-09-01T15:00:00+00:00"),
    ]


def test_status_only_change_is_not_counted_as_update(league):
    assert rows_of(league("merge_row_counts")) == [
        (1, 1, 5, 1, 4, 0, 0),
        (1, 3, 3, 0, 0, 2, 1),
        (2, 2, 3, 0, 3, 0, 0),
    ]


def test_position_change_or_rejoining_squad_starts_new_validity_period(league):
    assert rows_of(league("squad_history")) == [
        (1, 10, 1, 2, "A", "Defender", 1),
        (1, 10, 2, None, "A", "Attacker", 2),
        (1, 11, 1, 2, None, None, 1),
        (1, 11, 3, None, None, None, 1),
    ]


def test_subtotals_distinguish_null_season_from_total(league):
    subtotals_df = league("record_subtotals").filter("summed_over IN (3, 7)")
    assert rows_of(subtotals_df.drop("competition", "side")) == [
        (1, 3, 2024, 2, 1, 1, 0, 3, 1),
        (1, 7, None, 2, 1, 1, 0, 3, 1),
        (2, 3, None, 1, 1, 0, 0, 1, 0),
        (2, 3, 2024, 2, 1, 0, 1, 5, 2),
        (2, 7, None, 3, 2, 0, 1, 6, 2),
    ]


def test_venue_report_uses_latest_fetch(league):
    assert rows_of(league("sql_venue_report")) == [
        (1, 7, "New", None, None, 2, 1, 3, 1)
    ]


def test_goals_reconciliation_includes_players_with_null_id(league):
    assert rows_of(league("goals_reconciliation")) == [(1, 2, 0, 2, 0, 1)]


def test_backfill_list_ignores_stats_fetched_by_other_clubs(league):
    assert rows_of(league("stats_backfill_list").drop("kickoff")) == [
        (1, 2, "empty", 1),
        *((2, match_id, "never_fetched", 1) for match_id in (1, 4, 5)),
    ]


def test_position_conflicts_resolve_to_latest_listing(league):
    conflicts_df = league("position_conflicts")
    actual_df = conflicts_df.selectExpr(
        "player_id", "keeper_ord = outfield_ord", "latest"
    )
    assert rows_of(actual_df) == [(10, False, "outfield"), (11, True, "keeper")]


def test_shared_match_conflicts_report_club_with_stale_record(league):
    assert rows_of(league("shared_match_conflicts")) == [(1, 2, 1, False, True)]


def test_club_profiles_use_latest_record_for_own_team(league):
    assert rows_of(league("club_profiles")) == [
        (1, 3, "Own", None, None, None, None, None)
    ]


def test_reports_runs_with_missing_feeds(league):
    assert rows_of(league("incomplete_runs"), "club_id", "run_id") == [
        (1, 2),
        (1, 4),
        (2, 2),
    ]
