"""Compare team ratings and sketch estimates with exact reference implementations."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from matchmart.analytics import queries
from matchmart.analytics.ratings import colley_ratings
from tests.support.compare import rows_of, select
from tests.support.rows import make_feed_rows, fixture, write_tables


def _build_index(keys):
    return {key: i for i, key in enumerate(sorted(set(keys)))}


def _assert_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-7
    )


def test_team_strength_matches_colley_solution(spark, data_dir):
    team_games = select(
        data_dir,
        "SELECT season, team_id, opponent_id, sign(scored - let_in) FROM team_games "
        "WHERE season IS NOT NULL",
    )
    team_index = _build_index(game[:2] for game in team_games)
    matrix = 2 * np.eye(len(team_index))
    rhs = np.ones(len(team_index))
    for season, team, opponent, outcome in team_games:
        row = team_index[season, team]
        matrix[row, row] += 1
        matrix[row, team_index[season, opponent]] -= 1
        rhs[row] += outcome / 2
    ratings = np.linalg.solve(matrix, rhs)

    expected = [
        (*team, matrix[row, row] - 2, ratings[row]) for team, row in team_index.items()
    ]
    _assert_close(rows_of(queries.team_strength(spark, data_dir)), expected)


def test_colley_ratings_for_two_teams_with_a_million_games(spark):
    games_df = spark.range(1_000_000).selectExpr(
        "2024 AS season",
        "1L AS home_team_id",
        "2L AS away_team_id",
        "IF(id < 700000, 2, 0) AS home_goals",
        "1 AS away_goals",
    )
    rating_offset = 200_000 / 2_000_002
    expected = [
        (2024, 1, 1_000_000, 0.5 + rating_offset),
        (2024, 2, 1_000_000, 0.5 - rating_offset),
    ]
    _assert_close(rows_of(colley_ratings(games_df)), expected)


def _solve_pagerank(data_dir):
    team_games = select(
        data_dir, "SELECT team_id, opponent_id, sign(let_in - scored) FROM team_games"
    )
    team_index = _build_index(game[0] for game in team_games)
    weights = np.zeros((len(team_index), len(team_index)))
    for team, opponent, loss_sign in team_games:
        weights[team_index[opponent], team_index[team]] += 1 + loss_sign
    weights[:, weights.sum(axis=0) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=0)
    return list(
        zip(
            team_index,
            np.linalg.solve(
                np.eye(len(team_index)) - transitions, np.full(len(team_index), 0.15)
            ),
        )
    )


def test_pagerank_converges_to_fixed_point(spark, data_dir):
    _assert_close(
        rows_of(queries.team_pagerank(spark, data_dir)), _solve_pagerank(data_dir)
    )


def test_pagerank_handles_dangling_nodes(spark, tmp_path):
    games = [
        fixture(1, 1, 2),
        fixture(2, 2, 3),
        fixture(3, 4, 5),
        fixture(4, 3, 5, (1, 1)),
    ]
    data_dir = write_tables(tmp_path, fixtures=make_feed_rows(games))
    _assert_close(
        rows_of(queries.team_pagerank(spark, data_dir)), _solve_pagerank(data_dir)
    )


def test_monthly_elo_matches_sequential_reference(spark, data_dir):
    team_games = select(
        data_dir,
        "SELECT date_trunc('month', full_date)::DATE, team_id, opponent_id, sign(scored - let_in) "
        "FROM team_games WHERE full_date IS NOT NULL",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, games in groupby(sorted(team_games), key=lambda game: game[0]):
        residuals = defaultdict(list)
        for _, team, opponent, outcome in games:
            expected_score = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            residuals[team].append((outcome + 1) / 2 - expected_score)
        for team, values in residuals.items():
            ratings[team] += 40 * np.mean(values)
            expected.append((team, month, len(values), ratings[team]))

    _assert_close(rows_of(queries.monthly_elo(spark, data_dir)), sorted(expected))


def test_connected_components_match_set_union_reference(spark, data_dir):
    components = {}
    edges_sql = (
        "SELECT season, home_team_id, away_team_id FROM games WHERE season IS NOT NULL"
    )
    for season, *teams in select(data_dir, edges_sql):
        merged = set(teams).union(
            *(components.get((season, team), ()) for team in teams)
        )
        components |= {(season, team): merged for team in merged}

    expected = sorted(
        (*team, min(members), len(members)) for team, members in components.items()
    )
    assert rows_of(queries.connected_teams(spark, data_dir)) == expected


def test_approx_distinct_players_is_within_tolerance(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT league_id, season, count(DISTINCT player_id) AS players
        FROM (
            SELECT * FROM fixture_rows QUALIFY ord = max(ord) OVER (PARTITION BY match_id)
        ) JOIN listings USING (match_id)
        WHERE league_id IS NOT NULL AND season IS NOT NULL
        GROUP BY ROLLUP (league_id, season)
        HAVING players > 0""",
    )
    approx_rows = rows_of(queries.approx_distinct_players(spark, data_dir))
    assert len(approx_rows) == len(exact_rows)
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    assert {row[:2]: row[2] for row in approx_rows} == pytest.approx(
        exact_counts, rel=0.03
    )
