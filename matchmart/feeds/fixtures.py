"""Flattened views of the fixtures feed.

Three grains are used throughout the library:

* a *fixture row* is one fetch of a match for one club;
* a *match* is a club's latest fixture row for a match id;
* a *game* is the latest fixture row for a match id across all clubs, provided it shows a finished
  match between two different teams.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from matchmart.functions.results import is_finished, is_played
from matchmart.functions.text import match_date
from matchmart.operators.picking import latest_per_group, top_n_per_group
from matchmart.schemas.feeds import CLUB_KEY, FETCH_COLUMNS
from matchmart.scope import NUM_RECENT_MATCHES


def fixture_rows(fixtures: DataFrame) -> DataFrame:
    """Flatten the feed's nested fields into top-level columns."""
    return fixtures.selectExpr(
        *FETCH_COLUMNS,
        "fixture.id AS match_id",
        "fixture.date AS kickoff",
        "fixture.status.short AS status",
        "fixture.venue.id AS venue_id",
        "league.id AS league_id",
        "league.name AS competition",
        "league.season AS season",
        "league.round AS round_label",
        "teams.home.id AS home_team_id",
        "teams.away.id AS away_team_id",
        "goals.home AS home_goals",
        "goals.away AS away_goals",
    )


def filter_with_match_id(fixtures: DataFrame) -> DataFrame:
    """Return the flattened fixture rows that have a non-null ``match_id``."""
    return fixture_rows(fixtures).filter("match_id IS NOT NULL")


def with_date(df: DataFrame) -> DataFrame:
    """Add ``full_date``, which is null unless the kickoff starts with a valid date."""
    return df.withColumn("full_date", match_date(col("kickoff")))


def matches(fixtures: DataFrame) -> DataFrame:
    """Return the latest fixture row per club and match."""
    return with_date(
        latest_per_group(filter_with_match_id(fixtures), ["club_id", "match_id"])
    )


def games(fixtures: DataFrame) -> DataFrame:
    """Return one row per finished game, deduplicated across clubs."""
    latest_df = with_date(
        latest_per_group(filter_with_match_id(fixtures), ["match_id"])
    )
    return latest_df.filter(is_finished() & is_played()).filter(
        "home_team_id != away_team_id"
    )


def dated_games(fixtures: DataFrame) -> DataFrame:
    """Return the games that have a valid date and so can be sorted chronologically."""
    return games(fixtures).filter("full_date IS NOT NULL")


def explode_team_sides(games_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each game into one row per team, retaining ``passthrough_cols``."""
    stack_expr = """stack(2,
        true, home_team_id, away_team_id, home_goals, away_goals,
        false, away_team_id, home_team_id, away_goals, home_goals
    ) AS (at_home, team_id, opponent_id, goals_for, goals_against)"""
    return games_df.selectExpr(*passthrough_cols, stack_expr)


def filter_in_scope(
    matches_df: DataFrame, league_id: int | None, season: int | None
) -> DataFrame:
    """Keep each club's own matches in a league and season; ``None`` disables that filter."""
    club_matches = matches_df.filter("club_id IN (home_team_id, away_team_id)")
    for column, value in (("league_id", league_id), ("season", season)):
        if value is not None:
            club_matches = club_matches.filter(col(column) == value)
    return club_matches


def get_recent_finished(
    df: DataFrame, count: int = NUM_RECENT_MATCHES, by: tuple[str, ...] = CLUB_KEY
) -> DataFrame:
    """Return the latest ``count`` finished rows per group by kickoff string, ranked as ``recency``."""
    latest_first = [desc_nulls_last("kickoff"), "ord"]
    return top_n_per_group(df.filter(is_finished()), by, latest_first, count, "recency")
