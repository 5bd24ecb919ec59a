"""Build the four dimension tables from the raw feeds.

Within a run, candidate records have a fixed order and the first record per id is kept in full.
With ``by=RUN_KEY``, each run gets its own dimension, as staged for loading. With ``by=CLUB_KEY``,
the latest run containing an id takes precedence, which is equivalent to loading all runs in order.

In addition to its table's fields, each row carries the fetch metadata of its source feed row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, struct

from matchmart.feeds.fixtures import fixture_rows, with_date
from matchmart.feeds.listings import LISTING_ORDER, get_club_listings
from matchmart.feeds.rosters import explode_roster_entries
from matchmart.functions.text import matchweek
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import merge_by_latest_run, first_per_group
from matchmart.schemas.feeds import CLUB_KEY, FETCH_COLUMNS, RUN_KEY
from matchmart.scope import LEAGUE_NAME

_VENUE_COLUMNS = (
    *FETCH_COLUMNS,
    "venue.id AS venue_id",
    "venue.name AS venue_name",
    "venue.city",
)


def get_run_profiles(team_info: DataFrame) -> DataFrame:
    """Return each run's profile, which is its first ``team_info`` row."""
    return first_per_group(team_info, RUN_KEY, ["ord"])


def teams_from_team_info(team_info: DataFrame) -> DataFrame:
    """Extract the team from each ``team_info`` row."""
    return team_info.selectExpr(
        *FETCH_COLUMNS,
        "team.id AS team_id",
        "team.name AS team_name",
        "team.founded AS founded_year",
        "team.logo AS logo_url",
    )


def teams_from_fixtures(fixtures: DataFrame) -> DataFrame:
    """Extract both teams from each fixture row, distinguished by the ``away`` flag."""
    # Select individual fields instead of exploding the two structs, so unused fields are pruned.
    aliases = {"id": "team_id", "name": "team_name", "logo": "logo_url"}
    flatten_exprs = (
        f"teams.{side}.{f} AS {side}_{f}" for side in ("home", "away") for f in aliases
    )
    sides_df = fixtures.selectExpr(*FETCH_COLUMNS, *flatten_exprs).selectExpr(
        "*", "explode(array(false, true)) AS away"
    )
    team_exprs = (
        f"IF(away, away_{field}, home_{field}) AS {alias}"
        for field, alias in aliases.items()
    )
    return sides_df.selectExpr(*FETCH_COLUMNS, "away", *team_exprs)


def dim_team(
    team_info: DataFrame,
    fixtures: DataFrame,
    by: Sequence[str] = CLUB_KEY,
    league: str = LEAGUE_NAME,
) -> DataFrame:
    """Build the team dimension from the profile, then each fixture's home and away teams."""
    sources = [
        get_run_profiles(teams_from_team_info(team_info)),
        teams_from_fixtures(fixtures),
    ]
    teams_df = merge_by_latest_run(sources, [*by, "team_id"], ["ord", "away"])
    return (
        teams_df.filter("team_id IS NOT NULL")
        .withColumn("league", lit(league))
        .drop("away")
    )


def venues_from_team_info(team_info: DataFrame) -> DataFrame:
    """Extract the venue from each ``team_info`` row."""
    return team_info.selectExpr(*_VENUE_COLUMNS, "venue.capacity")


def venues_from_fixtures(fixtures: DataFrame) -> DataFrame:
    """Extract the venue from each fixture row."""
    return fixtures.select(*FETCH_COLUMNS, "fixture.venue").selectExpr(*_VENUE_COLUMNS)


def dim_venue(
    team_info: DataFrame, fixtures: DataFrame, by: Sequence[str] = CLUB_KEY
) -> DataFrame:
    """Build the venue dimension from the profile, then fixtures, dropping id 0 (unknown venue)."""
    sources = [
        get_run_profiles(venues_from_team_info(team_info)),
        venues_from_fixtures(fixtures),
    ]
    return merge_by_latest_run(sources, [*by, "venue_id"], ["ord"]).filter(
        "venue_id != 0"
    )


def players_from_listings(listings: DataFrame) -> DataFrame:
    """Extract the player from each listing, using the roster entry schema."""
    return listings.selectExpr(
        *FETCH_COLUMNS,
        "block_index",
        "player_index",
        "team_id",
        "player_id",
        "player_name AS full_name",
        "position",
    )


def with_placeholder_fields(players_df: DataFrame) -> DataFrame:
    """Add null columns for the player dimension fields that no feed populates."""
    return players_df.selectExpr(
        "* EXCEPT (block_index, player_index)",
        "string(NULL) AS nationality",
        "date(NULL) AS birth_date",
        "int(NULL) AS height_cm",
        "int(NULL) AS weight_kg",
    )


def dim_player(
    squads: DataFrame, statistics: DataFrame, by: Sequence[str] = CLUB_KEY
) -> DataFrame:
    """Build the player dimension from roster entries, then the club's match statistics listings.

    ``statistics`` must have been read with names and the ``position`` metric.
    """
    sources = [
        explode_roster_entries(squads),
        players_from_listings(get_club_listings(statistics)),
    ]
    return with_placeholder_fields(
        merge_by_latest_run(sources, [*by, "player_id"], LISTING_ORDER)
    )


def dim_date(fixtures: DataFrame, by: Sequence[str] = CLUB_KEY) -> DataFrame:
    """Build the date dimension, taking season and matchweek from each date's first fixture row."""
    dated_df = with_date(fixture_rows(fixtures)).filter("full_date IS NOT NULL")
    return first_per_group(dated_df, [*by, "full_date"], ["ord"]).select(
        *FETCH_COLUMNS,
        "full_date",
        expr("string(season) AS season"),
        matchweek(col("round_label")).alias("matchweek"),
        expr("date_format(full_date, 'EEEE') AS day_of_week"),
        expr("month(full_date) AS month"),
        expr("year(full_date) AS year"),
    )


def find_unrostered_players(squads: DataFrame, statistics: DataFrame) -> DataFrame:
    """Find players listed for a club but not in its rosters, with their first listing's details."""
    join_keys = ["club_id", "player_id"]
    listing_struct = struct(*LISTING_ORDER, "player_name", "position")
    rostered_df = explode_roster_entries(squads).select(*join_keys).distinct()
    return (
        skew_join(get_club_listings(statistics), rostered_df, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.min(listing_struct).alias("first"),
            count_distinct("match_id").alias("matches"),
        )
        .selectExpr(
            *join_keys, "first.player_name AS full_name", "first.position", "matches"
        )
    )
