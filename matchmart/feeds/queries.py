"""Queries on the raw feeds and the API log, read from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from matchmart.feeds import drift, fixtures, listings, rosters
from matchmart.functions.results import club_is_home, club_side
from matchmart.operators.picking import latest_per_group, deduplicate_fetches
from matchmart.runtime import new_temp_path
from matchmart.schemas.feeds import API_RESPONSES, CLUB_KEY, FIXTURES, SQUADS, TEAM_INFO
from matchmart.scope import DEFAULT_SCOPE
from matchmart.sources import json_files
from matchmart.sources.tables import read_statistics, read_table
from matchmart.sources.versions import VersionedFolder


def scope_fixtures(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = DEFAULT_SCOPE.league_id,
    season: int | None = DEFAULT_SCOPE.season,
) -> DataFrame:
    """Return each club's own matches in a league and season, including unplayed ones."""
    matches = fixtures.matches(read_table(spark, data_dir, FIXTURES))
    opponent_id = when(club_is_home(), col("away_team_id")).otherwise(
        col("home_team_id")
    )
    return fixtures.filter_in_scope(matches, league_id, season).select(
        "club_id",
        "match_id",
        club_side().alias("side"),
        opponent_id.alias("opponent_id"),
        "kickoff",
        "status",
        "round_label",
    )


def stats_for_recent(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_SCOPE.recent_matches
) -> DataFrame:
    """Return each club's latest finished matches with counts of landed blocks and listings."""
    join_keys = ["club_id", "match_id"]
    matches = fixtures.matches(read_table(spark, data_dir, FIXTURES))
    stats_counts = read_statistics(spark, data_dir, ["minutes"]).select(
        "club_id",
        col("fixture_id").alias("match_id"),
        "ord",
        listings.block_count().alias("blocks"),
        listings.listing_count().alias("listings"),
    )
    recent_matches = fixtures.get_recent_finished(matches, count)
    return recent_matches.join(
        latest_per_group(stats_counts, join_keys), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "recency",
        "kickoff",
        "blocks IS NOT NULL AS fetched",
        "coalesce(blocks, 0) AS blocks",
        "coalesce(listings, 0) AS listings",
    )


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player listing for both teams, with its fact table routing."""
    statistics = read_statistics(spark, data_dir, ["minutes", "position"], names=True)
    return listings.listings(deduplicate_fetches(statistics)).select(
        *listings.LISTING_ORDER,
        "club_id",
        col("match_id").alias("fixture_id"),
        "team_id",
        "player_id",
        "player_name",
        "position",
        "minutes",
        listings.route().alias("route"),
    )


def club_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's latest profile of its own team, with the venue if it has a non-zero id."""
    profiles_df = read_table(spark, data_dir, TEAM_INFO).filter("team.id = club_id")
    latest_df = latest_per_group(profiles_df, CLUB_KEY).withColumn(
        "venue", expr("IF(venue.id != 0, venue, NULL)")
    )
    return latest_df.selectExpr(
        "club_id",
        "run_id",
        "team.name AS team_name",
        "team.founded AS founded_year",
        "venue.id AS venue_id",
        "venue.name AS venue_name",
        "venue.city",
        "venue.capacity",
    )


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players on each club's latest roster."""
    return rosters.get_latest_roster(read_table(spark, data_dir, SQUADS))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON fields and types observed per endpoint, with first and last seen times."""
    return drift.infer_response_schema(read_table(spark, data_dir, API_RESPONSES))


def read_raw_json_arrays(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Round-trip the squads feed through indented JSON array files and return the roster entries.

    Files previously saved in ``folder`` are replaced. A roster without entries still yields one
    row, with ``player_index`` -1 if its array is empty and -2 if it is null.
    """
    output_folder = VersionedFolder(
        spark, folder or new_temp_path(spark, "json-arrays")
    )
    with output_folder.change() as transaction:
        squads = deduplicate_fetches(read_table(spark, data_dir, SQUADS))
        json_files.write_arrays(squads, transaction.replace(SQUADS.name), order=["ord"])
    reloaded_df = json_files.read_arrays(
        spark, output_folder.current().paths(SQUADS.name), SQUADS.schema
    )
    return reloaded_df.selectExpr(
        "*", "posexplode_outer(players) AS (place, entry)"
    ).selectExpr(
        "ord",
        "coalesce(place, IF(players IS NULL, -2, -1)) AS player_index",
        "club_id",
        "team.id AS team_id",
        "entry.id AS player_id",
        "entry.name AS name",
        "entry.position AS position",
    )
