"""Queries that each build one star schema table for all clubs from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from matchmart.schemas import star
from matchmart.schemas.feeds import CLUB_KEY, FIXTURES, SQUADS, TEAM_INFO
from matchmart.scope import LEAGUE_NAME
from matchmart.sources.tables import read_feeds, read_statistics, read_table
from matchmart.star import dimensions, facts
from matchmart.star.build import build_star_per_club


def _select_table_fields(df: DataFrame, table: star.Table) -> DataFrame:
    return df.select(*CLUB_KEY, *table.field_names)


def _read_named_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_statistics(spark, data_dir, ["position"], names=True)


def build_dim_team(
    spark: SparkSession, data_dir: str, league: str = LEAGUE_NAME
) -> DataFrame:
    """Build each club's team dimension from its profile and its fixtures' home and away teams."""
    team_info = read_table(spark, data_dir, TEAM_INFO)
    fixtures = read_table(spark, data_dir, FIXTURES)
    return _select_table_fields(
        dimensions.dim_team(team_info, fixtures, league=league), star.DIM_TEAM
    )


def build_dim_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each club's venue dimension from its home ground and its fixtures."""
    team_info = read_table(spark, data_dir, TEAM_INFO)
    fixtures = read_table(spark, data_dir, FIXTURES)
    return _select_table_fields(
        dimensions.dim_venue(team_info, fixtures), star.DIM_VENUE
    )


def build_dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each club's player dimension from its rosters, falling back to match statistics."""
    squads = read_table(spark, data_dir, SQUADS)
    return _select_table_fields(
        dimensions.dim_player(squads, _read_named_player_stats(spark, data_dir)),
        star.DIM_PLAYER,
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each club's match date dimension, with season, matchweek and calendar fields."""
    return _select_table_fields(
        dimensions.dim_date(read_table(spark, data_dir, FIXTURES)), star.DIM_DATE
    )


def build_fact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts for played and unplayed matches, with results from each club's perspective."""
    return _select_table_fields(
        facts.fact_match(read_table(spark, data_dir, FIXTURES)), star.FACT_MATCH
    )


def build_fact_player_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per club, match and own outfield player, with zero-filled counters."""
    statistics = read_statistics(spark, data_dir, facts.OUTFIELD_METRICS)
    return _select_table_fields(
        facts.fact_player_stat(statistics), star.FACT_PLAYER_STAT
    )


def build_fact_gk_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per club, match and own goalkeeper: saves, goals conceded and clean sheet."""
    statistics = read_statistics(spark, data_dir, facts.KEEPER_METRICS)
    return _select_table_fields(facts.fact_gk_stat(statistics), star.FACT_GK_STAT)


def unknown_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players listed for a club in match statistics but missing from all its rosters."""
    squads = read_table(spark, data_dir, SQUADS)
    return dimensions.find_unrostered_players(
        squads, _read_named_player_stats(spark, data_dir)
    )
