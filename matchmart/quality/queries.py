"""Data quality and audit queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.quality import audits
from matchmart.runtime import spool
from matchmart.schemas.feeds import FIXTURES, SQUADS, STAGED_CSV
from matchmart.sources.csv_files import parse_lines
from matchmart.sources.tables import read_feeds, read_statistics, read_table


def goals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished games whose player statistics do not add up to the score."""
    statistics = read_statistics(spark, data_dir, ["goals", "conceded"])
    return audits.find_unreconciled_goals(
        read_table(spark, data_dir, FIXTURES), statistics
    )


def stats_backfill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished matches whose player statistics were never ingested, batched for backfill."""
    statistics = read_statistics(spark, data_dir, ["minutes"])
    return audits.find_matches_without_statistics(
        read_table(spark, data_dir, FIXTURES), statistics
    )


def position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players who appear in both the outfield and goalkeeper fact tables for the same match."""
    return audits.find_position_conflicts(
        read_statistics(spark, data_dir, ["position"])
    )


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster names shared by different players of the same club."""
    return audits.find_duplicate_player_names(read_table(spark, data_dir, SQUADS))


def shared_match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose date or score differs between club warehouses, and which club is stale."""
    return audits.find_stale_matches(read_table(spark, data_dir, FIXTURES))


def date_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose season or matchweek differs from the one in the date dimension."""
    return audits.find_mislabelled_matches(read_table(spark, data_dir, FIXTURES))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that are missing a profile, roster or fixtures and should be fetched again."""
    return audits.incomplete_runs(read_feeds(spark, data_dir))
