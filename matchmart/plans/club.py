"""Refresh one club's warehouse directly from the feeds shared by all clubs.

Unlike the weekly load, this job is lenient: rows that violate warehouse constraints are still
stored, and are reported in the ``violations`` dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchmart.feeds.fixtures import filter_in_scope, matches, get_recent_finished
from matchmart.feeds.listings import get_latest_statistics
from matchmart.functions.results import club_goals
from matchmart.operators.picking import union_by_name
from matchmart.quality import staged as checks
from matchmart.runtime import run_concurrently, spool
from matchmart.schemas.star import TABLES
from matchmart.scope import DEFAULT_SCOPE, Scope
from matchmart.sources.csv_files import to_records, cast_records
from matchmart.sources.tables import Feeds
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star.build import build_star_per_club
from matchmart.star.warehouse import merge_summary_tables, read_star, get_stored_matches


def refresh_club(
    feeds: Feeds, warehouse: VersionedFolder, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Merge the club's in-scope matches, plus statistics for the most recently finished ones."""
    club_feeds = Feeds._make(df.filter(col("club_id") == scope.club_id) for df in feeds)
    dated_matches_df = matches(club_feeds.fixtures).filter("full_date IS NOT NULL")
    in_scope_df = spool(
        filter_in_scope(dated_matches_df, scope.league_id, scope.season)
    )

    with warehouse.change() as txn:
        recent_df = get_recent_finished(in_scope_df, scope.recent_matches).select(
            "club_id", "match_id"
        )
        recent_df.write.parquet(txn.replace(_recent_dataset(scope.club_id)))
        scoped_feeds = Feeds(
            team_info=club_feeds.team_info.filter("team.id = club_id"),
            squads=club_feeds.squads.filter("team.id = club_id"),
            fixtures=club_feeds.fixtures.join(in_scope_df, "ord", "left_semi"),
            statistics=get_latest_statistics(
                club_feeds.statistics, _read_recent_matches(txn.after, scope.club_id)
            ),
        )
        scoped_feeds = Feeds._make(
            run_concurrently(warehouse.spark, spool, scoped_feeds)
        )
        tables = build_star_per_club(scoped_feeds, scope.league_name, typed=False)
        records_df = union_by_name(
            to_records(df, table) for table, df in tables.items()
        )
        records_df = spool(checks.inspected(records_df), "file_name")

        all_checks = (checks.type_faults, checks.key_faults, checks.link_faults)
        violations_df = union_by_name(check(records_df) for check in all_checks)
        violations_df.write.parquet(txn.replace(_violations_dataset(scope.club_id)))
        merge_summary_tables(
            txn, {table: cast_records(records_df, table) for table in TABLES}
        )


def read_club_matches(version: Version, club_id: int) -> DataFrame:
    """Read the club's stored matches, flagging those that were ``recent`` at its last refresh."""
    recent_df = _read_recent_matches(version, club_id).withColumn("recent", lit(True))
    return (
        get_stored_matches(read_star(version))
        .filter(col("club_id") == club_id)
        .join(recent_df, ["club_id", "match_id"], "left")
        .fillna({"recent": False})
        .withColumns(club_goals())
        .select(
            "match_id",
            "full_date",
            "goals_for",
            "goals_against",
            "result",
            "recent",
            "player_rows",
            "keeper_rows",
        )
    )


def read_violations(version: Version, club_id: int) -> DataFrame:
    """Read the constraint violations found during the club's last refresh."""
    return version.table(_violations_dataset(club_id), checks.FAULT_SCHEMA)


def _read_recent_matches(version: Version, club_id: int) -> DataFrame:
    return version.table(_recent_dataset(club_id), "club_id BIGINT, match_id BIGINT")


def _recent_dataset(club_id: int) -> str:
    return f"recent_matches/{club_id}"


def _violations_dataset(club_id: int) -> str:
    return f"violations/{club_id}"
