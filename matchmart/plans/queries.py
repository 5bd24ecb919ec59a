"""Batch job entry points. Each reads a folder of input tables and returns its stored output.

Jobs write under ``folder``, which defaults to a new path in the session's shared folder. Pass the
same folder again to rerun or resume a job.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, zeroifnull

from matchmart.feeds.fixtures import NUM_RECENT_MATCHES
from matchmart.operators.joining import skew_join
from matchmart.plans import (
    club,
    consolidate,
    dashboard,
    refresh,
    sheets,
    validate,
)
from matchmart.plans.layers import Layers
from matchmart.reports.labels import HEADINGS, RESULT_LABELS
from matchmart.reports.player_log import build_match_log
from matchmart.runtime import checkpoint, new_temp_path
from matchmart.schemas import star
from matchmart.schemas.feeds import (
    API_RESPONSES,
    FEEDS,
    FIXTURES,
    STAGED_CSV,
    STAGED_DELIVERIES,
)
from matchmart.scope import DEFAULT_SCOPE, Scope
from matchmart.sources.csv_files import parse_lines_with_headers, parse_lines
from matchmart.sources.tables import Feeds, read_feeds, read_if_present, read_table
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star import changes, mart
from matchmart.star.build import build_star_per_club
from matchmart.star.warehouse import (
    STORED_TABLES,
    mirror_snapshots,
    read_star,
    get_stored_matches,
    serialize_stored_records,
    drop_lineage_columns,
)

SECOND_EXPORT_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
CUT_OFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _open_layers(spark: SparkSession, folder: str | None) -> Layers:
    return Layers.under(spark, folder or new_temp_path(spark, "layers"))


def weekly_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the ETL on the API log and return the stored matches with their statistics row counts."""
    layers = _open_layers(spark, folder)
    refresh.refresh(read_table(spark, data_dir, API_RESPONSES), layers)
    return get_stored_matches(read_star(layers.warehouse.current())).select(
        "club_id",
        "match_id",
        "full_date",
        "competition",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
        "result",
        "player_rows",
        "keeper_rows",
    )


def refresh_one_club(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Refresh one club's warehouse from the shared feeds and return its matches from its perspective."""
    warehouse = _open_layers(spark, folder).warehouse
    club.refresh_club(read_feeds(spark, data_dir), warehouse, scope)
    return club.read_club_matches(warehouse.current(), scope.club_id)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    season: str | None = None,
    column_labels: Mapping[str, str] | None = None,
    result_labels: Mapping[str, str] = RESULT_LABELS,
    series_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the mart from the feeds, publish all reports and return each club's headline metrics."""
    layers = _open_layers(spark, folder)
    mart_version = mart.write_mart(
        build_star_per_club(read_feeds(spark, data_dir)), layers.mart
    )
    display = dashboard.DisplayOptions(
        season, column_labels or {}, result_labels, series_labels or {}
    )
    dashboard.publish(mart_version, layers.dashboard, display)
    return dashboard.read_report(layers.dashboard.current(), "headline")


def update_dashboard(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: datetime = CUT_OFF,
    display: dashboard.DisplayOptions = dashboard.DisplayOptions(),
) -> DataFrame:
    """Publish the data fetched before ``cut_off``, then update the clubs that have changed since.

    Returns the number of added, removed, changed, moved and kept rows per club and report.
    """
    layers = _open_layers(spark, folder)
    feeds = read_feeds(spark, data_dir)
    published_versions = []
    for _ in mirror_snapshots(feeds, cut_off, layers.built):
        dashboard.update(layers.built, layers.dashboard, display)
        published_versions.append(layers.dashboard.current())
    return dashboard.summarise_report_changes(*published_versions, display)


def warehouse_change_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: datetime = CUT_OFF,
    versions: tuple[int, int] | None = None,
) -> DataFrame:
    """Snapshot the star schema as of ``cut_off`` and as of now, and return the rows that differ.

    If ``versions`` gives two version numbers that already exist in ``folder``, only compare those.
    """
    layers = _open_layers(spark, folder)
    if versions is None:
        snapshots = mirror_snapshots(read_feeds(spark, data_dir), cut_off, layers.built)
        versions = [snapshot.number for snapshot in snapshots]
    changes.write_change_feed(*map(layers.built.at, versions), layers.changes)
    return changes.read_change_feed(layers.changes.current())


def consolidate_warehouses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build one club-neutral star schema from all clubs' feeds and return every stored row as text."""
    consolidated = _open_layers(spark, folder).consolidated
    consolidate.consolidate(read_feeds(spark, data_dir), consolidated)
    return consolidate.read_rows_as_text(consolidated.current())


def player_match_log(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    club_id: int | None = None,
    season: str | None = None,
    match_id: int | None = None,
    player_id: int | None = None,
) -> DataFrame:
    """Build the mart from the feeds and return per-match player statistics with match context.

    Queries filtered by club, season, match or player reuse the existing mart in ``folder``, if
    there is one.
    """
    mart_folder = _open_layers(spark, folder).mart
    filters = (club_id, season, match_id, player_id)
    if filters == (None,) * 4 or not mart.is_mart(mart_folder.current()):
        mart.write_mart(build_star_per_club(read_feeds(spark, data_dir)), mart_folder)
    return build_match_log(mart.open_star(mart_folder.current()), *filters)


def export_display_sheets(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    season_choice: str | None = None,
    headings: sheets.Headings = HEADINGS,
) -> DataFrame:
    """Build the mart, export its tables as display sheets and return every exported row."""
    layers = _open_layers(spark, folder)
    mart_version = mart.write_mart(
        build_star_per_club(read_feeds(spark, data_dir)), layers.mart
    )
    sheets.export_sheets(mart_version, layers.sheets, season_choice, headings)
    return sheets.read_displayed_rows(layers.sheets.current())


def validate_raw_feeds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the feeds into valid and quarantined rows; return one row per invalid row and violated rule."""
    output_folder = VersionedFolder(spark, folder or new_temp_path(spark, "screened"))
    validate.validate_feeds(read_feeds(spark, data_dir), output_folder)
    return validate.build_quarantine_report(output_folder.current())


def _split_in_half(df: DataFrame, order_column: str) -> list[DataFrame]:
    """Split at the approximate median of ``order_column`` to avoid loading a whole archive at once."""
    median = df.agg(zeroifnull(percentile_approx(order_column, 0.5, 100))).first()[0]
    return [
        df.filter(col(order_column) <= median),
        df.filter(col(order_column) > median),
    ]
