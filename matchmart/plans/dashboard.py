"""Publish and incrementally update the dashboard: one Parquet table per report, covering all clubs.

A club's reports depend only on that club's rows, so an update recomputes and writes only the clubs
in the warehouse's change feed and records them in the ``updated_clubs`` dataset.
Readers take each club from the latest update that lists it, even if that update wrote no rows for it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from matchmart.functions.results import club_goals, record
from matchmart.operators.comparing import join_snapshots
from matchmart.operators.joining import materialize_keys, filter_by_keys, skew_join
from matchmart.operators.picking import union_by_name
from matchmart.operators.pruning import build_pruning_filter
from matchmart.reports import matches, players
from matchmart.reports.labels import ALL_SEASONS, RESULT_LABELS
from matchmart.runtime import run_concurrently, spool
from matchmart.schemas import star
from matchmart.schemas.feeds import CLUB_KEY
from matchmart.sources.versions import (
    Transaction,
    Version,
    VersionedFolder,
    version_from_path,
)
from matchmart.star.build import StarTables
from matchmart.star.changes import find_changed_clubs
from matchmart.star.mart import is_mart, prune_by_dates, open_star
from matchmart.star.warehouse import read_star

# Reports included in the change summary, mapped to their published table and row key within a club.
COMPARED_REPORTS = {
    "match_list": ("match_list", ["match_id"]),
    "team_record": ("record", ["season"]),
    "player_totals": ("player_totals", ["full_name", "position"]),
    "keeper_totals": ("keeper_totals", ["full_name"]),
}

_UPDATED_CLUBS_DATASET = "updated_clubs"
_SHOWN_VERSION = "warehouse_version"
_SETTINGS = "settings"


@dataclass(frozen=True)
class DisplayOptions:
    """Display options for the reports. ``season`` filters the match reports only.

    The label mappings set display names for columns, for the results ``W``, ``D`` and ``L``, and
    for the goal series ``goals_for`` and ``goals_against``.
    """

    season: str | None = None
    column_labels: Mapping[str, str] = field(default_factory=dict)
    result_labels: Mapping[str, str] = field(default_factory=RESULT_LABELS.copy)
    series_labels: Mapping[str, str] = field(default_factory=dict)

    def label(self, column: str) -> str:
        """Return the column's display name, defaulting to the column name."""
        return self.column_labels.get(column, column)


def publish(
    source_version: Version,
    dashboard: VersionedFolder,
    display: DisplayOptions = DisplayOptions(),
) -> None:
    """Overwrite the dashboard tables with reports built from one warehouse or mart version."""
    with dashboard.change(from_scratch=True) as txn:
        _write_reports(txn, open_star(source_version), display)
        txn.after.progress.update(_source(source_version, display))


def update(
    warehouse: VersionedFolder,
    dashboard: VersionedFolder,
    display: DisplayOptions = DisplayOptions(),
) -> None:
    """Update the dashboard to match a full publish, recomputing only the clubs that changed.

    Falls back to a full publish if the source folder or the display options differ from the last
    publish, or if the source is a mart.
    """
    current_version = warehouse.current()
    published_state = dashboard.current().progress
    source_state = _source(current_version, display)
    if published_state == source_state:
        return
    if published_state.get(_SETTINGS) != source_state[_SETTINGS] or is_mart(
        current_version
    ):
        return publish(current_version, dashboard, display)

    changed_clubs = spool(
        find_changed_clubs(
            warehouse.at(published_state[_SHOWN_VERSION]), current_version
        )
    )
    with dashboard.change() as txn:
        txn.after.progress.update(source_state)
        if not changed_clubs.isEmpty():
            changed_clubs.write.parquet(txn.extend(_UPDATED_CLUBS_DATASET))
            _write_reports(
                txn, _filter_to_clubs(current_version, changed_clubs), display
            )


def read_report(dashboard: Version, name: str) -> DataFrame:
    """Read the current rows of a published report, keeping its published column names."""
    report_df = dashboard.spark.read.parquet(*dashboard.paths(name))
    if not dashboard.paths(_UPDATED_CLUBS_DATASET):
        return report_df
    updates = dashboard.table(_UPDATED_CLUBS_DATASET, "club_id BIGINT").withColumn(
        "number", version_from_path()
    )
    latest_updates = materialize_keys(
        updates.groupBy(*CLUB_KEY).agg(F.max("number").alias("last_update"))
    )
    # The club ID is the first column of every report, regardless of its display label.
    internal_names = [
        *CLUB_KEY,
        *(f"column{i}" for i in range(1, len(report_df.columns))),
    ]
    versioned_df = report_df.select("*", version_from_path()).toDF(
        *internal_names, "number"
    )
    current_df = skew_join(versioned_df, latest_updates, CLUB_KEY, "left").filter(
        "number >= nvl(last_update, 0)"
    )
    return current_df.select(*internal_names).toDF(*report_df.columns)


def has_same_source_and_display(before: Version, after: Version) -> bool:
    """Return whether two dashboard versions share the same source folder and display options."""
    return before.progress.get(_SETTINGS) == after.progress.get(_SETTINGS)


def summarise_report_changes(
    before: Version, after: Version, display: DisplayOptions = DisplayOptions()
) -> DataFrame:
    """Count the added, removed, changed, moved and kept rows per club and report.

    A row counts as *moved* if only its position ``seq`` differs. Clubs with no update between the
    two versions are read from the same files in both, so their rows skip the snapshot join.
    """
    updated_clubs = after.since(before).table(_UPDATED_CLUBS_DATASET, "club_id BIGINT")
    updated_clubs = materialize_keys(updated_clubs.distinct())

    def classify_changes(report: str, table: str, report_key: list[str]) -> DataFrame:
        join_key = [*CLUB_KEY, *report_key]
        old_df, new_df = (
            _normalize_for_diff(read_report(v, table), join_key, display)
            for v in (before, after)
        )
        outcome_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old.content != new.content THEN 'changed' WHEN old.seq != new.seq THEN 'moved'
            ELSE 'kept' END AS outcome"""
        id_exprs = [*CLUB_KEY, f"'{report}' AS report"]
        unchanged_dfs = []
        if set(before.paths(table)) <= set(after.paths(table)):
            unchanged_df = filter_by_keys(new_df, updated_clubs, "left_anti")
            unchanged_dfs.append(
                unchanged_df.selectExpr(*id_exprs, "'kept' AS outcome")
            )
            old_df = filter_by_keys(old_df, updated_clubs)
            new_df = filter_by_keys(new_df, updated_clubs)
        return union_by_name(
            [
                join_snapshots(old_df, new_df, join_key).selectExpr(
                    *id_exprs, outcome_expr
                ),
                *unchanged_dfs,
            ]
        )

    outcomes_df = union_by_name(
        classify_changes(report, *spec) for report, spec in COMPARED_REPORTS.items()
    )
    outcomes = ("added", "removed", "changed", "moved", "kept")
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    return outcomes_df.groupBy(*CLUB_KEY, "report").agg(*counts)


def build_named_matches(tables: StarTables, season: str | None = None) -> DataFrame:
    """Join matches with their date, season and team names. A ``season`` prunes the fact scan."""
    fact = tables[star.FACT_MATCH]
    dates = matches.filter_by_season(tables[star.DIM_DATE], season)
    if season not in (None, ALL_SEASONS):
        fact = prune_by_dates(fact, dates)
    return matches.with_team_names(
        matches.with_calendar(fact, dates), tables[star.DIM_TEAM]
    )


def build_report_bases(
    tables: StarTables, season: str | None = None
) -> list[DataFrame]:
    """Materialize the shared report inputs: named matches, outfield totals and keeper totals."""
    base_dfs = [
        build_named_matches(tables, season),
        players.outfield_totals(tables[star.FACT_PLAYER_STAT], tables[star.DIM_PLAYER]),
        players.keeper_totals(tables[star.FACT_GK_STAT], tables[star.DIM_PLAYER]),
    ]
    return run_concurrently(base_dfs[0].sparkSession, spool, base_dfs)


def _source(source_version: Version, display: DisplayOptions) -> dict[str, int]:
    return {
        _SHOWN_VERSION: source_version.number,
        _SETTINGS: crc32(f"{source_version.root} {display}".encode()),
    }


def _filter_to_clubs(source_version: Version, clubs: DataFrame) -> StarTables:
    pruning_filter = build_pruning_filter(clubs, CLUB_KEY)
    tables = read_star(source_version, materialize_keys(clubs))
    return {table: df.filter(pruning_filter) for table, df in tables.items()}


def _write_reports(
    txn: Transaction, tables: StarTables, display: DisplayOptions
) -> None:
    season_matches, outfield, keepers = build_report_bases(tables, display.season)
    all_matches = (
        season_matches
        if display.season in (None, ALL_SEASONS)
        else build_named_matches(tables)
    )
    # Row numbering triggers Spark jobs, so the query plans are also built concurrently.
    report_builders = {
        "headline": lambda: _build_headline_metrics(
            season_matches, players.club_keeper_totals(tables[star.FACT_GK_STAT])
        ),
        "seasons": lambda: matches.seasons(all_matches),
        "record": lambda: matches.filter_by_season(
            matches.records(season_matches), display.season
        ),
        "result_distribution": lambda: matches.count_outcomes(
            season_matches, display.result_labels
        ),
        "match_list": lambda: matches.build_match_list(season_matches),
        "match_history": lambda: matches.build_match_history(season_matches),
        "goal_trend": lambda: matches.build_goal_series(
            season_matches, display.series_labels
        ),
        "player_totals": lambda: players.rank_outfield_players(outfield),
        "top_scorers": lambda: players.build_leaderboard(outfield, "goals", "assists"),
        "top_assists": lambda: players.build_leaderboard(outfield, "assists", "goals"),
        "keeper_totals": lambda: players.rank_keepers(keepers),
        "keeper_series": lambda: players.build_keeper_comparison(keepers),
    }

    def write_report(name: str) -> None:
        report_df = report_builders[name]()
        report_df.toDF(*map(display.label, report_df.columns)).write.parquet(
            txn.extend(name)
        )

    run_concurrently(txn.before.spark, write_report, report_builders)


def _build_headline_metrics(
    season_matches: DataFrame, club_keeper_totals: DataFrame
) -> DataFrame:
    by_club = season_matches.withColumns(club_goals()).groupBy("club_id")
    metrics_df = by_club.agg(count("*").alias("matches"), *record())
    return metrics_df.join(club_keeper_totals, "club_id", "left").fillna(0)


def _normalize_for_diff(
    report_df: DataFrame, key: list[str], display: DisplayOptions
) -> DataFrame:
    """Restore the original key and ``seq`` names and pack the other columns into a ``content`` struct."""
    column_by_label = {display.label(column): column for column in (*key, "seq")}
    names = [
        column_by_label.get(label, f"column{i}")
        for i, label in enumerate(report_df.columns)
    ]
    content = struct(
        *(name for name in names if name not in column_by_label.values())
    ).alias("content")
    seq_col = col("seq") if "seq" in names else lit(0)
    return report_df.toDF(*names).select(*key, content, seq_col.alias("seq"))
