"""Command-line interface: one subcommand per job, plus one that runs any query by name."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchmart.catalog import all_queries
from matchmart.plans import (
    club,
    consolidate,
    dashboard,
    export,
    extract,
    load,
    queries,
    refresh,
    sheets,
    transform,
)
from matchmart.plans.layers import Layers
from matchmart.reports.player_log import build_match_log
from matchmart.runtime import build_session
from matchmart.schemas.feeds import (
    API_RESPONSES,
    FIXTURES,
    RUN_KEY,
    STAGED_CSV,
    STAGED_DELIVERIES,
)
from matchmart.scope import DEFAULT_SCOPE, Scope
from matchmart.sources import keyed
from matchmart.sources.csv_files import parse_lines_with_headers, parse_lines
from matchmart.sources.database import Database
from matchmart.sources.run_files import RunFiles
from matchmart.sources.tables import read_feeds, read_table
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star import changes, mart, warehouse
from matchmart.star.build import build_star_per_club
from matchmart.streaming.matches import MAINTAINED_TABLES
from matchmart.streaming.responses import HOURLY_API_METRICS


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract raw JSON feeds from the API log."""
    raw_layer = Layers.under(spark, args.root).raw
    responses = read_table(spark, args.data, API_RESPONSES)
    extract.extract(responses, raw_layer, args.recent_matches, args.only_new)
    return extract.request_problems(raw_layer).groupBy("endpoint", "problem").count()


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write the four feed tables as raw JSON feeds."""
    extract.land(read_feeds(spark, args.data), Layers.under(spark, args.root).raw)


def _import_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one run from a folder of four JSON array files or seven CSV files."""
    layers = Layers.under(spark, args.root)
    run_files = RunFiles(
        spark, args.files, args.club, args.run_id, datetime.now(timezone.utc)
    )
    if args.format == "json":
        extract.land(run_files.feeds(), layers.raw)
        transform.transform(layers.raw, layers.staged, args.league_name, only_new=True)
        load.load_staged(layers.staged, layers.warehouse)
    else:
        load.load(run_files.records(), layers.warehouse)
    staged_runs = transform.transformed_runs(layers.staged).select(*RUN_KEY, "staged")
    outcomes = staged_runs.join(
        load.run_outcomes(layers.warehouse.current()), list(RUN_KEY), "full"
    )
    return outcomes.filter(f"club_id = {args.club} AND run_id = {args.run_id}")


def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Transform the raw JSON feeds into staged CSV tables."""
    layers = Layers.under(spark, args.root)
    transform.transform(layers.raw, layers.staged, args.league_name, args.only_new)
    return transform.transformed_runs(layers.staged).groupBy("staged").count()


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staged CSV tables, or with --from-tables the logged CSV records."""
    layers = Layers.under(spark, args.root)
    if args.from_tables:
        load.load(
            parse_lines(read_table(spark, args.from_tables, STAGED_CSV)),
            layers.warehouse,
        )
    else:
        load.load_staged(layers.staged, layers.warehouse)
    return load.run_outcomes(layers.warehouse.current()).groupBy("outcome").count()


def _load_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the logged deliveries of staged runs in arrival order."""
    warehouse_layer = Layers.under(spark, args.root).warehouse
    load.load(
        parse_lines_with_headers(read_table(spark, args.data, STAGED_DELIVERIES)),
        warehouse_layer,
    )
    return load.LOAD_RUNS.read(warehouse_layer.current()).groupBy("outcome").count()


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from archived CSV, feed tables and the API log."""
    return queries.rebuild_history(spark, args.data, args.root)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally extract, transform and load new responses from the API log."""
    responses = read_table(spark, args.data, API_RESPONSES)
    layers = Layers.under(spark, args.root)
    refresh.refresh(
        responses, layers, args.recent_matches, args.league_name, args.retry_after
    )


def _refresh_club(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh one club's warehouse directly from the feed tables."""
    warehouse_layer = Layers.under(spark, args.root).warehouse
    scope = Scope(
        args.club, args.league, args.season, args.recent_matches, args.league_name
    )
    club.refresh_club(read_feeds(spark, args.data), warehouse_layer, scope)
    return (
        club.read_violations(warehouse_layer.current(), args.club)
        .groupBy("file_name", "problem")
        .count()
    )


def _open_star_schema(spark: SparkSession, args: Namespace) -> Version:
    """Return the current warehouse version, or the mart's if requested or nothing is loaded."""
    layers = Layers.under(spark, args.root)
    warehouse_version = layers.warehouse.current()
    return (
        warehouse_version
        if warehouse_version.number and not args.from_mart
        else layers.mart.current()
    )


def _build_display_config(args: Namespace) -> dashboard.DisplayOptions:
    return dashboard.DisplayOptions(
        args.only_season, dict(args.label), series_labels=dict(args.series)
    )


def _build_mart(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse, or with --from-tables the feeds, into tables laid out for reading."""
    layers = Layers.under(spark, args.root)
    if args.from_tables:
        tables = build_star_per_club(
            read_feeds(spark, args.from_tables), args.league_name
        )
    else:
        warehouse_tables = warehouse.read_star(layers.warehouse.current())
        tables = {
            table: warehouse.to_builder_schema(table, df)
            for table, df in warehouse_tables.items()
        }
    mart.write_mart(tables, layers.mart, args.database)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard's tables; with --from-tables, from a mart built from the feeds."""
    dashboard_layer = Layers.under(spark, args.root).dashboard
    if args.from_tables:
        _build_mart(spark, args)
        args.from_mart = True
    dashboard.publish(
        _open_star_schema(spark, args), dashboard_layer, _build_display_config(args)
    )
    return dashboard.read_report(dashboard_layer.current(), "headline")


def _update_dashboard(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Recompute the dashboard for the clubs whose rows have changed since it was published."""
    layers = Layers.under(spark, args.root)
    display_options = _build_display_config(args)
    if args.cut_off:
        if not args.from_tables:
            raise SystemExit("--cut-off needs --from-tables")
        return queries.update_dashboard(
            spark, args.from_tables, args.root, args.cut_off, display_options
        )
    source = layers.warehouse
    old_version = layers.dashboard.current()
    if args.from_tables:
        source = layers.built
        warehouse.mirror(
            build_star_per_club(read_feeds(spark, args.from_tables)), source
        )
    dashboard.update(source, layers.dashboard, display_options)
    new_version = layers.dashboard.current()
    if not dashboard.has_same_source_and_display(old_version, new_version):
        return None
    return dashboard.summarise_report_changes(old_version, new_version, display_options)


def _diff_versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the change feed between two warehouse versions, by default the latest two."""
    layers = Layers.under(spark, args.root)
    latest_number = layers.warehouse.current().number
    versions = map(
        layers.warehouse.at, args.versions or (max(latest_number - 1, 0), latest_number)
    )
    changes.write_change_feed(*versions, layers.changes)
    return (
        changes.read_change_feed(layers.changes.current())
        .groupBy("table_name", "change")
        .count()
    )


def _consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build one club-neutral star schema from all feeds and count its orphaned foreign keys."""
    folder = Layers.under(spark, args.root).consolidated
    consolidate.consolidate(read_feeds(spark, args.data), folder)
    return (
        consolidate.orphans(folder.current())
        .groupBy("table_name", "column_name")
        .count()
    )


def _list_player_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """List per-match player statistics, optionally filtered by club, season, match or player."""
    tables = mart.open_star(_open_star_schema(spark, args))
    return build_match_log(
        tables, args.only_club, args.only_season, args.only_match, args.only_player
    )


def _write_sheets(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse's match, player and goalkeeper tables in display format."""
    folder = Layers.under(spark, args.root).sheets
    sheets.export_sheets(_open_star_schema(spark, args), folder, args.only_season)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Merge the matches into a relational database."""
    properties = (
        json.loads(args.properties.read_text("utf-8")) if args.properties else {}
    )
    fixtures = read_table(spark, args.data, FIXTURES)
    if args.since:
        fixtures = fixtures.filter(
            col("fetched_at") >= lit(args.since).cast("timestamp")
        )
    export.export_matches(
        fixtures, Database(spark, args.url, properties), args.load_number
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the warehouse's changed tables so that reads are plain scans again."""
    load.compact(Layers.under(spark, args.root).warehouse)


def _compact_stream(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables maintained by a stream. Run this only while the stream is stopped."""
    keyed.compact(
        VersionedFolder(spark, args.stream_folder),
        [*MAINTAINED_TABLES, HOURLY_API_METRICS],
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the warehouse's seven tables."""
    tables = mart.open_star(_open_star_schema(spark, args))
    return warehouse.run_sql(tables, args.text, dict(args.bind))


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against the input tables."""
    query = all_queries()[args.name]
    accepts_folder = "folder" in inspect.signature(query).parameters
    return (
        query(spark, args.data, folder=args.folder)
        if accepts_folder
        else query(spark, args.data)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_int_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_KEY_VALUE_OPTION = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--from-tables": {"metavar": "DATA", "help": "folder of the input tables"},
    "--root": {
        "required": True,
        "help": "folder of the raw, staged, warehouse and dashboard data",
    },
    "format": {
        "choices": ["json", "csv"],
        "help": "whether the files are raw or staged",
    },
    "--files": {"required": True, "help": "folder of the run's files"},
    "--run-id": {
        "type": int,
        "required": True,
        "help": "greater than that of earlier runs",
    },
    "--only-new": {
        "action": "store_true",
        "help": "leave out what has been processed before",
    },
    "--recent-matches": {
        "type": int,
        "default": DEFAULT_SCOPE.recent_matches,
        "help": "how many finished matches get player statistics",
    },
    "--league-name": {
        "default": DEFAULT_SCOPE.league_name,
        "help": "league stored with teams",
    },
    "--retry-after": {
        "type": float,
        "default": 300,
        "help": "seconds before a stage is retried",
    },
    "--club": {
        "type": int,
        "default": DEFAULT_SCOPE.club_id,
        "help": "team id of the club",
    },
    "--league": {
        "type": _parse_int_or_all,
        "default": DEFAULT_SCOPE.league_id,
        "help": "id or all",
    },
    "--season": {
        "type": _parse_int_or_all,
        "default": DEFAULT_SCOPE.season,
        "help": "year or all",
    },
    "--only-season": {"help": "limit the match reports to this season"},
    "--label": {**_KEY_VALUE_OPTION, "help": "display label for a column"},
    "--series": {
        **_KEY_VALUE_OPTION,
        "help": "display label for goals_for or goals_against",
    },
    "--from-mart": {
        "action": "store_true",
        "help": "read the mart instead of the warehouse",
    },
    "--database": {"help": "the catalog database in which SQL finds the mart's tables"},
    "--cut-off": {
        "type": _parse_timestamp,
        "help": "first publish what was fetched before this UTC time",
    },
    "--versions": {
        "type": int,
        "nargs": 2,
        "metavar": ("OLD", "NEW"),
        "help": "their numbers",
    },
    "--only-club": {"type": int, "help": "team id of a club"},
    "--only-match": {"type": int, "help": "id of a match"},
    "--only-player": {"type": int, "help": "id of a player"},
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "--load-number": {
        "type": int,
        "required": True,
        "help": "recorded with the inserted rows",
    },
    "--since": {"help": "only rows fetched at or after this UTC time"},
    "text": {"help": "a query, with :name for each parameter"},
    "--bind": {**_KEY_VALUE_OPTION, "help": "value of a parameter"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--folder": {"help": "where a job, stream or model keeps its files between calls"},
    "stream_folder": {"help": "the folder that the stream was given"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
}
_COMMANDS = {
    "extract": (_extract, "--data --root --recent-matches --only-new"),
    "land": (_land, "--data --root"),
    "import-run": (_import_run, "format --files --root --club --run-id --league-name"),
    "transform": (_transform, "--root --league-name --only-new"),
    "load": (_load, "--root --from-tables"),
    "load-deliveries": (_load_deliveries, "--data --root"),
    "rebuild": (_rebuild, "--data --root"),
    "refresh": (_refresh, "--data --root --recent-matches --league-name --retry-after"),
    "refresh-club": (
        _refresh_club,
        "--data --root --club --league --season --recent-matches --league-name",
    ),
    "mart": (_build_mart, "--root --from-tables --database --league-name"),
    "publish": (
        _publish,
        "--root --from-tables --from-mart --database --only-season --label --series --league-name",
    ),
    "update-dashboard": (
        _update_dashboard,
        "--root --from-tables --cut-off --only-season --label --series",
    ),
    "changes": (_diff_versions, "--root --versions"),
    "consolidate": (_consolidate, "--data --root"),
    "player-log": (
        _list_player_stats,
        "--root --from-mart --only-club --only-season --only-match --only-player --save",
    ),
    "sheets": (_write_sheets, "--root --from-mart --only-season"),
    "export": (_export, "--data --url --properties --load-number --since"),
    "compact": (_compact, "--root"),
    "compact-stream": (_compact_stream, "stream_folder"),
    "sql": (_run_sql, "text --root --from-mart --bind --save"),
    "query": (_run_query, "name --data --folder --save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="matchmart", description="Football data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save=None)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchmart").setLevel(logging.INFO)
    result = args.run(build_session(f"matchmart {args.command}"), args)
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=40)
