"""Test the change feed between warehouse versions and the downstream dashboard updates."""

from collections import Counter

import pytest

from matchmart import cli
from matchmart.definitions import sql_definitions
from matchmart.plans import consolidate, dashboard, queries
from matchmart.plans.layers import Layers
from matchmart.runtime import run_concurrently
from matchmart.schemas import star
from matchmart.schemas.feeds import FEEDS
from matchmart.sources.csv_files import parse_lines
from matchmart.sources.tables import read_feeds
from matchmart.star import changes, neutral, warehouse
from matchmart.star.build import build_star_per_club
from tests.support.compare import rows_of, run_duckdb_sql
from tests.support.rows import (
    block,
    get_fetch_time,
    make_feed_rows,
    fixture,
    listing,
    read_rows,
    statistics,
    write_tables,
)

DISPLAY = dashboard.DisplayOptions(
    column_labels={"club_id": "No. klub", "full_name": "Nama", "seq": "Urutan"},
    series_labels={"goals_for": "Gol Dicetak", "goals_against": "Gol Kebobolan"},
)


@pytest.fixture
def states(spark, data_dir, sample_dir, tmp_path):
    """Return a cutoff and a function that gives a query's keyed rows on pre-cutoff and all data."""
    cutoff = queries.CUT_OFF if data_dir == sample_dir else get_fetch_time(6)
    feeds = {feed.name: read_rows(data_dir, feed.name) for feed in FEEDS}
    earlier_feeds = {
        name: [r for r in rows if r["fetched_at"] < cutoff]
        for name, rows in feeds.items()
    }
    folders = write_tables(tmp_path / "earlier", **earlier_feeds), data_dir

    def query_snapshots(query_name, key_columns):
        tables = (
            run_duckdb_sql(folder, sql_definitions()[query_name]).to_pylist()
            for folder in folders
        )
        return [
            {tuple(map(row.pop, ["club_id", *key_columns])): row for row in rows}
            for rows in tables
        ]

    return cutoff, query_snapshots


def stringify_fields(row, names):
    def stringify(value):
        return str(value).lower() if isinstance(value, bool) else str(value)

    return row and tuple(
        None if row[name] is None else stringify(row[name]) for name in names
    )


def collect_published_tables(version):
    names = [name for name in version.datasets if name != "updated_clubs"]
    tables = (dashboard.read_report(version, name) for name in names)
    return dict(zip(names, run_concurrently(version.spark, rows_of, tables)))


def collect_star_tables(spark, tables):
    return run_concurrently(
        spark, lambda t: rows_of(warehouse.to_builder_schema(t, tables[t])), star.TABLES
    )


def test_change_feed_matches_reference_sql_diff(spark, data_dir, states, tmp_path):
    cutoff, query_snapshots = states
    expected = []
    for table in star.TABLES:
        old, new = query_snapshots(f"build_{table.name}", table.key)
        for key in old | new:
            before, after = old.get(key), new.get(key)
            change_type = (
                "update" if before and after else "delete" if before else "insert"
            )
            columns = [name for name in before or after if name != "status"]
            columns = tuple(
                name
                for name in columns
                if change_type != "update" or before[name] != after[name]
            )
            row_id = key[0], table.name, "/".join(map(str, key[1:]))
            if columns:
                values = stringify_fields(before, columns), stringify_fields(
                    after, columns
                )
                expected.append((*row_id, change_type, columns, *values))

    actual_df = queries.warehouse_change_feed(spark, data_dir, str(tmp_path), cutoff)

    assert rows_of(actual_df) == sorted(expected)


def test_applying_change_feed_reproduces_target_version_in_both_directions(
    spark, messy_dir, tmp_path
):
    built_layer = Layers.under(spark, str(tmp_path)).built
    queries.warehouse_change_feed(spark, messy_dir, str(tmp_path), get_fetch_time(3))

    for versions in ((1, 2), (2, 1)):
        changes_df = queries.warehouse_change_feed(
            spark, "unused", str(tmp_path), versions=versions
        )
        old, new = (
            warehouse.read_star(built_layer.at(version)) for version in versions
        )
        assert collect_star_tables(
            spark, changes.apply_change_feed(old, changes_df)
        ) == collect_star_tables(spark, new)
    assert rows_of(changes_df.select("change").distinct()) == [("delete",), ("update",)]
    assert queries.warehouse_change_feed(
        spark, "unused", str(tmp_path), versions=(2, 2)
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        built_layer.at(3)


def test_dashboard_update_counts_match_reference_sql_diff(
    spark, data_dir, states, tmp_path
):
    cutoff, query_snapshots = states
    counts = Counter()
    for report, (_, key_columns) in dashboard.COMPARED_REPORTS.items():
        old, new = query_snapshots(report, key_columns)
        for key in old | new:
            if key in old and key in new:
                changed_columns = {
                    name for name in old[key] if old[key][name] != new[key][name]
                }
                change_type = (
                    "changed"
                    if changed_columns - {"seq"}
                    else "moved" if changed_columns else "kept"
                )
            else:
                change_type = "added" if key in new else "removed"
            counts[key[0], report, change_type] += 1

    actual_df = queries.update_dashboard(
        spark, data_dir, str(tmp_path), cutoff, DISPLAY
    )

    assert rows_of(actual_df) == [
        (
            club,
            report,
            *(
                counts[club, report, change_type]
                for change_type in actual_df.columns[2:]
            ),
        )
        for club, report in sorted({count_key[:2] for count_key in counts})
    ]


def test_removed_club_is_deleted_from_all_published_tables(spark, tmp_path):
    layers = Layers.under(spark, str(tmp_path))
    retained_rows, removed_rows = (
        make_feed_rows([fixture(1)], club=club) for club in (1, 2)
    )
    for name, fixtures in {
        "both": retained_rows + removed_rows,
        "one": retained_rows,
    }.items():
        input_dir = write_tables(tmp_path / name, fixtures=fixtures)
        cli.main(
            ["update-dashboard", "--root", str(tmp_path), "--from-tables", input_dir]
        )

    published_tables = collect_published_tables(layers.dashboard.current())
    assert {row[0] for rows in published_tables.values() for row in rows} == {1}
    assert (
        warehouse.mirror(
            build_star_per_club(read_feeds(spark, input_dir)), layers.built
        ).number
        == 2
    )


def test_consolidate_keeps_and_reports_orphan_rows(spark, tmp_path):
    goalkeeper, outfielder = (
        block(9, listing(10, position=position)) for position in "GF"
    )
    conflicting_stats = [
        *make_feed_rows([statistics(4, outfielder)]),
        *make_feed_rows([statistics(4, goalkeeper)], 2, club=2),
    ]
    fixtures = make_feed_rows([fixture(1, venue={"id": 0})])
    input_dir = write_tables(
        tmp_path / "data", fixtures=fixtures, fixture_player_stats=conflicting_stats
    )
    for _ in range(2):
        cli.main(["consolidate", "--data", input_dir, "--root", str(tmp_path)])

    current_version = Layers.under(spark, str(tmp_path)).consolidated.current()
    tables = consolidate.read_tables(current_version)
    assert rows_of(
        tables[neutral.FACT_GK_STAT], "match_id", "player_id", "team_id"
    ) == [(4, 10, 9)]
    assert tables[neutral.FACT_PLAYER_STAT].isEmpty()
    assert rows_of(consolidate.orphans(current_version)) == [
        ("dim_player", "10", "team_id", "dim_team", 9),
        ("fact_gk_stat", "4/10", "match_id", "fact_match", 4),
        ("fact_gk_stat", "4/10", "team_id", "dim_team", 9),
        ("fact_match", "1", "venue_id", "dim_venue", 0),
    ]
