"""Tests for the row order, headings and season filters of published tables."""

import pytest

from matchmart.plans import dashboard, queries
from matchmart.plans.layers import Layers
from matchmart.reports.queries import match_list
from tests.support.compare import rows_of
from tests.support.rows import (
    block,
    make_feed_rows,
    fixture,
    listing,
    statistics,
    write_tables,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    fixtures = [
        fixture(1, date="2023-09-01", season=2023),
        fixture(2, goals=(None, None), date="2024-09-01", name=""),
        fixture(3, date="2024-01-01", season=None),
    ]
    club_stats = block(
        1, listing(10, position="F", goals=2, rating="7.5"), listing(11, position="G")
    )
    stats_without_fixtures = make_feed_rows(
        [statistics(1, block(2, listing(20, position="F")))], club=2
    )
    return write_tables(
        tmp_path_factory.mktemp("display"),
        fixtures=make_feed_rows(fixtures),
        fixture_player_stats=make_feed_rows([statistics(1, club_stats)])
        + stats_without_fixtures,
    )


def test_dashboard_supports_custom_labels_and_all_seasons_filter(spark, data, tmp_path):
    labels = {"score": "Skor", "matches": "Laga"}
    headline_df = queries.publish_dashboard(spark, data, str(tmp_path), "Semua", labels)

    assert rows_of(headline_df, "Laga") == [(3,)]
    published = Layers.under(spark, str(tmp_path)).dashboard.current()
    history_df = dashboard.read_report(published, "match_history")
    history_rows = rows_of(history_df, "seq", "match_id", "Skor")
    assert history_rows == [(1, 2, "- - -"), (2, 3, "1 - 0"), (3, 1, "1 - 0")]


def test_sheets_cover_every_season_option_and_are_overwritten_on_rerun(
    spark, data, tmp_path
):
    unplayed_cells = ("2024-09-01", "", "Team 1", "- - -", "Team 2", None)
    win_cells = ("League", "Team 1", "1 - 0", "Team 2", "W")

    sheets_df = queries.export_display_sheets(spark, data, str(tmp_path))

    assert rows_of(sheets_df, "sheet", "choice", "seq", "cells") == [
        ("history", "2023", 1, ("2023-09-01", *win_cells)),
        ("history", "2024", 1, unplayed_cells),
        ("history", "Semua", 1, unplayed_cells),
        ("history", "Semua", 2, ("2024-01-01", *win_cells)),
        ("history", "Semua", 3, ("2023-09-01", *win_cells)),
        ("keepers", "Semua", 1, ("Player 11", "1", None, None, "0")),
        (
            "players",
            "Semua",
            1,
            ("Player 10", "F", "1", None, "2", "0", "0", "0", "0", "7.50"),
        ),
    ]
    assert rows_of(sheets_df.filter("sheet = 'keepers'"), "headings") == [
        (("Nama", "Main", "Saves", "Gol Kebobolan", "Clean Sheet"),)
    ]

    headings = {"history": {"score": "Score (f.t.)"}}
    sheets_df = queries.export_display_sheets(
        spark, data, str(tmp_path), "2023", headings
    )
    assert rows_of(sheets_df) == [
        (1, "history", "2023", 1, ("Score (f.t.)",), ("1 - 0",))
    ]


def test_rerun_after_late_arriving_run_matches_fresh_run(spark, tmp_path):
    initial_rows = make_feed_rows([fixture(1, season=2022)], run=5)
    late_rows = make_feed_rows([fixture(2, season=1999)], run=1)
    layers = Layers.under(spark, str(tmp_path))
    initial_dir = write_tables(tmp_path / "a", fixtures=initial_rows)
    queries.export_display_sheets(spark, initial_dir, str(tmp_path))

    combined_dir = write_tables(tmp_path / "b", fixtures=initial_rows + late_rows)
    sheets_df = queries.export_display_sheets(spark, combined_dir, str(tmp_path))
    queries.publish_dashboard(spark, combined_dir, str(tmp_path))

    assert rows_of(sheets_df, "choice") == [("1999",)] * 2 + [("Semua",)] * 2
    match_list_df = dashboard.read_report(layers.dashboard.current(), "match_list")
    assert rows_of(match_list_df) == rows_of(match_list(spark, combined_dir))
    assert layers.warehouse.current().number == 0
