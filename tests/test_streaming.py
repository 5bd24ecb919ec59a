"""Streaming queries reach the same final state regardless of arrival order, batching or restarts."""

import pytest

from matchmart.catalog import all_queries
from matchmart.streaming import queries
from tests.support.compare import rows_of, run_duckdb_sql
from tests.support.rows import (
    add_input_file,
    block,
    make_api_response,
    make_feed_rows,
    fixture,
    listing,
    statistics,
)
from tests.support.scans import track_lookup_scans

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


def test_correction_retracts_result_and_late_row_does_not_restore_it(spark, tmp_path):
    def process_batch(run, match):
        add_input_file(tmp_path / "input", "fixtures", make_feed_rows([match], run))
        records_df = queries.stream_team_record(
            spark, f"{tmp_path}/input", f"{tmp_path}/output"
        )
        return rows_of(records_df, "season", "played", "wins", "losses", "goals_for")

    assert process_batch(1, fixture(1, goals=(2, 0))) == [(2024, 1, 1, 0, 2)]
    assert process_batch(3, fixture(1, goals=(0, 1), season=None)) == [
        (None, 1, 0, 1, 0)
    ]
    assert process_batch(4, fixture(1, goals=(None, 1))) == []
    assert process_batch(2, fixture(1, goals=(5, 0))) == []


def test_items_are_partitioned_by_endpoint_for_any_endpoint_name(spark, tmp_path):
    endpoints = ["players/squads", "players.squads", "", "é" * 300, "é" * 301]
    responses = [
        make_api_response(endpoint, [{"a": 1}, {"a": 2}]) for endpoint in endpoints
    ]
    responses.append(make_api_response("teams", status=429))
    add_input_file(tmp_path / "input", "api_responses", make_feed_rows(responses))

    counts_df = queries.stream_land_responses(
        spark, f"{tmp_path}/input", f"{tmp_path}/output"
    )

    assert rows_of(counts_df, "endpoint", "refused", "items") == sorted(
        [("teams", 1, 0), *((endpoint, 0, 2) for endpoint in endpoints)]
    )
    partition_dirs = (tmp_path / "output/rows/kind=item").iterdir()
    partition_rows = [
        rows_of(spark.read.parquet(str(path)), "endpoint", "item_index")
        for path in partition_dirs
    ]
    assert sorted(partition_rows) == [
        [(endpoint, 0), (endpoint, 1)] for endpoint in sorted(endpoints)
    ]
    assert any((tmp_path / "output/rows/kind=quarantine").glob("feed=teams-*"))


@pytest.mark.parametrize("name", ["stream_team_record", "stream_player_totals"])
def test_small_batch_scans_only_affected_pages(spark, tmp_path, monkeypatch, name):
    def process_batch(run, clubs):
        for table, make_row in {
            "fixtures": lambda club: fixture(1, home=club),
            "fixture_player_stats": lambda club: statistics(
                1, block(club, listing(9, goals=run))
            ),
        }.items():
            add_input_file(
                tmp_path / "input",
                table,
                [make_feed_rows([make_row(c)], run, c)[0] for c in clubs],
            )
        return STREAMING_QUERIES[name](spark, f"{tmp_path}/input", f"{tmp_path}/output")

    process_batch(1, range(8000))
    scans = track_lookup_scans(monkeypatch)

    assert process_batch(2, [0, 7999]).count() == 8000
    assert len(scans) == 2 and all(
        2 <= row_count < 0.3 * 8000 for _, row_count in scans
    )
