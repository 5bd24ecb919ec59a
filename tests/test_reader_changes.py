"""The report change summary compares rows only for clubs that were updated."""

from matchmart.plans import dashboard, queries
from matchmart.plans.layers import Layers
from tests.support.bulky import TOTAL_TEXT_BYTES, CLUBS, MATCHES, make_large_fixtures
from tests.support.compare import rows_of
from tests.support.rows import get_fetch_time, make_feed_rows, fixture, write_tables
from tests.support.scans import measure_shuffle_bytes


def test_unchanged_clubs_are_counted_without_shuffling_their_rows(
    spark, tmp_path, as_if_large
):
    corrected_rows = make_feed_rows([fixture(0, 1, 999, goals=(0, 3))], run=2)
    input_dir = write_tables(
        tmp_path / "data", fixtures=make_large_fixtures("name") + corrected_rows
    )
    queries.update_dashboard(spark, input_dir, str(tmp_path), cut_off=get_fetch_time(2))
    dashboard_layer = Layers.under(spark, str(tmp_path)).dashboard

    def check_change_counts():
        changes_df = dashboard.summarise_report_changes(
            dashboard_layer.at(1), dashboard_layer.at(2)
        )
        actual = rows_of(
            changes_df.filter("report = 'match_list'"), "club_id", "changed", "kept"
        )
        expected_unchanged = [(club, 0, MATCHES) for club in range(2, CLUBS + 1)]
        assert sorted(actual) == [(1, 1, MATCHES - 1), *expected_unchanged]

    assert measure_shuffle_bytes(spark, check_change_counts) < TOTAL_TEXT_BYTES / 2
