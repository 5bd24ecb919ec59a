"""Tests that the star schema is rebuilt incrementally, only for clubs with newly fetched rows."""

from matchmart.plans import queries
from tests.support.bulky import TOTAL_TEXT_BYTES, make_large_fixtures
from tests.support.compare import rows_of
from tests.support.rows import (
    get_fetch_time,
    make_feed_rows,
    fixture,
    profile,
    write_tables,
)
from tests.support.scans import measure_shuffle_bytes


def test_clubs_without_new_rows_are_shuffled_once(spark, tmp_path, as_if_large):
    corrected_rows = make_feed_rows([fixture(0, 1, 999, goals=(0, 3))], run=2)
    data_dir = write_tables(
        tmp_path, fixtures=make_large_fixtures("name") + corrected_rows
    )

    def check_change_feed():
        changes_df = queries.warehouse_change_feed(
            spark, data_dir, cut_off=get_fetch_time(2)
        )
        assert rows_of(changes_df, "club_id", "table_name", "change") == [
            (1, "fact_match", "update")
        ]

    assert measure_shuffle_bytes(spark, check_change_feed) < 2 * TOTAL_TEXT_BYTES


def test_delete_for_one_club_does_not_affect_other_clubs(spark, tmp_path):
    first_profile, second_profile = make_feed_rows([profile(1), profile(7)])
    profiles = [
        {**first_profile, "fetched_at": get_fetch_time(2)},
        second_profile,
        *make_feed_rows([profile(2)], club=2),
    ]
    data_dir = write_tables(tmp_path, team_info=profiles)

    changes_df = queries.warehouse_change_feed(
        spark, data_dir, cut_off=get_fetch_time(2)
    )

    assert rows_of(changes_df, "club_id", "row_key", "change") == [
        (1, "1", "insert"),
        (1, "7", "delete"),
    ]
