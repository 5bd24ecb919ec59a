"""Feed validation shuffles only the rows that have duplicates."""

from matchmart.plans import validate
from matchmart.schemas.feeds import FIXTURES
from matchmart.sources.tables import read_feeds
from tests.support.bulky import TOTAL_TEXT_BYTES, make_large_fixtures
from tests.support.compare import rows_of
from tests.support.rows import make_feed_rows, fixture, write_tables
from tests.support.scans import measure_shuffle_bytes


def test_unique_rows_are_not_shuffled(spark, tmp_path, folder, as_if_large):
    valid_rows = make_large_fixtures("status")
    invalid_rows = make_feed_rows([fixture(1, date="TBD")], run=2)
    feeds = read_feeds(
        spark,
        write_tables(tmp_path, fixtures=valid_rows + valid_rows[:2] + invalid_rows * 2),
    )

    assert (
        measure_shuffle_bytes(spark, lambda: validate.validate_feeds(feeds, folder))
        < TOTAL_TEXT_BYTES / 10
    )

    actual = rows_of(validate.read_valid_rows(folder.current(), FIXTURES), "ord")
    assert sorted(actual) == [(row["ord"],) for row in valid_rows]
    assert rows_of(
        validate.build_quarantine_report(folder.current()), "run_id", "rule"
    ) == [(2, "date")]
