"""Tests that the neutral star schema is built with bounded partition sizes."""

from matchmart.schemas.feeds import STATISTICS
from matchmart.star import neutral
from tests.support.compare import rows_of
from tests.support.rows import block, make_feed_rows, make_df, listing, statistics
from tests.support.scans import get_final_plan


def test_latest_listings_sorts_only_after_repartitioning_by_input_size(spark):
    match_ids = range(spark.sparkContext.defaultParallelism)
    listings = [listing(7, minutes=10), listing(7, minutes=90), listing(7)]
    rows = make_feed_rows(
        [
            statistics(match_id, block(1, entry))
            for match_id in match_ids
            for entry in listings
        ]
    )

    latest_df = neutral.get_latest_listings(
        make_df(spark, rows, STATISTICS.schema), rows_per_task=1
    )

    assert latest_df.rdd.getNumPartitions() == len(rows)
    assert "Sort" not in get_final_plan(latest_df).rpartition("Exchange")[2]
    expected = {(match_id, minutes) for match_id in match_ids for minutes in (90, None)}
    assert set(rows_of(latest_df, "match_id", "minutes")) == expected
    assert latest_df.count() == 2 * len(match_ids)
