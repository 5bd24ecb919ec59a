"""Tests that merges scan only the batch's key ranges, regardless of history size or club count."""

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest

from matchmart.operators import pruning
from matchmart.schemas import star
from matchmart.sources.csv_files import parse_lines
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.layout import PAGE_ROWS
from matchmart.star.warehouse import STORED_TABLES
from matchmart.streaming.matches import PLAYER_TOTALS, SEASON_RECORDS
from tests.support.compare import rows_of
from tests.support.rows import make_df
from tests.support.scans import get_final_plan, track_lookup_scans, count_scanned_rows

CLUBS = 200
POINTS_TABLE = KeyedTable("points", "id BIGINT, points INT", ("id",))


def weeks(spark, first, end):
    """Return one match per club for each week in ``[first, end)``. Match IDs increase over time."""
    return spark.range(first * CLUBS, end * CLUBS).selectExpr(
        f"id % {CLUBS} AS club_id", "id AS match_id"
    )


def staged(spark, first, end, run_id):
    csv_lines_expr = """stack(3, 'fact_match.csv', match_id || ',,,,,,,,,,', 'fact_gk_stat.csv',
        match_id || ',1,90,,,', 'dim_player.csv', IF(match_id = club_id, '1,,P,,,,,', NULL)
    ) AS (file_name, csv_line)"""
    metadata_exprs = (
        "match_id AS ord",
        f"{run_id}L AS run_id",
        "club_id",
        "timestamp'2025' AS fetched_at",
    )
    return parse_lines(
        weeks(spark, first, end).selectExpr(*metadata_exprs, csv_lines_expr).dropna()
    )


@pytest.mark.parametrize(
    "kept", [SEASON_RECORDS, PLAYER_TOTALS], ids=lambda aggregate: aggregate.totals.name
)
def test_weekly_micro_batch_scans_only_recent_pages(spark, folder, monkeypatch, kept):
    def apply_batch(first, end):
        # A new season and a new player appear every two weeks.
        batch_df = weeks(spark, first, end).selectExpr(
            "*",
            f"int(match_id div {2 * CLUBS}) AS season",
            f"match_id div {2 * CLUBS} AS player_id",
            *(f"{end}L AS {name}" for name in kept.order),
            *(f"1L AS {name}" for name in kept.amounts),
        )
        with folder.change() as change:
            kept.apply(change, batch_df.to(kept.current.read(change.before).schema))

    apply_batch(0, 200)
    scans = track_lookup_scans(monkeypatch)
    apply_batch(199, 201)

    assert len(scans) == 2 and all(
        CLUBS <= row_count <= CLUBS + PAGE_ROWS for _, row_count in scans
    )
    total_df = kept.totals.read(folder.current()).selectExpr(f"sum({kept.amounts[0]})")
    assert total_df.first()[0] == 201 * CLUBS


def test_weekly_lookup_scans_one_page_per_league_id_range(spark, folder):
    num_leagues = 100
    match_table = STORED_TABLES[star.FACT_MATCH]

    def make_matches(first, end):
        ids_df = spark.range(first * num_leagues, end * num_leagues)
        match_id_expr = (
            f"id % {num_leagues} * 100000 + id div {num_leagues} AS match_id"
        )
        return ids_df.selectExpr(f"id % {num_leagues} AS club_id", match_id_expr)

    for history_size in (2 * PAGE_ROWS, 6 * PAGE_ROWS):
        with folder.change(from_scratch=True) as change:
            match_table.upsert(change, make_matches(0, history_size))
        with pytest.MonkeyPatch.context() as patch:
            scans = track_lookup_scans(patch)
            batch_df = make_matches(history_size - 10, history_size)
            result_df = match_table.lookup(folder.current(), batch_df)
            replace(match_table, stretches=pruning.MAX_RANGES).lookup(
                folder.current(), batch_df
            )

        (_, rows_scanned), (_, rows_scanned_with_few_ranges) = scans
        assert rows_of(result_df, *match_table.key) == rows_of(batch_df)
        assert rows_scanned <= 1.1 * num_leagues * PAGE_ROWS
        assert rows_scanned_with_few_ranges > 0.6 * num_leagues * history_size


def test_bisected_pruning_filter_matches_key_ranges_exactly(spark):
    key_predicate = "id % 100 < 1 + id div 100 % 3"
    ids_df = spark.range(256 * 100)

    condition = pruning.build_pruning_filter(
        ids_df.filter(key_predicate), ["id"], {"id": 256}
    )

    assert rows_of(ids_df.filter(condition)) == rows_of(ids_df.filter(key_predicate))


def test_bloom_filters_skip_missing_keys_within_stored_range(
    spark, folder, as_if_large
):
    with folder.change() as change:
        POINTS_TABLE.upsert(
            change, spark.range(0, 100_000, 2).selectExpr("id", "1 AS points")
        )

    def count_scanned(*ids):
        condition = pruning.build_pruning_filter(
            make_df(spark, zip(ids), "id BIGINT"), ["id"]
        )
        return count_scanned_rows(
            POINTS_TABLE.read(folder.current()).filter(condition)
        ).total()

    assert count_scanned(501, 70_001) == 0
    assert 2 <= count_scanned(500, 70_000) <= 2 * PAGE_ROWS


def test_query_plan_does_not_grow_with_upsert_count(spark, folder):
    for points in range(5):
        with folder.change() as change:
            POINTS_TABLE.upsert(
                change,
                make_df(
                    spark, [(0, points), (points + 1, points)], POINTS_TABLE.schema
                ),
            )

    result_df = POINTS_TABLE.lookup(folder.current(), spark.range(2))
    assert rows_of(result_df) == [(0, 4), (1, 0)]
    assert get_final_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("count", [0, 20, 9000])
def test_pruning_filter_keeps_all_keys_and_excludes_widest_gaps(spark, count):
    edge_case_ids = [-(2**63), 2**63 - 1, None] * bool(count)
    ids = [*edge_case_ids, *(n * 1000 + n % 2 * 10**15 for n in range(count))]
    temporal_values = date(1, 1, 1), datetime(2025, 3, 1, tzinfo=timezone.utc)
    schema = "id BIGINT, small INT, day DATE, time TIMESTAMP, name STRING"
    keys_df = make_df(
        spark, [(n, -(2**31), *temporal_values, "any") for n in ids], schema
    )
    excluded_rows = [
        (10**14, -(2**31), *temporal_values, "any"),
        (0, 7, *temporal_values, "any"),
    ]

    condition = pruning.build_pruning_filter(keys_df, keys_df.columns)

    assert keys_df.filter(condition).count() == len(ids)
    assert make_df(spark, excluded_rows, schema).filter(condition).count() == 0
