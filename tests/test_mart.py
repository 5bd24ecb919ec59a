"""Tests for the mart's catalog registration, shuffle-free joins and scan pruning."""

import re

import pytest
from pyspark.sql.functions import expr

from matchmart import cli
from matchmart.plans import dashboard, queries
from matchmart.plans.layers import Layers
from matchmart.reports import players
from matchmart.reports.player_log import build_match_log
from matchmart.schemas import star
from matchmart.sources.tables import empty_table, read_feeds
from matchmart.star import mart, warehouse
from matchmart.star.build import build_star_per_club
from tests.support.compare import rows_of
from tests.support.scans import get_final_plan, count_scanned_rows

CLUBS, SEASONS, MATCHES, PLAYERS = 150, 3, 20, 11
TOTAL_MATCHES = CLUBS * SEASONS * MATCHES


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Write a three-season mart with every player listed for every match, and return its root."""
    matches_df = spark.range(TOTAL_MATCHES).selectExpr(
        f"id % {CLUBS} AS club_id",
        "id AS match_id",
        f"string(2022 + id div {CLUBS * MATCHES}) AS season",
        f"date(season || '-08-01') + int(id div {CLUBS} % {MATCHES} * 14) AS full_date",
        *(f"club_id AS {name}" for name in ("home_team_id", "away_team_id", "team_id")),
    )
    player_id_expr = (
        f"explode(sequence(club_id * 100 + 1, club_id * 100 + {PLAYERS})) AS player_id"
    )
    listings_df = matches_df.selectExpr("*", player_id_expr).withColumn(
        "full_name", expr("'P' || player_id")
    )

    def build_table(table):
        schema = ", ".join(
            ["club_id BIGINT", *(f"{f.name} {f.type}" for f in table.fields)]
        )
        df = (
            listings_df.filter("player_id % 100 = 1")
            if table is star.FACT_GK_STAT
            else listings_df
        )
        df = empty_table(spark, schema).unionByName(df, allowMissingColumns=True)
        return warehouse.to_builder_schema(table, df).distinct()

    root = str(tmp_path_factory.mktemp("it's a lake"))
    star_tables = {table: build_table(table) for table in star.TABLES}
    mart.write_mart(star_tables, Layers.under(spark, root).mart, "football")
    return root


@pytest.fixture
def tables(spark, lake):
    return mart.open_star(Layers.under(spark, lake).mart.current())


def test_tables_are_queryable_in_original_and_newly_registered_databases(spark, lake):
    mart.register_tables(Layers.under(spark, lake).mart.current(), "another_catalog")
    for database in ("football", "another_catalog"):
        assert all(
            spark.catalog.tableExists(f"{database}.{table.name}")
            for table in star.TABLES
        )
        count_df = spark.sql(f"SELECT count(*) FROM {database}.fact_player_stat")
        assert count_df.first()[0] == TOTAL_MATCHES * PLAYERS


@pytest.mark.parametrize(
    "fact", [star.FACT_PLAYER_STAT, star.FACT_GK_STAT], ids=lambda t: t.name
)
def test_fact_to_player_join_needs_no_shuffle_or_broadcast(tables, fact):
    joined_df = mart.join_players(tables[fact], tables[star.DIM_PLAYER].drop("team_id"))
    assert "SortMergeJoin" in get_final_plan(
        joined_df
    ) and "Exchange" not in get_final_plan(joined_df)
    assert (
        joined_df.filter("full_name = 'P' || player_id").count() == tables[fact].count()
    )


def test_scoring_totals_shuffle_only_after_join(tables):
    totals_df = players.scoring_totals(
        tables[star.FACT_PLAYER_STAT], tables[star.DIM_PLAYER]
    )
    plan = get_final_plan(totals_df)
    assert re.findall("Exchange|SortMergeJoin", plan)[:2] == [
        "Exchange",
        "SortMergeJoin",
    ]


def test_season_filter_uses_dynamic_partition_pruning(tables, as_if_large):
    matches_df = dashboard.build_named_matches(tables, "2023")
    assert (
        count_scanned_rows(matches_df)["fact_match"]
        == matches_df.count()
        == TOTAL_MATCHES // SEASONS
    )
    assert "dynamicpruning" in get_final_plan(matches_df)


def test_warehouse_scan_skips_pages_of_other_seasons(tables, folder, as_if_large):
    matches_df = dashboard.build_named_matches(
        warehouse.read_star(warehouse.mirror(tables, folder)), "2023"
    )
    assert (
        TOTAL_MATCHES // SEASONS
        == matches_df.count()
        <= count_scanned_rows(matches_df)["fact_match"]
    )
    assert count_scanned_rows(matches_df)["fact_match"] < 0.6 * TOTAL_MATCHES


@pytest.mark.parametrize(
    ("request_for", "most_read"),
    [
        ({"club_id": 70}, 0.3),
        ({"season": "2024"}, 1 / 3),
        ({"match_id": 4321}, 1 / 3),
        ({"player_id": 7001}, 0.1),
        ({"season": "2022", "player_id": 7002}, 0.05),
        ({"match_id": -1}, 0),
    ],
    ids=str,
)
def test_filtered_match_log_returns_matching_rows_and_prunes_scan(
    spark, lake, tables, request_for, most_read
):
    # The feed path does not exist, so the result can only come from the stored tables.
    actual_df = queries.player_match_log(spark, f"{lake}/no feeds", lake, **request_for)

    expected_df = build_match_log(tables).filter(
        " AND ".join(f"{k} = {v!r}" for k, v in request_for.items())
    )
    assert rows_of(actual_df) == rows_of(expected_df)
    assert (
        count_scanned_rows(actual_df.select("*"))["fact_player_stat"]
        <= most_read * TOTAL_MATCHES * PLAYERS
    )


def test_match_log_is_identical_across_warehouse_mart_and_hot_key_mart(
    spark, messy_dir, tmp_path
):
    layers = Layers.under(spark, str(tmp_path))
    star_tables = build_star_per_club(read_feeds(spark, messy_dir))
    sorted_counts = rows_of(
        star_tables[star.FACT_PLAYER_STAT].groupBy("club_id", "player_id").count(),
        "count",
    )
    hot_key_mart = mart.open_star(
        mart.write_mart(star_tables, layers.mart, busy_rows=sorted_counts[0][0])
    )
    assert rows_of(
        hot_key_mart[star.FACT_PLAYER_STAT].select(mart.HOT_KEY_COLUMN).distinct()
    ) == [(False,), (True,)]

    warehouse.mirror(star_tables, layers.warehouse)
    cli.main(["player-log", "--root", str(tmp_path), "--save", f"{tmp_path}/direct"])
    cli.main(["mart", "--root", str(tmp_path)])
    cli.main(
        [
            "player-log",
            "--root",
            str(tmp_path),
            "--from-mart",
            "--save",
            f"{tmp_path}/copied",
        ]
    )

    logs = [
        rows_of(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("direct", "copied")
    ]
    assert logs[0] == logs[1] == rows_of(build_match_log(hot_key_mart))
