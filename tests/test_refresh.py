"""Tests for the extract and transform steps and the weekly ETL job."""

import json
from pathlib import Path

import pytest

from matchmart.plans import queries, refresh
from matchmart.plans.layers import Layers
from matchmart.schemas.feeds import API_RESPONSES
from matchmart.star.warehouse import read_star, get_stored_matches
from tests.support import one_by_one
from tests.support.compare import rows_of
from tests.support.rows import (
    block,
    make_api_response,
    make_feed_rows,
    fixture,
    make_df,
    listing,
    profile,
    read_rows,
    roster,
)


@pytest.fixture
def layers(spark, tmp_path):
    return Layers.under(spark, str(tmp_path))


def make_run_responses(*fixtures, rating="7.25"):
    """Build the API responses for a run that fetched the given fixtures."""
    club_stats = block(
        1, listing(10, position="F", rating=rating), listing(11, position="G")
    )
    return [
        make_api_response("teams", [profile(name="Zoë FC")], errors={"cache": "stale"}),
        make_api_response("players/squads", [roster((10, "P. Ten", None))]),
        make_api_response("fixtures", fixtures),
        *(
            make_api_response(
                "fixtures/players", [club_stats, block(2)], f["fixture"]["id"]
            )
            for f in fixtures
        ),
    ]


def make_responses_df(spark, *runs):
    return make_df(spark, [row for run in runs for row in run], API_RESPONSES.schema)


def read_dataset_text(folder, dataset):
    files = [
        file
        for path in folder.current().paths(dataset)
        for file in Path(path).glob("part-*")
    ]
    return "".join(file.read_text("utf-8") for file in files)


def matches(layers):
    stored_df = get_stored_matches(read_star(layers.warehouse.current()))
    return rows_of(stored_df, "match_id", "result", "player_rows", "keeper_rows")


def test_weekly_refresh_matches_sequential_reference(spark, data_dir, empty_dir):
    expected = one_by_one.refresh(read_rows(data_dir, "api_responses"))
    assert rows_of(queries.weekly_refresh(spark, data_dir)) == sorted(expected)
    assert expected or data_dir == empty_dir


def test_run_is_reloaded_after_successful_retry(spark, layers):
    failed_attempt = [
        *make_run_responses()[:2],
        make_api_response("fixtures", errors={"plan": "try again"}),
    ]
    responses = make_feed_rows([*failed_attempt, *make_run_responses(fixture(1))[2:]])

    refresh.refresh(make_responses_df(spark, responses[:3]), layers)
    assert matches(layers) == []
    refresh.refresh(make_responses_df(spark, responses), layers)
    assert matches(layers) == [(1, "W", 1, 1)]
