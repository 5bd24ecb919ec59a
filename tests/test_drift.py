"""Tests for schema drift by JSON path and type. All bodies, valid or malformed, are synthetic."""

from matchmart.feeds.queries import response_schema_drift
from tests.support.compare import rows_of
from tests.support.rows import (
    make_api_response,
    get_fetch_time,
    make_feed_rows,
    write_tables,
)


def test_counts_each_value_in_valid_responses_once(spark, tmp_path):
    nested_body = '{"a": [1, 2.5, null], "\\u0062": "1", "b": {"c": true}}'
    first_run = make_feed_rows([make_api_response("teams", body=nested_body)])
    bodies = ['{"a": ["1"], "b": null}', '{"x": 1', "[]", None]
    second_run = [make_api_response("teams", body=body) for body in bodies]
    second_run = make_feed_rows(
        [
            *second_run,
            make_api_response("teams", status=500),
            make_api_response("status", body="{}"),
        ],
        run=2,
    )

    drift_df = response_schema_drift(
        spark, write_tables(tmp_path, api_responses=first_run * 2 + second_run)
    )

    first_fetch = get_fetch_time(1)
    second_fetch = get_fetch_time(2)
    assert rows_of(drift_df) == [
        ("status", "$", "object", 1, 1, second_fetch, second_fetch, False),
        ("teams", "$", "object", 2, 2, first_fetch, second_fetch, False),
        ("teams", "$.a", "array", 2, 2, first_fetch, second_fetch, False),
        ("teams", "$.a[]", "null", 1, 1, first_fetch, first_fetch, True),
        ("teams", "$.a[]", "number", 2, 1, first_fetch, first_fetch, True),
        ("teams", "$.a[]", "string", 1, 1, second_fetch, second_fetch, True),
        ("teams", "$.b", "null", 1, 1, second_fetch, second_fetch, False),
        ("teams", "$.b", "object", 1, 1, first_fetch, first_fetch, False),
        ("teams", "$.b.c", "boolean", 1, 1, first_fetch, first_fetch, False),
    ]


def test_empty_response_log_returns_no_paths(spark, empty_dir):
    assert response_schema_drift(spark, empty_dir).collect() == []
