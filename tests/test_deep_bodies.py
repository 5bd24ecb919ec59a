"""Test parsing of synthetic API response bodies nested beyond parser depth limits."""

import json
import random
from matchmart.feeds.drift import parse_deep_json
from matchmart.streaming.queries import stream_land_responses


def make_nested_json(inner_json, depth=1100):
    return '[{"k":' * (depth // 2) + inner_json + "}]" * (depth // 2)


def is_valid_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_parses_json_nested_beyond_python_recursion_limit():
    inner_json = '{"a": 1, "\\u0061": [-1.5e3, "\\"]\\\\", null, true, {}]}'
    value = parse_deep_json(make_nested_json(inner_json, depth=200_000))
    for _ in range(100_000):
        value = value[0]["k"]
    assert value == json.loads(inner_json)
