"""Tests for lossless round trips and atomic commits of files and tables."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from matchmart import runtime
from matchmart.schemas.feeds import FETCH_SCHEMA, SQUADS, STAGED_CSV
from matchmart.schemas.star import DIM_VENUE
from matchmart.sources import csv_files, json_files, keyed
from matchmart.sources.tables import read_feeds
from tests.support.compare import rows_of
from tests.support.rows import (
    add_input_file,
    make_feed_rows,
    fixture,
    make_df,
    make_staged_csv_lines,
    roster,
)

# Synthetic strings that exercise edge cases in CSV and JSON handling.
EDGE_CASE_STRINGS = [
    'a,"b"',
    '"',
    "x\ny",
    "x\r\ny",
    "x\r",
    " pad ",
    " ",
    "N/A",
    "null",
    "a\\",
    '\\"',
    "#a",
]
EDGE_CASE_STRINGS += ["Zoë", "😀", "\t", "﻿a", "a\x00b"]

SCORES_TABLE = keyed.KeyedTable("scores", "team STRING, points INT", ("team",))


def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path):
    venues = [
        {"venue_id": 2**62 + 1, "venue_name": text, "city": text}
        for text in EDGE_CASE_STRINGS + [""]
    ]
    schema = (
        f"{FETCH_SCHEMA}, venue_id BIGINT, venue_name STRING, city STRING, capacity INT"
    )
    csv_files.write_table(
        make_df(spark, make_feed_rows(venues), schema), DIM_VENUE, f"{tmp_path}/csv"
    )

    loaded_df = csv_files.read_table(spark, DIM_VENUE, [f"{tmp_path}/csv"])
    actual = rows_of(csv_files.to_records(loaded_df, DIM_VENUE), "ord", "fields")
    assert [fields for _, fields in actual] == [
        (str(2**62 + 1), text, text, None) for text in EDGE_CASE_STRINGS + [None]
    ]


def test_staged_csv_lines_require_expected_field_count(spark):
    lines = ['1,"a, ""b""\nc", d ,', "1,a,b", "1,a,b,2,", "", ",,,"]
    staged_df = make_df(
        spark,
        make_feed_rows(make_staged_csv_lines(dim_venue=lines, notes=["1"])),
        STAGED_CSV.schema,
    )
    actual = [
        fields
        for _, fields in rows_of(csv_files.parse_lines(staged_df), "ord", "fields")
    ]
    assert actual == [("1", 'a, "b"\nc', " d ", None), None, None, None, (None,) * 4]


@pytest.fixture
def squads(spark):
    rosters = [roster((2**63 - 1, text, None)) for text in EDGE_CASE_STRINGS + [""]]
    rosters += [
        roster(),
        {"team": None, "players": None},
        {"team": {}, "players": [None]},
    ]
    return make_df(spark, make_feed_rows(rosters), SQUADS.schema)


def test_json_lines_round_trip_is_lossless(spark, squads, tmp_path):
    json_files.write_lines(squads, f"{tmp_path}/json")
    loaded_df = json_files.read_lines(spark, [f"{tmp_path}/json"], SQUADS.schema)
    assert loaded_df.sort("ord").collect() == squads.sort("ord").collect()


def test_json_arrays_are_chunked_indented_ordered_and_lossless(spark, squads, tmp_path):
    json_files.write_arrays(squads, f"{tmp_path}/json", ["ord"], rows_per_file=4)

    file_contents = [
        path.read_text("utf-8") for path in (tmp_path / "json").glob("part-*")
    ]
    assert max(len(json.loads(text)) for text in file_contents) == 4
    assert all(text.startswith('[\n  {\n    "ord"') for text in file_contents)
    assert any("Zoë" in text for text in file_contents) and any(
        "😀" in text for text in file_contents
    )

    loaded_df = json_files.read_arrays(spark, [f"{tmp_path}/json"], SQUADS.schema)
    assert (
        loaded_df.select(squads.columns).sort("ord").collect()
        == squads.sort("ord").collect()
    )
    file_offsets_df = loaded_df.selectExpr(
        "source_file", "ord - element_index"
    ).distinct()
    assert file_offsets_df.count() == len(file_contents)


def test_missing_or_empty_array_file_returns_empty_df_with_schema(spark, tmp_path):
    (tmp_path / "empty.json").write_text("[]")
    for name in ("empty.json", "missing.json"):
        df = json_files.read_arrays(spark, [f"{tmp_path}/{name}"], "id BIGINT")
        assert df.collect() == [] and df.dtypes[-1] == ("id", "bigint")


# Synthetic, deliberately malformed documents.
@pytest.mark.parametrize(
    "text", ['[{"id": 1}', '[{"id": 1}]]', '[{"id": "x"}]', "{}", "null", " "]
)
def test_malformed_array_file_raises(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(PySparkException, match="Malformed JSON array file"):
        json_files.read_arrays(spark, [f"{tmp_path}/bad.json"], "id BIGINT").collect()


def test_missing_feed_is_empty_but_directory_without_feeds_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feeds(spark, str(tmp_path))
    add_input_file(tmp_path, "fixtures", make_feed_rows([fixture(1)]))
    assert [feed_df.count() for feed_df in read_feeds(spark, str(tmp_path))] == [
        0,
        0,
        1,
        0,
    ]


def _upsert(folder, *rows):
    with folder.change() as txn:
        SCORES_TABLE.upsert(txn, make_df(folder.spark, rows, SCORES_TABLE.schema))


def test_failed_transaction_is_not_visible(spark, folder):
    _upsert(folder, ("a", 1))
    with pytest.raises(InterruptedError), folder.change() as txn:
        SCORES_TABLE.upsert(txn, make_df(spark, [("a", 2)], SCORES_TABLE.schema))
        raise InterruptedError
    assert rows_of(SCORES_TABLE.read(folder.current())) == [("a", 1)]


def test_concurrent_write_conflict_fails_later_commit(spark, folder):
    with pytest.raises(FileExistsError), folder.change() as txn:
        SCORES_TABLE.upsert(txn, make_df(spark, [("slow", 1)], SCORES_TABLE.schema))
        _upsert(folder, ("fast", 1))
    assert rows_of(SCORES_TABLE.read(folder.current())) == [("fast", 1)]


def test_compaction_preserves_upserts(spark, folder):
    _upsert(folder, ("kept", 0), (None, 0))
    first_snapshot = folder.current()
    for points in range(1, 6):
        _upsert(folder, (None, points), (f"team {points % 2}", points))
    expected = [(None, 5), ("kept", 0), ("team 0", 4), ("team 1", 5)]

    assert len(folder.current().paths("scores")) == 6
    assert rows_of(SCORES_TABLE.read(folder.current())) == expected
    keys_df = make_df(spark, [(None,), ("kept",), ("unknown",)], "team STRING")
    assert rows_of(SCORES_TABLE.lookup(folder.current(), keys_df)) == expected[:2]

    keyed.compact(folder, [SCORES_TABLE])
    assert len(folder.current().paths("scores")) == 1
    assert rows_of(SCORES_TABLE.read(folder.current())) == expected
    assert rows_of(SCORES_TABLE.lookup(folder.current(), keys_df)) == expected[:2]
    assert rows_of(SCORES_TABLE.read(first_snapshot)) == [(None, 0), ("kept", 0)]


def test_upsert_does_not_rewrite_existing_rows(spark, folder):
    _upsert(folder, *((f"team {n}", n) for n in range(20_000)))
    for points in range(12):
        previous_snapshot = folder.current()
        _upsert(folder, (f"team {points}", -1))
        assert folder.current().paths("scores")[:-1] == previous_snapshot.paths(
            "scores"
        )
        assert SCORES_TABLE.read(folder.current().since(previous_snapshot)).count() == 1

    assert SCORES_TABLE.read(folder.current()).filter("points < 12").count() == 12
    assert SCORES_TABLE.read(folder.current()).filter("points = -1").count() == 12


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(runtime.get_shared_folder(spark).removeprefix("file:"))
    spooled_df = runtime.spool(spark.range(3))
    assert all(
        Path(f.removeprefix("file://")).is_relative_to(shared_dir)
        for f in spooled_df.inputFiles()
    )
    assert rows_of(spooled_df) == [(0,), (1,), (2,)]
