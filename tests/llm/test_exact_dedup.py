"""Tests for exact deduplication within a batch and across snapshots."""

from matchmart.llm import definitions, exact_dedup, queries
from matchmart.llm.exact_dedup import (
    Snapshot,
    find_duplicates_across_snapshots,
    find_exact_duplicates,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    numbered,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support.compare import rows_of

RESULT_COLUMNS = ("key.doc_id", "keeper.doc_id", "group_size")


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(
        result_df, read_sample_rows(sample_dir), definitions.EXACT_DUPLICATES
    )


def test_handles_edge_case_rows(spark, as_if_large):
    rows = (
        numbered(["a b", "ab\n", "a\x0b\x0c\rb", "A b", "a\xa0b", "c d", "c\td"])
        + make_edge_case_rows()
    )

    assert rows_of(
        find_exact_duplicates(documents(spark, rows), batches=3), *RESULT_COLUMNS
    ) == [
        (None, None, 1),
        (None, 9002, 4),
        *((doc_id, 2, 3) for doc_id in (0, 1, 2)),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 2),
        (6, 5, 2),
        *((doc_id, 9002, 4) for doc_id in (9000, 9001, 9002)),
        (9003, 9003, 1),
        (9004, 9004, 1),
        *((9010, 9010, size) for size in (1, 2, 2)),
    ]


def test_resolves_hash_collisions_across_snapshots_by_comparing_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda text: text.substr(1, 1).cast("binary")
    )
    rows = numbered(["apple", "berry", "avocado", "ap ple", "cherry"])
    old_df = documents(spark, rows[:2])
    new_df = documents(spark, rows[2:])
    Snapshot.seal(old_df, f"{tmp_path}/old")
    snapshots = [
        Snapshot.open(old_df, f"{tmp_path}/old"),
        Snapshot.seal(new_df, f"{tmp_path}/new"),
    ]

    assert rows_of(snapshots[0].known(snapshots[1].buckets)) == [(b"a",)]
    assert rows_of(find_duplicates_across_snapshots(snapshots), *RESULT_COLUMNS) == [
        (0, 3, 2),
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 2),
        (4, 4, 1),
    ]
