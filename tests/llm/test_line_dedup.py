"""Tests for removing common lines, and retaining them again once deletes make them uncommon."""

from matchmart.llm import definitions, queries
from matchmart.llm.line_dedup import LineIndex, remove_common_lines
from tests.llm.support import (
    assert_matches_sql,
    documents,
    numbered,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support.compare import rows_of


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.common_lines(spark, sample_dir)
    assert_matches_sql(
        result_df, read_sample_rows(sample_dir), definitions.COMMON_LINES
    )


def test_handles_edge_case_rows(spark, as_if_large):
    texts = ["Menu\n\nÉ\nmine\nmine\n menu\r", "\tMENU\n\né", "menu"]
    rows = [*numbered(texts), (None, "no id\nmenu", None, None), *make_edge_case_rows()]
    result_df = remove_common_lines(documents(spark, rows), min_docs=2)

    assert rows_of(result_df.filter("n_dropped > 0")) == [
        (None, "no id", 2, 1),
        (0, "\nÉ\nmine\nmine", 6, 2),
        (1, "\né", 3, 1),
        (2, "", 1, 1),
    ]
    unchanged = sorted(
        (text or "", (text or "").count("\n") + 1)
        for _, text, *_ in make_edge_case_rows()
    )
    assert rows_of(result_df.filter("n_dropped = 0"), "text", "n_lines") == unchanged


def test_delete_reverts_insert(spark, tmp_path):
    long_text = "\n".join(f"line {n}" for n in range(60))
    docs_df = documents(
        spark, numbered(["a\nb\nline 7", "a", f"b\n{long_text}", long_text])
    )
    initial_df = docs_df.filter("doc_id < 2")
    added_df = docs_df.filter("doc_id >= 2")
    initial_index = LineIndex.empty(spark, min_docs=2, shards=2).insert(initial_df)
    initial_index.insert(docs_df).save(str(tmp_path))
    after_insert = LineIndex.load(spark, str(tmp_path))
    after_delete = after_insert.delete(
        added_df.union(added_df.withColumn("doc_id", added_df.doc_id + 100))
    )

    assert rows_of(after_insert.strip(docs_df), "text") == [("",)] * 4
    assert rows_of(after_delete.strip(initial_df), "text") == [("",), ("b\nline 7",)]
    assert rows_of(after_delete.counts) == rows_of(initial_index.counts)
    filter_bytes = b"".join(row.filter for row in after_delete.filters.collect())
    slots = memoryview(filter_bytes).cast("H")
    assert sum(map(bool, slots)) == 1
