"""Integration tests for chained pipeline stages and for every query on empty tables."""

import inspect
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from matchmart.llm import queries
from matchmart.llm.tasks import store
from tests.llm.support import (
    SCHEMA,
    documents,
    numbered,
    make_edge_case_rows,
    make_random_text,
)
from tests.support.rows import make_df

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_documents")
    make_df(spark, [], f"{SCHEMA}, n_chars BIGINT").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pages_df = make_df(spark, [], "page_id BIGINT, url STRING, html STRING")
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    embeddings_df = make_df(spark, [], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


def test_each_stage_drops_or_modifies_only_expected_rows(spark):
    texts = [make_random_text(n, 120) for n in range(30)]
    # The name and email address are synthetic.
    texts += [
        f"{texts[0]} ",
        f"{texts[1]} more",
        f"{make_random_text(50, 60)} Quentin a@b.example",
    ]
    unknown_language_rows = [(33, make_random_text(0, 80, "αβγ"), None, None)]
    docs_df = documents(
        spark,
        numbered(texts)
        + unknown_language_rows
        + make_edge_case_rows()[:3]
        + make_edge_case_rows()[4:],
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    dropped_ids = {
        "language_id": [33, 9000, 9001, 9002, None],
        "exact_dedup": [0, 9010],
        "near_dedup": [31],
        "pii": [],
    }

    def count_by_doc_id(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert count_by_doc_id(docs_df) + Counter(dropped_ids[name]) == count_by_doc_id(
            input_df
        )

    # Every text has its own unique lowercase words, so only the name is treated as
    # identifying the owner of the email address.
    masked_text = f"{make_random_text(50, 60)} [REMOVED] [EMAIL]"
    assert docs_df.exceptAll(input_df).select("text", "n_chars").collect() == [
        (masked_text, len(masked_text))
    ]
    assert count_by_doc_id(
        pack_stage(spark, docs_df, "").filter("start = 0")
    ) == count_by_doc_id(docs_df)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("exact_dedup", 6), ("near_dedup", 6), ("pii", 10), ("packing", 10)],
)
def test_downstream_stages_handle_edge_case_rows(spark, name, rows_left):
    docs_df = documents(spark, make_edge_case_rows(long_words=300))
    assert dict(corpus_pipeline.STAGES)[name](spark, docs_df, "").count() == rows_left


def test_failed_run_resumes_from_last_checkpoint(spark, folder, tmp_path, monkeypatch):
    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(doc_id)
            if stage_calls == [0, 1]:
                return docs_df.filter("raise_error('stopped') IS NULL")
            return docs_df.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    stage_calls = []
    input_df = make_df(spark, numbered(["a", "b", "c"]), SCHEMA)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(folder, str(tmp_path))

    for _ in range(2):
        checkpoint = corpus_pipeline.run_with_checkpoints(folder, str(tmp_path))
        assert stage_calls == [0, 1, 1]
        assert checkpoint.table("without_1", "doc_id BIGINT").collect() == [(2,)]

    input_df.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    checkpoint = corpus_pipeline.run_with_checkpoints(folder, str(tmp_path))
    assert (checkpoint.progress["without_0"], checkpoint.progress["without_1"]) == (
        4,
        2,
    )
