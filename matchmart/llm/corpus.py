"""Corpus table readers and the join key that identifies a document.

A documents table has ``doc_id`` and ``text`` columns. Operators select the columns they need before
adding new ones, so extra input columns cannot cause name collisions. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from matchmart.operators.picking import first_per_group

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def document_id() -> Column:
    """Return ``doc_id`` cast to ``bigint``."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return the document join key. Unlike ``doc_id``, it is never null and identifies one text."""
    return struct(document_id(), xxhash64(document_text()).alias("text_hash")).alias(
        "key"
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all columns of the documents whose ``key`` is in ``keys``, deduplicated by key."""
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    deduplicated_df = first_per_group(keyed_df, ["key"], ["key"])
    return deduplicated_df.join(keys.select("key"), "key", "left_semi").select("row.*")
