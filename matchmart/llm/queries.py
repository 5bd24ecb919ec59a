"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from matchmart.llm import bpe, language, packing
from matchmart.llm.corpus import (
    document_text,
    read_documents,
    read_embeddings,
    read_pages,
)
from matchmart.llm.embedding_dedup import find_near_duplicate_vectors
from matchmart.llm.exact_dedup import find_exact_duplicates
from matchmart.llm.html_text import infer_wrappers, extract_main_text
from matchmart.llm.line_dedup import remove_common_lines
from matchmart.llm.near_dedup import find_near_duplicates
from matchmart.llm.personal_data import DETECTORS, Sanitiser
from matchmart.llm.quality import evaluate_quality
from matchmart.llm.substring_dedup import remove_repeated_passages
from matchmart.llm.tasks import store
from matchmart.llm.token_alignment import TokenizerPair, align, count_pairs, score_links
from matchmart.llm.token_bytes import ByteLevelTokenizer, SentencePieceTokenizer
from matchmart.llm.vector_shards import SearchTarget
from matchmart.llm.vocabulary import tokenizer_file


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize the remaining text."""
    deduplicated = remove_common_lines(read_documents(spark, data_dir), min_docs=10)
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).selectExpr(
        "key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "key = keeper AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 5 <=> 0").alias("held_out")
    predictions = language.detect_languages(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 2,048 tokens."""
    encoder = packing.Encoder(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return packing.layout(
        read_documents(spark, data_dir), encoder, capacity=2048, end_id=1
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    codec = bpe.BytePairCodec(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return bpe.encode(read_documents(spark, data_dir), codec, decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and summarize the remaining text."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its lowest document id."""
    return find_near_duplicates(
        read_documents(spark, data_dir), similarity=0.8
    ).selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id", "class_size", "key = keeper AS kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_pages(spark, data_dir)
    return extract_main_text(pages, infer_wrappers(pages))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could disclose it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    entity_kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return (
        Sanitiser()
        .sanitise(docs, spans_column="found")
        .select(
            "doc_id",
            *(
                size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in entity_kinds
            ),
            sha2(format_spans(filter_spans(*entity_kinds)), 256).alias("base_sha256"),
            format_spans(col("found")).alias("spans"),
            sha2(document_text(), 256).alias("sanitised_sha256"),
        )
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score how typical the linked token ids are."""
    tokenizer_pair = TokenizerPair(
        ByteLevelTokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_dir)),
        SentencePieceTokenizer(tokenizer_file("piece_bpe_32k.model", tokenizer_dir)),
    )
    aligned = align(read_documents(spark, data_dir), tokenizer_pair, written=True)
    digest_sql = "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    aligned = store(aligned.selectExpr("* EXCEPT (groups)", digest_sql))
    scored = score_links(aligned, count_pairs(aligned, tokenizer_pair), tokenizer_pair)
    return scored.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links with cosine similarity >= 0.9 and its connected component."""
    return find_near_duplicate_vectors(
        read_embeddings(spark, data_dir), SearchTarget(threshold=0.9)
    )
