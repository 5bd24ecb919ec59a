"""From raw documents to training sequences: filter, deduplicate, sanitise and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last preserve the input schema, including any extra columns. Empty input produces
empty output.
"""

import argparse
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length

from matchmart.llm import language, packing
from matchmart.llm.corpus import read_documents
from matchmart.llm.exact_dedup import drop_exact_duplicates
from matchmart.llm.near_dedup import drop_near_duplicates
from matchmart.llm.personal_data import Sanitiser
from matchmart.llm.tasks import store
from matchmart.llm.vocabulary import tokenizer_file
from matchmart.runtime import build_session, run_with_metrics
from matchmart.sources.versions import Version, VersionedFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and drop the documents it rejects.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return language.drop_rejected(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the lowest id, nulls last."""
    return drop_near_duplicates(docs, similarity=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the words that disclose it. No rows are dropped, and null texts stay null."""
    masked_df = Sanitiser().sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. A null text encodes to just the EOS token."""
    encoder = packing.Encoder(tokenizer_file("word_bpe_49k.json"))
    return packing.layout(docs, encoder, capacity=2048, end_id=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(checkpoints: VersionedFolder, sf_dir: str) -> Version:
    """Like ``run``, but save each stage's output and row count to ``checkpoints``.

    An interrupted job resumes after its last completed stage. Adding or removing input files
    invalidates all checkpoints; files overwritten in place are not detected.
    """
    spark = checkpoints.spark
    docs = read_documents(spark, sf_dir)
    input_fingerprint = crc32("\n".join(sorted(docs.inputFiles())).encode())
    if checkpoints.current().progress.get("source") != input_fingerprint:
        with checkpoints.change(from_scratch=True) as txn:
            txn.after.progress["source"] = input_fingerprint

    for name, stage in STAGES:
        if not checkpoints.current().paths(name):
            _save_stage_result(checkpoints, name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(*checkpoints.current().paths(name))
    return checkpoints.current()


def _save_stage_result(
    checkpoints: VersionedFolder, name: str, rows: DataFrame
) -> None:
    with checkpoints.change() as txn:
        path = txn.replace(name)
        _, metrics = run_with_metrics(
            lambda df: df.write.parquet(path), rows, rows=count("*")
        )
        txn.after.progress[name] = metrics["rows"]


def main() -> None:
    """Run or resume the pipeline, and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args()
    checkpoints = VersionedFolder(build_session("corpus pipeline"), args.out)
    version = run_with_checkpoints(checkpoints, args.data)
    for name, _ in STAGES:
        print(name, version.progress[name], *version.paths(name), sep="\t")


if __name__ == "__main__":
    main()
