"""Exact deduplication of a corpus that arrives in batches.

Each batch is indexed as an immutable snapshot, with its digests stored in sorted buckets and in
sharded binary fuse filters. A new batch's digests are prefiltered against earlier snapshots, and
only the positives are joined to those snapshots' buckets. Duplicates within a batch are found by
grouping that batch alone. Texts are then compared byte for byte, but only for repeated digests.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from matchmart.llm.corpus import document_key, document_text, filter_by_keys
from matchmart.llm.fuse_filter import FuseFilter
from matchmart.llm.screening import get_probe_keys, prefilter_digests, with_shard
from matchmart.llm.tasks import Columns, map_groups, shuffle_partitions, store
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name
from matchmart.runtime import get_shared_folder
from matchmart.sources import files

WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGESTS_PER_FILTER = 1_000_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of documents and the digest index written for it by ``seal``."""

    docs: DataFrame
    entries: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def seal(cls, docs: DataFrame, folder: str) -> "Snapshot":
        """Write an index of the documents to a new folder, without copying their texts."""
        spark = docs.sparkSession
        entries = docs.select(
            document_key(), digest_of(_text_without_whitespace()).alias("digest")
        )
        entries = _materialize_to_parquet(entries, f"{folder}/entries")
        shards = max(
            shuffle_partitions(spark), math.ceil(entries.count() / DIGESTS_PER_FILTER)
        )

        buckets = entries.groupBy("digest").agg(count("*").alias("n_rows"))
        buckets = _materialize_to_parquet(
            buckets.sortWithinPartitions("digest"), f"{folder}/buckets"
        )
        probe_keys = with_shard(buckets, shards).select("shard", "probe")
        filters = map_groups(
            probe_keys, "shard", [], _build_filter, "shard INT, filter BINARY"
        )
        filters.write.parquet(f"{folder}/filters")
        files.create_text_atomically(
            spark, f"{folder}/sealed.json", json.dumps({"shards": shards})
        )
        return cls.open(docs, folder)

    @classmethod
    def open(cls, docs: DataFrame, folder: str) -> "Snapshot":
        """Load the snapshot that ``seal`` previously wrote for these documents."""
        spark = docs.sparkSession
        shards = json.loads(files.read_text(spark, f"{folder}/sealed.json"))["shards"]
        table_names = ("entries", "buckets", "filters")
        return cls(
            docs,
            *(spark.read.parquet(f"{folder}/{name}") for name in table_names),
            shards,
        )

    def known(self, digests: DataFrame) -> DataFrame:
        """Return the given ``digest`` values that exist in this snapshot."""
        positives = prefilter_digests(digests, self.filters, self.shards, FuseFilter)
        return self.buckets.join(positives, "digest", "left_semi").select("digest")

    def repeated(self) -> DataFrame:
        """Return the ``digest`` values that occur more than once within this snapshot."""
        return self.buckets.filter("n_rows > 1").select("digest")


def digest_of(text: Column) -> Column:
    """Return the SHA-256 digest of a text column as binary."""
    return unhex(sha2(text, 256))


def find_duplicates_across_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``key``, ``digest``, ``keeper`` (the retained key) and ``group_size`` for each row.

    Texts are duplicates if they differ only in ASCII whitespace. Each group retains the text with
    the most code points, breaking ties by lowest id, nulls last. Null, empty and blank texts form
    one group. Repeated rows count as duplicates, and each gets the same result.
    """
    duplicate_digests = [snapshot.repeated() for snapshot in snapshots]
    for i, earlier in enumerate(snapshots[:-1]):
        duplicate_digests.append(
            earlier.known(union_by_name(later.buckets for later in snapshots[i + 1 :]))
        )
    duplicate_digests = (
        union_by_name(duplicate_digests).distinct().withColumn("suspect", lit(True))
    )

    entries = union_by_name(snapshot.entries for snapshot in snapshots)
    entries = store(skew_join(entries, duplicate_digests, ["digest"], "left"))
    unique_rows = entries.filter("suspect IS NULL").selectExpr(
        "key", "digest", "key AS keeper", "1L AS group_size"
    )
    texts = union_by_name(
        snapshot.docs.select(document_key(), document_text()) for snapshot in snapshots
    )
    # Candidates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    candidates = entries.filter("suspect").select("key").distinct().hint("shuffle_hash")
    return unique_rows.unionByName(
        _group_by_exact_text(skew_join(texts, candidates, ["key"], "left_semi"))
    )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Split a table into ``batches`` snapshots and run ``find_duplicates_across_snapshots``."""
    batch_id = pmod(xxhash64("doc_id"), lit(batches))
    spark = docs.sparkSession
    folder = files.make_scratch_folder(spark, get_shared_folder(spark))
    return find_duplicates_across_snapshots(
        [
            Snapshot.seal(docs.filter(batch_id == n), f"{folder}/{n}")
            for n in range(batches)
        ]
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row per duplicate group with all its columns."""
    return filter_by_keys(docs, find_exact_duplicates(docs).filter("key = keeper"))


def _text_without_whitespace() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, document_text()
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _build_filter(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    keys = np.concatenate([get_probe_keys(batch) for batch in batches])
    yield [shard], [FuseFilter.build(keys).to_bytes()]


def _group_by_exact_text(texts: DataFrame) -> DataFrame:
    rows = store(
        texts.select(
            "key",
            length("text").alias("n_chars"),
            _text_without_whitespace().alias("body"),
        )
    )
    sort_key = struct(-col("n_chars"), isnull("key.doc_id"), "key")
    groups = rows.groupBy("body").agg(
        F.min(sort_key)["key"].alias("keeper"), count("*").alias("group_size")
    )
    groups = groups.withColumn("digest", digest_of(col("body")))
    return skew_join(rows, groups, ["body"]).select(
        "key", "digest", "keeper", "group_size"
    )
