"""Incremental, reversible removal of lines that many documents share.

A table tracks the exact number of documents containing each line. Sharded cuckoo filters hold the
lines whose count has reached the threshold: a line is added when inserts raise its count to the
threshold, and removed when deletes drop it below. Texts are never modified in place, so deleting
documents restores any lines that are no longer common.

Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then identified by a 128-bit
BLAKE2 digest. Blank lines are never counted or removed.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from matchmart.llm.corpus import KEY_TYPE, document_key, document_text
from matchmart.llm.cuckoo_filter import CuckooFilter
from matchmart.llm.screening import get_probe_keys, prefilter_digests, with_shard
from matchmart.llm.tasks import Columns, map_groups, map_rows, shuffle_partitions, store
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import first_per_group, union_by_name
from matchmart.sources import files
from matchmart.sources.tables import empty_table

_TABLE_SCHEMAS = {
    "members": f"key {KEY_TYPE}, digests ARRAY<BINARY>",
    "counts": "digest BINARY, n_docs BIGINT",
    "filters": "shard INT, filter BINARY",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Each update returns a new index.

    Rows with the same id (including null) and the same text count as one document.
    """

    members: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 10, shards: int = 0
    ) -> "LineIndex":
        """Create an empty index in which a line is common once ``min_docs`` documents contain it.

        Each task holds one shard's common lines. The default is one shard per shuffle partition.
        """
        tables = (empty_table(spark, schema) for schema in _TABLE_SCHEMAS.values())
        return cls(*tables, min_docs, shards or shuffle_partitions(spark))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by ``save``."""
        settings = json.loads(files.read_text(spark, f"{folder}/index.json"))
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLE_SCHEMAS),
            **settings,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder so that it outlives the Spark application."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = json.dumps({"min_docs": self.min_docs, "shards": self.shards})
        files.create_text_atomically(
            self.counts.sparkSession, f"{folder}/index.json", settings
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with these documents added. Already indexed documents are ignored."""
        new_docs = first_per_group(_line_digests(docs), ["key"], ["key"])
        new_docs = store(new_docs.join(self.members, "key", "left_anti"))
        return self._recounted(self.members.unionByName(new_docs), new_docs, +1)

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Return a new index without the given ``doc_id`` values. Unknown ids are ignored."""
        ids = ids.select("doc_id").distinct()
        join_condition = expr("key.doc_id <=> doc_id")
        remaining_docs = store(self.members.join(ids, join_condition, "left_anti"))
        return self._recounted(
            remaining_docs, self.members.join(ids, join_condition, "left_semi"), -1
        )

    def common(self, digests: DataFrame) -> DataFrame:
        """Return the ``digest`` values that pass the filters and have an exact count >= ``min_docs``."""
        positives = prefilter_digests(digests, self.filters, self.shards, CuckooFilter)
        common_counts = self.counts.filter(col("n_docs") >= self.min_docs)
        return positives.join(common_counts, "digest", "left_semi")

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove common lines, returning ``doc_id``, ``text``, ``n_lines``, ``n_dropped`` per row.

        The rows need not be in the index. A null or empty text counts as one empty line.
        """
        lines = store(_line_digests(docs))
        lines = lines.selectExpr(
            "key", "posexplode(digests) AS (line, digest)"
        ).dropna()
        dropped = skew_join(lines, store(self.common(lines)), ["digest"], "left_semi")
        dropped = store(
            dropped.groupBy("key").agg(collect_set("line").alias("dropped"))
        )

        texts = skew_join(
            docs.select(document_key(), document_text()), dropped, ["key"], "left"
        )
        texts = texts.selectExpr(
            "key.doc_id",
            r"split(text, '\n') AS lines",
            "coalesce(dropped, array()) AS dropped",
        )
        retained_indices = "array_except(sequence(0, size(lines) - 1), dropped)"
        return texts.selectExpr(
            "doc_id",
            rf"array_join(transform({retained_indices}, line -> lines[line]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
        )

    def _recounted(
        self, members: DataFrame, changed_docs: DataFrame, sign: int
    ) -> "LineIndex":
        deltas = changed_docs.selectExpr(
            "explode(array_distinct(array_compact(digests))) AS digest",
            "0L AS before",
            f"{sign}L AS n_docs",
        )
        counts = union_by_name(
            [self.counts.withColumn("before", col("n_docs")), deltas]
        )
        counts = store(
            counts.groupBy("digest").agg(
                *(F.sum(name).alias(name) for name in ("before", "n_docs"))
            )
        )
        line_states = with_shard(counts, self.shards).select(
            "shard",
            "probe",
            (col("before") >= self.min_docs).alias("was_common"),
            (col("n_docs") >= self.min_docs).alias("is_common"),
        )
        rows = union_by_name(
            [self.filters, line_states.filter("was_common OR is_common")]
        )
        filters = store(
            map_groups(
                rows, "shard", ["probe"], _update_filter, _TABLE_SCHEMAS["filters"]
            )
        )
        counts = counts.filter("n_docs > 0").drop("before")
        return replace(self, members=members, counts=counts, filters=filters)


def remove_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Index the documents and remove the lines that appear in at least ``min_docs`` of them."""
    return LineIndex.empty(docs.sparkSession, min_docs).insert(docs).strip(docs)


def _line_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the ``digests`` of its lines, with null for blank lines."""

    def hash_lines(key: dict, text: bytes) -> Iterator[tuple]:
        lines = (line.strip() for line in text.lower().split(b"\n"))
        yield key, [
            blake2b(line, digest_size=16).digest() if line else None for line in lines
        ]

    texts = docs.select(document_key(), document_text().cast("binary"))
    return map_rows(texts, hash_lines, _TABLE_SCHEMAS["members"])


def _update_filter(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Apply a shard's changes to its filter, building it from the counts if missing or full."""
    rows = pa.Table.from_batches(batches)
    serialized = rows["filter"].drop_null()
    lines = rows.filter(rows["filter"].is_null())
    keys = get_probe_keys(lines)
    was_common = lines["was_common"].to_numpy()
    is_common = lines["is_common"].to_numpy()

    shard_filter = (
        CuckooFilter.from_bytes(serialized[0].as_py())
        if serialized
        else CuckooFilter.build(keys[was_common])
    )
    shard_filter.remove(keys[was_common & ~is_common])
    if not shard_filter.add(keys[is_common & ~was_common]):
        shard_filter = CuckooFilter.build(keys[is_common])
    yield [shard], [shard_filter.to_bytes()]
