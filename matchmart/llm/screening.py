"""Prefilter digests against membership filters stored in a table with one row per shard.

The total filter size grows with the corpus, so filters are never broadcast. Instead, digests are
shuffled by shard and checked against that shard's filter.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, pmod, xxhash64

from matchmart.llm.tasks import Columns, map_groups
from matchmart.operators.picking import union_by_name


class MembershipFilter(Protocol):
    """A probabilistic set of 64-bit keys that allows false positives but no false negatives."""

    @classmethod
    def from_bytes(cls, data: bytes) -> "MembershipFilter":
        """Deserialize a filter from bytes."""

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""


def with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add each ``digest``'s ``shard`` and the 64-bit ``probe`` key used for filter lookups."""
    shard = pmod(F.hash("digest"), lit(n_shards))
    return df.withColumns({"shard": shard, "probe": xxhash64("digest")})


def get_probe_keys(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``probe`` column as an unsigned 64-bit array."""
    return batch["probe"].to_numpy().view(np.uint64)


def prefilter_digests(
    digests: DataFrame,
    filters: DataFrame,
    n_shards: int,
    filter_cls: type[MembershipFilter],
) -> DataFrame:
    """Return the distinct ``digest`` values that may be present in their shard's ``filter``."""

    def probe_shard(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_filter = None
        for batch in batches:
            if batch["filter"][0].is_valid:
                shard_filter = filter_cls.from_bytes(batch["filter"][0].as_py())
                batch = batch[1:]
            if shard_filter is not None:
                yield [
                    batch["digest"].filter(shard_filter.contains(get_probe_keys(batch)))
                ]

    rows = union_by_name(
        [filters, with_shard(digests.select("digest").distinct(), n_shards)]
    )
    return map_groups(rows, "shard", [isnull("filter")], probe_shard, "digest BINARY")
