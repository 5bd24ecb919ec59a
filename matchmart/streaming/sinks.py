"""Streaming sinks that write to a directory with exactly-once semantics.

The checkpoint is stored in the same directory as the output, so the two stay in sync. Each call
processes all available input and then returns; the next call resumes from the checkpoint.

Some runs arrive months late and none may be dropped, so no stream has a watermark. State is
therefore kept on disk, in RocksDB, unless the session configures another state store.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matchmart.runtime import get_state_partition_count
from matchmart.sources.versions import Transaction, VersionedFolder

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LAST_BATCH_KEY = "stream_batch"
_STREAM_START_LOCK = threading.Lock()


def append_to_parquet(stream: DataFrame, output_dir: str, *partition_by: str) -> None:
    """Append the stream's rows to a Parquet table, readable with ``read_appended_rows``."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/rows")
    _run_stream(stream.sparkSession, writer.partitionBy(*partition_by), output_dir)


def read_appended_rows(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the rows of all micro-batches committed by ``append_to_parquet``."""
    return spark.read.schema(schema).parquet(f"{output_dir}/rows")


def apply_batches(
    stream: DataFrame,
    folder: VersionedFolder,
    batch_fn: Callable[[Transaction, DataFrame], None],
) -> None:
    """Run ``batch_fn`` on each micro-batch of new or updated rows, committing one version each."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with folder.change() as txn:
            if batch_id > txn.before.progress.get(_LAST_BATCH_KEY, -1):
                batch_fn(txn, batch)
                txn.after.progress[_LAST_BATCH_KEY] = batch_id
            else:
                # Already committed before a restart, but must still run to update the state store.
                batch.write.format("noop").mode("append").save()

    _run_stream(
        folder.spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder.root,
    )


def _run_stream(spark: SparkSession, writer: DataStreamWriter, output_dir: str) -> None:
    writer = writer.option("checkpointLocation", f"{output_dir}/_checkpoint").trigger(
        availableNow=True
    )
    with _apply_stream_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset session configs. A stream copies them when it starts."""
    defaults = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark)),
    }
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
