"""Run Python functions over size-bounded Arrow batches and materialize intermediate DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchmart.runtime import freeing_shuffles, configure_worker_pythonpath, spool

BATCH_BYTES = 2**21
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Output of a batch function: one list or array per column of the schema.
Columns = Sequence[Sequence]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The setting is not restored, because DataFrames are lazy and use the session configuration in
    effect at execution time.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, BATCH_BYTES)
    configure_worker_pythonpath(spark)


def store(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared directory with ``spool``; free upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return spool(rows)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of rows containing roughly ``size`` bytes of text each."""
    return _map_partitions(
        rows, lambda batches: map(func, _split_by_size(batches, size)), schema
    )


def map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(*(output_row for row in values(batch) for output_row in func(*row)))
        )

    return map_batches(rows, process_batch, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[[object, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    spread: bool = False,
) -> DataFrame:
    """Call ``func`` with each non-null ``key`` and an iterator of its rows, sorted by ``order_by``.

    ``spread`` stops Spark from coalescing small partitions, for work that is compute-heavy relative
    to its input size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs = (
            run
            for batch in _split_by_size(batches, BATCH_BYTES)
            for run in _split_by_key(batch, key)
        )
        for key_value, group in groupby(runs, lambda run: run[key][0].as_py()):
            yield from func(key_value, group)

    partition_args = [shuffle_partitions(rows.sparkSession)] if spread else []
    partitioned = rows.repartition(*partition_args, key)
    return _map_partitions(
        partitioned.sortWithinPartitions(key, *order_by), process_partition, schema
    )


def values(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the batch's rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def _map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    configure_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in filter(len, func(batches)):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _split_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_sizes = np.full(len(batch), 8 * batch.num_columns, np.int64)
        for column in batch.columns:
            if column.type in (pa.string(), pa.binary()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from _split_batch(
            batch, np.diff((np.cumsum(row_sizes) - row_sizes) // size)
        )


def _split_by_key(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    return _split_batch(
        batch, np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    )


def _split_batch(
    batch: pa.RecordBatch, split_after: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [0, *(np.flatnonzero(split_after) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(bounds))
