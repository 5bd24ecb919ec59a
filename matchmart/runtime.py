"""Spark session setup and helpers for materializing intermediate results on shared storage.

Lineage is only truncated by writing to ``spark.checkpoint.dir``, so losing an executor only
requires retrying its tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchmart.sources import files

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading seven tables overflows the default codegen cache of 100 classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default config, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    The override also applies to queries that other threads start in the same session.
    """
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def fixed_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily fix the shuffle partition count and disable adaptive query execution (AQE).

    This is required for a checkpoint to preserve its partitioning and sort order, which lets later
    joins skip the shuffle and sort. Skewed keys must be split beforehand.
    """
    with (
        changed_setting(spark, "spark.sql.adaptive.enabled", "false"),
        changed_setting(spark, "spark.sql.shuffle.partitions", str(partitions)),
    ):
        yield


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each query's shuffle files as soon as the query ends."""
    with changed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let tasks write to up to ``folders`` partition directories without sorting."""
    with changed_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders + 1)
    ):
        yield


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as they do with ``local[n]``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Default the workers' ``PYTHONPATH`` to the library in local mode. Clusters use ``--py-files``."""
    if is_local_mode(spark):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[1])
        )


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count to use for state whose partitioning is fixed once created.

    Each partition has its own files, so local mode defaults to one per core instead of 200.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if is_local_mode(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    action: Callable[[DataFrame], R], rows: DataFrame, /, **metrics: Column
) -> tuple[R, dict[str, Any]]:
    """Run an action on ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return action(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with the observed values of ``metrics``."""
    return run_with_metrics(checkpoint, rows, **metrics)


def spool(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit.

    Unlike a checkpoint, the table supports column and partition pruning and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = f"{files.make_scratch_folder(spark, get_shared_folder(spark))}/rows"
    rows.write.partitionBy(*partition_by).parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to a few items, one thread each, so their Spark jobs run concurrently."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
