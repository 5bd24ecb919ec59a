"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchmart.schemas.feeds import FEEDS, Feed, statistics_feed
from matchmart.sources import files


class Feeds(NamedTuple):
    """The four raw feeds with their original nested schemas, in the order of ``FEEDS``."""

    team_info: DataFrame
    squads: DataFrame
    fixtures: DataFrame
    statistics: DataFrame

    def fetched_before(self, cutoff: datetime) -> "Feeds":
        """Filter each feed to the rows fetched before ``cutoff``."""
        return Feeds._make(df.filter(col("fetched_at") < lit(cutoff)) for df in self)

    def fetched_since(self, cutoff: datetime) -> "Feeds":
        """Return the complement of ``fetched_before``, including rows with null ``fetched_at``."""
        is_before_cutoff = (col("fetched_at") < lit(cutoff)).eqNullSafe(True)
        return Feeds._make(df.filter(~is_before_cutoff) for df in self)


def _feed_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.name}.parquet"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.read.schema(schema).parquet().limit(0)


def read_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(feed.schema).parquet(_feed_path(data_dir, feed))


def read_statistics(
    spark: SparkSession, data_dir: str, metrics: Iterable[str], names: bool = False
) -> DataFrame:
    """Read the statistics feed with only the given metrics, so no others are read or shuffled."""
    return read_table(spark, data_dir, statistics_feed(metrics, names))


def read_if_present(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing."""
    table_exists = files.exists(spark, _feed_path(data_dir, feed))
    return (
        read_table(spark, data_dir, feed)
        if table_exists
        else empty_table(spark, feed.schema)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read all four feeds, treating missing ones as empty. Raise if none of them exist."""
    if not any(files.exists(spark, _feed_path(data_dir, feed)) for feed in FEEDS):
        raise FileNotFoundError(f"No feed tables in {data_dir}")
    return Feeds._make(read_if_present(spark, data_dir, feed) for feed in FEEDS)


def stream_table(
    spark: SparkSession, data_dir: str, feed: Feed, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # Streaming sources reject a single file path, but a glob matches both files and folders.
    glob_pattern = f"{data_dir}/{{{feed.name}}}.parquet"
    reader = spark.readStream.schema(feed.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(glob_pattern)
