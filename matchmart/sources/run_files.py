"""Read a single run that an external tool exported as plain files, without fetch metadata."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from matchmart.operators.picking import union_by_name
from matchmart.schemas.feeds import FEEDS, FIXTURES, SQUADS, STATISTICS, TEAM_INFO, Feed
from matchmart.schemas.star import TABLES, Table
from matchmart.sources import csv_files, json_files
from matchmart.sources.tables import Feeds

# Conventional file name for each feed.
_ARRAY_FILES = {
    TEAM_INFO: "team_info.json",
    SQUADS: "squad.json",
    FIXTURES: "fixtures.json",
    STATISTICS: "fixture_player_stats.json",
}


@dataclass(frozen=True)
class RunFiles:
    """A folder of input files and their run metadata. Missing files are treated as empty."""

    spark: SparkSession
    folder: str
    club_id: int
    run_id: int
    fetched_at: datetime

    def feeds(self) -> Feeds:
        """Read the four feeds, each from its own JSON array file."""
        return Feeds._make(map(self._feed, FEEDS))

    def records(self) -> DataFrame:
        """Read the staged records from one CSV file, with a header, per star table."""
        return union_by_name(map(self._records, TABLES))

    def _feed(self, feed: Feed) -> DataFrame:
        path = f"{self.folder}/{_ARRAY_FILES[feed]}"
        df = json_files.read_arrays(self.spark, [path], feed.payload)
        return self._fetched(df, col("element_index")).drop(
            "source_file", "element_index"
        )

    def _records(self, table: Table) -> DataFrame:
        df = csv_files.read_by_header(
            self.spark, table, f"{self.folder}/{table.file_name}"
        )
        return csv_files.to_records(
            self._fetched(df, monotonically_increasing_id()), table
        )

    def _fetched(self, df: DataFrame, ordinal: Column) -> DataFrame:
        return df.select(
            ordinal.cast("bigint").alias("ord"),
            lit(self.run_id).cast("bigint").alias("run_id"),
            lit(self.club_id).cast("bigint").alias("club_id"),
            lit(self.fetched_at).alias("fetched_at"),
            "*",
        )
