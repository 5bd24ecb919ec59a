"""Validate the raw feeds and quarantine invalid rows separately from valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchmart.operators.picking import deduplicate_wide_fetches, union_by_name
from matchmart.quality.raw import broken_rules, violations
from matchmart.runtime import run_concurrently, unsorted_writes
from matchmart.schemas.feeds import FEEDS, Feed
from matchmart.sources.tables import Feeds
from matchmart.sources.versions import Version, VersionedFolder


def validate_feeds(feeds: Feeds, output_folder: VersionedFolder) -> None:
    """Deduplicate and validate each feed, writing ``verdict=sound`` and ``verdict=quarantine`` partitions."""
    df_by_feed = dict(zip(FEEDS, feeds))
    with unsorted_writes(output_folder.spark, folders=2), output_folder.change() as txn:

        def write_feed(feed: Feed) -> None:
            df = deduplicate_wide_fetches(df_by_feed[feed]).withColumn(
                "rules", broken_rules(feed)
            )
            df = df.withColumn(
                "verdict", expr("IF(size(rules) > 0, 'quarantine', 'sound')")
            )
            df.write.partitionBy("verdict").parquet(txn.replace(feed.name))

        run_concurrently(output_folder.spark, write_feed, FEEDS)


def read_valid_rows(version: Version, feed: Feed) -> DataFrame:
    """Read the feed's rows that passed all validation rules."""
    return _read_by_verdict(version, feed, "sound").drop("rules")


def read_quarantined_rows(version: Version, feed: Feed) -> DataFrame:
    """Read the feed's invalid rows with all their columns and the ``rules`` they violate."""
    return _read_by_verdict(version, feed, "quarantine")


def build_quarantine_report(version: Version) -> DataFrame:
    """Return one row per quarantined row and violated rule, across all feeds."""
    return union_by_name(
        violations(read_quarantined_rows(version, f), f, col("rules")) for f in FEEDS
    )


def _read_by_verdict(version: Version, feed: Feed, verdict: str) -> DataFrame:
    schema = (
        f"{feed.schema}, rules ARRAY<STRUCT<rule: STRING, faults: INT>>, verdict STRING"
    )
    return (
        version.table(feed.name, schema)
        .filter(col("verdict") == verdict)
        .drop("verdict")
    )
