"""Entry points that run a streaming job over an input directory and return its stored table.

Each job writes its output and checkpoint to ``output_dir``, which defaults to a new directory in
the session's shared folder. Pass the same directory again to process only newly arrived files.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart.runtime import new_temp_path
from matchmart.schemas.feeds import (
    API_EXCHANGES,
    API_RESPONSES,
    FIXTURES,
    statistics_feed,
)
from matchmart.sources.tables import stream_table
from matchmart.sources.versions import VersionedFolder
from matchmart.streaming import matches, responses
from matchmart.streaming.sinks import read_appended_rows


def stream_land_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest API response items as they arrive and return counts per club and endpoint."""
    output_dir = output_dir or new_temp_path(spark, "landed-responses")
    responses.ingest_responses(stream_table(spark, data_dir, API_RESPONSES), output_dir)
    return responses.count_landed_responses(spark, output_dir)


def stream_api_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate request volume, rate limiting, failures and remaining quota by hour and endpoint."""
    folder = VersionedFolder(spark, output_dir or new_temp_path(spark, "api-health"))
    responses.update_hourly_api_metrics(
        stream_table(spark, data_dir, API_EXCHANGES), folder
    )
    return responses.HOURLY_API_METRICS.read(folder.current())


def stream_match_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every club's matches. Late-arriving rows never overwrite newer ones."""
    folder = VersionedFolder(spark, output_dir or new_temp_path(spark, "matches"))
    matches.upsert_matches(stream_table(spark, data_dir, FIXTURES), folder)
    return matches.MATCHES.read(folder.current())


def stream_team_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each club's record per season, retracting results that are corrected."""
    folder = VersionedFolder(
        spark, output_dir or new_temp_path(spark, "season-records")
    )
    matches.update_season_records(stream_table(spark, data_dir, FIXTURES), folder)
    return matches.season_records(folder.current())


def stream_player_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each club's outfield totals per player, handling duplicate and corrected matches."""
    folder = VersionedFolder(spark, output_dir or new_temp_path(spark, "player-totals"))
    feed = statistics_feed(matches.PLAYER_STAT_FIELDS, names=False)
    matches.update_player_totals(stream_table(spark, data_dir, feed), folder)
    return matches.PLAYER_TOTALS.totals.read(folder.current())


def stream_stats_with_fixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join statistics to the same run's finished fixtures, regardless of arrival order."""
    output_dir = output_dir or new_temp_path(spark, "paired-statistics")
    statistics = stream_table(
        spark, data_dir, statistics_feed(["minutes"], names=False)
    )
    matches.join_statistics_with_fixtures(
        statistics, stream_table(spark, data_dir, FIXTURES), output_dir
    )
    return read_appended_rows(spark, output_dir, matches.STATS_WITH_FIXTURE_SCHEMA)
