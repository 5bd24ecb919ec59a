"""Streaming jobs for logged API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from matchmart.feeds.responses import judged, with_items
from matchmart.operators.picking import deduplicate_fetches
from matchmart.schemas.feeds import API_RESPONSES
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.versions import VersionedFolder
from matchmart.streaming.sinks import (
    append_to_parquet,
    read_appended_rows,
    apply_batches,
)

LANDED_SCHEMA = f"""{API_RESPONSES.schema}, problem STRING, errors STRING, item_index INT,
    item STRING, kind STRING, feed STRING"""

HOURLY_API_METRICS = KeyedTable(
    "api_hours",
    """window_start TIMESTAMP, endpoint STRING, requests BIGINT, rate_limited BIGINT,
    failed BIGINT, retries BIGINT, min_remaining INT""",
    key=("window_start", "endpoint"),
)


def ingest_responses(responses: DataFrame, output_dir: str) -> None:
    """Ingest each response exactly once, partitioned by ``kind`` and then by endpoint (``feed``).

    ``kind=item`` has one row per item of a valid response, and ``kind=empty`` one row per valid
    response without items. ``kind=quarantine`` holds all other responses, with their bodies.
    ``feed`` is the sanitized endpoint plus a hash of its original value, which the rows retain.
    """
    parsed_df = with_items(judged(deduplicate_fetches(responses)))
    sanitized_endpoint = "left(regexp_replace(endpoint, '[^A-Za-z0-9]', '_'), 100)"
    output_df = parsed_df.selectExpr(
        "* EXCEPT (body, items)",
        "IF(good, NULL, body) AS body",
        "posexplode_outer(items) AS (item_index, item)",
    ).selectExpr(
        "* EXCEPT (good)",
        "IF(good, IF(item_index IS NULL, 'empty', 'item'), 'quarantine') AS kind",
        f"{sanitized_endpoint} || '-' || sha2(endpoint, 256) AS feed",
    )
    append_to_parquet(output_df, output_dir, "kind", "feed")


def count_landed_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count valid responses, quarantined responses and ingested items per club and endpoint."""
    return (
        read_appended_rows(spark, output_dir, LANDED_SCHEMA)
        .groupBy("club_id", "endpoint")
        .agg(
            expr("count_if(kind = 'empty' OR item_index = 0) AS good"),
            expr("count_if(kind = 'quarantine') AS refused"),
            expr("count_if(kind = 'item') AS items"),
        )
    )


def update_hourly_api_metrics(responses: DataFrame, folder: VersionedFolder) -> None:
    """Upsert volume, failures and quota per UTC hour and endpoint into ``HOURLY_API_METRICS``."""
    hourly_metrics = (
        deduplicate_fetches(responses.drop("body"))
        .groupBy(window("fetched_at", "1 hour"), "endpoint")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(http_status = 429) AS rate_limited"),
            expr("count_if(http_status NOT IN (200, 429)) AS failed"),
            expr("count_if(attempt > 1) AS retries"),
            expr("min(requests_remaining) AS min_remaining"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    apply_batches(hourly_metrics, folder, HOURLY_API_METRICS.upsert)
