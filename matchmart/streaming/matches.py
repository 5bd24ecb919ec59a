"""Streaming jobs for fixtures and player statistics.

Rows are compared by fetch order, never by arrival order, so the stored result is the same
regardless of input ordering, duplicates or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, zeroifnull

from matchmart.feeds.fixtures import filter_with_match_id
from matchmart.feeds.listings import LISTING_ORDER, listing_count
from matchmart.functions import results
from matchmart.operators.picking import deduplicate_fetches
from matchmart.schemas.feeds import RUN_KEY
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.layout import MATCH_RANGE_LAYOUT
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star.facts import build_outfield_rows
from matchmart.streaming.sinks import append_to_parquet, apply_batches
from matchmart.streaming.totals import IncrementalTotals

PLAYER_STAT_FIELDS = (
    "position",
    "minutes",
    "goals",
    "assists",
    "yellow_cards",
    "red_cards",
)
STATS_WITH_FIXTURE_SCHEMA = """stats_ord BIGINT, fixture_ord BIGINT, club_id BIGINT, match_id BIGINT,
    kickoff STRING, home_goals INT, away_goals INT, listings INT"""

_SEASON_RECORD_COLUMNS = (
    "played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
)
_PLAYER_TOTAL_COLUMNS = (
    "matches",
    "minutes",
    "goals",
    "assists",
    "yellow_cards",
    "red_cards",
)


def _build_bigint_ddl(*names: str) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)


MATCHES = KeyedTable(
    "matches",
    """club_id BIGINT, match_id BIGINT, kickoff STRING, status STRING, home_goals INT,
    away_goals INT, result STRING, first_fetched_at TIMESTAMP""",
    key=("club_id", "match_id"),
    **MATCH_RANGE_LAYOUT,
)
SEASON_RECORDS = IncrementalTotals(
    current=KeyedTable(
        "match_shares",
        f"{_build_bigint_ddl('club_id', 'match_id', 'ord', *_SEASON_RECORD_COLUMNS)}, season INT",
        key=("club_id", "match_id"),
        **MATCH_RANGE_LAYOUT,
    ),
    totals=KeyedTable(
        "records",
        f"club_id BIGINT, season INT, {_build_bigint_ddl(*_SEASON_RECORD_COLUMNS)}",
        key=("club_id", "season"),
        ranged_by="season",
    ),
    amounts=_SEASON_RECORD_COLUMNS,
    order=("ord",),
)
PLAYER_TOTALS = IncrementalTotals(
    current=KeyedTable(
        "listing_shares",
        _build_bigint_ddl(
            "club_id", "match_id", "player_id", *LISTING_ORDER, *_PLAYER_TOTAL_COLUMNS
        ),
        key=("club_id", "match_id", "player_id"),
        **MATCH_RANGE_LAYOUT,
    ),
    totals=KeyedTable(
        "player_totals",
        _build_bigint_ddl("club_id", "player_id", *_PLAYER_TOTAL_COLUMNS),
        key=("club_id", "player_id"),
        ranged_by="player_id",
    ),
    amounts=_PLAYER_TOTAL_COLUMNS,
    order=LISTING_ORDER,
)
MAINTAINED_TABLES = (
    MATCHES,
    SEASON_RECORDS.current,
    SEASON_RECORDS.totals,
    PLAYER_TOTALS.current,
    PLAYER_TOTALS.totals,
)


def upsert_matches(fixtures: DataFrame, folder: VersionedFolder) -> None:
    """Upsert each match's latest row, tracked in the streaming state, into ``MATCHES``."""
    match_state = struct("kickoff", "status", "home_goals", "away_goals", "result")
    updates_df = (
        filter_with_match_id(fixtures)
        .withColumn("result", results.club_result())
        .groupBy(*MATCHES.key)
        .agg(
            max_by(match_state, "ord").alias("newest"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select(*MATCHES.key, "newest.*", "first_fetched_at")
    )
    apply_batches(updates_df, folder, MATCHES.upsert)


def update_season_records(fixtures: DataFrame, folder: VersionedFolder) -> None:
    """Incrementally update each club's season records, retracting results that are corrected."""
    increments = [
        when(results.is_played(), increment).otherwise(0).cast("bigint").alias(name)
        for name, increment in results.record_increments().items()
    ]
    df = filter_with_match_id(fixtures).withColumns(results.club_goals())
    df = df.select("club_id", "match_id", "ord", "season", *increments)
    apply_batches(df, folder, SEASON_RECORDS.apply)


def season_records(version: Version) -> DataFrame:
    """Read the stored season records, excluding seasons whose results were all retracted."""
    return SEASON_RECORDS.totals.read(version).filter("played > 0")


def update_player_totals(statistics: DataFrame, folder: VersionedFolder) -> None:
    """Incrementally update outfield totals. A refetched match replaces its earlier values."""
    df = build_outfield_rows(statistics).withColumns(
        {"matches": lit(1), "minutes": zeroifnull("minutes_played")}
    )
    columns = [*PLAYER_TOTALS.current.key, *LISTING_ORDER, *_PLAYER_TOTAL_COLUMNS]
    df = df.selectExpr(*(f"bigint({name}) AS {name}" for name in columns))
    apply_batches(df, folder, PLAYER_TOTALS.apply)


def join_statistics_with_fixtures(
    statistics: DataFrame, fixtures: DataFrame, output_dir: str
) -> None:
    """Join statistics to finished fixtures on run and match, and append the result.

    The stream-stream join buffers whichever side arrives first in its state, so both sides are
    pruned to the required columns.
    """
    listing_counts = statistics.select(
        "ord",
        *RUN_KEY,
        col("fixture_id").alias("match_id"),
        listing_count().alias("listings"),
    )
    finished_fixtures = filter_with_match_id(fixtures).filter(results.is_finished())
    scores = finished_fixtures.select(
        "ord", *RUN_KEY, "match_id", "kickoff", "home_goals", "away_goals"
    )
    listing_counts = deduplicate_fetches(listing_counts).withColumnRenamed(
        "ord", "stats_ord"
    )
    scores = deduplicate_fetches(scores).withColumnRenamed("ord", "fixture_ord")
    append_to_parquet(listing_counts.join(scores, [*RUN_KEY, "match_id"]), output_dir)
