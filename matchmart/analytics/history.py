"""Reconstruct the change history that upserts overwrite from repeated match and roster fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from matchmart.feeds.fixtures import filter_with_match_id
from matchmart.feeds.rosters import (
    ENTRY_ORDER,
    filter_club_rosters,
    explode_roster_entries,
)
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import first_per_group, latest_per_group
from matchmart.operators.sequences import numbered, with_previous
from matchmart.runtime import spool
from matchmart.schemas.feeds import CLUB_KEY, RUN_KEY

_MATCH_KEY = ("club_id", "match_id")
_TRACKED_FIELDS = ("kickoff", "status", "home_goals", "away_goals")


def fixture_changes(fixtures: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed between a club's consecutive fetches of a match."""
    fetch_cols = ["ord", *_MATCH_KEY, "fetched_at"]
    fetches = (
        filter_with_match_id(fixtures).select(*fetch_cols, *_TRACKED_FIELDS).distinct()
    )
    stack_args = ", ".join(
        f"'{f}', string(previous.{f}), string({f})" for f in _TRACKED_FIELDS
    )
    unpivot_expr = (
        f"stack({len(_TRACKED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)"
    )
    return (
        with_previous(fetches, _MATCH_KEY, ["ord"], _TRACKED_FIELDS)
        .filter("previous IS NOT NULL")
        .selectExpr(*fetch_cols, unpivot_expr)
        .filter("NOT old_value <=> new_value")
        .select("ord", "field", *_MATCH_KEY, "fetched_at", "old_value", "new_value")
    )


def merge_counts_per_run(fixtures: DataFrame) -> DataFrame:
    """Count the match rows that each run read, skipped, inserted, updated or left unchanged."""
    state_expr = """struct(left(kickoff, 10) AS day, venue_id, home_team_id, away_team_id,
        competition, home_goals, away_goals) AS state"""
    latest_per_run = latest_per_group(
        filter_with_match_id(fixtures), [*RUN_KEY, "match_id"]
    )
    states = latest_per_run.selectExpr(*RUN_KEY, "match_id", state_expr)
    merge_counts = (
        with_previous(states, _MATCH_KEY, ["run_id"], ["state"])
        .groupBy(*RUN_KEY)
        .agg(
            expr("count_if(previous IS NULL) AS inserted"),
            expr("count_if(previous.state != state) AS changed"),
            expr("count_if(previous.state = state) AS unchanged"),
        )
    )
    return (
        fixtures.groupBy(*RUN_KEY)
        .agg(count_distinct("ord").alias("rows_read"))
        .join(merge_counts, list(RUN_KEY), "left")
        .fillna(0)
        .withColumn("skipped", expr("rows_read - inserted - changed - unchanged"))
        .select(*RUN_KEY, "rows_read", "skipped", "inserted", "changed", "unchanged")
    )


def squad_periods(squads: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of squad membership, tracking player name and position.

    Uses gaps and islands: across consecutive roster snapshots with the same player attributes, the
    snapshot number and the player's row number increase together, so their difference identifies
    the period.
    """
    rosters = filter_club_rosters(squads)
    snapshots = spool(
        numbered(rosters.select(*RUN_KEY).distinct(), CLUB_KEY, ["run_id"], "snapshot")
    )
    state_cols = ["club_id", "player_id", "full_name", "position"]
    entries = first_per_group(
        explode_roster_entries(rosters), [*RUN_KEY, "player_id"], ENTRY_ORDER
    )
    numbered_entries = numbered(
        entries.select(*state_cols, "run_id"), state_cols, ["run_id"], "listed"
    )
    periods = (
        skew_join(numbered_entries, snapshots, RUN_KEY)
        .groupBy(*state_cols, expr("snapshot - listed AS stretch"))
        .agg(
            F.min("run_id").alias("from_run_id"),
            count("*").alias("snapshots"),
            expr("max(snapshot) + 1 AS snapshot"),
        )
    )
    next_snapshots = snapshots.withColumnRenamed("run_id", "to_run_id")
    return skew_join(periods, next_snapshots, ["club_id", "snapshot"], "left").select(
        "club_id",
        "player_id",
        "from_run_id",
        "to_run_id",
        "full_name",
        "position",
        "snapshots",
    )
