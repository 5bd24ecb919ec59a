"""A club-neutral star schema, with teams, venues, players and matches deduplicated across clubs.

A club's own warehouse records matches from its perspective and keeps only its own players'
metrics. This schema has no club-relative results and keeps the statistics of both teams. The latest
record of each dimension member is kept in full, regardless of the club it was fetched for; profiles
and rosters take precedence over records derived from matches.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from matchmart.feeds.fixtures import filter_with_match_id, with_date
from matchmart.feeds.listings import LISTING_ORDER, listings
from matchmart.feeds.rosters import explode_roster_entries
from matchmart.functions.figures import is_goalkeeper
from matchmart.operators.joining import materialize_keys, skew_join
from matchmart.operators.picking import (
    first_per_group,
    merge_by_source_priority,
    latest_per_group,
)
from matchmart.runtime import spool
from matchmart.schemas import star
from matchmart.schemas.star import Field, Table
from matchmart.sources.tables import Feeds
from matchmart.star import dimensions, facts
from matchmart.star.build import StarTables

# Club-specific fields, plus one that no warehouse persists.
_EXCLUDED_FIELDS = ("league", "result", "season", "matchweek", "status")
# Target number of statistics feed rows per sort task. Each row explodes into about 30 listings.
FEED_ROWS_PER_TASK = 20_000


def _to_neutral_table(table: Table, *extra_fields: Field) -> Table:
    return replace(
        table,
        fields=(
            *(f for f in table.fields if f.name not in _EXCLUDED_FIELDS),
            *extra_fields,
        ),
    )


DIM_TEAM = _to_neutral_table(star.DIM_TEAM)
DIM_VENUE = _to_neutral_table(star.DIM_VENUE)
DIM_DATE = _to_neutral_table(star.DIM_DATE)
DIM_PLAYER = _to_neutral_table(star.DIM_PLAYER)
FACT_MATCH = _to_neutral_table(
    star.FACT_MATCH, Field("league_id", "bigint"), Field("season", "int")
)
FACT_PLAYER_STAT = _to_neutral_table(star.FACT_PLAYER_STAT)
FACT_GK_STAT = _to_neutral_table(
    star.FACT_GK_STAT, Field("team_id", "bigint", parent="dim_team")
)
TABLES = (
    DIM_TEAM,
    DIM_VENUE,
    DIM_DATE,
    DIM_PLAYER,
    FACT_MATCH,
    FACT_PLAYER_STAT,
    FACT_GK_STAT,
)


def build_neutral_star(feeds: Feeds) -> StarTables:
    """Build the seven ``TABLES``. Each player goes to one fact per match, by latest position."""
    team_info, squads, fixtures, statistics = feeds
    listings_df = spool(get_latest_listings(statistics))
    team_sources = dimensions.teams_from_team_info(
        team_info
    ), dimensions.teams_from_fixtures(fixtures)
    venue_sources = dimensions.venues_from_team_info(
        team_info
    ), dimensions.venues_from_fixtures(fixtures)
    player_sources = explode_roster_entries(squads), dimensions.players_from_listings(
        _filter_unrostered(listings_df, squads)
    )
    matches_df = with_date(
        latest_per_group(filter_with_match_id(fixtures), ["match_id"])
    )

    metrics_df = listings_df.filter("has_figures").drop("player_name")
    is_keeper = is_goalkeeper(col("position"))
    tables = {
        DIM_TEAM: merge_by_source_priority(
            team_sources, ["team_id"], ["ord", "away"]
        ).filter("team_id IS NOT NULL"),
        DIM_VENUE: merge_by_source_priority(
            venue_sources, ["venue_id"], ["ord"]
        ).filter("venue_id != 0"),
        DIM_DATE: dimensions.dim_date(fixtures, by=()),
        DIM_PLAYER: dimensions.with_placeholder_fields(
            merge_by_source_priority(player_sources, ["player_id"], LISTING_ORDER)
        ),
        FACT_MATCH: matches_df.withColumn(
            "possession_pct", lit(None).cast(star.PERCENTAGE_TYPE)
        ),
        FACT_PLAYER_STAT: facts.cast_decimals(
            facts.to_outfield_fact(metrics_df.filter(~is_keeper))
        ),
        FACT_GK_STAT: facts.to_keeper_fact(metrics_df.filter(is_keeper)),
    }
    return {table: df.select(*table.field_names) for table, df in tables.items()}


def get_latest_listings(
    statistics: DataFrame, rows_per_task: int = FEED_ROWS_PER_TASK
) -> DataFrame:
    """Return the latest listing with metrics and the latest without, per match and non-null player.

    An exploded input split is many times its stored size, so nothing is sorted before the shuffle,
    and the number of shuffle partitions scales with the feed's row count.
    """
    min_partitions = statistics.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min_partitions, math.ceil(statistics.count() / rows_per_task))
    dedup_keys = ["match_id", "player_id", "has_figures"]
    listings_df = (
        listings(statistics)
        .filter("player_id IS NOT NULL")
        .repartition(num_partitions, *dedup_keys)
    )
    return first_per_group(
        listings_df, dedup_keys, [desc(column) for column in LISTING_ORDER]
    )


def _filter_unrostered(listings_df: DataFrame, squads: DataFrame) -> DataFrame:
    """Keep only unrostered players' listings. Rosters override the rest, so they need no sorting."""
    listed_ids, rostered_ids = (
        df.select("player_id").distinct()
        for df in (listings_df, explode_roster_entries(squads))
    )
    unrostered_ids = materialize_keys(
        listed_ids.join(rostered_ids, "player_id", "left_anti")
    )
    return skew_join(listings_df, unrostered_ids, ["player_id"], "left_semi")
