"""Flattened views of the statistics feed.

A feed row contains one *block* per team, and a block contains one *listing* per player. A
listing's metrics are the first element of its ``statistics`` array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from matchmart.functions.figures import is_goalkeeper
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import first_per_group, latest_per_group
from matchmart.schemas.feeds import FETCH_COLUMNS, METRICS

LISTING_ORDER = ("ord", "block_index", "player_index")


def block_count() -> Column:
    """Return the number of blocks in a feed row."""
    return expr("coalesce(array_size(stats), 0)")


def listing_count() -> Column:
    """Return the number of listings across all blocks of a feed row."""
    return expr(
        "coalesce(aggregate(stats.players, 0, (n, p) -> n + nvl(array_size(p), 0)), 0)"
    )


def listings(statistics: DataFrame) -> DataFrame:
    """Explode the feed to one row per listing, with the player fields and metrics in its schema."""
    exploded_df = statistics.selectExpr(
        *FETCH_COLUMNS,
        "fixture_id AS match_id",
        "posexplode(stats) AS (block_index, block)",
    ).selectExpr(
        "* EXCEPT (block)",
        "block.team.id AS team_id",
        "posexplode(block.players) AS (player_index, listing)",
    )
    listing_schema = exploded_df.schema["listing"].dataType
    stats_schema = listing_schema["statistics"].dataType.elementType
    available_fields = {
        (group.name, field) for group in stats_schema for field in group.dataType.names
    }
    return exploded_df.selectExpr(
        "* EXCEPT (listing)",
        *(
            f"listing.player.{name} AS player_{name}"
            for name in listing_schema["player"].dataType.names
        ),
        "coalesce(array_size(listing.statistics), 0) > 0 AS has_figures",
        *(
            f"get(listing.statistics, 0).{group}.`{field}` AS {metric}"
            for metric, (group, field, _) in METRICS.items()
            if (group, field) in available_fields
        ),
    )


def get_club_listings(statistics: DataFrame) -> DataFrame:
    """Return the club's own listings that have a player id, with or without metrics."""
    return listings(statistics).filter("team_id = club_id AND player_id IS NOT NULL")


def get_latest_listings(listings_df: DataFrame) -> DataFrame:
    """Return the latest listing per club, match and player, which supersedes all earlier ones."""
    return first_per_group(
        listings_df,
        ["club_id", "match_id", "player_id"],
        [desc(c) for c in LISTING_ORDER],
    )


def route() -> Column:
    """Return a listing's target fact table, or the reason it is excluded."""
    return (
        when(expr("NOT team_id <=> club_id"), "opponent")
        .when(~col("has_figures"), "no_statistics")
        .when(is_goalkeeper(col("position")), "keeper")
        .otherwise("outfield")
    )


def get_match_listings(statistics: DataFrame) -> DataFrame:
    """Return both teams' listings from each match's latest non-empty fetch across all clubs."""
    return listings(
        latest_per_group(statistics.filter("array_size(stats) > 0"), ["fixture_id"])
    )


def appearances(statistics: DataFrame) -> DataFrame:
    """Return one row per match and player who played. Requires the ``minutes`` metric.

    Selecting the latest fetch already partitions the rows by match, so deduplicating a player's
    listings needs no second shuffle.
    """
    played_df = get_match_listings(statistics).filter(
        "team_id IS NOT NULL AND player_id IS NOT NULL AND minutes > 0"
    )
    return first_per_group(
        played_df, ["match_id", "player_id"], ["block_index", "player_index"]
    )


def get_latest_statistics(statistics: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the latest feed row for each club and match in ``matches_df``."""
    join_keys = ["club_id", "fixture_id"]
    match_keys_df = matches_df.selectExpr("club_id", "match_id AS fixture_id")
    return latest_per_group(
        skew_join(statistics, match_keys_df, join_keys, "left_semi"), join_keys
    )
