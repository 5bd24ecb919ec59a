"""Reports on each club's outfield players and goalkeepers, across all seasons.

Totals are grouped by name, since that is how report users identify players, so players who share
a name are merged. Pass other ``group_cols``, such as ``player_id``, to keep them separate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    zeroifnull,
)

from matchmart.functions.figures import mean_rating
from matchmart.operators.picking import SortOrder, top_n_per_group
from matchmart.operators.sequences import numbered
from matchmart.schemas.feeds import CLUB_KEY
from matchmart.star.mart import join_players

BY_NAME = ("full_name",)
BY_NAME_AND_POSITION = ("full_name", "position")
LEADERBOARD_SIZE = 10


def _group_by_player(
    fact_df: DataFrame, dim_player: DataFrame, group_cols: Sequence[str]
) -> GroupedData:
    join_keys = ["club_id", "player_id"]
    players_df = dim_player.select(
        *join_keys, *(column for column in group_cols if column not in join_keys)
    )
    return join_players(fact_df, players_df).groupBy("club_id", *group_cols)


def _ranking_order(primary_metric: str, secondary_metric: str) -> SortOrder:
    return [
        desc(primary_metric),
        desc(secondary_metric),
        *map(asc_nulls_last, BY_NAME_AND_POSITION),
    ]


def outfield_totals(
    fact_player_stat: DataFrame,
    dim_player: DataFrame,
    group_cols: Sequence[str] = BY_NAME_AND_POSITION,
) -> DataFrame:
    """Aggregate outfield metrics over every match a player was listed in, even if they did not play."""
    return _group_by_player(fact_player_stat, dim_player, group_cols).agg(
        count_distinct("match_id").alias("matches_played"),
        F.sum("minutes_played").alias("minutes"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("shots_total").alias("shots"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
        mean_rating("rating").alias("avg_rating"),
    )


def scoring_totals(fact_player_stat: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Compute only the goal and assist totals of ``outfield_totals``."""
    return _group_by_player(fact_player_stat, dim_player, BY_NAME_AND_POSITION).agg(
        F.sum("goals").alias("goals"), F.sum("assists").alias("assists")
    )


def rank_outfield_players(totals_df: DataFrame) -> DataFrame:
    """Rank each club's outfield players by goals, then assists."""
    return numbered(totals_df, CLUB_KEY, _ranking_order("goals", "assists")).select(
        *totals_df.columns, "seq"
    )


def build_leaderboard(
    totals_df: DataFrame,
    primary_metric: str,
    secondary_metric: str,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return each club's top ``limit`` players by the two metrics. Ties do not add extra rows."""
    return top_n_per_group(
        totals_df,
        CLUB_KEY,
        _ranking_order(primary_metric, secondary_metric),
        limit,
        "seq",
    ).select("club_id", "seq", *BY_NAME_AND_POSITION, "goals", "assists")


def keeper_totals(
    fact_gk_stat: DataFrame, dim_player: DataFrame, group_cols: Sequence[str] = BY_NAME
) -> DataFrame:
    """Aggregate goalkeeper metrics over all matches. A sum is null if all its inputs are null."""
    return _group_by_player(fact_gk_stat, dim_player, group_cols).agg(
        count_distinct("match_id").alias("matches_played"),
        F.sum("saves").alias("total_saves"),
        F.sum("goals_conceded").alias("goals_conceded"),
        count_if("clean_sheet").alias("clean_sheets"),
    )


def rank_keepers(totals_df: DataFrame) -> DataFrame:
    """Rank each club's goalkeepers by clean sheets, then saves, with null saves first."""
    sort_order = [desc("clean_sheets"), desc_nulls_first("total_saves")]
    ranked_df = numbered(
        totals_df, CLUB_KEY, [*sort_order, asc_nulls_last("full_name")]
    )
    return ranked_df.select(*totals_df.columns, "seq")


def build_keeper_comparison(totals_df: DataFrame) -> DataFrame:
    """Unpivot goalkeeper totals into a saves series and a clean-sheet series."""
    value_cols = ["total_saves", "clean_sheets"]
    return totals_df.unpivot(["club_id", "full_name"], value_cols, "variable", "value")


def club_keeper_totals(fact_gk_stat: DataFrame) -> DataFrame:
    """Sum clean sheets, saves and goals conceded per club, treating nulls as 0."""
    return fact_gk_stat.groupBy("club_id").agg(
        count_if("clean_sheet").alias("clean_sheets"),
        F.sum(zeroifnull("saves")).alias("saves"),
        F.sum(zeroifnull("goals_conceded")).alias("goals_conceded"),
    )
