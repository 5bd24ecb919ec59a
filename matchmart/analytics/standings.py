"""League standings. Cups are treated as leagues, and teams tied on all criteria share a rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, zeroifnull

from matchmart.feeds.fixtures import explode_team_sides
from matchmart.functions.results import points, record, record_increments
from matchmart.functions.text import matchweek
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name
from matchmart.operators.sequences import with_rows_ahead
from matchmart.runtime import checkpoint

_LEAGUE_SEASON_KEY = ("league_id", "season")


def _with_rank(standings: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    rank_cols = ["points", "goal_difference", "goals_for"]
    standings = standings.selectExpr(
        "*", "goals_for - goals_against AS goal_difference"
    )
    return with_rows_ahead(checkpoint(standings), partition_cols, rank_cols).selectExpr(
        "*", "ahead + 1 AS place"
    )


def _records(games: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    team_games = explode_team_sides(games.dropna(subset=list(group_cols)), *group_cols)
    return team_games.groupBy(*group_cols, "team_id").agg(
        *record(), F.sum(points()).alias("points")
    )


def final_standings(games: DataFrame) -> DataFrame:
    """Return each team's record, points and rank per league and season."""
    return _with_rank(_records(games, _LEAGUE_SEASON_KEY), _LEAGUE_SEASON_KEY).select(
        *_LEAGUE_SEASON_KEY, "team_id", *record_increments(), "points", "place"
    )


def weekly_standings(games: DataFrame) -> DataFrame:
    """Return each team's standing after every league matchweek, including weeks it did not play."""
    week_key = (*_LEAGUE_SEASON_KEY, "matchweek")
    sum_cols = ("played", "points", "goals_for", "goals_against")
    games_with_week = games.withColumn("matchweek", matchweek(col("round_label")))
    weekly_totals = checkpoint(
        _records(games_with_week, week_key).select(*week_key, "team_id", *sum_cols)
    )

    season_weeks = weekly_totals.groupBy(*_LEAGUE_SEASON_KEY).agg(
        collect_set("matchweek").alias("weeks")
    )
    teams = skew_join(
        weekly_totals.select(*_LEAGUE_SEASON_KEY, "team_id").distinct(),
        season_weeks,
        _LEAGUE_SEASON_KEY,
    )
    # Repartition by team first so that exploding to one row per week is distributed across tasks.
    repartitioned = union_by_name([weekly_totals, teams]).repartition(
        *_LEAGUE_SEASON_KEY, "team_id"
    )
    dense_totals = (
        repartitioned.withColumn(
            "matchweek", expr("explode(coalesce(weeks, array(matchweek)))")
        )
        .groupBy(*week_key, "team_id")
        .agg(*(F.sum(zeroifnull(name)).alias(name) for name in sum_cols))
    )
    cumulative_window = Window.partitionBy(*_LEAGUE_SEASON_KEY, "team_id").orderBy(
        "matchweek"
    )
    standings = dense_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in sum_cols}
    )
    return _with_rank(standings, week_key).select(
        *week_key, "team_id", "played", "points", "goal_difference", "place"
    )
