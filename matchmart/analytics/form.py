"""Team form, streaks and head-to-head records. Games are ordered by date, then match id."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from matchmart.feeds.fixtures import explode_team_sides
from matchmart.functions.results import points, record, result
from matchmart.operators.picking import first_per_group
from matchmart.operators.sequences import with_lookback_columns, with_running_totals

FORM_GAMES = 5

# SQL predicate that a game must satisfy to extend each streak type.
STREAKS = {
    "winning": "goals_for > goals_against",
    "unbeaten": "goals_for >= goals_against",
    "losing": "goals_for < goals_against",
    "clean_sheet": "goals_against = 0",
}

_GAME_ORDER = ("full_date", "match_id")


def _team_games(games: DataFrame) -> DataFrame:
    return explode_team_sides(games, *_GAME_ORDER).drop("at_home", "opponent_id")


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Return the head-to-head record of each team pair, with the lower id as ``team_a``."""
    return (
        explode_team_sides(games, *_GAME_ORDER)
        .filter("team_id < opponent_id")
        .groupBy("team_id", "opponent_id")
        .agg(*record(), F.max(struct(*_GAME_ORDER)).alias("last"))
        .selectExpr(
            "team_id AS team_a",
            "opponent_id AS team_b",
            "played AS games",
            "wins AS wins_a",
            "draws",
            "losses AS wins_b",
            "goals_for AS goals_a",
            "goals_against AS goals_b",
            "last.match_id AS last_match_id",
            "last.full_date AS last_date",
        )
    )


def pre_match_form(games: DataFrame, num_games: int = FORM_GAMES) -> DataFrame:
    """Return each team's previous ``num_games`` results and rest days before each game."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        lookback = window.rowsBetween(-num_games, -1)
        result_codes = collect_list(
            result(col("goals_for"), col("goals_against"))
        ).over(lookback)
        return {
            "form": array_join(result_codes, ""),
            "points": zeroifnull(F.sum(points()).over(lookback)),
            "scored": zeroifnull(F.sum("goals_for").over(lookback)),
            "conceded": zeroifnull(F.sum("goals_against").over(lookback)),
            "rest_days": datediff("full_date", lag("full_date").over(window)),
        }

    return with_lookback_columns(
        _team_games(games), ["team_id"], _GAME_ORDER, num_games, build_form_columns
    ).selectExpr(
        "team_id",
        "match_id",
        "form",
        "points",
        "scored AS goals_for",
        "conceded AS goals_against",
        "rest_days",
    )


def longest_streaks(games: DataFrame) -> DataFrame:
    """Return each team's longest streak of each type, keeping the earliest on ties.

    Uses gaps and islands: games in the same streak share a running count of streak breaks.
    """
    break_flags = {
        kind: expr(f"int(NOT ({predicate}))") for kind, predicate in STREAKS.items()
    }
    break_counts = with_running_totals(
        _team_games(games), ["team_id"], _GAME_ORDER, {"seq": lit(1), **break_flags}
    )
    # Add a sentinel streak that never breaks, so its end identifies the team's last game.
    stack_rows = [
        f"'{kind}', {predicate}, {kind}" for kind, predicate in STREAKS.items()
    ] + ["NULL, true, 0L"]
    streaks = (
        break_counts.selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, holds, breaks)",
        )
        .filter("holds")
        .groupBy("team_id", "kind", "breaks")
        .agg(
            count("*").alias("games"),
            min_by("match_id", "seq").alias("first_match_id"),
            max_by("match_id", "seq").alias("last_match_id"),
            F.max("seq").alias("ends_at"),
        )
    )
    longest = first_per_group(streaks, ["team_id", "kind"], [desc("games"), "breaks"])
    last_game_seq = F.max("ends_at").over(Window.partitionBy("team_id"))
    return (
        longest.withColumn("ongoing", col("ends_at") == last_game_seq)
        .filter("kind IS NOT NULL")
        .drop("breaks", "ends_at")
    )
