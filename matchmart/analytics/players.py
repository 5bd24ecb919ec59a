"""Cross-club player analytics based on match appearances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    upper,
)

from matchmart.feeds.fixtures import explode_team_sides
from matchmart.functions.figures import total
from matchmart.functions.results import points
from matchmart.operators.joining import skew_join
from matchmart.operators.sequences import with_previous, with_rows_ahead
from matchmart.runtime import checkpoint

# Minimum playing time to count as a regular, equivalent to five full matches.
MIN_REGULAR_MINUTES = 450
PER90_STATS = ("goals", "assists", "shots", "tackles")
MIN_PARTNERSHIP_MATCHES = 5


def rates_per_90(
    appearances: DataFrame, min_minutes: int = MIN_REGULAR_MINUTES
) -> DataFrame:
    """Compute per-90 stats for players with at least ``min_minutes`` played.

    ``scoring_percentile`` is the fraction of those players with the same main position whose
    scoring rate is at or below the player's.
    """
    sum_exprs = [total(stat) for stat in ("minutes", *PER90_STATS)]
    main_position_expr = (
        "min_by(position, struct(position IS NULL, -matches, position))"
    )
    regulars = checkpoint(
        appearances.groupBy("player_id", upper("position").alias("position"))
        .agg(count("*").alias("matches"), *sum_exprs)
        .groupBy("player_id")
        .agg(expr(f"{main_position_expr} AS main_position"), *sum_exprs)
        .filter(col("minutes") >= min_minutes)
        .selectExpr(
            "player_id",
            "main_position",
            "minutes",
            *(f"90 * {stat} / minutes AS {stat}_per90" for stat in PER90_STATS),
        )
    )
    # Wrap the position in a struct to make the join key null-safe.
    keyed = regulars.withColumn("peers", struct("main_position"))
    ranked = with_rows_ahead(keyed, ["main_position"], ["goals_per90"])
    return skew_join(ranked, keyed.groupBy("peers").count(), ["peers"]).selectExpr(
        *regulars.columns, "(count - ahead) / count AS scoring_percentile"
    )


def partnerships(
    appearances: DataFrame, min_matches: int = MIN_PARTNERSHIP_MATCHES
) -> DataFrame:
    """Return pairs of teammates who played together in at least ``min_matches`` matches.

    Pairs are generated per line-up rather than per team; a line-up is bounded by a single feed row.
    Players with fewer than ``min_matches`` appearances cannot qualify and are filtered out first.
    """
    player_key = ["team_id", "player_id"]
    player_matches = checkpoint(
        appearances.select("match_id", *player_key, "goals", "assists").fillna(0)
    )
    eligible_players = (
        player_matches.groupBy(*player_key).count().filter(col("count") >= min_matches)
    )
    lineup = sort_array(collect_list(struct("player_id", "goals", "assists")))
    # Partition by team and match id range. This caps each key at a few thousand matches while
    # still letting tasks pre-aggregate pairs before the next shuffle.
    return (
        skew_join(player_matches, eligible_players, player_key, "left_semi")
        .withColumn("stretch", expr("match_id div 4096"))
        .repartition("team_id", "stretch")
        .groupBy("team_id", "stretch", "match_id")
        .agg(lineup.alias("lineup"))
        .selectExpr("team_id", "lineup", "posexplode(lineup) AS (place, a)")
        .selectExpr(
            "team_id", "a", "explode(slice(lineup, place + 2, size(lineup))) AS b"
        )
        .groupBy(
            "team_id", expr("a.player_id AS player_a"), expr("b.player_id AS player_b")
        )
        .agg(
            expr("count(*) AS matches"),
            expr("sum(bigint(a.goals) + b.goals) AS goals"),
            expr("sum(bigint(a.assists) + b.assists) AS assists"),
        )
        .filter(col("matches") >= min_matches)
    )


def points_with_and_without(games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Compute team points per season with and without each player, over games with a line-up."""
    join_key = ["match_id", "team_id"]
    team_season_key = ["team_id", "season"]
    team_games = explode_team_sides(
        games.filter("season IS NOT NULL"), "match_id", "season"
    )
    lineups = appearances.groupBy(*join_key).agg(
        collect_list("player_id").alias("lineup")
    )
    # Append a null sentinel player to each line-up so the same aggregation yields team totals.
    totals = checkpoint(
        lineups.join(team_games, join_key)
        .withColumn("player_id", expr("explode(array_append(lineup, NULL))"))
        .groupBy(*team_season_key, "player_id")
        .agg(count("*").alias("games_with"), F.sum(points()).alias("points_with"))
    )
    team_totals = totals.filter("player_id IS NULL").selectExpr(
        *team_season_key, "games_with AS games", "points_with AS points"
    )
    return skew_join(
        totals.filter("player_id IS NOT NULL"), team_totals, team_season_key
    ).selectExpr(
        *totals.columns,
        "games - games_with AS games_without",
        "points - points_with AS points_without",
    )


def moves(games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Detect transfers as team changes between a player's consecutive appearances."""
    dated_appearances = appearances.select("player_id", "match_id", "team_id").join(
        games.select("match_id", "full_date"), "match_id"
    )
    return (
        with_previous(
            dated_appearances,
            ["player_id"],
            ["full_date", "match_id"],
            ["team_id", "full_date"],
        )
        .filter("previous.team_id != team_id")
        .selectExpr(
            "player_id",
            "match_id",
            "previous.team_id AS from_team_id",
            "team_id AS to_team_id",
            "previous.full_date AS last_date",
            "full_date AS first_date",
        )
    )
