"""Graph-based team ratings, with teams as nodes and games as edges.

Games are pre-aggregated per team pair, so iteration cost scales with the size of that graph.
High-degree teams are only aggregated or joined; their edges are never collected in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    lead,
    sort_array,
    trunc,
    unix_date,
    zeroifnull,
)

from matchmart.feeds.fixtures import explode_team_sides
from matchmart.operators.components import connected_components
from matchmart.operators.joining import skew_join
from matchmart.operators.linear import solve_fixed_point
from matchmart.runtime import checkpoint_with_metrics, get_shared_folder, spool
from matchmart.sources import files

DAMPING = 0.85
ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 40.0

_ELO_SCHEMA = "team_id BIGINT, month_start DATE, games BIGINT, rating DOUBLE"


def _aggregate_by_opponent(games: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``games`` and ``score`` (1 per win, 0.5 per draw) by team and opponent."""
    score_expr = (
        "IF(goals_for > goals_against, 1D, IF(goals_for = goals_against, 0.5D, 0D))"
    )
    grouped = explode_team_sides(games, *group_cols).groupBy(
        *group_cols, "team_id", "opponent_id"
    )
    return grouped.agg(count("*").alias("games"), expr(f"sum({score_expr}) AS score"))


def colley_ratings(games: DataFrame) -> DataFrame:
    """Compute per-season Colley ratings, centred on 0.5 and adjusted for opponent strength.

    Solves ``rating * (2 + games) = 1 + (wins - losses) / 2 + sum of the opponents' ratings``.
    """
    matchups = spool(
        _aggregate_by_opponent(games.filter("season IS NOT NULL"), "season")
    )
    teams = matchups.groupBy("season", "team_id").agg(
        F.sum("games").alias("played"), expr("1 + sum(score - games / 2) AS balance")
    )
    teams, metrics = checkpoint_with_metrics(teams, games=zeroifnull(avg("played")))
    # More games per team mean smaller updates for the same remaining error, so tighten the tolerance.
    tolerance = max(2e-7 / (2 + metrics["games"]), 1e-14)
    nodes = teams.selectExpr(
        "season",
        "team_id AS node",
        "balance / (2 + played) AS constant",
        "0.5D AS value",
    )
    edges = skew_join(matchups, teams, ["season", "team_id"]).selectExpr(
        "season",
        "opponent_id AS node",
        "team_id AS target",
        "games / (2 + played) AS weight",
    )
    ratings = solve_fixed_point(nodes, spool(edges), ["season"], tolerance)
    ratings = ratings.withColumnRenamed("node", "team_id")
    return teams.join(ratings, ["season", "team_id"]).selectExpr(
        "season", "team_id", "played AS games", "value AS rating"
    )


def pagerank(games: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, normalised to a mean of 1.

    A draw adds a half-weight edge in each direction. Dangling nodes (teams that won every game)
    distribute their score uniformly. That only scales all scores by a constant factor, so it is
    omitted from the iteration and handled by the final normalisation.
    """
    matchups = spool(
        _aggregate_by_opponent(games).selectExpr("*", "games - score AS given")
    )
    teams = matchups.groupBy("team_id").agg(F.sum("given").alias("all_given"))
    nodes = teams.selectExpr(
        "team_id AS node", f"1 - {damping}D AS constant", "1D AS value"
    )
    edges = skew_join(matchups.filter("given > 0"), teams, ["team_id"]).selectExpr(
        "team_id AS node",
        "opponent_id AS target",
        f"{damping}D * given / all_given AS weight",
    )
    scores = solve_fixed_point(nodes, spool(edges))
    mean_score = scores.agg(avg("value")).first()[0]
    return scores.select(
        col("node").alias("team_id"), (col("value") / mean_score).alias("score")
    )


def elo_by_month(
    games: DataFrame,
    initial_rating: float = ELO_INITIAL_RATING,
    k_factor: float = ELO_K_FACTOR,
) -> DataFrame:
    """Compute each team's Elo rating after every month in which it played.

    All games in a month use the ratings from the start of that month. The update is ``k_factor``
    times the mean of actual minus expected score. Months must be processed sequentially, but the
    iteration count is bounded by the date range. Ratings are partitioned by the team's next active
    month, so each iteration reads and writes only the teams that play in that month.
    """
    spark = games.sparkSession
    games_with_month = games.withColumn("month_start", trunc("full_date", "month"))
    matchups = spool(_aggregate_by_opponent(games_with_month, "month_start"))
    team_window = Window.partitionBy("team_id").orderBy("month_start")
    next_month = lead(unix_date("month_start")).over(team_window)
    team_months = (
        matchups.select("team_id", "month_start")
        .distinct()
        .withColumn("due", next_month)
    )
    matchups = skew_join(matchups, team_months, ["team_id", "month_start"])
    matchups = spool(matchups.withColumn("month", unix_date("month_start")), "month")
    months = matchups.agg(sort_array(collect_set("month"))).first()[0]

    rating_diff = (
        f"coalesce(opposing, {initial_rating}D) - coalesce(own, {initial_rating}D)"
    )
    residual = f"score - games / (1 + pow(10, ({rating_diff}) / 400))"
    new_rating = f"coalesce(max(own), {initial_rating}D) + {k_factor}D * sum({residual}) / sum(games)"
    agg_exprs = [expr("sum(games) AS games"), expr(f"{new_rating} AS rating")]

    scratch_dir = files.make_scratch_folder(spark, get_shared_folder(spark))
    reader = spark.read.schema(_ELO_SCHEMA)
    for month in months:
        partition_paths = [
            path for path in [f"{scratch_dir}/due={month}"] if files.exists(spark, path)
        ]
        prior_ratings = reader.parquet(*partition_paths).select("team_id", "rating")
        month_matchups = matchups.filter(col("month") == month)
        for join_key, rating_col in (("opponent_id", "opposing"), ("team_id", "own")):
            month_matchups = skew_join(
                month_matchups,
                prior_ratings.toDF(join_key, rating_col),
                [join_key],
                "left",
            )
        updated_ratings = month_matchups.groupBy("team_id", "month_start", "due").agg(
            *agg_exprs
        )
        updated_ratings.write.mode("append").partitionBy("due").parquet(scratch_dir)
    return reader.parquet(scratch_dir).drop("due")


def connected_team_components(games: DataFrame) -> DataFrame:
    """Find the connected components of each season's game graph, labelled by their lowest team id."""
    team_games = explode_team_sides(games.filter("season IS NOT NULL"), "season")
    edges = team_games.selectExpr("season", "team_id AS node", "opponent_id AS other")
    components = connected_components(edges, ["season"])
    return components.toDF("season", "team_id", "group_id", "group_size")
