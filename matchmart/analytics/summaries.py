"""Fixed-size, mergeable summaries for distinct player counts and rating percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from matchmart.feeds.fixtures import filter_with_match_id
from matchmart.functions.figures import parse_rating
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import latest_per_group

SKETCH_SCHEMA = "league_id BIGINT, season INT, sketch BINARY"
PERCENTILES = (10, 50, 90)

# 2^14 buckets give a standard error of about 0.8%.
_SKETCH_LG_K = 14


def player_sketches(fixtures: DataFrame, statistics: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the player ids listed in each league and season."""
    match_seasons = latest_per_group(
        filter_with_match_id(fixtures), ["match_id"]
    ).select("match_id", "league_id", "season")
    # Keep each match's player ids in an array and explode after the join to shuffle fewer rows.
    match_players = statistics.selectExpr(
        "fixture_id AS match_id",
        "array_compact(flatten(array_compact(stats.players)).player.id) AS players",
    )
    return (
        skew_join(match_players, match_seasons.dropna(), ["match_id"])
        .selectExpr("league_id", "season", "explode(players) AS player_id")
        .groupBy("league_id", "season")
        .agg(hll_sketch_agg("player_id", _SKETCH_LG_K).alias("sketch"))
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per league and season, per league (null season) and overall (both null)."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.rollup("league_id", "season").agg(estimate.alias("players"))


def rating_percentiles(appearances: DataFrame) -> DataFrame:
    """Compute the ``PERCENTILES`` of match ratings per team and position.

    Ratings have only 101 possible values, so a histogram is smaller than a quantile sketch, also
    supports map-side aggregation, and gives exact percentiles.
    """
    group_cols = ["team_id", "position"]
    ratings = appearances.select(
        "team_id",
        expr("upper(coalesce(position, '')) AS position"),
        parse_rating(col("rating")).alias("rating"),
    )
    histogram = ratings.dropna(subset="rating").groupBy(*group_cols, "rating").count()
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "upto": F.sum("count").over(group_window.orderBy("rating")),
            "n": F.sum("count").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("ratings"),
        *(
            expr(f"min(IF(100 * upto >= {p} * n, rating, NULL)) AS p{p}")
            for p in PERCENTILES
        ),
    )
